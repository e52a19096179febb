"""Exported result tables: CSV folders (lists flattened to text) and JSON
Lines, and typed readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

INDEX_COLUMN = "index"
_UNNAMED_MEAN = "avg(sentiment)"

CHANNEL_RESULTS = "channel string, avg_sentiment double, total_chatters bigint, total_messages bigint"
USER_RESULTS = (
    "user string, avg_sentiment double, total_messages bigint, uniq_messages bigint, uniqueness double"
)
EMOTE_RESULTS = "emote string, avg_sentiment double, n_messages bigint"


def flatten_lists(df: DataFrame, sep: str = ",") -> DataFrame:
    """Join every array column's entries with ``sep`` so CSV can hold it."""
    cols = [
        F.array_join(F.col(f.name), sep).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = True, with_index: bool = False) -> None:
    """Overwrite ``path`` with CSV, lists flattened.  ``with_index`` adds a
    leading unique row index, as spreadsheet-style exports carry."""
    out = flatten_lists(df)
    if with_index:
        out = out.select(F.monotonically_increasing_id().alias(INDEX_COLUMN), *out.columns)
    out.write.mode("overwrite").option("header", header).options(
        # The writer would trim text at both ends.
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


# The CSV writer quotes an empty string ("") and leaves NULL unquoted and
# empty.  Quoted empties are read through this marker so the two stay apart.
_EMPTY_MARKER = "\u0000"


def read_results_csv(
    spark: SparkSession, path: str, schema: str, has_index: bool = False
) -> DataFrame:
    """Read exported results back with declared types, dropping the leading
    index column when the export carries one.  Quoted fields may hold line
    breaks, so records are parsed across lines; empty strings and NULLs are
    told apart."""
    full = f"{INDEX_COLUMN} bigint, {schema}" if has_index else schema
    df = (
        spark.read.schema(full)
        .option("header", True)
        .option("multiLine", True)
        .option("emptyValue", _EMPTY_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if has_index:
        df = df.drop(INDEX_COLUMN)
    restored = [
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*restored)


def read_results_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines results with declared types.  A mean saved under the name
    that Spark gives an unnamed one, ``avg(sentiment)``, is ``avg_sentiment``."""
    df = spark.read.schema(f"{schema}, `{_UNNAMED_MEAN}` double").option("mode", "FAILFAST").json(path)
    if "avg_sentiment" in df.columns:
        df = df.withColumn("avg_sentiment", F.coalesce("avg_sentiment", F.col(f"`{_UNNAMED_MEAN}`")))
    return df.drop(_UNNAMED_MEAN)
