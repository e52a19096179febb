"""Top-k lists and full rankings.

Top-k is ``orderBy().limit(k)``, which Spark plans as a per-partition top-k
merge (no global sort).  A full ranking of n rows is computed without moving
all rows into one task: the rows are range-partitioned and sorted, each
partition's row count is taken, and a row's rank is the rows in earlier
partitions plus its position in its own.  The sorted rows are checkpointed
first so partition boundaries cannot change between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import checkpoint_root


def sentiment_order(key: str, descending: bool = True) -> list[Column]:
    """Order on mean sentiment (NULL last either way), ties by the key."""
    primary = F.desc_nulls_last("avg_sentiment") if descending else F.asc_nulls_last("avg_sentiment")
    return [primary, F.asc(key)]


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.  The window numbers at
    most ``k`` rows, so its single partition is bounded."""
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` (which must be total, i.e. end in a
    unique key), distributed over partitions."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table whose running sum gives offsets.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return ranked.select(rank.alias(rank_col), *df.columns)


def rank_by_sentiment(df: DataFrame, key: str) -> DataFrame:
    """All rows numbered from most to least positive, NULL last, ties by key."""
    ranked = global_rank(df, sentiment_order(key, descending=True))
    return ranked.withColumn("rank", F.col("rank").cast("int"))
