"""From raw documents to training tokens, in five stages.

Every stage takes the documents that the one before it kept, as a table of its own, and all but
the last return rows with the columns of `documents`, others included, whatever their names.  All
stages take null values, repeated rows and empty tables; each one says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import decontaminate, jaccard_join, mixing, quality, token_files
from chatterlens.llm.jobs import END_ID, read, tokenizer_path
from chatterlens.session import scratch_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language.

    Null and blank texts go.  Documents without doc_id are judged by their own text; rows that
    share a doc_id stay if one of them is kept.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    verdicts = quality.classify(docs.select(own.alias("doc_id"), "text", "lang"), read(spark, sf_dir, "labels"))
    return _where(docs, own, verdicts.where("kept"), "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates.

    Of rows that share a doc_id one stays.  Documents without doc_id are told apart by their text.
    """
    return jaccard_join.one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs.

    Every row is judged by its own text, so rows without doc_id or with a shared one don't take
    each other along.  Null and blank texts stay.
    """
    own = F.xxhash64("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs.select(own.alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    return _where(docs, own, found, "left_anti")


def _where(docs: DataFrame, own: Column, found: DataFrame, how: str) -> DataFrame:
    """Rows of docs whose `own` number is (left_semi) or is not (left_anti) among the doc_ids found."""
    rows = docs.select(own.alias("own"), F.struct("*").alias("doc"))
    return rows.join(found.select(F.col("doc_id").alias("own")).distinct(), "own", how).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes its words, to the nearest whole time, in the order of the mix.

    Texts without words go.  Documents without source are a source of their own.
    """
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents in the order of the table; returns place, length and checksum of each, read back from them.

    The order is that of the Parquet files that docs is read from: Spark numbers them as it
    writes sorted rows.  A null text is its end id alone.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("int")
    placed = docs.select("doc_id", "text", part.alias("part"), name.alias("file"), F.col("_metadata.row_index").alias("row"))
    files = token_files.write_tokens(placed, scratch_path(spark, "tokens"), tokenizer_path(), END_ID, order=("part", "file", "row"))
    return token_files.read_tokens(files)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; returns the last one's result."""
    docs = read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{k + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
