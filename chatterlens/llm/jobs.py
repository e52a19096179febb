"""Training-data jobs over a folder of tables, each `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import chat_format, decontaminate, jaccard_join, line_templates, lm_score, mixing, phrases, pieces, quality, repetition, substrings, token_files, whitening
from chatterlens.session import checkpoint_root, scratch_path
from chatterlens.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return quality.classify(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_benchmark_text(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def score_with_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stupid-backoff score of every document against all others."""
    return lm_score.backoff_scores(read(spark, tables_dir, "documents"))


def drop_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because their passage occurs earlier, and a digest of the kept text."""
    kept = substrings.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids to a new folder and read them back: place, length and checksum of each."""
    files = token_files.write_tokens(read(spark, tables_dir, "documents"), scratch_path(spark, "tokens"), tokenizer_path(), END_ID)
    return token_files.read_tokens(files)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return mixing.words_taken(read(spark, tables_dir, "documents")).drop("text_id")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return jaccard_join.near_duplicates(read(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")


def judge_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the repetition rules for every document."""
    return repetition.repetition_rules(read(spark, tables_dir, "documents"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that occur together in each language far more often than by chance."""
    return phrases.top_phrases(read(spark, tables_dir, "documents"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, begin and end ids included, and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    decoded = pieces.decode(pieces.encode(read(spark, tables_dir, "documents"), model), model, begin_and_end=True)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 directions in which all vary most, at unit variance."""
    vectors = whitening.usable(read(spark, tables_dir, "embeddings"))
    fitted = whitening.fit(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitened = whitening.apply(vectors, fitted)
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]) if len(fitted.explained) else F.array().cast("array<double>")
    error = whitening.identity_error(whitened, fitted)
    each = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
    return each.select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def digest_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and return digests of turns and of the text under the loss mask."""
    formatted = chat_format.format_conversations(rows, tokenizer_path()).checkpoint()
    turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    found = chat_format.read_conversations(formatted, tokenizer_path()).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turn, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
    )
    lengths = formatted.select(F.col("conv_id").alias("_id"), F.length("text").cast("long").alias("formatted_chars"))
    return found.join(lengths, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
