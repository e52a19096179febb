"""Jobs that score messages with a pretrained sentiment classifier instead of
the baseline scorer.  Each takes the model spec as an extra argument (see
``chatterlens.operators.scoring.OnnxSentimentClassifier``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import emotes, profiles, ranking, scoring
from chatterlens.plans import inputs


def score_sentiment_model(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    """Label, confidence and signed score of each distinct message."""
    scored = scoring.score_distinct_texts(inputs.messages(spark, tables_dir), "message", model)
    return scored.select("message", "label", "score", "sentiment")


def score_messages_with_model(spark: SparkSession, tables_dir: str, model, out_path: str | None = None) -> DataFrame:
    """Parsed, pseudonymised messages with the classifier's signed score;
    written to ``out_path`` when given."""
    scored = scoring.rescore_messages(inputs.messages(spark, tables_dir), model)
    if out_path is None:
        return scored
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(scored.schema).parquet(out_path)


def channel_stats_model(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    return profiles.channel_stats(score_messages_with_model(spark, tables_dir, model))


def user_stats_model(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    return profiles.user_stats(score_messages_with_model(spark, tables_dir, model))


def score_emote_names(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    """The classifier's view of each matched emote's name on its own."""
    names = inputs.emote_sentiment(spark, tables_dir).select("emote")
    scored = scoring.score_texts(names, "emote", model)
    return scored.select("emote", "label", "score", F.col("sentiment").alias("actual_sent"))


def emote_meaning_report(spark: SparkSession, tables_dir: str, model, out_dir: str) -> DataFrame:
    """Mean model sentiment of the messages using each emote beside the model's
    score of the name alone; writes the table and both top-ten lists."""
    msgs = score_messages_with_model(spark, tables_dir, model, f"{out_dir}/messages")
    table = emotes.count_emote_use(msgs, inputs.emote_lists(spark, tables_dir), ["emote"])
    named = scoring.score_texts(table, "emote", model).select(
        "emote", "avg_sentiment", "n_messages", F.col("sentiment").alias("actual_sent")
    )
    named.write.mode("overwrite").parquet(f"{out_dir}/emotes")
    result = spark.read.schema(named.schema).parquet(f"{out_dir}/emotes")
    ranking.top_k(result, ranking.sentiment_order("emote", True), 10).write.mode("overwrite").parquet(
        f"{out_dir}/most_positive_emotes")
    ranking.top_k(result, ranking.sentiment_order("emote", False), 10).write.mode("overwrite").parquet(
        f"{out_dir}/most_negative_emotes")
    return result
