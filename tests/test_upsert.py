"""Keyed latest-wins merges.

The log lines, user names, channels and lists here are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

SCHEMA = "channel string, emotelist string, fetched_at timestamp"


def ts(day):
    return dt.datetime(2024, 11, day, 12, 0, 0)


def test_job_keys_metadata_by_lower_case_name(spark, sf001):
    from chatterlens.plans import lookups

    state = lookups.upsert_channel_metadata(spark, sf001)
    assert state.select("channel_key").distinct().count() == state.count()
    raw = spark.read.parquet(f"{sf001}/channel_metadata.parquet")
    from pyspark.sql import functions as F

    latest = raw.groupBy(F.lower("channel").alias("channel_key")).agg(F.max("snapshot_date").alias("d"))
    joined = state.join(latest, "channel_key")
    assert joined.where(F.col("d") != F.col("snapshot_date")).count() == 0
    assert joined.count() == latest.count()
