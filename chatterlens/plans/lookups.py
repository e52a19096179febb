"""Jobs over the lookup tables: metadata normalisation, emote-list parsing and
keyed "latest wins" upserts of snapshots and crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import upsert
from chatterlens.plans import inputs
from chatterlens.session import scratch_path
from chatterlens.sources import tables

CHANNEL_METADATA_STATE = (
    "channel_key string, channel string, watch_time_minutes string, stream_time_minutes string, "
    "peak_viewers string, average_viewers string, followers string, followers_gained string, "
    "partnered string, mature string, language string, snapshot_date date"
)
EMOTE_LIST_STATE = "channel string, emotelist string, fetched_at timestamp_ntz"


def normalize_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel metadata with a lower-cased join key and numeric figures."""
    return inputs.metadata(spark, tables_dir)


def parse_emote_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable emote lists as name arrays with their length."""
    return inputs.emote_lists(spark, tables_dir)


def apply_in_order(
    spark: SparkSession, table_path: str, updates: DataFrame, key: list[str], order: str
) -> DataFrame:
    """Merge ``updates`` into the keyed table one ``order`` value at a time
    (oldest first), as snapshots arrive, and return the final state.  The
    distinct ``order`` values (snapshot dates) are a small set listed on the
    driver; the rows themselves never leave the executors."""
    steps = [r[0] for r in updates.select(order).distinct().orderBy(order).collect()]
    for step in steps:
        upsert.upsert_table(spark, table_path, updates.where(F.col(order) == F.lit(step)), key, order)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in updates.schema.fields)
    return upsert.read_latest(spark, table_path, schema)


def upsert_channel_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current metadata, one row per lower-cased channel, latest snapshot wins."""
    raw = tables.channel_metadata(spark, tables_dir)
    keyed = raw.select(F.lower(F.col("channel")).alias("channel_key"), *raw.columns)
    state = apply_in_order(spark, scratch_path(spark, "channel-metadata"), keyed, ["channel_key"], "snapshot_date")
    return state.select(*[c.split(" ")[0] for c in CHANNEL_METADATA_STATE.split(", ")])


def upsert_emote_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current emote list per channel (exact name), latest crawl wins whatever
    its text."""
    raw = tables.emote_lists(spark, tables_dir)
    # Crawl times are nearly unique, so the whole crawl history is merged as a
    # single batch; ``latest_per_key`` orders within it.
    table = scratch_path(spark, "emote-lists")
    upsert.upsert_table(spark, table, raw, ["channel"], "fetched_at")
    return upsert.read_latest(spark, table, EMOTE_LIST_STATE)
