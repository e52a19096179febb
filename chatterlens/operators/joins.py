"""Joins against lookup tables whose size is checked before broadcasting.

Lookup tables here (emote lists, channel starts) have one row per channel, and
channels grow with the logs, so a broadcast is only safe after measuring.  When
the lookup is too large the join shuffles on its key, and keys that are hot on
the big side are split: a key holding more rows than an average shuffle
partition gets a salt from a hash of each row's identity, and only that key's
lookup rows are replicated once per salt value.  A channel holding a third of
all messages is then spread over ``salt_buckets`` tasks, while the lookup is
copied only for the few hot keys (at most one per shuffle partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32
_SALT = "_salt"
_HOT = "_hot"


def estimated_bytes(df: DataFrame) -> int:
    """Measure the text size of a table (sum of the UTF-8 lengths of all
    columns rendered as strings, plus a per-row overhead).  One cheap job over
    the lookup side only."""
    total = F.lit(0).cast("bigint")
    for c in df.columns:
        total = total + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("bytes")).first()
    return int((row["bytes"] or 0) + 32 * (row["n"] or 0))


def hot_keys(big: DataFrame, on: list[str]) -> DataFrame:
    """Keys of ``big`` holding more rows than an average shuffle partition.
    There can be at most as many such keys as shuffle partitions, which bounds
    the table for broadcasting."""
    spark = big.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    total = big.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_rows") > total / F.lit(partitions)).select(*on, F.lit(True).alias(_HOT))


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    salt_from: list[str] | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to a lookup table on ``on``.

    Broadcasts the lookup when it measures under ``max_broadcast_bytes``;
    otherwise shuffles, salting only the hot keys.  ``salt_from`` names the
    columns of ``big`` that identify a row (hashed into the salt); by default
    all of them."""
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    if estimated_bytes(lookup) <= max_broadcast_bytes:
        return big.join(F.broadcast(lookup), on, how)
    hot = F.broadcast(hot_keys(big, on))
    ident = [F.col(c) for c in (salt_from or big.columns)]
    is_hot = F.coalesce(F.col(_HOT), F.lit(False))
    salted_big = (
        big.join(hot, on, "left")
        .withColumn(_SALT, F.when(is_hot, F.pmod(F.xxhash64(*ident), F.lit(salt_buckets))).otherwise(F.lit(0)))
        .drop(_HOT)
    )
    copies = F.when(
        is_hot, F.sequence(F.lit(0).cast("bigint"), F.lit(salt_buckets - 1).cast("bigint"))
    ).otherwise(F.array(F.lit(0).cast("bigint")))
    replicated = lookup.join(hot, on, "left").withColumn(_SALT, F.explode(copies)).drop(_HOT)
    return salted_big.join(replicated, [*on, _SALT], how).drop(_SALT)
