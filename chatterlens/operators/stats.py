"""Statistics over profiles: correlation, histograms, trend lines, box-plot
figures, repeatable samples and approximate quantiles.

All are global aggregates with partial (map-side) aggregation.  Exact
quartiles use Spark's weighted ``percentile`` over (value, multiplicity)
pairs, so memory is bounded by distinct message counts rather than by users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.hashing import seeded_bits, unit_hash
from chatterlens.operators.ranking import global_rank
from chatterlens.session import checkpoint_root


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``corr, n`` over the complete (x, y) pairs: population covariance
    over the product of population standard deviations.  NULL when n < 2 or a
    side is constant, instead of raising or returning NaN."""
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.col("cov") / (F.col("sx") * F.col("sy")),
    )
    return agg.select(corr.alias("corr"), F.col("n").cast("bigint").alias("n"))


def histogram(
    df: DataFrame, value: str, bins: int = 50, lo: float = -0.2, hi: float = 0.2
) -> DataFrame:
    """Equal-width histogram with explicit edges ``edge(i) = i * ((hi - lo) /
    bins) + lo`` in double arithmetic.  Bin b holds edge(b) <= v < edge(b+1),
    the last bin also v == edge(bins); values outside and NULL are ignored.
    Every bin is returned, empty ones with count 0."""
    width = (hi - lo) / bins

    def edge(i):
        return i * F.lit(width) + F.lit(lo)

    val = F.col("v")
    guess = F.least(F.greatest(F.floor((val - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    staged = df.select(F.col(value).cast("double").alias("v")).where(val.isNotNull()).withColumn("g", guess)
    g = F.col("g")
    bin_of = (
        F.when(val < edge(g), g - 1)
        .when((g < bins - 1) & (val >= edge(g + 1)), g + 1)
        .otherwise(g)
    )
    in_range = (val >= edge(F.lit(0))) & (val <= edge(F.lit(bins)))
    counts = staged.where(in_range).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"))
    # ``counts`` has at most ``bins`` rows: a proven bound for broadcasting.
    joined = frame.join(F.broadcast(counts), "bin", "left")
    return joined.select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least-squares ``y = slope * x + intercept`` over complete points,
    with r2 (squared Pearson correlation) and n.  Axis ranges of a chart do
    not filter points."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    agg = pts.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return agg.select(
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
        F.col("n").cast("bigint").alias("n"),
    )


def _weighted_values(df: DataFrame, value: str) -> DataFrame:
    """Distinct non-NULL values with their multiplicity ``w``, checkpointed: at
    most one row per distinct value (message counts take few distinct
    values), and both passes of the box statistics read it instead of
    recomputing the source."""
    checkpoint_root(df.sparkSession)
    values = df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    return values.groupBy("x").agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)


def _quartile_values(weighted: DataFrame) -> tuple[Column, Column, Column]:
    q = F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("w"))
    row = weighted.agg(q.alias("q")).first()
    got = row["q"] if row is not None and row["q"] is not None else [None, None, None]
    return tuple(F.lit(v).cast("double") for v in got)


def _fences(q1: Column, q3: Column, whis: float) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(whis) * iqr, q3 + F.lit(whis) * iqr


def box_stats(df: DataFrame, value: str, whis: float = 1.5) -> DataFrame:
    """Box-plot figures: n, linearly interpolated quartiles, whiskers at the
    furthest values within ``whis`` IQR of the box (never inside it) and the
    number of values beyond the fences.  The quartiles come from one small
    job and reach the second pass as literals, so nothing is cross-joined."""
    weighted = _weighted_values(df, value)
    q1, med, q3 = _quartile_values(weighted)
    lo_fence, hi_fence = _fences(q1, q3, whis)
    x, w = F.col("x"), F.col("w")
    agg = weighted.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"),
        F.min(F.when(x >= lo_fence, x)).alias("in_lo"),
        F.max(F.when(x <= hi_fence, x)).alias("in_hi"),
        F.coalesce(F.sum(F.when((x < lo_fence) | (x > hi_fence), w)), F.lit(0)).alias("n_out"),
    )
    has = F.col("n") > 0
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(has, q1).alias("q1"),
        F.when(has, med).alias("median"),
        F.when(has, q3).alias("q3"),
        F.when(has, F.least(F.col("in_lo"), q1)).alias("whisker_lo"),
        F.when(has, F.greatest(F.col("in_hi"), q3)).alias("whisker_hi"),
        F.when(has, F.col("n_out")).cast("bigint").alias("n_outliers"),
    )


def outliers(df: DataFrame, value: str, whis: float = 1.5) -> DataFrame:
    """Rows whose ``value`` lies beyond the box-plot fences of ``df``."""
    q1, _, q3 = _quartile_values(_weighted_values(df, value))
    lo_fence, hi_fence = _fences(q1, q3, whis)
    v = F.col(value).cast("double")
    return df.where((v < lo_fence) | (v > hi_fence))


def sample_by_hash(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Rows whose seeded key hash in [0, 1) is below ``fraction``: the same
    sample on every run, partitioning and engine."""
    return df.where(unit_hash(F.col(key), seed) < F.lit(fraction))


_RADIX = 12
_TIE_RANK_LIMIT = 10_000


def _select_bucket(counts: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """The bucket holding the k-th smallest value, and how many values lie in
    lower buckets.  ``counts`` are (bucket, rows) pairs."""
    below = 0
    for bucket, rows in sorted(counts):
        if below + rows >= k:
            return bucket, below
        below += rows
    raise ValueError("k exceeds the row count")


def sample_exact(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Exactly round(fraction * n) rows (halves to even) with the smallest key
    hashes, ties by key.

    The seeded hash is a 24-bit integer, so the k-th smallest is found by radix
    selection: rows are counted per top 12 bits, then per full hash inside the
    one top bucket that holds the k-th row.  Each count table has at most 4096
    rows whatever the table size, so it is read on the driver.  Rows below the
    threshold hash are kept; among rows tied at it, the first by key are taken
    (a top-k, or the distributed rank when the tie is large)."""
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("_h", seeded_bits(F.col(key), seed)).checkpoint(eager=True)
    n = keyed.count()
    k = int(round(fraction * n))
    if k == 0:
        return keyed.where(F.lit(False)).select(*df.columns)
    top = F.shiftright(F.col("_h"), _RADIX)
    coarse = [(r[0], r[1]) for r in keyed.groupBy(top.alias("b")).count().collect()]
    bucket, below = _select_bucket(coarse, k)
    fine = [(r[0], r[1]) for r in keyed.where(top == bucket).groupBy("_h").count().collect()]
    threshold, below = _select_bucket(fine, k - below)
    below_total = sum(rows for b, rows in coarse if b < bucket) + below
    take = k - below_total
    under = keyed.where(F.col("_h") < threshold)
    tied = keyed.where(F.col("_h") == threshold)
    if take <= _TIE_RANK_LIMIT:
        chosen = tied.orderBy(F.asc(key)).limit(take)
    else:
        chosen = global_rank(tied, [F.asc(key)], "_rank").where(F.col("_rank") <= take).drop("_rank")
    return under.select(*df.columns).unionByName(chosen.select(*df.columns))


def approx_quartiles(df: DataFrame, value: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's quantile sketch: each is a value of the column
    whose rank is within n / accuracy of the target.  ``n`` is exact."""
    q = F.percentile_approx(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    agg = df.where(F.col(value).isNotNull()).agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].cast("bigint").alias("q1"),
        F.col("q")[1].cast("bigint").alias("median"),
        F.col("q")[2].cast("bigint").alias("q3"),
    )



def standardised_slopes(df: DataFrame, target: str, factors: tuple[str, str, str]) -> DataFrame:
    """``factor, coefficient, r2, n``: the least-squares fit of ``target`` on three
    factors together, all four standardised, over rows where none is NULL.

    The slopes follow from the six correlations of one aggregate row.  They and
    ``r2`` are NULL if a column is constant or the factors depend on each other."""
    names = [target, *factors]
    points = df.select(*(F.col(c).cast("double").alias(f"v{k}") for k, c in enumerate(names))).dropna()
    pairs = [(i, j) for i in range(4) for j in range(i + 1, 4)]
    varied = F.lit(True)
    for k in range(4):
        varied &= (F.min(f"v{k}") < F.max(f"v{k}")) & (F.stddev_pop(f"v{k}") > 0)
    moments = points.agg(
        F.count(F.lit(1)).alias("n"), varied.alias("varied"), *(F.stddev_pop(f"v{k}").alias(f"s{k}") for k in range(4)),
        *(F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}{j}") for i, j in pairs),
    )
    correlations = (F.when(F.col("varied"), F.col(f"c{i}{j}") / (F.col(f"s{i}") * F.col(f"s{j}"))).alias(f"r{i}{j}") for i, j in pairs)
    moments = moments.select("n", "varied", *correlations)
    y1, y2, y3, a, b, c = (F.col(f"r{i}{j}") for i, j in pairs)
    det = 1 + 2 * a * b * c - a * a - b * b - c * c
    slopes = [
        y1 * (1 - c * c) + y2 * (b * c - a) + y3 * (a * c - b),
        y1 * (b * c - a) + y2 * (1 - b * b) + y3 * (a * b - c),
        y1 * (a * c - b) + y2 * (a * b - c) + y3 * (1 - a * a),
    ]
    unique = F.col("varied") & (F.col("n") >= 4) & (det > 1e-12)
    explained = (slopes[0] * y1 + slopes[1] * y2 + slopes[2] * y3) / det
    rows = F.array(*(
        F.struct(F.lit(f).alias("factor"), F.when(unique, s / det).alias("coefficient")) for f, s in zip(factors, slopes, strict=True)
    ))
    fitted = moments.select(F.explode(rows).alias("row"), F.when(unique, explained).alias("r2"), "n")
    return fitted.select("row.factor", "row.coefficient", "r2", "n")
