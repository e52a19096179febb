"""Mix sources to target weights with a low-discrepancy schedule.

Every source is one endless stream: its documents in a fixed shuffled order, end to end, over
and over, cut into blocks of equal numbers of words.  The mix is a list of slots, each of one
block.  Slot i belongs to the source in whose share of [0, 1) the golden-ratio point
i * phi mod 1 falls; such points spread so evenly that every stretch of the schedule has the
target weights.  The n-th slot of a source takes the source's n-th block.  A word's place in the
mix follows from its slot, and documents are written in the order of their first words' places.

Everything is joins, grouping and windows.  Running sums go over fixed shares of the hash range,
then within each share, so a source with most of the documents is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Shares of the hash range that a source's shuffled documents are summed up in.
_SHARES = 4096
#: Consecutive slots ranked together.
_STRETCH = 1 << 14
#: Cells that the line of cumulative targets is cut into.
_CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _running(rows: DataFrame, value: str, keys: list[str], share: Column, order: list[str]) -> DataFrame:
    """Adds `before`: the sum of `value` over all earlier rows of the same keys."""
    rows = rows.withColumn("_share", share)
    sums = rows.groupBy(*keys, "_share").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, "_share", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*keys, "_share").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return rows.join(sums, [*keys, "_share"]).withColumn("before", F.col("_base") + F.col("_own")).drop("_share", "_own", "_base")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """source_no, source, source_size and target of every source in `sizes` (source, size).

    Sources in code-point order, null last, get the weights in turn and share the sum of all
    sizes.  A target stops at `most` times its source's size; what that leaves is shared among
    the others by weight.  Sorted by size per weight, the sources that stop come first, so the
    share of the rest follows from running sums.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("source_no", number).withColumn("weight", weight)
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (everything - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    sources = sources.withColumn("_level", level).withColumn("_stops", most * F.col("source_size") <= level * F.col("weight"))
    # The first source that does not stop sets the level for itself and all after it.
    final = F.first(F.when(~F.col("_stops"), F.col("_level")), ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, 0))
    target = F.when(final.isNull(), most * F.col("source_size")).otherwise(F.least(final * F.col("weight"), most * F.col("source_size")))
    return sources.select("source_no", "source", "source_size", target.cast("double").alias("target"))


def _cell(place: str) -> Column:
    return F.floor(F.col(place) / F.col("total") * _CELLS)


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """slot, source_no, target and turn (the slot's rank within its source) until every target is filled.

    The points alone leave a source a few slots above or below its need.  Slots beyond the need
    are left out, and missing ones follow at the end.
    """
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    sources = sources.where("target > 0").withColumn("high", F.sum("target").over(so_far))
    sources = sources.withColumn("low", F.col("high") - F.col("target")).withColumn("need", F.ceil(F.col("target") / block))
    total = sources.agg(F.max("high").alias("total"))
    # A source is listed in every cell of the line that its share touches, which makes the lookup an equal join.
    shares = sources.crossJoin(F.broadcast(total)).withColumn("cell", F.explode(F.sequence(_cell("low"), _cell("high")))).drop("total")
    slots = total.where("total > 0").select("total", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("total") / block / _STRETCH))).alias("stretch")).repartition("stretch")
    slots = slots.select("total", "stretch", F.explode(F.sequence(F.col("stretch") * _STRETCH, (F.col("stretch") + 1) * _STRETCH - 1)).alias("slot")).where(F.col("slot") * block < F.col("total"))
    slots = slots.withColumn("point", (F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN)) * F.col("total")).withColumn("cell", _cell("point"))
    slots = slots.join(shares, "cell").where("low <= point AND point < high").withColumn("one", F.lit(1))
    ranked = _running(slots, "one", ["source_no"], F.col("stretch"), ["slot"]).where("before < need").select("slot", "source_no", "target", F.col("before").alias("turn"))

    given = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    short = sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < need")
    ahead = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    short = short.withColumn("ahead", F.coalesce(F.sum(F.col("need") - F.col("given")).over(ahead), F.lit(0)))
    more = short.crossJoin(F.broadcast(total)).withColumn("turn", F.explode(F.sequence(F.col("given"), F.col("need") - 1)))
    return ranked.unionAll(more.select((F.ceil(F.col("total") / block) + F.col("ahead") + F.col("turn") - F.col("given")).alias("slot"), "source_no", "target", "turn"))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, text_id (tells rows with one doc_id apart) and size in words; repeated rows count together."""
    sizes = docs.select(F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("text_id"), word_count(F.col("text")).alias("size"))
    return sizes.groupBy("doc_id", "source", "text_id").agg(F.sum("size").alias("size"))


def mix(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and the mix: which words of which document each slot takes.

    sizes comes from `measured`, best as a checkpoint.  A piece has slot, place (of its first word
    in the mix), source_no, source, doc_id, text_id, size, pass (how often its source had been
    gone through before), first_word (from 0) and n_words.  Every source gives its target to the
    word, so a document is taken at most `most` times.  Documents without words are never taken.
    """
    sources = source_targets(sizes, weights, most).checkpoint()
    named = sources.withColumnRenamed("source", "_source")
    rows = sizes.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shuffled = F.xxhash64("doc_id", "text_id", F.lit("mix"))
    share = F.shiftrightunsigned(F.col("place"), 64 - _SHARES.bit_length() + 1)
    rows = _running(rows.withColumn("place", shuffled), "size", ["source_no"], share, ["place", "doc_id", "text_id"])
    passes = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn("begin", F.col("pass") * F.col("source_size") + F.col("before"))
    passes = passes.where("begin < round(target)")
    blocks = passes.withColumn("turn", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))))
    planned = schedule(sources, block).select("slot", "source_no", "turn")
    start = F.greatest("begin", F.col("turn") * block)
    end = F.least(F.col("begin") + F.col("size"), (F.col("turn") + 1) * block, F.round("target").cast("long"))
    pieces = blocks.join(planned, ["source_no", "turn"]).where(end > start)
    place = F.col("slot") * block + start - F.col("turn") * block
    return sources, pieces.select(
        "slot", place.alias("place"), "source_no", "source", "doc_id", "text_id", "size", "pass",
        (start - F.col("begin")).alias("first_word"), (end - start).alias("n_words"),
    )


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """doc_id, text_id, size, source_size, target, taken and first_place for every document; options as for `mix`.

    first_place is where in the mix the document's first taken word stands, null if none is taken.
    Null texts have no words, rows without source are a source of their own, and repeated rows
    are one document with the words of all.
    """
    sizes = measured(docs).checkpoint()
    sources, pieces = mix(sizes, **options)
    taken = pieces.groupBy("doc_id", "text_id", "source_no").agg(F.sum("n_words").alias("taken"), F.min("place").alias("first_place"))
    rows = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source")
    same = rows["doc_id"].eqNullSafe(taken["doc_id"]) & (rows["text_id"] == taken["text_id"]) & (rows["source_no"] == taken["source_no"])
    return rows.join(taken, same, "left").select(rows["doc_id"], rows["text_id"], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_place")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of docs, all columns, as often as the mix takes them and in its order; options as for `mix`.

    Documents stay whole: one that the end of its source's target cuts is there if at least half
    of it is taken.  Those without words are left out.  Repeated rows are taken together.
    """
    _, pieces = mix(measured(docs).checkpoint(), **options)
    times = pieces.groupBy("doc_id", "source", "text_id", "size", "pass").agg(F.min("place").alias("place"), F.sum("n_words").alias("taken"))
    times = times.where("2 * taken >= size").select(F.struct("doc_id", "source", "text_id").alias("key"), "place")
    rows = docs.select(F.struct("doc_id", "source", F.xxhash64("text").alias("text_id")).alias("own"), F.struct("*").alias("row"))
    return rows.join(times, F.col("own") == F.col("key")).orderBy("place").select("row.*")
