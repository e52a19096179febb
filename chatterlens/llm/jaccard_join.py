"""Near-duplicate documents: Jaccard join of word-shingle sets along chosen paths.

1. Documents with equal shingle sets form one class and go on as one set.
2. Every set walks down a tree.  At a node it takes each of its shingles with a chance of
   1 / (least * size), drawn from the node and the shingle alone, and goes on to that shingle's
   child.  Similar sets draw alike and expect to share a child per step; others part quickly.
   Sets that share a leaf are compared by brute force, on small sketches.  A walk can miss a
   pair, so there are enough of them to reach the target recall at the least similarity.
3. The links found join sets into candidate groups.  Within each group all sets are compared
   exactly, which gives every link, also those that no walk had found.

Groups of any size are compared in pairs of blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm import packed, words
from chatterlens.llm.components import connected_components

SHINGLE = 5
DEPTH = 4
_SKETCH = 128  # smallest values, of which 4 bits each are kept
#: Sketches of two sets this much less similar than the least similarity still pass (2.7 standard deviations).
_SLACK = 0.1
#: Sets compared at once.
BLOCK = 1000
_AT_ONCE = 1 << 13  # shingles; keeps the work arrays small for texts of any length
_ORDERS = words.multipliers(_SKETCH, 21)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def walks_needed(least: float, recall: float) -> int:
    """Walks that find a pair at the least similarity with the given chance.

    Such a pair shares one child a step on average.  With such a number of children, close to
    Poisson's law, the chance that it still shares a node after a step is 1 - exp(-chance before).
    """
    chance = 1.0
    for _ in range(DEPTH):
        chance = 1 - np.exp(-chance)
    return ceil(log(1 - recall) / log(1 - chance))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and where each text's begin; short texts are one shingle."""
    found = words.split(texts)
    hashes = found.hashes()
    shingles, at = words.windows(hashes, found.first, SHINGLE)
    doc = np.searchsorted(found.first, at, side="right") - 1
    short = np.flatnonzero((found.counts > 0) & (found.counts < SHINGLE))
    whole = [words.mix(np.bitwise_xor.reduce(words.mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True))[0] for a, b in zip(found.first[short], found.first[short + 1], strict=True)]
    shingles, doc = np.r_[shingles, np.array(whole, dtype=np.uint64)], np.r_[doc, short]
    order = np.lexsort((shingles, doc))
    shingles, doc = shingles[order], doc[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])][: len(doc)]
    return shingles[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each set as a positive number; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(shingles), dtype=np.uint64)])[first]
    ids = words.mix(np.diff(sums) + np.diff(first).astype(np.uint64)) >> np.uint64(1)
    return np.where(np.diff(first) > 0, np.maximum(ids, 1), 0).astype(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """4 bits of the smallest member under each of _SKETCH reorderings, two in a byte."""
    low = np.full(_SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for a in range(0, len(shingles), _AT_ONCE):
        moved = (shingles[None, a : a + _AT_ONCE] ^ _ORDERS[:, None]) * _FACTOR
        np.minimum(low, moved.min(axis=1), out=low)
    low = (words.mix(low) >> np.uint64(60)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes()


def _leaves(shingles: np.ndarray, least: float, roots: np.ndarray) -> np.ndarray:
    """The leaves that a set reaches from the given roots."""
    limit = np.uint64(min(2.0**64 / (least * len(shingles)), 2.0**64 * (1 - 1e-9)))
    nodes = roots
    for _ in range(DEPTH):
        taken = []
        for a in range(0, len(shingles), _AT_ONCE):
            children = (nodes[:, None] ^ shingles[None, a : a + _AT_ONCE]) * _FACTOR
            taken.append(children[children <= limit])
        nodes = words.mix(np.concatenate(taken))
    return nodes


def in_blocks(rows: DataFrame, key: str, node: str = "set_id", block: int = BLOCK) -> DataFrame:
    """Rows of keys with two or more, once for each pair of blocks that they take part in.

    Adds own (a row's block), low and high (the pair).  A key with up to `block` rows has one
    pair, (0, 0); larger ones are dealt into blocks, and each row goes to all pairs with its own.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block)
    dealt = rows.join(sizes, key).withColumn("own", F.pmod(F.xxhash64(node), blocks).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    return dealt.withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other")).drop("_n", "_other")


def _linked(table: pa.Table, least: float) -> pa.Table:
    """Links that join the sets of one leaf whose sketches are similar: for each set reached, the one it was reached from."""
    ids = table.column("set_id").to_numpy()
    pairs = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
    values = np.concatenate([pairs >> 4, pairs & 15], axis=1)
    needed = _SKETCH * (least - _SLACK + (1 - least + _SLACK) / 16)
    rest, a, b = np.arange(len(ids)), [], []
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            like = (values[rest] == values[at]).sum(axis=1) >= needed
            a.append(np.full(like.sum(), ids[at]))
            b.append(ids[rest[like]])
            waiting.extend(rest[like])
            rest = rest[~like]
    return pa.table({"a": pa.array(np.concatenate(a) if a else [], pa.int64()), "b": pa.array(np.concatenate(b) if b else [], pa.int64())})


def _compared(table: pa.Table, least: float) -> pa.Table:
    """For each set of a pair of blocks: documents linked with it, and the smallest set that links lead to."""
    ids, at = np.unique(table.column("set_id").to_numpy(), return_index=True)
    table = table.take(at)
    weights, own = table.column("n_docs").to_numpy(), table.column("own").to_numpy()
    sets = [packed.unpack_sorted(x) for x in table.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    kinds, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    shared = np.bincount(which, minlength=len(kinds)) > 1
    column = np.cumsum(shared) - 1
    owner, which = owner[shared[which]], column[which[shared[which]]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    width = min(4096, max(1, int(shared.sum())))
    common = np.zeros((len(ids), len(ids)), dtype=np.float64)
    for a in range(0, int(shared.sum()), width):
        some = slice(*np.searchsorted(which, (a, a + width)))
        has = np.zeros((len(ids), width), dtype=np.float32)
        has[owner[some], which[some] - a] = 1
        common += has @ has.T
    linked = common >= least * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    if table.column("low")[0] != table.column("high")[0]:  # pairs within a block count where the block meets itself
        linked &= own[:, None] != own[None, :]
    smallest, before = ids.copy(), None
    while before is None or (smallest != before).any():
        before = smallest
        smallest = np.minimum(before, np.where(linked, before[None, :], np.iinfo(np.int64).max).min(axis=1))
    return pa.table({"set_id": pa.array(ids), "n_links": pa.array(linked @ weights, pa.int64()), "least": pa.array(smallest)})


def near_duplicates(docs: DataFrame, least: float = 0.8, recall: float = 0.98, block: int = BLOCK) -> DataFrame:
    """doc_id, class_id, n_links, row and class_row of every row of docs.

    n_links is the number of other rows whose set of five-word shingles has a Jaccard similarity
    of `least` or more; class_id is the smallest doc_id that such links lead to.  Equal texts are
    linked.  Texts of one to four words are one shingle.  Null and blank texts resemble nothing:
    they have no links and are their own class.  row is the doc_id, or a fingerprint of the text
    where that is null, and class_row the row that stands for the class.
    """
    # Rows without doc_id are told apart by their text.
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.coalesce("doc_id", F.xxhash64("text")))
    roots = words.multipliers(walks_needed(least, recall), 31)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                yield pa.record_batch([part.column("doc_id"), part.column("row"), pa.array(_set_ids(*shingle_sets(part.column("text"))))], names=["doc_id", "row", "set_id"])

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                shingles, first = shingle_sets(part.column("text"))
                ids, at = np.unique(_set_ids(shingles, first), return_index=True)  # equal sets go on once
                own = [shingles[first[k] : first[k + 1]] for k in at[ids != 0]]
                leaves = pa.array([_leaves(x, least, roots).view(np.int64) for x in own], pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(ids[ids != 0]), pa.array([_sketch(x) for x in own], pa.binary()), leaves], names=["set_id", "sketch", "leaves"])

    def reread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                shingles, first = shingle_sets(part.column("text"))
                same = pa.array(_set_ids(shingles, first) == part.column("set_id").to_numpy())  # rows may share a doc_id
                sets = pa.array([packed.pack_sorted(shingles[a:b]) if b > a else b"" for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
                yield pa.record_batch([*(part.column(k) for k in ("set_id", "group", "n_docs")), sets], names=["set_id", "group", "n_docs", "shingles"]).filter(same)

    sets = docs.mapInArrow(identify, "doc_id long, row long, set_id long").checkpoint()
    walked = docs.select("text").mapInArrow(descend, "set_id long, sketch binary, leaves array<long>").dropDuplicates(["set_id"]).checkpoint()
    met = in_blocks(walked.select("set_id", F.explode(F.array_distinct("leaves")).alias("leaf")), "leaf", block=20 * block)
    met = met.join(walked.select("set_id", "sketch"), "set_id")
    found = met.groupBy("leaf", "low", "high").applyInArrow(lambda t: _linked(t, least), "a long, b long")
    groups = connected_components(found).toDF("set_id", "group")

    # One row stands for each set; its text gives the shingles once more.
    heads = sets.where("set_id <> 0").groupBy("set_id").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs"))
    members = docs.select("row", "text").join(heads.join(groups, "set_id").drop("doc_id"), "row")
    members = members.select("text", "set_id", "group", "n_docs").mapInArrow(reread, "set_id long, group long, n_docs long, shingles binary")
    compared = in_blocks(members, "group", block=block).groupBy("group", "low", "high").applyInArrow(lambda t: _compared(t, least), "set_id long, n_links long, least long").checkpoint()

    links = compared.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(compared.select(F.col("set_id").alias("a"), F.col("least").alias("b"))).toDF("set_id", "class")
    known = heads.join(classes, "set_id", "left").join(links, "set_id", "left").withColumn("class", F.coalesce("class", "set_id"))
    names = known.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.min(F.struct(F.isnull("doc_id"), "row"))["row"].alias("class_row"))
    known = known.join(names, "class").select("set_id", "class_id", "class_row", (F.coalesce("n_links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"))
    out = sets.join(known, "set_id", "left")
    alone = F.col("set_id") == 0
    return out.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "row", F.when(alone, F.col("row")).otherwise(F.col("class_row")).alias("class_row"),
    )


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """The rows of docs, all columns, that stand for their class; options as for `near_duplicates`."""
    found = near_duplicates(docs, **options).where("row = class_row").select(F.col("row").alias("_row")).distinct()
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return docs.select(own.alias("_row"), F.struct("*").alias("_doc")).join(found, "_row", "left_semi").dropDuplicates(["_row"]).select("_doc.*")
