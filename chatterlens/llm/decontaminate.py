"""Find benchmark items that occur in documents, exactly or with a few words changed.

Documents are read through windows as long as each item.  Items and windows get a 64-bit
SimHash of their five-word shingles, weighted by how often each occurs.  Item fingerprints are
indexed by four 16-bit blocks: of two fingerprints at most 19 bits apart, some block differs in
at most four bits, so looking up every such variant of every block finds all of them.  What is
found is then measured exactly by the weighted Jaccard similarity of the shingles.

Two sets of n shingles each of similarity s share 2s / (1 + s) * n of them.  Windows that hold
fewer shingles of the benchmark than that are passed over without hashing, which loses nothing.

A document shorter than an item is a single window, compared with items that are longer.

Words are compared in lower case, with punctuation as white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm import words

SHINGLE = 5
RADIUS = 19
_BLOCKS, _BITS = 4, 16
#: Block values that differ from 0 in at most RADIUS // _BLOCKS bits.
_VARIANTS = np.array([sum(1 << b for b in some) for k in range(RADIUS // _BLOCKS + 1) for some in combinations(range(_BITS), k)], dtype=np.uint64)
SCHEMA = "doc_id long, item_id long, start_word long, n_words long, similarity double, distance int"


@dataclass
class Index:
    """Items of one scan: ids, shingles, fingerprints, and item positions by sorted block value."""

    ids: list[int]
    shingles: list[np.ndarray]
    prints: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    known: np.ndarray  # shingles, sorted, once for each size of item that has them
    sizes: np.ndarray  # and that size, in shingles


def simhash(shingles: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingles: for every bit, whether most of them have it set."""
    bits = np.zeros(len(shingles), dtype=np.uint64)
    for b in range(64):
        ones = ((shingles >> np.uint64(b)) & np.uint64(1)).sum(axis=1, dtype=np.int64)
        bits |= (2 * ones > shingles.shape[1]).astype(np.uint64) << np.uint64(b)
    return bits


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    kinds, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(which[: len(a)], minlength=len(kinds)), np.bincount(which[len(a) :], minlength=len(kinds))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _block(prints: np.ndarray, k: int) -> np.ndarray:
    return (prints >> np.uint64(k * _BITS)) & np.uint64((1 << _BITS) - 1)


def build_index(ids: list[int], texts: pa.Array, min_words: int) -> Index:
    found = words.split(texts, loose=True)
    shingles, at = words.windows(found.hashes(), found.first, SHINGLE)
    edges = np.searchsorted(at, found.first)
    long = [k for k, n in enumerate(found.counts) if n >= max(min_words, SHINGLE)]
    own = [shingles[edges[k] : edges[k + 1]] for k in long]
    prints = np.concatenate([simhash(x[None, :]) for x in own]) if own else np.zeros(0, dtype=np.uint64)
    blocks = []
    for k in range(_BLOCKS):
        order = np.argsort(_block(prints, k))
        blocks.append((_block(prints, k)[order], order))
    known = np.concatenate(own) if own else prints
    sizes = np.repeat([len(x) for x in own], [len(x) for x in own]).astype(np.int64)
    known, sizes = np.unique(np.stack([known.view(np.int64), sizes]), axis=1)
    order = np.argsort(known.view(np.uint64), kind="stable")
    return Index([ids[k] for k in long], own, prints, blocks, known.view(np.uint64)[order], sizes[order])


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from low to high (exclusive) of each range, and the range of each."""
    reach = high - low
    which = np.repeat(np.arange(len(low)), reach)
    return np.arange(len(which)) - np.repeat(np.cumsum(reach) - reach, reach) + low[which], which


def near(index: Index, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints and of the items at most RADIUS bits from them."""
    pairs = []
    for k, (values, order) in enumerate(index.blocks):
        wanted = (_block(prints, k)[:, None] ^ _VARIANTS[None, :]).ravel()
        place, which = _expand(np.searchsorted(values, wanted), np.searchsorted(values, wanted, side="right"))
        pairs.append(which // len(_VARIANTS) * len(index.ids) + order[place])
    row, item = np.divmod(np.unique(np.concatenate(pairs)), len(index.ids))
    close = np.bitwise_count(prints[row] ^ index.prints[item]) <= RADIUS
    return row[close], item[close]


def _matches(index: Index, batch: pa.RecordBatch, least: float) -> Iterator[tuple]:
    found = words.split(batch.column("text"), loose=True)
    shingles, at = words.windows(found.hashes(), found.first, SHINGLE)
    if not len(shingles) or not index.ids:
        return
    place = np.minimum(np.searchsorted(index.known, shingles), len(index.known) - 1)
    hits = np.flatnonzero(index.known[place] == shingles)
    place, which = _expand(place[hits], np.searchsorted(index.known, shingles[hits], side="right"))
    hits, sizes = hits[which], index.sizes[place]
    text = np.searchsorted(found.first, at, side="right") - 1
    best: dict[tuple[int, int], tuple] = {}
    for n in np.unique(sizes):
        own = hits[sizes == n]  # shingles of items as long as the window
        needed = ceil(2 * least / (1 + least) * n - 1e-9)
        starts = np.unique((own[:, None] - np.arange(n - needed + 1)[None, :]).ravel())
        starts = starts[(starts >= 0) & (starts + n <= len(shingles))]
        starts = starts[np.searchsorted(own, starts + n) - np.searchsorted(own, starts) >= needed]
        starts = starts[text[starts] == text[starts + n - 1]]
        for a in range(0, len(starts), 2000):
            some = starts[a : a + 2000]
            rows = shingles[some[:, None] + np.arange(n)[None, :]]
            prints = simhash(rows)
            for r, item in zip(*near(index, prints), strict=True):
                like = similarity(rows[r], index.shingles[item]) if len(index.shingles[item]) == n else 0
                key = (int(text[some[r]]), int(item))
                if like >= least and like > best.get(key, (0,))[0]:
                    best[key] = (like, int(at[some[r]] - found.first[key[0]]), int(n) + SHINGLE - 1, int(np.bitwise_count(prints[r] ^ index.prints[item])))
    # Texts that an item is longer than, if they share enough with items of some such length.
    edges = np.searchsorted(at, found.first)
    for n in np.unique(sizes):
        own = np.diff(np.searchsorted(hits[sizes == n], edges))
        length = np.diff(edges)
        for k in np.flatnonzero((length < n) & (own >= least / (1 + least) * (n + length) - 1e-9)).tolist():
            row = shingles[edges[k] : edges[k + 1]]
            own_print = simhash(row[None, :])
            for item in near(index, own_print)[1].tolist():
                like = similarity(row, index.shingles[item]) if len(index.shingles[item]) == n else 0
                if like >= least:
                    best[k, item] = (like, 0, len(row) + SHINGLE - 1, int(np.bitwise_count(own_print[0] ^ index.prints[item])))
    for (k, item), (like, start, size, distance) in best.items():
        yield batch.column("doc_id")[k].as_py(), index.ids[item], start, size, like, distance


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, min_words: int = 8, items_at_once: int = 50_000) -> DataFrame:
    """One row per document and benchmark item found in it, with the most similar window.

    start_word and n_words count words of the loosely matched text.  Items with fewer than
    `min_words` words (null and blank ones too) are no evidence of a leak and are skipped.
    Benchmarks of more than `items_at_once` items are searched for in several scans, so what a
    task holds stays bounded.  Rows that repeat are reported as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    scans = max(1, ceil(items.count() / items_at_once * 1.1))

    def scan(k: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == k).toArrow()
        texts = own.column("text")
        index = build_index(own.column("item_id").to_pylist(), pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()), min_words)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch):
                    if rows := list(_matches(shared.value, part, least)):
                        columns = zip(*rows, strict=True)
                        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int32())
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in SCHEMA.split(", ")])

        return docs.mapInArrow(search, SCHEMA)

    found = scan(0)
    for k in range(1, scans):
        found = found.unionAll(scan(k))
    return found
