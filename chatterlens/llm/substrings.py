"""Removal of word passages that already occurred earlier in the corpus.

A window is `size` consecutive words of one document.  Every word covered by a window whose
word sequence also starts earlier (in a smaller doc_id, or earlier in the same document) is
removed.  Three passes keep the exact comparison small:

1. Each window is represented by its anchor, the run of a few words with the smallest
   fingerprint inside it.  Equal windows have equal anchors, so an anchor occurs at least as
   often as any window it stands for.  Tasks count anchors in count-min sketches, which are
   added up; only "counted twice or more" is kept of the sum, a bitmap of fixed size.
2. Windows whose anchor may be repeated are grouped exactly by a 96-bit fingerprint, and all
   but the first of each group are marked.  A task marks what repeats within its own slice of
   text and sends only the first of each group on, so a passage that all documents share is
   compared once a slice, not once a document.  The sketch never underestimates, so no
   repeated window is missed; a crowded sketch costs time, not results.
3. The marks return to their documents, which drop the covered words.

Null and blank texts have no words.  Rows without doc_id count as one document before all
others; rows that share a doc_id are judged by their own text, equal starts being no repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm import packed, words

#: Words in an anchor; it must not exceed the window.
ANCHOR = 8
#: Cells in each row of the sketch, and its rows. The merged bitmap has SKETCH_CELLS * SKETCH_ROWS / 8 bytes.
SKETCH_CELLS = 1 << 27
SKETCH_ROWS = 2
_BLOCK = 1 << 22  # cells merged together
_NO_ID = -(1 << 63)
_KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _share(doc_id, n: int):
    """Deals documents into n shares; for numbers in numpy and columns alike."""
    if isinstance(doc_id, np.ndarray):
        return doc_id % 1_000_003 % n
    return F.pmod(F.pmod(doc_id, F.lit(1_000_003)), F.lit(n))


def _anchors(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the position of each one's anchor, and the anchors' fingerprints by position."""
    short = min(ANCHOR, size)
    _, starts = words.windows(hashes, first, size)
    runs, at = words.windows(hashes, first, short)
    by_place = np.zeros(len(hashes), dtype=np.uint64)
    by_place[at] = runs
    # The place in the low bits makes the leftmost of equal runs the smallest.
    places = np.uint64(max(1, int(len(hashes)).bit_length()))
    low = ((by_place >> places) << places) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = size - short + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        low[:-step] = np.minimum(low[:-step], low[step:])
        reach += step
    anchor = (low[starts] & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)
    return starts, anchor, by_place


def _cells(anchors: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    for row in range(SKETCH_ROWS):
        yield words.mix(anchors + np.uint64(row + 1)) % np.uint64(cells)


def repeated_anchors(docs: DataFrame, size: int, cells: int = SKETCH_CELLS) -> np.ndarray:
    """Merged count-min sketch of all anchors: for each row and cell whether it counted two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                found = words.split(part.column("text"))
                _, anchor, prints = _anchors(found.hashes(), found.first, size)
                if not len(anchor):
                    continue
                own = prints[np.unique(anchor)]
                for row, cell in enumerate(_cells(own, cells)):
                    cell.sort()
                    edges = np.searchsorted(cell, np.arange(0, cells + _BLOCK, _BLOCK, dtype=np.uint64))
                    full = np.flatnonzero(np.diff(edges))
                    data = [packed.pack_sorted(cell[edges[b] : edges[b + 1]]) for b in full]
                    yield pa.record_batch({"block": pa.array(full + row * (cells // _BLOCK + 1)), "cells": pa.array(data, pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cell, times = np.unique(packed.unpack_sorted(data) % np.uint64(_BLOCK), return_counts=True)
                total = sums.setdefault(block, np.zeros(_BLOCK, dtype=np.uint8))
                total[cell] = np.minimum(total[cell] + times, 2)
        for block, total in sums.items():
            yield pa.record_batch({"block": pa.array([block]), "bits": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})

    counted = docs.select("text").mapInArrow(count, "block long, cells binary")
    bits = np.zeros((SKETCH_ROWS, cells // _BLOCK + 1, _BLOCK // 8), dtype=np.uint8)
    for block, data in counted.repartition("block").mapInArrow(merge, "block long, bits binary").toLocalIterator():
        bits[divmod(block, cells // _BLOCK + 1)] = np.frombuffer(data, dtype=np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _maybe_repeated(bits: np.ndarray, prints: np.ndarray, cells: int) -> np.ndarray:
    out = np.ones(len(prints), dtype=bool)
    for row, cell in enumerate(_cells(prints, cells)):
        out &= (bits[row][cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return out


def _in_groups(one: np.ndarray, two: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows sorted by fingerprint, then place; the first of each group of equal ones, and those that start later than it."""
    order = np.lexsort((start, doc, two, one))
    one, two, doc, start = one[order], two[order], doc[order], start[order]
    head = np.ones(len(one), dtype=bool)
    head[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    group = np.flatnonzero(head)[np.cumsum(head) - 1]  # where each one's group begins
    return one, two, doc, start, head, (doc != doc[group]) | (start != start[group])


def _marks(doc: np.ndarray, start: np.ndarray, n: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Marked windows packed by share of the documents."""
    share = _share(doc, n)
    order = np.lexsort((start, doc, share))
    doc, start = doc[order], start[order].astype(np.int64)
    edges = np.searchsorted(share[order], np.arange(n + 1))
    for k in np.flatnonzero(np.diff(edges)).tolist():
        yield k, packed.pack(doc[edges[k] : edges[k + 1]]), packed.pack(start[edges[k] : edges[k + 1]])


def later_windows(docs: DataFrame, size: int, cells: int = SKETCH_CELLS) -> DataFrame:
    """Document and first word of all windows that have an earlier equal window, packed by share of the documents."""
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeated_anchors(docs, size, cells))
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent_as = pa.schema([("bucket", pa.int64()), ("one", pa.binary()), ("two", pa.binary()), ("doc", pa.binary()), ("start", pa.binary())])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                found = words.split(part.column("text"))
                first_hash = found.hashes()
                starts, anchor, prints = _anchors(first_hash, found.first, size)
                if not len(starts):
                    continue
                places, which = np.unique(anchor, return_inverse=True)
                keep = _maybe_repeated(sketch.value, prints[places], cells)[which]
                one, _ = words.windows(first_hash, found.first, size)
                two, _ = words.windows(first_hash, found.first, size, seed=7)
                one, two, starts = one[keep], two[keep].astype(np.uint32), starts[keep]
                text = np.searchsorted(found.first, starts, side="right") - 1
                doc = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
                start = starts - found.first[text]
                one, two, doc, start, head, later = _in_groups(one, two, doc, start)
                for k, own, places in _marks(doc[later], start[later], n_buckets):
                    yield pa.record_batch([pa.array([x], t) for x, t in zip((k, None, None, own, places), sent_as.types, strict=True)], schema=sent_as)
                one, two, doc, start = one[head], two[head], doc[head], start[head]
                edges = packed.cuts(one, n_buckets)
                for b in np.flatnonzero(np.diff(edges)):
                    at = slice(edges[b], edges[b + 1])
                    yield pa.record_batch({
                        "bucket": pa.array([b]), "one": pa.array([packed.pack_sorted(one[at])], pa.binary()), "two": pa.array([two[at].tobytes()], pa.binary()),
                        "doc": pa.array([packed.pack(doc[at])], pa.binary()), "start": pa.array([packed.pack(start[at])], pa.binary()),
                    })

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                bucket = row.pop("bucket")
                if row["one"] is None:  # marked already; the bucket is the share
                    yield pa.record_batch({"share": pa.array([bucket]), "doc": pa.array([row["doc"]], pa.binary()), "start": pa.array([row["start"]], pa.binary())})
                else:
                    rows.setdefault(bucket, []).append(row)
        while rows:
            _, own = rows.popitem()
            one = np.concatenate([packed.unpack_sorted(r["one"]) for r in own])
            two = np.concatenate([np.frombuffer(r["two"], dtype=np.uint32) for r in own])
            doc = np.concatenate([packed.unpack(r["doc"], np.int64) for r in own])
            start = np.concatenate([packed.unpack(r["start"], np.int64) for r in own])
            _, _, doc, start, _, later = _in_groups(one, two, doc, start)
            for k, own, places in _marks(doc[later], start[later], n_buckets):
                yield pa.record_batch({"share": pa.array([k]), "doc": pa.array([own], pa.binary()), "start": pa.array([places], pa.binary())})

    sent = docs.select("doc_id", "text").mapInArrow(candidates, "bucket long, one binary, two binary, doc binary, start binary")
    return sent.repartition(n_buckets, "bucket").mapInArrow(mark, "share long, doc binary, start binary")


def remove_repeated_passages(docs: DataFrame, size: int = 20, cells: int = SKETCH_CELLS) -> DataFrame:
    """doc_id, text (kept words joined by one space), n_words and n_removed of every row of docs.

    See the module for what counts as repeated.  Columns other than doc_id and text are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text"))
    marks = later_windows(docs, size, cells)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, start = (np.concatenate([np.zeros(0, np.int64), *(packed.unpack(x, np.int64) for x in marks.column(k).to_pylist())]) for k in ("doc", "start"))
        order = np.argsort(doc, kind="stable")
        doc, start = doc[order], start[order]
        parts = [_without(part, doc, start, size) for batch in texts.to_batches() for part in words.slices(batch)]
        return pa.Table.from_batches(parts, _KEPT)

    shares = docs.withColumn("share", _share(F.col("doc_id"), n)).groupBy("share")
    out = shares.cogroup(marks.groupBy("share")).applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def _without(part: pa.RecordBatch, doc: np.ndarray, start: np.ndarray, size: int) -> pa.RecordBatch:
    """Texts without the words that the marked windows (doc sorted) cover."""
    found = words.split(part.column("text"))
    ids = part.column("doc_id").to_numpy()
    low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
    reach = high - low
    begins = np.repeat(found.first[:-1], reach) + start[np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach) + np.repeat(low, reach)]
    # Rows that share a doc_id with a longer text may be offered windows beyond their own words.
    begins = begins[begins + size <= np.repeat(found.first[1:], reach)]
    change = np.zeros(len(found.starts) + 1, dtype=np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + size, -1)
    keep = np.cumsum(change)[:-1] == 0
    kept_before = np.concatenate([[0], np.cumsum(keep)])[found.first]
    removed = found.counts - np.diff(kept_before)
    return pa.record_batch([part.column("doc_id"), _joined(found, keep), pa.array(found.counts, pa.int64()), pa.array(removed, pa.int64())], schema=_KEPT)


def _joined(found: words.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends = found.starts[keep], found.ends[keep]
    text = found.doc()[keep]
    last = np.r_[text[1:] != text[:-1], True] if len(text) else np.zeros(0, dtype=bool)
    sizes = ends - starts + ~last  # each word but the last of its text brings a space
    before = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(before[-1], 0x20, dtype=np.uint8)
    for a in range(0, len(starts), words.WORDS_AT_ONCE):
        b = min(a + words.WORDS_AT_ONCE, len(starts))
        length = ends[a:b] - starts[a:b]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        out[np.repeat(before[a:b], length) + place] = found.data[np.repeat(starts[a:b], length) + place]
    offsets = before[np.searchsorted(text, np.arange(len(found.first)))]
    return pa.LargeStringArray.from_buffers(len(found.first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
