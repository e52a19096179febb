"""Phrases whose words occur together more often than by chance, counted over all texts.

Every word of a text begins a suffix, known by a pointer.  Suffixes are counted in two passes:

1.  Words and pairs of words are counted globally, routed by fingerprint.  A suffix whose leading
    pair is infrequent is abandoned there and then; a bitmap of the frequent ones tells the second
    pass.  It has at most 32 MB: when it fills up, more suffixes go on, and none is lost.
2.  Each slice of text sorts its remaining pointers by multikey three-way quicksort, down to the
    longest phrase.  Pointers equal to the pivot form the next deeper partition, whose size is a
    count.  Sums over slices, by the phrases' text, are exact.

A word or phrase that makes up much of the corpus is one row per slice or task in either exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm import words
from chatterlens.operators.joins import lookup_join

LONGEST = 5
NO_LANGUAGE = "und"
#: The bitmap has 16 bits for each frequent word or pair, within these bounds (powers of two).
_LEAST_BITS, _MOST_BITS = 20, 28
_BLOCK = 1 << 15  # bits in a row of Spark's bitmap functions
_SHARES = 32
#: Text in a slice; a worker holds some 30 times as much while it counts words and pairs.
_BYTES = 4 << 20
#: Text in a slice whose phrases are counted: there may be five for each word, and all are held at once.
_PHRASE_BYTES = 1 << 20
#: Phrases that a task sums up over its slices before it sends them on.
_HELD = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_BREAK = _ENDS_PIECE.copy()
_BREAK[[0x20, 0x09]] = True


class _Slice:
    """Words of some documents: places, fingerprints that differ by language, and how they follow each other."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = words.buffers(batch.column("text"))
        self.data = _LOWER[data]
        word = ~_BREAK[self.data]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text ends its last word
        begins[edges] = word[edges]
        stops[edges - 1] = word[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        first = np.searchsorted(self.starts, offsets)
        languages = batch.column("lang").dictionary_encode()
        self.languages, self.language = languages.dictionary, np.repeat(languages.indices.to_numpy(), np.diff(first))
        texts, bounds = words.buffers(self.languages)
        seeds = np.array([int.from_bytes(texts[a:b].tobytes(), "little") % ((1 << 61) - 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], dtype=np.uint64)
        own = words.Words(self.data, self.starts, self.ends, first).hashes()
        self.prints = words.mix(own + words.mix(seeds + np.uint64(1))[self.language]) if len(own) else own
        # Whether the next word is in the same piece of the same text.
        piece = np.cumsum(_ENDS_PIECE[self.data])[self.starts] if len(self.starts) else self.starts
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.goes_on = np.zeros(len(self.starts), dtype=bool)
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])

    def pairs(self) -> np.ndarray:
        """A fingerprint of each word and the one after it."""
        return words.mix(self.prints * np.uint64(0x9E3779B97F4A7C15) + np.roll(self.prints, -1))

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one space after each, and where each word begins."""
        widths = self.ends - self.starts + 1
        places = np.r_[0, np.cumsum(widths)]
        text = self.data[np.minimum(np.repeat(self.starts - places[:-1], widths) + np.arange(places[-1]), len(self.data) - 1)]
        text[places[1:] - 1] = 0x20
        return text, places

    def texts(self, at: np.ndarray, length: np.ndarray) -> pa.Array:
        """`length` words from `at` on, joined by single spaces."""
        text, places = self.joined
        sizes = places[at + length] - 1 - places[at]
        offsets = np.r_[0, np.cumsum(sizes)]
        own = text[np.repeat(places[at] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(own)]).cast(pa.string())


def _slices(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[_Slice]:
    for batch in batches:
        for part in words.slices(batch, limit=limit):
            yield _Slice(part)


def _frequent(texts: DataFrame, least: int) -> tuple[int, np.ndarray]:
    """A bitmap of the words and pairs that occur `least` times: how many leading bits of a fingerprint count, and the bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, _BYTES):
            for prints in (part.prints, part.pairs()[part.goes_on]):
                kinds, counts = np.unique(prints, return_counts=True)
                yield pa.record_batch([pa.array(kinds.view(np.int64)), pa.array(counts)], names=["print", "n"])

    counted = texts.mapInArrow(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= least).select("print").checkpoint()
    bits = min(max((16 * found.count()).bit_length(), _LEAST_BITS), _MOST_BITS)
    place = F.shiftrightunsigned("print", 64 - bits) + 1
    blocks = found.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in blocks.toLocalIterator():
        at = (row.block - 1) * _BLOCK // 8
        table[at : at + _BLOCK // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits, table


def equal_partitions(keys: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort the suffixes of `keys` by multikey three-way quicksort and report all equal partitions.

    The suffix at i counts as long as reach[i], or not at all where that is 0.  Yields arrays of a
    pointer into each partition, the number of keys that its suffixes have in common, and its size.
    All partitions are split at the same time, each by a pivot of its own."""
    order = np.flatnonzero(reach)
    sizes, depth = np.array([len(order)]), np.zeros(1, dtype=np.int64)
    while len(order):
        firsts = np.cumsum(sizes) - sizes
        alone = sizes == 1  # nothing to compare with: each longer prefix occurs once
        if alone.any():
            at, known = order[firsts[alone]], depth[alone]
            more = reach[at] - known
            lengths = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + np.repeat(known, more) + 1
            yield np.repeat(at, more), lengths, np.ones(len(lengths), dtype=np.int64)
            order, sizes, depth = order[np.repeat(~alone, sizes)], sizes[~alone], depth[~alone]
            firsts = np.cumsum(sizes) - sizes
        key = keys[order + np.repeat(depth, sizes)]
        pivot = np.repeat(key[firsts + sizes // 2], sizes)
        part = np.repeat(np.arange(len(sizes)), sizes)
        less, equal = key < pivot, key == pivot
        sides = [(less, depth), (~(less | equal), depth)]
        counts = np.bincount(part[equal], minlength=len(sizes))
        own = order[equal]
        yield own[np.cumsum(counts) - counts], depth + 1, counts
        # Suffixes that end here are done; the others go one key deeper.
        sides.append((equal & (reach[order] > np.repeat(depth + 1, sizes)), depth + 1))
        kept = [(order[side], np.bincount(part[side], minlength=len(sizes)), deep) for side, deep in sides]
        order, sizes, depth = (np.concatenate(x) for x in zip(*kept, strict=True))
        sizes, depth = sizes[sizes > 0], depth[sizes > 0]


def _rows(lang: pa.Array, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([lang, phrase, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])


def _merged(found: list[pa.Table]) -> pa.Table:
    """One row for each phrase of a language."""
    summed = pa.concat_tables(found).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return summed.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = LONGEST) -> DataFrame:
    """`lang, phrase, n`: how often words, and phrases of up to `longest` words, occur in each language.

    Only those that occur `least` times or more are listed, and the number of all words under the
    phrase ''.  Letters A-Z count as small ones; a phrase doesn't reach across . , ; : ! ? or a line
    end.  Null texts have no words, a null language is `und`, and repeated rows count each time."""
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    bits, table = _frequent(texts, least)
    table = docs.sparkSession.sparkContext.broadcast(table)

    def known(prints: np.ndarray) -> np.ndarray:
        place = (prints >> np.uint64(64 - bits)).astype(np.int64)
        return (table.value[place >> 3] >> (place & 7)) & 1 == 1

    def groups(part: _Slice) -> Iterator[pa.RecordBatch]:
        totals = np.bincount(part.language, minlength=len(part.languages))
        yield _rows(part.languages, pa.array([""] * len(totals), pa.string()), totals)
        reach = known(part.prints).astype(np.int64)
        on = np.zeros(len(reach), dtype=bool)
        on[:-1] = part.goes_on[:-1] & known(part.pairs())[:-1] & (reach[:-1] > 0) & (reach[1:] > 0)
        single = reach.copy()
        for _ in range(longest - 1):
            reach[:-1] = np.where(on[:-1], 1 + reach[1:], single[:-1])
        for at, length, n in equal_partitions(part.prints, np.minimum(reach, longest)):
            yield _rows(part.languages.take(pa.array(part.language[at])), part.texts(at, length), n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for part in _slices(batches, _PHRASE_BYTES):
            found = pa.Table.from_batches(groups(part))
            waiting.append(found)
            held += len(found)
            if held > _HELD:
                waiting = [_merged(waiting)]
                held = len(waiting[0])
                if held > _HELD // 2:
                    yield from waiting.pop().to_batches()
                    held = 0
        if waiting:
            yield from _merged(waiting).to_batches()

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == ""))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score phrases of two or more words: `lang, phrase, a, l, r, n, score`.

    Cut into two parts that occur l and r times, a phrase that occurs a times among n words scores
    floor(1000 * a * n / (l * r)).  The cut with the lowest score counts, the first of equals."""
    parts = counts.where("phrase <> ''")
    cut = (
        parts.select("lang", "phrase", F.col("n").alias("a"), (F.size(F.split("phrase", " ")) - 1).alias("cuts"))
        .where("cuts > 0").withColumn("k", F.explode(F.sequence(F.lit(1), "cuts")))
        .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - cuts - 1)").alias("right"))
    )
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    totals = counts.where("phrase = ''").select("lang", "n")
    both = lookup_join(cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]), totals, ["lang"])
    both = both.withColumn("above", _exact("a") * _exact("n") * 1000).withColumn("below", _exact("l") * _exact("r"))
    lowest = both.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "a", "l", "r", "n")).alias("best"))
    return lowest.select("lang", "phrase", *(f"best.{c}" for c in ("a", "l", "r", "n", "score")))


def within_longer(counts: DataFrame) -> DataFrame:
    """`lang, phrase, longer`: phrases that a longer one contains, and how often its most frequent one occurs."""
    own = counts.select("lang", "n", F.split("phrase", " ").alias("w")).where(F.size("w") > 2)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("w") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda at: F.array_join(F.slice("w", at, size), " "))))
    return own.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def top_phrases(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """Each language's first `most` phrases by score: `lang, rank, phrase, a, l, r, n, score`.

    See `phrase_counts` for what counts and `score_phrases` for the score.  A phrase that never
    occurs outside a longer one is left out.  Equal scores go by frequency, then by phrase."""
    counts = phrase_counts(docs, least).checkpoint()
    found = score_phrases(counts).join(within_longer(counts), ["lang", "phrase"], "left")
    found = found.where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # The first of each share come first, so no task ranks all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))
    for by in (["lang", share], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= most)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
