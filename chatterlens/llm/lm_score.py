"""Stupid-backoff language-model scores against all other documents.

For every word the model looks for the longest run of up to `order` words ending there that
other documents contain, and takes its share among continuations of the same context; each
shortening costs a factor.  Counts cover the whole corpus, minus the scored document itself,
so no text is predicted from its own words.

The count tables are partitioned by fingerprint.  Documents are dealt into slices; a slice asks
each table bucket for its distinct n-grams in one packed row, the bucket adds up all slices and
answers with the corpus totals in the same order, and the answers are joined with the slice's
n-grams.  A frequent n-gram costs one entry per slice, never one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm import packed, words

BACKOFF = 0.4
SCHEMA = "doc_id long, n_words long, log_score double, mean_log_score double, unseen_words long"
#: The run of no words, found once at each word: its count is the number of words.
_EMPTY = np.uint64(0)
_ASKED = pa.schema([("slice", pa.int64()), ("size", pa.int32()), ("bucket", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _hashed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and where each text's begin."""
    found = words.split(_one(table.column("text")))
    return found.hashes(), found.first


def _blocks(first: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Consecutive whole texts of about WORDS_AT_ONCE words: their words, and where each text's begin among these."""
    a = 0
    while a < len(first) - 1:
        b = max(a + 1, int(np.searchsorted(first, first[a] + words.WORDS_AT_ONCE, side="right")) - 1)
        yield slice(int(first[a]), int(first[b])), first[a : b + 1] - first[a]
        a = b


def _runs(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(words.windows(hashes[own], edges, size)[0] for own, edges in _blocks(first))])


def backoff_scores(docs: DataFrame, order: int = 3, slices: int | None = None) -> DataFrame:
    """One row per row of docs: words, sum and mean of their log scores, and words no other document has.

    A run counts as seen if another row of docs contains it; the score of a word is
    BACKOFF**steps * count(run) / count(context), and BACKOFF**order / (words elsewhere + 1) for
    an unseen word.  Null and blank texts have no words, a sum of 0 and a null mean.  `slices`
    (shuffle partitions by default) should leave slices of some ten MB of text.
    """
    n = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("slice"))

    def ask(table: pa.Table) -> pa.Table:
        hashes, first = _hashed(table)
        asked = []
        for size in range(1, order + 1):  # one length at a time keeps the work arrays small
            grams, counts = np.unique(_runs(hashes, first, size), return_counts=True)
            if size == 1:
                grams, counts = np.r_[_EMPTY, grams], np.r_[len(hashes), counts]
            edges = packed.cuts(grams, n)
            for b in np.flatnonzero(np.diff(edges)):
                at = slice(edges[b], edges[b + 1])
                asked.append((table.column("slice")[0].as_py(), size, b, packed.pack_sorted(grams[at]), packed.pack(counts[at])))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*asked, strict=True), _ASKED.types, strict=True)], schema=_ASKED)

    def answer(table: pa.Table) -> pa.Table:
        grams = [packed.unpack_sorted(x) for x in table.column("grams").to_pylist()]
        ends = np.cumsum([len(x) for x in grams])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.concatenate([packed.unpack(x, np.int64) for x in table.column("counts").to_pylist()])
        totals = np.bincount(which, counts).astype(np.int64)[which]
        answers = [packed.pack(x) for x in np.split(totals, ends[:-1])]
        return table.select(["slice", "size", "bucket"]).append_column("totals", pa.array(answers, pa.binary()))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, first = _hashed(texts)
        n_words = np.diff(first)
        answers = answers.sort_by([("size", "ascending"), ("bucket", "ascending")])
        sizes = answers.column("size").to_numpy()
        elsewhere = []  # by length: for each word, how often the run that starts there occurs in other documents
        for size in range(1, order + 1):
            replies = answers.column("totals").take(np.flatnonzero(sizes == size)).to_pylist()
            totals = np.concatenate([np.zeros(0, np.int64), *(packed.unpack(x, np.int64) for x in replies)])
            if size == 1:
                n_all, totals = totals[0], totals[1:]
            asked = np.unique(_runs(hashes, first, size))
            counts = np.zeros(len(hashes) + 1, dtype=np.int64)
            for own, edges in _blocks(first):
                runs, at = words.windows(hashes[own], edges, size)
                kinds, which = np.unique(runs, return_inverse=True)
                doc = np.searchsorted(edges, at, side="right")
                _, pair, times = np.unique(doc * (len(kinds) + 1) + which, return_inverse=True, return_counts=True)
                counts[own.start + at] = totals[np.searchsorted(asked, kinds)][which] - times[pair]
            elsewhere.append(counts)
        sums, unseen = [np.zeros(0)], [np.zeros(0, np.int64)]
        for own, edges in _blocks(first):
            here = [counts[own] for counts in elsewhere]
            begins = np.repeat(edges[:-1], np.diff(edges))
            rest = n_all - np.repeat(np.diff(edges), np.diff(edges))
            place = np.arange(len(begins))
            logs = order * np.log(BACKOFF) - np.log(rest + 1.0)
            for k, counts in enumerate(here):
                begin = np.maximum(place - k, 0)
                inside = place - k >= begins
                seen = np.where(inside, counts[begin], 0)
                context = np.where(inside, here[k - 1][begin], 1) if k else rest
                at = np.flatnonzero(seen > 0)
                # The first words of a text have shorter runs only; that is no back-off.
                steps = np.minimum(order - 1, place - begins)[at] - k
                logs[at] = steps * np.log(BACKOFF) + np.log(seen[at] / context[at])
            sums.append(np.diff(np.r_[0.0, np.cumsum(logs)][edges]))
            unseen.append(np.diff(np.r_[0, np.cumsum(here[0] == 0)][edges]))
        sums, unseen = np.concatenate(sums), np.concatenate(unseen)
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([_one(texts.column("doc_id")), pa.array(n_words, pa.int64()), pa.array(sums), mean, pa.array(unseen, pa.int64())], names=[x.split()[0] for x in SCHEMA.split(", ")])

    asked = sliced.groupBy("slice").applyInArrow(ask, "slice long, size int, bucket long, grams binary, counts binary")
    answers = asked.groupBy("size", "bucket").applyInArrow(answer, "slice long, size int, bucket long, totals binary")
    return sliced.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, SCHEMA)
