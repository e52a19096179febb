"""Quality rules for repetition inside a document, with a suffix array over its words.

Neighbours in a sorted list of all suffixes share the longest prefixes, so the longest common
prefix of a suffix with its neighbours tells how far the passage that begins there occurs a
second time.  The spans of all such passages of a useful length are the maximal repeated
passages; their union and their longest member are limited.

Suffixes are sorted by prefix doubling for many documents at once: after round k they are
ranked by their first 2**k words, and only suffixes that still share a rank go on.  The ranks
of all rounds are kept to measure common prefixes by halving steps.  Memory is proportional to
words times rounds, at most log2 of the longest repeat.  No rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chatterlens.llm import words

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def _ranks(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of all texts, and for each round the rank of the 2**k words from each position.

    Equal ranks mean equal words within one text; a suffix too short for a round is alone in its rank.
    """
    n = len(hashes)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = np.repeat(first[1:], np.diff(first))
    order = np.lexsort((hashes, text))
    head = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])]
    rank = np.empty(n, dtype=np.int32)
    rank[order] = np.flatnonzero(head)[np.cumsum(head) - 1]  # the place where its group begins
    rounds, length = [rank.copy()], 1
    alone = head & np.r_[head[1:], True]
    active = order[~alone]
    while len(active):
        follow = active + length
        inside = follow < end[active]
        # A suffix that ends here comes first in its group; only one of a text can.
        key = rank[active].astype(np.int64) * (n + 1) + np.where(inside, rank[np.minimum(follow, n - 1)].astype(np.int64) + 1, 0)
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        head = np.r_[True, key[1:] != key[:-1]]
        group = rank[active]
        begins = np.r_[True, group[1:] != group[:-1]]
        places = np.arange(len(active))
        place = group + places - places[begins][np.cumsum(begins) - 1]
        rank = rank.copy()
        rank[active] = place[head][np.cumsum(head) - 1]
        rounds.append(rank)
        active = active[~(head & np.r_[head[1:], True])]
        length *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, rounds


def repeat_lengths(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur at another place of the same text too."""
    n = len(hashes)
    if not n:
        return np.zeros(0, dtype=np.int64)
    suffixes, rounds = _ranks(hashes, first)
    one, two = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, dtype=np.int64)
    live = np.flatnonzero(rounds[0][one] == rounds[0][two])
    one, two = one[live], two[live]
    shared = np.zeros(len(live), dtype=np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        a, b = one + shared, two + shared
        inside = (a < n) & (b < n)
        same = inside & (rounds[k][np.minimum(a, n - 1)] == rounds[k][np.minimum(b, n - 1)])
        shared += same * (1 << k)
    common[live] = shared
    out = np.empty(n, dtype=np.int64)
    out[suffixes] = np.maximum(np.r_[0, common], np.r_[common, 0])
    return out


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in any span."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change)[:n] > 0


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def _longest(lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    out = np.zeros(len(first) - 1, dtype=np.int64)
    full = np.diff(first) > 0
    if full.any():
        out[full] = np.maximum.reduceat(lengths, first[:-1][full])
    return out


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    flat, text = lines.flatten(), pc.list_parent_indices(lines).to_numpy()
    found = words.split(flat)
    # The whole line counts, white space included, so its bytes are compared.
    codes = pc.dictionary_encode(flat).indices.to_numpy()
    wordy = found.counts > 0
    key = text[wordy].astype(np.int64) * (len(flat) + 1) + codes[wordy]
    kinds, at = np.unique(key, return_index=True)
    n = len(texts)
    return np.bincount(text[wordy], minlength=n) - np.bincount(text[wordy][at], minlength=n)


def repetition_rules(
    docs: DataFrame, min_words: int = 20, window: int = 8, max_window_percent: int = 30,
    min_repeat: int = 5, max_covered_percent: int = 40, max_repeat: int = 50,
) -> DataFrame:
    """One row per row of docs: counts, the base rule and the verdict.

    base_failed: fewer than `min_words` words, or more than `max_window_percent` of them in
    `window`-word runs that occur twice or more in the text.  kept: the base rule holds,
    repeated passages of `min_repeat` words or more cover at most `max_covered_percent` of the
    words, and none is longer than `max_repeat` words.  Null and blank texts have no words and
    fail; a null doc_id stays null.  Other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                texts = part.column("text")
                found = words.split(texts)
                n_words, first = found.counts, found.first
                hashes = found.hashes()
                lengths = repeat_lengths(hashes, first)
                at = np.flatnonzero(lengths >= window)
                in_windows = _per_text(_covered(at, np.full(len(at), window), len(hashes)), first)
                at = np.flatnonzero(lengths >= min_repeat)
                covered = _per_text(_covered(at, lengths[at], len(hashes)), first)
                longest = _longest(lengths, first)
                _, offsets = words.buffers(texts)
                chars = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])  # a character's first byte
                symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[found.data])])
                failed = (n_words < min_words) | (100 * in_windows > max_window_percent * n_words)
                kept = ~failed & (100 * covered <= max_covered_percent * n_words) & (longest <= max_repeat)
                counts = [n_words, _per_text(chars[found.ends] - chars[found.starts], first), np.diff(symbols[offsets]), _repeated_lines(texts), in_windows, covered, longest]
                yield pa.record_batch([part.column("doc_id").cast(pa.int64()), *(pa.array(x, pa.int64()) for x in counts), pa.array(failed), pa.array(kept)], names=[x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)
