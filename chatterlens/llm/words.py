"""Words of whole texts as 64-bit fingerprints, computed on Arrow buffers with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  All of these are single bytes in UTF-8 and never part of another
character, so words are found on the raw bytes without decoding.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Words hashed at a time; bounds the per-byte work arrays.
WORDS_AT_ONCE = 1 << 18
#: Text handled at a time by `slices`, unless a single text is longer.
BYTES_AT_ONCE = 8 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class Words:
    """Words of consecutive texts; text i has the words `first[i]` to `first[i + 1] - 1`."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """For each word the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A fingerprint of each word's bytes."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        for a in range(0, len(out), WORDS_AT_ONCE):
            starts, ends = self.starts[a : a + WORDS_AT_ONCE], self.ends[a : a + WORDS_AT_ONCE]
            out[a : a + WORDS_AT_ONCE] = _hash_runs(self.data, starts, ends, seed)
        return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """n fixed odd factors that look random."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Sum of each byte times a factor of its place in the word, then mixed with the length."""
    low, high = int(starts[0]), int(ends[-1])
    lengths = ends - starts
    factors = multipliers(int(lengths.max()) + 1, seed)
    reach = np.diff(starts, append=high)  # a word and what separates it from the next one
    place = np.arange(low, high, dtype=np.int64) - np.repeat(starts, reach)
    inside = place < np.repeat(lengths, reach)
    place[~inside] = 0
    value = (data[low:high].astype(np.uint64) + np.uint64(1)) * inside
    value *= factors[place]
    return mix(np.add.reduceat(value, starts - low) + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    if len(offsets) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


#: ASCII for loose matching: letters in lower case, all but letters and digits as spaces.
_PLAIN = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], dtype=np.uint8)
_PLAIN[0x41:0x5B] += 0x20


def _plain(data: np.ndarray) -> np.ndarray:
    """Bytes for loose matching; western accented capitals (0xC3 0x80 to 0x9E) count as small letters too."""
    out = _PLAIN[data]
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][capital] += 0x20
    return out


def split(texts: pa.Array, loose: bool = False) -> Words:
    """Find the words of all texts; loose ones are in lower case and end at punctuation."""
    data, offsets = buffers(texts)
    if loose:
        data = _plain(data)
    word = ~_SPACE[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text ends its last word
    begins[edges] = word[edges]
    stops[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of `size` words within one text, and each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(multipliers(size, seed + 1)):
        total += hashes[k : k + n] * factor
    counts = np.diff(first)
    inside = np.arange(len(hashes)) + size <= np.repeat(first[1:], counts)
    at = np.flatnonzero(inside[:n])
    return mix(total[at]), at


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about `limit` bytes together."""
    if not batch.num_rows:
        return
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, min(to, batch.num_rows) - at)
        at = to
