"""Normalise texts with a SentencePiece model's compiled character map, keeping source positions.

A compiled map holds a double-array trie of byte strings and what replaces each of them.  At every
place the longest entry counts; a character without one stays.  Here all places of many texts walk
the trie side by side, and the few entries that overlap are settled from left to right.

Every byte of the result knows which bytes of the source it stands for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import sentencepiece_model_pb2

#: How SentencePiece writes a blank in its pieces.
BLANK = "▁".encode()


@dataclass
class Normalized:
    """Texts in a row, blanks as single spaces; byte k stands for source bytes begin[k] to end[k] - 1."""

    data: np.ndarray
    offsets: np.ndarray
    begin: np.ndarray
    end: np.ndarray


class CharacterMap:
    """The normalisation rules of a model: its compiled map, and what it does with blanks."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, dtype="<u4", offset=4, count=size // 4).astype(np.int64) if blob else None
        self.texts = np.frombuffer(blob, dtype=np.uint8, offset=4 + size) if blob else np.zeros(0, dtype=np.uint8)
        self.text_ends = np.flatnonzero(self.texts == 0)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def _matches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places where an entry begins, the length of the longest one, and where its replacement begins."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        node = np.full(len(at), _offset(self.units[:1])[0])
        length, value, depth = np.zeros(len(data), dtype=np.int64), np.zeros(len(data), dtype=np.int64), 0
        while len(at):
            byte = data[at + depth]
            node = node ^ byte
            inside = node < len(self.units)
            unit = self.units[np.where(inside, node, 0)]
            inside &= (unit & 0x800000FF) == byte
            at, node, unit = at[inside], node[inside], unit[inside]
            node = node ^ _offset(unit)
            depth += 1
            leaf = (unit >> 8) & 1 == 1
            length[at[leaf]] = depth
            value[at[leaf]] = self.units[node[leaf]] & 0x7FFFFFFF
            more = at + depth < ends[at]
            at, node = at[more], node[more]
        found = np.flatnonzero(length)
        return found, length[found], value[found]

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> Normalized:
        """Normalise the texts that lie in `data` between consecutive offsets.

        Each unit of the source, a byte or a matched entry, turns into some bytes of the result."""
        # Blanks that the source already writes as SentencePiece does.
        marks = np.flatnonzero((data[:-2] == BLANK[0]) & (data[1:-1] == BLANK[1]) & (data[2:] == BLANK[2])) if len(data) > 2 else np.zeros(0, dtype=np.int64)
        begin = np.arange(len(data), dtype=np.int32)
        if self.units is None and not len(marks):  # every byte stays
            return self._finish(Normalized(data, offsets, begin, begin + np.int32(1)), offsets[:-1])
        sizes, width = np.diff(offsets), np.ones(len(data), dtype=np.int64)
        out_from, out_size = begin.astype(np.int64), width.copy()
        extra = [data, np.frombuffer(b" ", dtype=np.uint8), self.texts]
        if self.units is not None and len(data):
            found, length, value = self._matches(data, np.repeat(offsets[1:], sizes))
            found, length, value = _from_left(data, found, length, value)
            gone = np.repeat(found, length) + _counts(length)
            out_size[gone] = 0
            width[found] = length
            out_from[found] = len(data) + 1 + value
            out_size[found] = self.text_ends[np.searchsorted(self.text_ends, value)] - value
        marks = marks[(out_size[marks] == 1) & (out_from[marks] == marks)]
        out_from[marks], width[marks] = len(data), 3
        out_size[marks + 1] = out_size[marks + 2] = 0
        pool = np.concatenate(extra)
        unit = np.repeat(begin, out_size)
        made = pool[out_from[unit] + _counts(out_size)]
        bounds = np.r_[0, np.cumsum(out_size)][offsets]
        return self._finish(Normalized(made, bounds, unit, unit + width[unit]), offsets[:-1])

    def _finish(self, texts: Normalized, starts: np.ndarray) -> Normalized:
        if self.trim:
            texts = _trim(texts)
        return _with_prefix(texts, starts) if self.prefix else texts


def _with_prefix(texts: Normalized, starts: np.ndarray) -> Normalized:
    """Put a blank that stands for no source bytes before each text that isn't empty."""
    some = np.diff(texts.offsets) > 0
    where = texts.offsets[:-1][some]
    offsets = texts.offsets + np.r_[0, np.cumsum(some)]
    return Normalized(np.insert(texts.data, where, 0x20), offsets, np.insert(texts.begin, where, starts[some]), np.insert(texts.end, where, starts[some]))


def _offset(unit: np.ndarray) -> np.ndarray:
    """Where a trie unit's children lie, relative to it."""
    return (unit >> 10) << ((unit & 0x200) >> 6)


def _counts(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... size - 1 for each size in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _from_left(data: np.ndarray, found: np.ndarray, length: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matches that no earlier chosen match covers; only those near an overlap are walked one by one."""
    covered = np.maximum.accumulate(np.r_[0, found + length])[:-1] > found
    if not covered.any():
        return found, length, value
    keep = np.ones(len(found), dtype=bool)
    reach = 0
    # A walk begins at the match before the first covered one and ends where nothing is covered.
    for k in np.flatnonzero(covered | np.r_[covered[1:], False]).tolist():
        if not covered[k]:
            reach = 0
        keep[k] = found[k] >= reach
        if keep[k]:
            reach = found[k] + length[k]
    return found[keep], length[keep], value[keep]


def _trim(texts: Normalized) -> Normalized:
    """Without blanks at either end of a text, and one blank where several follow each other."""
    blank = texts.data == 0x20
    first = np.zeros(len(blank) + 1, dtype=bool)
    first[texts.offsets[:-1]] = True
    keep = ~(blank & (first[:-1] | np.r_[False, blank[:-1]]))
    stays = np.r_[0, np.cumsum(keep)]
    offsets = stays[texts.offsets]
    data, begin, end = texts.data[keep], texts.begin[keep], texts.end[keep]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    last = last[data[last] == 0x20]
    offsets = offsets - np.searchsorted(last, offsets)
    return Normalized(np.delete(data, last), offsets, np.delete(begin, last), np.delete(end, last))
