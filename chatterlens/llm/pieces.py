"""SentencePiece ids of whole texts, each with the bytes of the text that it stands for.

Texts are normalised by longest entries of the model's compiled character map (see
`character_map`), which records the source of every byte.  No piece of a usual vocabulary has a
blank after another character, so merges never cross the place before a blank: the stretches
between such places are encoded apart, each distinct one once per worker, and their ids in a row
are those of the whole text.  With any other vocabulary a stretch is a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from chatterlens.llm import words
from chatterlens.llm.character_map import CharacterMap

ENCODED = "doc_id long, ids array<int>, begins array<int>, ends array<int>"
#: Stretches whose ids a worker remembers.
_REMEMBERED = 1 << 19
#: Text encoded at a time; the work arrays take some 50 times as much.
_BYTES = 2 << 20


@dataclass
class Encoded:
    """Ids of consecutive texts; those of text i lie between offsets[i] and offsets[i + 1]."""

    ids: np.ndarray
    begins: np.ndarray  # first source byte of each id, from the start of its text
    ends: np.ndarray
    offsets: np.ndarray


class SpanEncoder:
    """Encodes texts with a SentencePiece model, without begin and end ids."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.map = CharacterMap(proto.normalizer_spec)
        # Stretches are normalised already; the library only cuts them into pieces.
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        bytewise = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        plain = [p.piece.replace("▁", " ") for p in proto.pieces]
        self.apart = not any(" " in p.lstrip(" ") for p in plain)
        self.sizes = np.array([1 if p.type == bytewise else len(text.encode()) for p, text in zip(proto.pieces, plain, strict=True)])
        self.unknown = proto.trainer_spec.unk_id
        self._begin()

    def _begin(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # stretches, sorted
        self.first = np.zeros(0, dtype=np.int64)  # where their ids lie
        self.count = np.zeros(0, dtype=np.int64)
        self.ids, self.widths = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def _learn(self, prints: np.ndarray, stretches: list[str]) -> None:
        found = self.library.encode(stretches, num_threads=1)
        count = np.array([len(x) for x in found])
        ids = np.fromiter((i for x in found for i in x), dtype=np.int32, count=count.sum())
        widths = self.sizes[ids]
        if (ids == self.unknown).any():  # such an id stands for any number of characters
            texts = self.library.encode(stretches, num_threads=1, out_type=str)
            widths = np.array([self.sizes[i] if i != self.unknown else len(t.replace("▁", " ").encode()) for x, y in zip(found, texts, strict=True) for i, t in zip(x, y, strict=True)])
        known = np.r_[self.known, prints]
        order = np.argsort(known, kind="stable")
        self.known, self.first = known[order], np.r_[self.first, len(self.ids) + np.cumsum(count) - count][order]
        self.count = np.r_[self.count, count][order]
        self.ids, self.widths = np.r_[self.ids, ids], np.r_[self.widths, widths]

    def encode(self, texts: pa.Array) -> Encoded:
        """Null texts are empty and have no ids."""
        data, offsets = words.buffers(texts)
        text = self.map.normalize(data, offsets)
        starts = self._stretches(text.data, text.offsets)
        if not len(starts):
            none = np.zeros(0, dtype=np.int32)
            return Encoded(none, none, none, np.zeros(len(texts) + 1, dtype=np.int64))
        if len(self.known) > _REMEMBERED:
            self._begin()
        stops = np.r_[starts[1:], len(text.data)]
        prints = words.Words(text.data, starts, stops, starts).hashes()
        kinds, at, which = np.unique(prints, return_index=True, return_inverse=True)
        new = ~np.isin(kinds, self.known, assume_unique=True)
        if new.any():
            raw = text.data.tobytes()
            self._learn(kinds[new], [raw[a:b].decode(errors="replace") for a, b in zip(starts[at[new]].tolist(), stops[at[new]].tolist(), strict=True)])
        place = np.searchsorted(self.known, kinds)[which]
        count = self.count[place]
        before = np.r_[0, np.cumsum(count)]
        pick = np.arange(before[-1]) + np.repeat(self.first[place] - before[:-1], count)
        ids, to = self.ids[pick], np.cumsum(self.widths[pick])
        bounds = before[np.searchsorted(starts, text.offsets)]
        shift = np.repeat(offsets[:-1], np.diff(bounds))
        begins, ends = text.begin[np.r_[0, to[:-1]]] - shift, text.end[to - 1] - shift
        return Encoded(ids, begins.astype(np.int32), ends.astype(np.int32), bounds)

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts begin, and blanks after another character."""
        begins = np.zeros(len(data), dtype=bool)
        if self.apart:
            begins[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(begins)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> SpanEncoder:
    """A worker's encoder; later tasks go on with the stretches it remembers."""
    return SpanEncoder(model)


def _model(docs: DataFrame, path: str):
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Ids of every row of `docs` (`doc_id, text`), as the library encodes the whole text.

    `begins` and `ends` are byte positions in the text's UTF-8 form.  Ids of one text follow each
    other; a blank that the model puts before the text covers no bytes.  A null text is empty and
    has no ids.  Rows without doc_id and repeated rows are encoded like any other, one result
    each; further columns are ignored."""
    model = _model(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value).encode
        for batch in batches:
            for part in words.slices(batch, limit=_BYTES):
                found = encode(part.column("text"))
                lists = [pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()), pa.array(x)) for x in (found.ids, found.begins, found.ends)]
                yield pa.record_batch([part.column("doc_id").cast(pa.int64()), *lists], names=["doc_id", "ids", "begins", "ends"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def decode(encoded: DataFrame, model: str, begin_and_end: bool = False) -> DataFrame:
    """The library's text of each row's ids, from rows with `doc_id, ids`; returns `doc_id, ids, text`.

    With begin_and_end, the model's begin and end ids are put around the others first.  The ids
    come back as little-endian unsigned 32-bit numbers in a row, as token files hold them."""
    model = _model(encoded, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        around = ([library.bos_id()], [library.eos_id()]) if begin_and_end else ([], [])
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                lists = part.column("ids")
                ids, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
                own = [np.concatenate([around[0], ids[a:b], around[1]]).astype(np.int32) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                texts = pa.array([library.decode(x) for x in own], pa.string())
                yield pa.record_batch([part.column("doc_id"), pa.array([x.astype("<u4").tobytes() for x in own], pa.binary()), texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
