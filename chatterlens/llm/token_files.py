"""Token ids in files of independent zstandard frames with a seek table at the end.

A file holds the ids of consecutive documents.  Layout, all numbers little-endian:

    frames    each a zstandard frame of the ids of some whole documents, as unsigned 32-bit
              numbers, readable without the others
    table     for each document: id (signed 64), frame (32), ids in the frame before it (32),
              its number of ids (32); then for each frame: offset in the file (64), size (32),
              CRC-32 of its decompressed ids (32)
    footer    documents (32), frames (32), CRC-32 of the table (32), the bytes SEEKTOK1

A reader fetches footer and table, then decompresses only the frames with wanted documents.
The zstandard seekable format has skippable frames at the end for this; here the table also says
where documents lie.

Files are written where all executors can read them, each attempt of a task under a name of its
own.  The list of files that the writing job returns is what counts: files of attempts that
died are not on it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterlens.llm import words
from chatterlens.sources.stores import open_store as _open

FRAME_IDS = 1 << 18
FILES = "part int, path string, first_doc long, n_docs long, n_tokens long"
_DOC = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("begin", "<u4"), ("n", "<u4")])
_FRAME = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc", "<u4")])
_FOOTER = struct.Struct("<III8s")
_MAGIC = b"SEEKTOK1"
_NO_ID = -(1 << 63)
#: Pieces whose ids a worker remembers.
_REMEMBERED = 1 << 20


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Such a tokenizer splits a text before it looks for merges, always where white space follows
    a visible character.  So ids of the pieces between these places, in a row, are those of the
    whole text.  Texts that hold the string of a special token, which may reach across such
    places, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Each character of such a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self._begin()

    def _begin(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # pieces, sorted
        self.begins = np.zeros(0, dtype=np.int64)  # and where their ids lie
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, prints: np.ndarray, pieces: list[bytes]) -> None:
        """Encode pieces that begin with white space and end with a sure character, all in one text."""
        found = [np.zeros(0, dtype=np.uint32)]
        for a in range(0, len(pieces), 10_000):
            text = b"".join(pieces[a : a + 10_000]).decode()
            found.append(np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32))
        ids = np.concatenate(found)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(x) for x in pieces])) + 1
        begins = np.r_[0, ends[:-1]]
        known = np.r_[self.known, prints]
        order = np.argsort(known, kind="stable")
        self.known, self.sizes = known[order], np.r_[self.sizes, ends - begins][order]
        self.begins, self.ids = np.r_[self.begins, begins + len(self.ids)][order], np.r_[self.ids, ids]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each; null is empty."""
        whole = pa.array(np.zeros(len(texts), dtype=bool))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token).fill_null(False))
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(at):
            return self._encode_pieces(texts)
        ids, counts = self._encode_pieces(pc.if_else(whole, pa.scalar("", texts.type), texts))
        own = self.tokenizer.encode_batch_fast(texts.take(pa.array(at)).to_pylist(), add_special_tokens=False)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for k, e in zip(at.tolist(), own, strict=True):
            parts[k] = np.array(e.ids, dtype=np.uint32)
        return np.concatenate(parts), np.array([len(x) for x in parts])

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = words.buffers(texts)
        if len(self.known) > _REMEMBERED:
            self._begin()
        starts, usual = _pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        ends = np.r_[starts[1:], len(data)]
        raw = data.tobytes()
        prints = words.Words(data, starts, ends, starts).hashes()
        kinds, at, which = np.unique(prints[usual], return_index=True, return_inverse=True)
        at = np.flatnonzero(usual)[at]
        new = ~np.isin(kinds, self.known, assume_unique=True)
        if new.any():
            self._learn(kinds[new], [raw[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
        place = np.searchsorted(self.known, kinds)[which]
        # Pieces at the edges of texts are encoded by themselves.
        odd = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(starts[~usual].tolist(), ends[~usual].tolist(), strict=True)], add_special_tokens=False)
        own = [np.array(e.ids, dtype=np.uint32) for e in odd]
        sizes, begins = np.empty(len(starts), dtype=np.int64), np.empty(len(starts), dtype=np.int64)
        sizes[usual], begins[usual] = self.sizes[place], self.begins[place]
        sizes[~usual] = [len(x) for x in own]
        begins[~usual] = len(self.ids) + np.cumsum(sizes[~usual]) - sizes[~usual]
        flat = np.concatenate([self.ids, *own])
        before = np.r_[0, np.cumsum(sizes)]
        out = flat[np.arange(before[-1]) + np.repeat(begins - before[:-1], sizes)]
        return out, np.diff(before[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def encoder(definition: str) -> PieceEncoder:
    """A worker's encoder; later tasks go on with the pieces it remembers."""
    return PieceEncoder(definition)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of pieces, and which of them have sure edges.

    Texts begin pieces, and so does ASCII white space after a character that surely is none.
    Sure are printable ASCII and two-byte characters from U+00C0 on.  Other characters may be
    white space of their own kind, which takes part in how the text is split.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = space[1:] & visible[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = True
    starts = np.flatnonzero(begins)
    ends = np.r_[starts[1:], len(data)][: len(starts)]
    usual = space[starts] & visible[ends - 1]
    return starts, usual


def write_file(path: str, docs: Iterable[tuple[int, np.ndarray]], frame_ids: int = FRAME_IDS) -> tuple[int, int]:
    """Write (doc_id, ids) in the given order; returns how many documents and ids."""
    store, name = _open(path)
    rows, frames, waiting, offset = [], [], [], 0
    with store.open_output_stream(name) as out:

        def flush() -> None:
            nonlocal offset
            if waiting:
                raw = np.concatenate(waiting).astype("<u4").tobytes()
                packed = zstandard.compress(raw, 3)
                out.write(packed)
                frames.append((offset, len(packed), zlib.crc32(raw)))
                offset += len(packed)
                waiting.clear()

        held = 0
        for doc_id, ids in docs:
            rows.append((doc_id, len(frames), held, len(ids)))
            waiting.append(ids)
            held += len(ids)
            if held >= frame_ids:
                flush()
                held = 0
        flush()
        table = np.array(rows, dtype=_DOC).tobytes() + np.array(frames, dtype=_FRAME).tobytes()
        out.write(table + _FOOTER.pack(len(rows), len(frames), zlib.crc32(table), _MAGIC))
    return len(rows), sum(r[3] for r in rows)


def read_file(path: str, doc_ids: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of the wanted documents, or all, in file order; raises ValueError on damage."""
    store, name = _open(path)
    with store.open_input_file(name) as file:
        end = file.size() - _FOOTER.size
        file.seek(max(0, end))
        footer = file.read(_FOOTER.size)
        if len(footer) < _FOOTER.size or footer[-8:] != _MAGIC:
            raise ValueError(f"{path} has no seek table")
        n_docs, n_frames, crc, _ = _FOOTER.unpack(footer)
        size = n_docs * _DOC.itemsize + n_frames * _FRAME.itemsize
        file.seek(end - size)
        table = file.read(size)
        if zlib.crc32(table) != crc:
            raise ValueError(f"the seek table of {path} is damaged")
        docs = np.frombuffer(table, dtype=_DOC, count=n_docs)
        frames = np.frombuffer(table, dtype=_FRAME, offset=n_docs * _DOC.itemsize)
        if doc_ids is not None:
            docs = docs[np.isin(docs["doc_id"], list(doc_ids))]
        at, ids = -1, np.zeros(0, dtype="<u4")
        for doc in docs:
            if doc["frame"] != at:
                at = int(doc["frame"])
                file.seek(int(frames[at]["offset"]))
                raw = zstandard.decompress(file.read(int(frames[at]["size"])))
                if zlib.crc32(raw) != frames[at]["crc"]:
                    raise ValueError(f"frame {at} of {path} is damaged")
                ids = np.frombuffer(raw, dtype="<u4")
            yield int(doc["doc_id"]), ids[doc["begin"] : int(doc["begin"]) + int(doc["n"])]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write the ids of all documents to `folder` by ascending doc_id, or other columns; returns the list of files.

    Each document ends with end_id; null and empty texts are that id alone.  Rows without doc_id
    are written under the smallest 64-bit number, and so come first in order of doc_id; repeated
    rows are written as often as they occur.  `part` numbers the files in order.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    store, name = _open(folder)
    store.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.tokens"
        encode, first = encoder(definition.value).encode, []

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for some in words.slices(batch):
                    ids, counts = encode(some.column("text"))
                    own = some.column("doc_id").to_pylist()
                    first.extend(own[:1])
                    for doc_id, x in zip(own, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                        yield doc_id, np.append(x, np.uint32(end_id))

        n_docs, n_tokens = write_file(path, encoded())
        if n_docs:
            yield pa.record_batch([pa.array([x], t) for x, t in ((part, pa.int32()), (path, pa.string()), (first[0], pa.int64()), (n_docs, pa.int64()), (n_tokens, pa.int64()))], names=[x.split()[0] for x in FILES.split(", ")])

    keys = [f"_key{k}" for k in range(len(order))]
    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text", *(F.col(c).alias(k) for c, k in zip(order, keys, strict=True)))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ordered.repartitionByRange(n, *keys).sortWithinPartitions(*keys).select("doc_id", "text").mapInArrow(write, FILES).checkpoint()


def read_tokens(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read back from the files."""
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # By number, as Spark would join partitions that hold no more than a few names.
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = files.withColumn("before", before).repartitionByRange(n, "part").select("path", "before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True):
                rows = []
                for doc_id, ids in read_file(path):
                    rows.append((None if doc_id == _NO_ID else doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
