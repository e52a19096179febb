"""Conversations as training text with a loss mask on what the assistant says.

A conversation is rendered whole and encoded once, with the character span of every token.  The
spans of the turns are known from rendering, so two binary searches per assistant turn find its
first and last token.

The marks around turns are single tokens added to the vocabulary.  The tokenizer splits at them
first, so no token reaches across the edge of a turn and the mask fits to the character.  Texts
cannot contain a mark: wherever "<" and "|" meet, also with backslashes between them, rendering
puts one more backslash in, and reading takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

#: Before the role, between role and text, after the text.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
FORMATTED = "conv_id long, text string, input_ids array<int>, loss_mask array<boolean>"
READ = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string"
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition, with the marks as tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_tokens([AddedToken(x, normalized=False) for x in (START, SEPARATOR, END)])
    return tokenizer


def render(turns: list[tuple[str, str]], role: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans of what `role` says in it."""
    parts, spans, at = [], [], 0
    for who, text in turns:
        head, body = START + escape(who) + SEPARATOR, escape(text)
        parts += head, body, END
        at += len(head)
        if who == role:
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
    return "".join(parts), spans


def mask_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie within the sorted spans."""
    places = np.array(offsets, dtype=np.int64).reshape(-1, 2)
    wanted = np.array(spans, dtype=np.int64).reshape(-1, 2)
    first, last = np.searchsorted(places[:, 0], wanted[:, 0]), np.searchsorted(places[:, 1], wanted[:, 1], side="right")
    mask = np.zeros(len(places), dtype=bool)
    for a, b in zip(first, last, strict=True):
        mask[a:b] = True
    return mask


def _definition(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def format_conversations(rows: DataFrame, tokenizer: str, role: str = "assistant") -> DataFrame:
    """conv_id, text, input_ids and loss_mask of every conversation in rows (conv_id, turn, role, text).

    Turns are ordered by turn (nulls first), then role and text, so repeated turn numbers and
    rows are kept in a fixed order.  Null roles and texts are empty; rows without conv_id form
    one conversation.  `tokenizer` is the path of a byte-level tokenizer definition.
    """
    definition = _definition(rows, tokenizer)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_tokenizer(definition.value)
        for batch in batches:
            for a in range(0, batch.num_rows, 100):
                some = batch.slice(a, 100)
                rendered = [render([(t["role"], t["text"]) for t in turns], role) for turns in some.column("turns").to_pylist()]
                encoded = known.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [mask_tokens(e.offsets, spans) for e, (_, spans) in zip(encoded, rendered, strict=True)]
                yield pa.record_batch([
                    some.column("conv_id"), pa.array([text for text, _ in rendered]),
                    pa.array([e.ids for e in encoded], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_())),
                ], names=["conv_id", "text", "input_ids", "loss_mask"])

    return whole.mapInArrow(encode, FORMATTED)


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """conv_id, turns (role, text) and loss_text of formatted conversations.

    Turns are parsed from the text; loss_text is decoded from the ids under the mask.
    """
    definition = _definition(formatted, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_tokenizer(definition.value)
        for batch in batches:
            turns = [[{"role": unescape(who), "text": unescape(text)} for who, text in _TURN.findall(x)] for x in batch.column("text").to_pylist()]
            losses = []
            for ids, mask in zip(batch.column("input_ids"), batch.column("loss_mask"), strict=True):
                ids, edges = ids.values.to_numpy(), np.flatnonzero(np.diff(np.r_[False, mask.values.to_numpy(zero_copy_only=False), False]))
                runs = [ids[a:b].tolist() for a, b in edges.reshape(-1, 2)]
                losses.append("".join(unescape(x) for x in known.decode_batch(runs, skip_special_tokens=False)))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.record_batch([batch.column("conv_id"), pa.array(turns, kind), pa.array(losses)], names=["conv_id", "turns", "loss_text"])

    return formatted.select("conv_id", "text", "input_ids", "loss_mask").mapInArrow(decode, READ)
