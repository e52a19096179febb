"""Emote-list parsing and per-message emote matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _names(text: Column) -> Column:
    """Names read from the list text; a backslash is part of a name."""
    return F.from_json(F.replace(text, F.lit("\\"), F.lit("\\\\")), "array<string>", {"allowUnquotedControlChars": "true"})


def _written(names: Column) -> Column:
    """The names as a list text: in single quotes, or in double quotes around a single quote."""
    quote = lambda name: F.when(F.contains(name, F.lit("'")), F.concat(F.lit('"'), name, F.lit('"'))).otherwise(F.concat(F.lit("'"), name, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(F.transform(names, quote), ", "), F.lit("]"))


def is_well_formed_emote_list(text: Column) -> Column:
    """True for a bracketed list of one or more quoted names; false for NULL,
    '[]' and malformed text such as a list cut short."""
    return parse_emote_list(text).isNotNull()


def parse_emote_list(text: Column) -> Column:
    """The names of a well-formed list of any length in order, duplicates kept;
    NULL otherwise.  Punctuation and backslashes inside quotes belong to the
    name.  A list is well formed if its names, written again, give its text."""
    names = _names(text)
    return F.when((F.size(names) > 0) & (_written(names) == text), names)


def message_tokens(message: Column) -> Column:
    """Pieces of the message between single space characters, empty pieces
    removed.  Tabs and other whitespace stay inside tokens."""
    return F.array_remove(F.split(message, " "), "")


def matched_emotes(message: Column, emotes: Column) -> Column:
    """Distinct tokens of the message that equal an entry of ``emotes``
    (exact, case-sensitive), sorted by code point."""
    return F.sort_array(F.array_intersect(message_tokens(message), emotes))
