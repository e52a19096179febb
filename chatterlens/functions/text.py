"""Text clean-up expressions for raw log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_first_cr(value: Column) -> Column:
    """Delete the first carriage return of a line, which turns CRLF endings into
    LF; a later stray CR stays.  Uses position arithmetic, not a regex."""
    pos = F.instr(value, "\r")
    return F.when(pos > 0, F.overlay(value, F.lit(""), pos, F.lit(1))).otherwise(value)


def first_word(text: Column) -> Column:
    """The text up to its first space (all of it when there is none); an empty
    string when the text starts with a space; NULL stays NULL."""
    return F.substring_index(text, " ", 1)
