"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from chatterlens.functions.hashing import baseline_score, pseudonym, unit_hash
from chatterlens.functions.text import strip_first_cr, first_word
from chatterlens.functions.emotes import parse_emote_list, is_well_formed_emote_list, message_tokens, matched_emotes

__all__ = [
    "baseline_score",
    "pseudonym",
    "unit_hash",
    "strip_first_cr",
    "first_word",
    "parse_emote_list",
    "is_well_formed_emote_list",
    "message_tokens",
    "matched_emotes",
]
