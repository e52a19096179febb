"""Digest-based expressions: user pseudonyms, the baseline scorer and the
seeded unit hash used for repeatable sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The baseline scorer keeps 24 bits of an MD5 digest (six hex digits).
_HEX_DIGITS = 6
_SCORE_SCALE = float(2**23)
_UNIT_SCALE = float(2**24)


def seeded_bits(text: Column, seed: int = 7) -> Column:
    """The 24-bit integer (six hex digits of md5('<seed>:' || text)) behind the
    baseline score and the unit hash."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")


def _seeded_24bit(text: Column, seed: int) -> Column:
    return seeded_bits(text, seed).cast("double")


def baseline_score(text: Column, seed: int = 7) -> Column:
    """Seeded, signal-free score in [-1, 1): 24 bits of md5('<seed>:' || text)
    divided by 2^23, minus 1.  Equal texts get equal scores on any engine and
    partitioning; NULL text gives NULL.  It is a control, not sentiment."""
    return _seeded_24bit(text, seed) / F.lit(_SCORE_SCALE) - F.lit(1.0)


def unit_hash(text: Column, seed: int = 7) -> Column:
    """Seeded hash of ``text`` mapped to [0, 1), used to draw repeatable samples."""
    return _seeded_24bit(text, seed) / F.lit(_UNIT_SCALE)


def pseudonym(name: Column, bits: int = 224) -> Column:
    """Unsalted lowercase hex SHA-2 digest of the UTF-8 name (pseudonymisation,
    not anonymisation: anyone holding the name can recompute it)."""
    return F.sha2(name, bits)
