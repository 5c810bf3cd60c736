"""Bounded, repeatable samples for fitting models, and folds that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fold(key: str, folds: int) -> Column:
    """A fold number from the CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def in_sample(key: str, rows: Column | int, wanted: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by a hash of the key (all, if there are fewer)."""
    share = F.lit(float(wanted)) / (rows if isinstance(rows, Column) else F.lit(max(1, rows)))
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS)) < share * _STEPS
