"""Byte codecs of the old wide-column store.

Long cells hold a 64-bit integer either as 8 big-endian bytes or, in older rows, as its
decimal text.  Everything else is UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_MINUS_DIGITS = r"^-?[0-9]+\z"


def long_to_bytes(n: Column) -> Column:
    """8 big-endian bytes of a 64-bit integer (two's complement for negatives)."""
    return F.unhex(F.lpad(F.hex(n), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Signed big-endian integer of exactly 8 bytes; NULL for any other length."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).try_cast("bigint"))


def utf8_text(b: Column) -> Column:
    """The bytes as text (invalid UTF-8 never matches the digit patterns used here)."""
    return b.cast("string")


def decimal_text_long(b: Column, allow_plus: bool = True) -> Column:
    """The integer spelled by the bytes' text (optional sign, ASCII digits, 64 bits); else NULL."""
    s = utf8_text(b)
    pattern = _SIGNED_DIGITS if allow_plus else _MINUS_DIGITS
    return F.when(s.rlike(pattern), s.try_cast("bigint"))


def decode_long_cell(b: Column) -> Column:
    """A long cell as stored by any writer: its decimal text first, else 8 big-endian bytes."""
    return F.coalesce(decimal_text_long(b, allow_plus=False), bytes_to_long(b))


def utf8_bytes(s: Column) -> Column:
    """The text's bytes as Spark keeps them, which is UTF-8 already; ``encode`` would decode and encode them again."""
    return s.cast("binary")
