"""Cutting texts where no token of a byte-level tokenizer can reach across.

Byte-level tokenizers first split a text into letters, digits, other signs (each with one space
before it) and white space.  No such match spans a non-space followed by a space, so a text may
be cut there and its parts encoded one by one with the same tokens as the whole.
"""

from __future__ import annotations

import re

_SPACE_IN_SPACES = re.compile(r"\s \s")
_BEFORE_SPACES = re.compile(r"(?<=\S)(?= )")
_BEFORE_SIGN = re.compile(r"(?<=[^\W_])(?=[,.;:!?、。，．；：！？])")
_LONG = 5_000


def split_pieces(text: str) -> list[str]:
    """The text as pieces that start at a space; pieces without any space are cut at punctuation if long."""
    if _SPACE_IN_SPACES.search(text):
        pieces = _BEFORE_SPACES.split(text)
    else:
        first, *rest = text.split(" ")
        pieces = [first, *[" " + x for x in rest]]
    if len(text) > _LONG and max(map(len, pieces)) > _LONG:
        pieces = [part for x in pieces for part in (_BEFORE_SIGN.split(x) if len(x) > _LONG else [x])]
    return pieces


def split_chunks(text: str, limit: int) -> list[str]:
    """The text in chunks of about ``limit`` characters, cut at the same safe places."""
    if len(text) <= limit:
        return [text]
    chunks, part, size = [], [], 0
    for piece in split_pieces(text):
        part.append(piece)
        size += len(piece)
        if size >= limit:
            chunks.append("".join(part))
            part, size = [], 0
    return [*chunks, "".join(part)] if part else chunks
