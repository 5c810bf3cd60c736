"""Byte-level BPE encoding and decoding from a local rank file, with the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from moodstream.llm.arrays import byte_slices
from moodstream.llm.pieces import split_chunks
from moodstream.llm.tokens import shared_file

#: How a text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the pattern above would follow back letter by letter, until it runs out of stack.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_CHUNK_CHARS = 50_000
_codecs: dict[int, "ByteBpe"] = {}


class ByteBpe:
    """Encodes texts of any length and decodes ids to the bytes they stand for."""

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int]):
        import tiktoken

        self._encoding = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)
        self._unsplit: tiktoken.Encoding | None = None
        self._ranks = ranks

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text (none for null); long texts go to the library in chunks cut at safe places.

        Strings of special tokens become those tokens, if the vocabulary has any.  White space up to its last
        sign is one match of the split pattern, or all of it at the end of the text; where it is very long, it is
        merged without the pattern.
        """
        text, done = text or "", 0
        ids: list[int] = []
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += self._encode_part(text[done : space.start()]) + self._merge(text[space.start() : end])
            done = end
        return ids + self._encode_part(text[done:])

    def _encode_part(self, text: str) -> list[int]:
        ids: list[int] = []
        for chunk in split_chunks(text, _CHUNK_CHARS):
            ids += self._encoding.encode(chunk, allowed_special="all")
        return ids

    def _merge(self, piece: str) -> list[int]:
        """The ids of one match of the pattern."""
        if self._unsplit is None:
            import tiktoken

            self._unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={})
        return self._unsplit.encode_ordinary(piece)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes behind ids; a single id may hold part of a character, so no text is made here."""
        return self._encoding.decode_bytes(ids)


def _read_ranks(file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def _read_vocabulary(file: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE vocabulary in JSON.

    There each byte is written as a printable character: itself, or for the others the next one from U+0100 on.
    """
    content = json.loads(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    byte_of = {chr(x): x for x in printable} | {chr(0x100 + i): x for i, x in enumerate(others)}
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    vocabulary = content["model"]["vocab"].items()
    return {bytes(byte_of[x] for x in token): rank for token, rank in vocabulary if token not in special}, special


def byte_bpe(file: bytes) -> ByteBpe:
    """One codec per Python worker and file, a rank file or a JSON vocabulary whose merges follow its ids."""
    key = hash(file)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(*_read_vocabulary(file)) if file.lstrip().startswith(b"{") else ByteBpe(_read_ranks(file), {})
    return _codecs[key]


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and the token ids of each whole text, one row per input row; a null text has no ids."""
    ranks = shared_file(docs.sparkSession, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(ranks.value)
        for batch in byte_slices(batches, "text"):
            ids = pa.array([codec.encode(x) for x in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and the raw bytes of each list of ids, one row per input row; null ids give empty bytes."""
    ranks = shared_file(encoded.sparkSession, rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(ranks.value)
        for batch in batches:
            data = pa.array([codec.decode(x or []) for x in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), data], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encodes each whole text, decodes the ids again, and returns digests of both.

    One row per input row: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes, which are the text's UTF-8).  Null texts count as
    empty.  Ids and bytes stay inside the task, so nothing longer than a digest is written.
    """
    ranks = shared_file(docs.sparkSession, rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(ranks.value)
        for batch in byte_slices(batches, "text"):
            counts, ids_digests, data_digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                data_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(data_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
