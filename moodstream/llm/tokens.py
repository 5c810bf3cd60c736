"""Token counts of whole texts with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodstream.llm.arrays import byte_slices, text_buffer
from moodstream.llm.pieces import split_pieces

_STRING_CHARS = 20_000
_MOST_KNOWN = 200_000
_counters: dict[int, "PieceCounter"] = {}


def shared_file(spark, path: str):
    """The file's bytes, broadcast: a vocabulary is a few MB and need not lie on every machine."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class PieceCounter:
    """Counts the tokens of each distinct piece of a batch once.

    Words repeat so often that a batch has several times fewer distinct pieces than pieces.  New
    pieces go to the tokenizer joined to strings of equal size, where they keep their tokens, as
    each starts at a safe place.  The bytes behind each token tell where a piece ends.  A
    bounded number of pieces is remembered.
    """

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        tokens = self._tokenizer.get_vocab(with_added_tokens=True)
        self._token_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self._token_bytes[[*tokens.values()]] = [len(x) for x in tokens]  # a byte-level vocabulary has a character per byte
        self._known: dict[str, int] = {}

    def _learn(self, pieces: list[str]) -> None:
        strings, first, size = [], 0, 0
        for i, piece in enumerate(pieces):
            if i and (size > _STRING_CHARS or piece[0] != " " or piece[1:2].isspace() or len(piece) == 1):
                strings.append("".join(pieces[first:i]))
                first, size = i, 0
            size += len(piece)
        encoded = self._tokenizer.encode_batch_fast([*strings, "".join(pieces[first:])], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, "<u4") for x in encoded])
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum([len(x.encode()) for x in pieces])) + 1
        self._known.update(zip(pieces, np.diff(ends, prepend=0).tolist(), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        """How many tokens each text has."""
        split = [[x for x in split_pieces(text) if x] if text else [] for text in texts]
        if len(self._known) > _MOST_KNOWN:
            self._known.clear()
        new = set().union(*split).difference(self._known)
        if new:
            self._learn([*new])
        return [sum(map(self._known.__getitem__, pieces)) for pieces in split]


def piece_counter(vocabulary: bytes) -> PieceCounter:
    """One counter per Python worker and vocabulary, kept from task to task."""
    key = hash(vocabulary)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(vocabulary)
    return _counters[key]


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    One row per input row: doc_id, n_bytes, n_tokens, over_limit.  A null text counts as empty
    (0 bytes, 0 tokens), whatever the doc_id.  Special strings inside a text count as the one
    token that the tokenizer makes of them; none is added.  Other columns are not read.
    """
    vocabulary = shared_file(docs.sparkSession, vocabulary_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary.value)
        for batch in byte_slices(batches, "text"):
            tokens = np.array(counter.count(batch.column("text").to_pylist()), np.int64)
            sizes = np.diff(text_buffer(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
