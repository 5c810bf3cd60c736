"""Finding and removing long passages that occur more than once in a corpus.

The corpus is a De Bruijn graph whose edges are runs of k consecutive words.  Edges that only
one place holds are dropped first.  The rest is joined back to the documents, where edges that
follow each other in the text compact into one path: a passage with its source coordinates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import Words, byte_slices
from moodstream.llm.recurrence import PACKED, bucket_count, entries, recurring

_WORD_BYTES = 7  # about as long as a word and the space after it


def _owner() -> Column:
    """The key of a row: its doc_id, or a hash of its text where that is null."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def _repeated_edges(docs: DataFrame, words: int) -> DataFrame:
    """For each document the hashes of its runs of ``words`` words that start at two places or more."""
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(docs.sparkSession, letters // _WORD_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", 4 << 20):
            found = Words(batch.column("text"))
            first, last = found.bounds[:-1], found.bounds[1:]
            edges = np.maximum(last - first - words + 1, 0)
            at = np.arange(edges.sum()) + np.repeat(first - np.r_[0, np.cumsum(edges)[:-1]], edges)
            owners = np.repeat(batch.column("_owner").to_numpy(), edges)
            if len(at):
                yield from entries(owners, found.runs(words)[at], buckets, by_owner=False)

    return recurring(docs.select(_owner().alias("_owner"), "text").mapInArrow(pack, PACKED), buckets, by_owner=False)


def _paths(edges: np.ndarray, repeated: bytes | None, words: int) -> list[tuple[int, int]]:
    """Word spans (start, end) covered by repeated edges; edges that follow or overlap each other are one path."""
    if not repeated or not len(edges):
        return []
    places = np.flatnonzero(np.isin(edges, np.frombuffer(repeated, np.uint64)))
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > words)
    starts, ends = places[np.r_[0, breaks + 1]], places[np.r_[breaks, len(places) - 1]] + words
    return [*zip(starts.tolist(), ends.tolist(), strict=True)]


def repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """Each document's passages of ``words`` words or more that occur elsewhere too.

    One row per input row: doc_id, n_words, passages (structs of the index of the first word and the
    index after the last, in order, never touching), n_removed (words in passages) and kept_sha256,
    the digest of the other words joined by single spaces.

    Words are what lies between white space, compared exactly.  A passage is repeated wherever its
    second copy starts, in the same document as well.  Null texts have no words.  A repeated row is
    a copy like any other, and rows with a null doc_id are treated like others.  Other columns are
    not read.
    """

    def report(batch: pa.RecordBatch, spans: list[list[tuple[int, int]]]) -> pa.RecordBatch:
        kept = [_kept(text, found) for text, found in zip(batch.column("text").to_pylist(), spans, strict=True)]
        place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array([n for n, _, _ in kept], pa.int64()),
            "passages": pa.array([[{"start": a, "end": b} for a, b in found] for found in spans], pa.list_(place)),
            "n_removed": pa.array([removed for _, removed, _ in kept], pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(data).hexdigest() for _, _, data in kept], pa.string()),
        }
        return pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_words long, passages array<struct<start: long, end: long>>, n_removed long, kept_sha256 string"
    return _with_passages(docs.select("doc_id", "text"), words, report, schema)


def without_repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """The same rows with all columns, and every copy of a repeated passage cut out of ``text``.

    Texts without such a passage stay as they are; in others the kept words are joined by single
    spaces, which may leave an empty text.  See ``repeated_passages`` for odd rows.
    """

    names = docs.columns

    def cut(batch: pa.RecordBatch, spans: list[list[tuple[int, int]]]) -> pa.RecordBatch:
        texts = [_kept(x, found)[2].decode() if found else x for x, found in zip(batch.column("text").to_pylist(), spans, strict=True)]
        columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
        return pa.RecordBatch.from_pydict(columns)

    return _with_passages(docs, words, cut, docs.schema)


def _with_passages(docs: DataFrame, words: int, result: Callable[..., pa.RecordBatch], schema) -> DataFrame:
    """Joins each document with its repeated edges and hands batches and their spans to ``result``."""
    own = max(docs.columns, key=len)  # longer than any column of docs, so that no name clashes
    key, found_edges = f"{own}_key", f"{own}_edges"
    joined = docs.withColumn(key, _owner()).join(_repeated_edges(docs, words).toDF(key, found_edges), key, "left").drop(key)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            found = Words(batch.column("text"))
            edges = found.runs(words)
            repeated = batch.column(found_edges).to_pylist()
            limits = zip(found.bounds[:-1], found.bounds[1:], repeated, strict=True)
            yield result(batch, [_paths(edges[a : max(a, b - words + 1)], x, words) for a, b, x in limits])

    return joined.mapInArrow(find, schema)


def _kept(text: str | None, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Number of words, number of words removed, and the kept words joined by spaces."""
    words = (text or "").encode().split()
    keep = np.ones(len(words), bool)
    for start, end in spans:
        keep[start:end] = False
    return len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep))
