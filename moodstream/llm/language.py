"""Language identification with bit-sliced Bloom filters of n-grams.

All languages share one table of bit masks: bit L of an entry belongs to the filter of language L.
Looking up an n-gram's few entries and joining them by AND gives every language that has it at
once.  A text's language is the one that has most of its n-grams, after taking off the share
that each filter would report by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import byte_slices, text_buffer
from moodstream.llm.filtering import where_text
from moodstream.llm.sampling import fold
from moodstream.session import cut_lineage

UNDETERMINED = "und"
_BITS = 20
_COUNTED_AT_ONCE = 1 << 19
_ROWS_AT_ONCE = 1 << 15
_TEXT_BYTES = 1 << 18
_TEXTS_FOR_TWO = 400
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

#: Letters A-Z in lower case; other ASCII signs and white space as one space sign.
_PLAIN = np.array([i if i > 127 else ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(256)], np.uint32)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes inside one text, as numbers, and where each text's runs start."""
    data, offsets = text_buffer(texts)
    plain = _PLAIN[data]
    if len(plain) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    grams = plain[:-3] << np.uint32(24) | plain[1:-2] << np.uint32(16) | plain[2:-1] << np.uint32(8) | plain[3:]
    inside = np.ones(len(grams), bool)
    for back in (1, 2, 3):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(grams))]] = False
    before = np.r_[0, np.cumsum(inside)]
    return grams[inside], before[np.minimum(offsets, len(grams))]


def _entries(grams: np.ndarray) -> np.ndarray:
    """The table entries of each n-gram, one row per hash function."""
    return (grams * _FACTORS[:, None]) >> np.uint32(32 - _BITS)


@dataclass
class LanguageFilters:
    """``masks``: for each 64 languages a table of bit masks. ``by_chance``: false positive rate per language."""

    languages: list[str]
    masks: list[np.ndarray]
    by_chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: dict[str, np.ndarray]) -> LanguageFilters:
        masks = [np.zeros(1 << _BITS, np.uint64) for _ in range(0, len(languages), 64)]
        by_chance = []
        for i, language in enumerate(languages):
            entries = _entries(grams[language])
            masks[i // 64][entries] |= np.uint64(1 << i % 64)
            by_chance.append((len(np.unique(entries)) / (1 << _BITS)) ** len(_FACTORS))
        return cls(languages, masks, np.array(by_chance))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language the share of the text's n-grams that the language has."""
        grams, bounds = _ngrams(texts)
        entries = _entries(grams)
        counts = np.maximum(np.diff(bounds), 1)
        shares = []
        for masks in self.masks:
            found = masks[entries[0]]
            for more in entries[1:]:
                found = found & masks[more]
            for bit in range(min(64, len(self.languages) - len(shares))):
                hits = np.r_[0, np.cumsum(found >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
                shares.append((hits[bounds[1:]] - hits[bounds[:-1]]) / counts)
        shares = np.stack(shares, 1)
        return np.clip((shares - self.by_chance) / (1 - self.by_chance), 0, 1)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    keys, place = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([x for _, x in parts]), len(keys)).astype(np.int64)


def _count_rows(keys: np.ndarray, counts: np.ndarray, owners: dict[tuple[str, int], int]) -> Iterator[pa.RecordBatch]:
    """Counts in small batches, as Spark holds each batch whole outside its heap."""
    languages, halves = zip(*owners, strict=True)
    for first in range(0, len(keys), _ROWS_AT_ONCE):
        some = keys[first : first + _ROWS_AT_ONCE]
        owner, gram = some >> np.uint64(32), (some & np.uint64(0xFFFFFFFF)).astype(np.int64)
        language = pa.array(languages, pa.string()).take(pa.array(owner))
        columns = [language, pa.array(np.array(halves, np.int64)[owner]), pa.array(gram), pa.array(counts[first : first + _ROWS_AT_ONCE])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "half", "gram", "n"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, half, gram and n from batches of text, lang and half."""
    owners: dict[tuple[str, int], int] = {}
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for batch in byte_slices(batches, "text", _TEXT_BYTES):
        pairs = zip(batch.column("lang").to_pylist(), batch.column("half").to_pylist(), strict=True)
        owner = np.array([owners.setdefault(x, len(owners)) for x in pairs], np.uint64)
        grams, bounds = _ngrams(batch.column("text"))
        parts.append(np.unique(np.repeat(owner << np.uint64(32), np.diff(bounds)) | grams, return_counts=True))
        if sum(len(x) for x, _ in parts) > _COUNTED_AT_ONCE:
            parts = [_merged(parts)]
            if 2 * len(parts[0][0]) > _COUNTED_AT_ONCE:
                yield from _count_rows(*parts.pop(), owners)
    if parts and owners:
        yield from _count_rows(*_merged(parts), owners)


def _ngram_counts(labelled: DataFrame) -> DataFrame:
    """How often each n-gram stands in all texts of a language and half: lang, half, gram and n; keys may repeat."""
    return labelled.select("text", "lang", "half").mapInArrow(_count_ngrams, "lang string, half long, gram long, n long")


def _labelled(docs: DataFrame) -> DataFrame:
    """The labelled texts, each in one of two halves; equal texts are in the same."""
    return docs.where("lang is not null and text is not null").select("text", "lang", fold("text", 2).alias("half"))


def _build(counts: DataFrame, texts: DataFrame) -> LanguageFilters | None:
    """Filters from the ``_ngram_counts`` of texts, and lang and texts (their number) for each language.

    The least count grows with the texts, so what is collected here does not.
    """
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = cut_lineage(table, counts.sparkSession, "learn_languages", "ngrams")
    totals = table.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(x.lang for x in totals.select("lang").collect())
    if not languages:
        return None
    rated = table.join(F.broadcast(totals.join(texts, "lang")), "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = rated.groupBy("gram").agg(F.max("rate").alias("most"))
    often = rated.where(F.col("n") >= 2 * F.greatest(F.lit(1.0), F.col("texts") / _TEXTS_FOR_TWO))
    typical = often.join(most, "gram").where("rate >= most / 4").select("lang", "gram").toPandas()
    return LanguageFilters.build(languages, {x: typical.loc[typical["lang"] == x, "gram"].to_numpy(np.uint32) for x in languages})


def ngram_counts(docs: DataFrame) -> DataFrame:
    """The n-grams of all labelled texts, counted and written once for both ``learn_languages`` and ``least_scores``."""
    return cut_lineage(_ngram_counts(_labelled(docs)), docs.sparkSession, "ngram_counts", "ngrams")


def learn_languages(docs: DataFrame, counts: DataFrame | None = None) -> LanguageFilters | None:
    """Filters of the n-grams typical of each non-null ``lang``, counted over all its texts.

    An n-gram counts for a language if it was seen there at least twice, and twice in every 400 texts on average,
    at a quarter or more of the rate of the language where it is most frequent.  Without any labelled
    text there is no model.  ``counts`` may give the texts' ``ngram_counts``.
    """
    labelled = _labelled(docs)
    return _build(_ngram_counts(labelled) if counts is None else counts, labelled.groupBy("lang").agg(F.count("*").alias("texts")))


def least_scores(docs: DataFrame, counts: DataFrame | None = None) -> dict[str, float]:
    """For each labelled language half the median score of all its texts, and 0.05 at least.

    Each half of the texts is scored with filters learned from the other half, so every language is
    measured on texts that its filter has not seen; a language with few texts gets a low limit.
    Scores are rounded to four digits, so that a language has few different ones.
    """
    spark, labelled = docs.sparkSession, _labelled(docs)
    counts = ngram_counts(docs) if counts is None else counts
    texts = cut_lineage(labelled.groupBy("lang", "half").agg(F.count("*").alias("texts")), spark, "least_scores", "texts")
    models = spark.sparkContext.broadcast([_build(counts.where(f"half <> {x}"), texts.where(f"half <> {x}").drop("half")) for x in (0, 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", _TEXT_BYTES):
            for half, filters in enumerate(models.value):
                some = batch.filter(pc.equal(batch.column("half"), half))
                places = {x: i for i, x in enumerate(filters.languages if filters else [])}
                shares = filters.shares(some.column("text")) if filters and some.num_rows else None
                own = [shares[i, places[x]] if x in places else 0.0 for i, x in enumerate(some.column("lang").to_pylist())]
                yield pa.RecordBatch.from_arrays([some.column("lang"), pa.array(np.round(own, 4), pa.float64())], ["lang", "score"])

    scores = labelled.mapInArrow(score, "lang string, score double").groupBy("lang", "score").agg(F.count("*").alias("n"))
    medians = scores.groupBy("lang").agg(F.percentile("score", 0.5, F.col("n")).alias("median"))
    return {x.lang: max(0.05, x.median / 2) for x in medians.collect()}


def _with_letters(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, x or "")) for x in texts.to_pylist()], bool)


def _predict(filters: LanguageFilters | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    known = _with_letters(texts) & (filters is not None)
    languages, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
    if known.any():
        shares = filters.shares(texts)
        languages[known] = np.array(filters.languages, object)[shares.argmax(axis=1)][known]
        scores[known] = shares.max(axis=1)[known]
    return languages, scores


def predict_languages(docs: DataFrame, filters: LanguageFilters | None) -> DataFrame:
    """The language of each whole text: doc_id, lang_pred and score, one row per input row.

    ``score`` is the share of the text's n-grams that the language has, 0 to 1.  Null texts and texts
    without any letter are ``und`` with score 0, as is every text without a model.  Where languages
    tie, or a text has letters but no known n-gram, the first in alphabetical order is given.  Only
    doc_id and text are read.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            languages, scores = _predict(model.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, filters: LanguageFilters | None, least: dict[str, float] | None = None) -> DataFrame:
    """The rows, with all their columns, whose text is in a language.

    Null texts and texts without any letter are in none.  With a model and the ``least_scores`` of its
    languages, neither are texts that score too low for every language: letters at random, encoded data
    and languages never learned.  A short text's score says little, so its limit is lower by 2 / sqrt(n)
    for n n-grams.
    """
    limits = np.array([least.get(x, 0.0) for x in filters.languages]) if filters and least else None
    model = docs.sparkSession.sparkContext.broadcast((filters, limits))

    def accept(texts: pa.Array) -> np.ndarray:
        filters, limits = model.value
        kept = _with_letters(texts)
        if limits is not None:
            grams = np.maximum(np.diff(text_buffer(texts)[1]) - 3, 1)
            kept &= (filters.shares(texts) >= limits - 2 / np.sqrt(grams)[:, None]).any(axis=1)
        return kept

    return where_text(docs, accept)
