"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so the unlabelled texts hold toxic ones too.  The risk of
calling harmless texts toxic is therefore estimated as the risk on all texts less the part that
toxic texts contribute, by their known share; it is kept from falling below zero, which would
only reward learning the sample by heart (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import NON_ALPHANUMERIC, Words, byte_slices, mix
from moodstream.llm.filtering import where_text
from moodstream.llm.sampling import in_sample

_BITS = 20
_MOST_FEATURES = 2_000


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two hashed numbers for every word, in lower case and without signs, and where each text's numbers start.

    One stands for the word, one for its first four bytes, which the inflected forms of a word share.
    """
    found = Words(texts, lower=True, separators=NON_ALPHANUMERIC)
    stems = found.hashes.copy()
    long = np.flatnonzero(found.ends - found.starts >= 4)
    stems[long] = 0
    for i in range(4):
        letters = found.data[found.starts[long] + i]
        stems[long] = stems[long] << np.uint64(8) | np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    stems[long] = mix(stems[long] * np.uint64(0x9E3779B97F4A7C15))
    numbers = np.stack([found.hashes, stems], 1).ravel() >> np.uint64(64 - _BITS)
    return numbers.astype(np.int32), 2 * found.bounds


@dataclass
class ToxicityModel:
    """A logistic model over which words and word beginnings a text has: a weight for each, and an offset."""

    weights: np.ndarray
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, bounds = _features(texts)
        telling = np.flatnonzero(self.weights[words])
        text = np.searchsorted(bounds, telling, side="right") - 1
        once = np.unique(text.astype(np.int64) << _BITS | words[telling])
        total = np.bincount(once >> _BITS, self.weights[once & (1 << _BITS) - 1], minlength=len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.offset, -30, 30)))


def fit_toxicity(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 600) -> ToxicityModel:
    """Fits the model to the distinct hashed words of toxic and of unlabelled texts.

    ``prior`` is the share of toxic texts among all.  Only words that toxic texts use clearly
    more often, and that stand in toxic texts at least half the time, take part.
    """
    weights = np.zeros(1 << _BITS)
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel(weights, base)
    n_toxic, n_all = len(toxic), len(unlabelled)
    in_toxic = np.bincount(np.concatenate(toxic), minlength=1 << _BITS)
    in_all = np.bincount(np.concatenate(unlabelled), minlength=1 << _BITS)
    expected = (in_all + in_toxic + 1) / (n_all + n_toxic + 1)
    surplus = (in_toxic / n_toxic - in_all / n_all) / np.sqrt(expected * (1 - expected).clip(1e-9) * (1 / n_toxic + 1 / n_all))
    surplus[in_toxic < max(3, n_toxic / 200)] = 0
    surplus[prior * in_toxic / n_toxic < 0.5 * in_all / n_all] = 0
    chosen = np.argsort(-surplus)[:_MOST_FEATURES]
    chosen = chosen[surplus[chosen] > 4]
    column = np.full(1 << _BITS, -1)
    column[chosen] = np.arange(len(chosen))

    def table(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.repeat(np.arange(len(texts)), [len(x) for x in texts]), column[np.concatenate(texts)]
        return rows[columns >= 0], columns[columns >= 0]

    (toxic_rows, toxic_columns), (rows, columns) = table(toxic), table(unlabelled)
    x = np.zeros(len(chosen) + 1)
    x[-1] = base
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        p_toxic = 1 / (1 + np.exp(-np.bincount(toxic_rows, x[toxic_columns], n_toxic) - x[-1]))
        p_all = 1 / (1 + np.exp(-np.bincount(rows, x[columns], n_all) - x[-1]))

        def gradient(on_toxic: np.ndarray, on_all: np.ndarray) -> np.ndarray:
            by_word = np.bincount(toxic_columns, on_toxic[toxic_rows], len(chosen)) + np.bincount(columns, on_all[rows], len(chosen))
            return np.r_[by_word, on_toxic.sum() + on_all.sum()]

        harmless = -np.log1p(-p_all.clip(max=1 - 1e-12)).mean() + prior * np.log1p(-p_toxic.clip(max=1 - 1e-12)).mean()
        as_harmless = gradient(-prior * p_toxic / n_toxic, p_all / n_all)
        if harmless >= 0:
            slope = as_harmless + gradient(-prior * (1 - p_toxic) / n_toxic, np.zeros(n_all))
        else:
            slope = -as_harmless
        slope[:-1] += 1e-4 * x[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        x -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = x[:-1]
    return ToxicityModel(weights, float(x[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 4_000, most_unlabelled: int = 12_000) -> ToxicityModel:
    """Fits a model to about ``most_toxic`` texts labelled toxic and ``most_unlabelled`` of all texts.

    ``labels`` has doc_id and toxic (1 or 0).  Its zeros only serve to know the share of toxic
    texts; no text is used as a harmless example.  Equal texts count once.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max((n_toxic + 0.5) / (n_known + 1), 1e-4), 0.9)
    toxic = known.where("toxic = 1").where(in_sample("doc_id", n_toxic, most_toxic)).select("doc_id").distinct()
    texts = docs.where("text is not null").select("doc_id", "text")
    unlabelled = texts.where(in_sample("doc_id", docs.count(), most_unlabelled))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            words, bounds = _features(batch.column("text"))
            packed = [np.unique(words[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["words"])

    def gathered(rows: DataFrame) -> list[np.ndarray]:
        table = rows.select("text").mapInArrow(distinct_words, "words binary").distinct().toArrow()
        return [np.frombuffer(x, np.int32) for x in table.column("words").to_pylist()]

    return fit_toxicity(gathered(texts.join(F.broadcast(toxic), "doc_id")), gathered(unlabelled), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """How likely each whole text is toxic: doc_id and score (0 to 1), one row per input row.

    Null and empty texts have the score of a text without any telling word.  Only doc_id and text
    are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return where_text(docs, lambda texts: shared.value.scores(texts) < threshold)
