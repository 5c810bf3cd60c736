"""The named jobs of this package: each takes (spark, data_dir) and returns its whole result.

``data_dir`` holds the tables documents, labels, pages and embeddings as ``<name>.parquet``.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.bpe import round_trip_digests
from moodstream.llm.html_text import extract_text
from moodstream.llm.language import learn_languages, predict_languages
from moodstream.llm.merkle import fingerprints
from moodstream.llm.mixing import mix_sources, words_taken
from moodstream.llm.packing import pack_documents
from moodstream.llm.sampling import fold
from moodstream.llm.shingles import similar_documents
from moodstream.llm.spans import repeated_passages
from moodstream.llm.tokens import token_counts
from moodstream.llm.toxicity import learn_toxicity, score_toxicity
from moodstream.llm.vectors import near_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(file: str) -> str:
    """The path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to plan a training budget; flags those over 1,024 tokens."""
    return token_counts(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out, to measure the scores against."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    learning = F.coalesce(~held_out, F.lit(False))
    scores = score_toxicity(docs, learn_toxicity(docs.where(learning), labels.where(learning)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document, decodes it again and gives digests of both, to compare tokenizer versions."""
    return round_trip_digests(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of 0.9 or more, and the one to keep of each."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document, and how much of one survives an edit."""
    return fingerprints(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the labelled ones is held out of learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere too."""
    found = repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", "passages")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a training mix takes whose sources weigh 1, 2, 3, 1, 2, ... in the order of their names."""
    docs = _table(spark, data_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = docs.select("source").distinct().withColumn("weight", place % 3 + 1)
    return words_taken(*mix_sources(docs, weights)).select("doc_id", "size", "source_size", "target", "taken")
