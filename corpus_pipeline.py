"""From raw documents to training sequences: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs`` with all its
columns; the last returns where each document stands in the training sequences.  ``run`` writes
every stage's result before the next reads it, and then removes the one before.

Texts may be null, empty or of any length, rows and ids may repeat, and docs may have further columns.
Null and empty texts go in the first stage; a stage without rows returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.jobs import vocabulary
from moodstream.llm.language import in_known_language, learn_languages, least_scores, ngram_counts
from moodstream.llm.packing import pack_documents
from moodstream.llm.shingles import without_similar
from moodstream.llm.spans import without_repeated_passages
from moodstream.llm.toxicity import learn_toxicity, without_toxic
from moodstream.session import remove_folder, run_folder, scratch_folders, small_arrow_batches


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any text in a language; the others keep the lang they came with."""
    small_arrow_batches(spark)
    counts = ngram_counts(docs)
    return in_known_language(docs, learn_languages(docs, counts), least_scores(docs, counts))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are more likely than not toxic by a clear margin (a score of 0.7 or more)."""
    small_arrow_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return without_toxic(docs, learn_toxicity(docs, labels), threshold=0.7)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near copies."""
    small_arrow_batches(spark)
    return without_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more that still occur at several places; every document stays."""
    small_arrow_batches(spark)
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into sequences of 1,024 tokens."""
    small_arrow_batches(spark)
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        folder = run_folder(spark, f"corpus_pipeline-{name}")
        with scratch_folders(spark):
            stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_folder(spark, before)
        before = folder
    return docs
