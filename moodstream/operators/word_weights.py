"""Weights for words that a lexicon lacks, from the words around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import normalize
from moodstream.session import cut_lineage, remove_folder, run_folder


def word_neighbours(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All words (word) of the posts, and how often two different ones stand side by side (word, other, n), both ways."""
    words = F.filter(F.split(normalize(F.col("tweet.text")), " "), lambda x: x != "")
    texts = posts.select(words.alias("words"))
    after = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    side_by_side = texts.select(F.explode(F.arrays_zip(F.col("words").alias("word"), after.alias("other"))).alias("p")).select("p.*").toDF("word", "other")
    counted = side_by_side.where("word <> other").groupBy("word", "other").agg(F.count("*").alias("n"))
    both = counted.union(counted.select("other", "word", "n")).groupBy("word", "other").agg(F.sum("n").alias("n"))
    return texts.select(F.explode("words").alias("word")).distinct(), both


def lexicon_weights(posts: DataFrame, known: DataFrame, lexicon: DataFrame, precision: float = 0.0005) -> DataFrame:
    """(word, neighbours, weight) for every word of the posts that ``known`` (word) lacks.

    A word of the lexicon weighs what ``lexicon`` (word, value) says, 0 if it says nothing.  Any other word weighs
    half the mean of its neighbours, each counted as often as they stand side by side, and 0 without neighbours.

    The weights are found in steps, starting at 0.  Each step at least halves the distance to the solution, so
    once no weight changes by more than ``precision``, none is further than that from it.  Posts are counted into pairs of words
    once; the steps read those, and each is written to the shared folder.
    """
    spark = posts.sparkSession
    words, pairs = word_neighbours(posts)
    words = cut_lineage(words.join(known, "word", "left_anti"), spark, "lexicon_weights", "words")
    pairs = cut_lineage(pairs.join(words, "word", "left_semi"), spark, "lexicon_weights", "pairs")
    totals = pairs.groupBy("word").agg(F.sum("n").alias("neighbours"))
    given = known.distinct().join(lexicon, "word").select(F.col("word").alias("other"), "value")
    fixed = pairs.join(given, "other").groupBy("word").agg(F.sum(F.col("n") * F.col("value")).alias("fixed"))
    base = words.join(totals, "word", "left").join(fixed, "word", "left").fillna(0, ["neighbours", "fixed"])
    base = cut_lineage(base, spark, "lexicon_weights", "base")
    open_pairs = cut_lineage(pairs.join(words.toDF("other"), "other", "left_semi"), spark, "lexicon_weights", "open_pairs")

    current, before = base.select("word", F.lit(0.0).alias("weight")), None
    while True:
        around = open_pairs.join(current.toDF("other", "other_weight"), "other").groupBy("word").agg(F.sum(F.col("n") * F.col("other_weight")).alias("around"))
        mean = (F.col("fixed") + F.coalesce("around", F.lit(0.0))) / F.col("neighbours")
        new = base.join(around, "word", "left").join(current.toDF("word", "last"), "word")
        path = run_folder(spark, "lexicon_weights-step")
        new.select("word", F.when(F.col("neighbours") > 0, mean / 2).otherwise(0.0).alias("weight"), "last").write.parquet(path)
        new = spark.read.parquet(path)
        change = new.agg(F.max(F.abs(F.col("weight") - F.col("last")))).first()[0]
        if before:
            remove_folder(spark, before)
        current, before = new.drop("last"), path
        if not change or change <= precision:
            return base.join(current, "word").select("word", "neighbours", "weight")
