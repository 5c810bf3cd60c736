"""Mood levels from a lexicon too large to compile into the query plan.

Small lexicons become ``IN`` sets inside the scoring expression (see
``functions.text``).  A lexicon past that size is scored with a join instead: the
decoded text of each post is split into tokens, tokens are counted per post (so a word
repeated in one post crosses the shuffle once), joined to the (word, value) table and
summed back per post.  Spark broadcasts the lexicon when it is small enough and
otherwise sort-merge joins on the token, with adaptive execution splitting the tasks of
very common words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def levels_by_join(posts: DataFrame, keys: list, decoded: str, lexicon: DataFrame) -> DataFrame:
    """(keys..., level): the sum of lexicon values over the tokens of column ``decoded``.

    Only posts with at least one known token appear; ``lexicon`` is (word, value) with one
    row per word.  Key columns that it has too, such as a language, must match as well.
    """
    on = [*(k for k in keys if k in lexicon.columns), "word"]
    tokens = posts.select(*keys, F.explode(F.split(F.col(decoded), " ")).alias("word"))
    counted = tokens.where(F.col("word") != "").groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    weighted = counted.join(lexicon.select(*on, F.col("value").cast("bigint").alias("value")), on)
    return weighted.groupBy(*keys).agg(F.sum(F.col("n") * F.col("value")).cast("bigint").alias("level"))


def with_joined_level(posts: DataFrame, keys: list, lexicon: DataFrame, feeling: str = "feeling") -> DataFrame:
    """Replaces ``feeling.level`` by the lexicon sum over ``feeling.text``, 0 with no known token."""
    levels = levels_by_join(posts.select(*keys, F.col(f"{feeling}.text").alias("_decoded")), keys, "_decoded", lexicon)
    joined = posts.join(levels.withColumnRenamed("level", "_level"), keys, "left")
    level = F.coalesce(F.col("_level"), F.lit(0).cast("bigint"))
    return joined.withColumn(feeling, F.col(feeling).withField("level", level)).drop("_level")
