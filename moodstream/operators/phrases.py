"""Phrases that many posts share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import normalize
from moodstream.operators.common import materialize
from moodstream.session import cut_lineage


def shared_phrases(posts: DataFrame, least_posts: int = 10) -> DataFrame:
    """(phrase, words, posts): runs of two or more words that at least ``least_posts`` posts contain.

    A phrase is left out if one that is a word longer contains it and is in as many posts.  ``posts`` holds
    tweet.text of the stored posts, a row each; a text without two words has no phrase.

    Nearly all phrases that posts share are short, so those of two and three words are counted for whole texts at once.  Only
    places where a shared phrase of three words stands are followed further.  The longer a phrase grows from one place
    in a text, the fewer posts contain it.  So the words added are doubled, for as long as the phrase is shared, and
    then only those spans of lengths are halved in which the number of posts changes.  A text of a thousand
    words takes some twenty steps.  All places where the same phrase stands are treated alike, so each step counts it
    whole.  Phrases of over three words are told apart by a 128-bit digest until the last step.
    """
    spark = posts.sparkSession
    words = F.filter(F.split(normalize(F.col("tweet.text")), " "), lambda x: x != "")
    texts = materialize(posts.select("tweet"), words=words).where(F.size("words") > 1)
    texts = cut_lineage(texts.select(F.monotonically_increasing_id().alias("post"), "words"), spark, "shared_phrases", "texts")

    def written(df: DataFrame) -> DataFrame:
        return cut_lineage(df, spark, "shared_phrases", "places")

    def phrase(at, length):
        return F.array_join(F.slice("words", at, length), " ")

    def extended(phrases, length: int):
        """All phrases of this length in a text, in order, from those that are a word shorter."""
        number = F.size("words") - (length - 1)
        return F.zip_with(F.slice(phrases, 1, number), F.slice("words", length, number), lambda x, y: F.concat(x, F.lit(" "), y))

    def digest(text):
        return F.unhex(F.md5(text))

    def counted(places: DataFrame, length) -> DataFrame:
        """Adds the digest of the phrase of this length at each place and its posts; 0 if too few, or past the text's end."""
        found = places.join(texts, "post").withColumn("fits", F.col("at") + length - 1 <= F.size("words"))
        found = found.withColumn("longer", F.when(F.col("fits"), digest(phrase(F.col("at"), length)))).drop("words")
        shared = found.where("fits").select("longer", "post").distinct().groupBy("longer").agg(F.count("*").alias("longer_posts"))
        return found.drop("fits").join(shared.where(F.col("longer_posts") >= least_posts), "longer", "left").fillna(0, ["longer_posts"])

    def changing(spans: DataFrame) -> DataFrame:
        """Spans whose shorter phrase is, somewhere, in more posts than the longer one."""
        some = spans.where("longer_posts < posts").select("phrase").distinct()
        return spans.join(some, "phrase", "left_semi")

    # A text names each of its phrases once, so that they can be counted before they are shuffled.
    of_two = materialize(texts, of_two=extended("words", 2))
    short = of_two.select(F.explode(F.array_distinct(F.concat("of_two", extended("of_two", 3)))).alias("phrase"))
    short = short.groupBy("phrase").agg(F.count("*").alias("posts")).where(F.col("posts") >= least_posts)
    short = written(short.select("phrase", F.size(F.split("phrase", " ")).cast("long").alias("words"), "posts"))
    pairs, triples = short.where("words = 2"), short.where("words = 3")

    # A span: the phrase of ``length`` words at a place, its posts, and the posts of the one that is ``width`` words longer.
    starts = of_two.select("post", F.posexplode(extended("of_two", 3)).alias("before", "phrase")).join(triples, "phrase")
    places = written(starts.select("post", (F.col("before") + 1).alias("at"), digest(F.col("phrase")).alias("phrase"), "posts"))
    shared = ["longer as phrase", "longer_posts as posts"]
    spans: dict[int, DataFrame] = {}
    length, width = 3, 1
    while not places.isEmpty():
        both = written(counted(places, F.lit(length + width)))
        spans[width] = changing(both.selectExpr("post", "at", f"{length} as length", "phrase", "posts", "longer_posts"))
        places = both.where("longer_posts > 0").selectExpr("post", "at", *shared)
        length, width = length + width, 2 * width
    if not spans:
        return pairs
    width //= 2
    open_spans = spans[width]
    while width > 1:
        width //= 2
        both = written(counted(open_spans.withColumnRenamed("longer_posts", "end_posts"), F.col("length") + width))
        lower = both.select("post", "at", "length", "phrase", "posts", "longer_posts")
        upper = both.where("longer_posts > 0").selectExpr("post", "at", f"length + {width} as length", *shared, "end_posts as longer_posts")
        open_spans = changing(lower.unionByName(upper)).unionByName(spans[width])

    # Phrases that no word after them keeps in as many posts, each read from one place where it stands.
    ends = open_spans.groupBy("phrase", "length", "posts").agg(
        F.max("longer_posts").alias("after"), F.min("post").alias("post"), F.min_by("at", "post").alias("at")
    )
    long = written(ends.where("after < posts").join(texts, "post").select(
        phrase(F.col("at"), F.col("length")).alias("phrase"), F.col("length").cast("long").alias("words"), "posts"
    ))
    # If a word before such a phrase keeps it in as many posts, the two together are such a phrase as well.
    inner = triples.unionByName(long).selectExpr("substring(phrase, instr(phrase, ' ') + 1) as phrase", "posts")
    inner = inner.unionByName(triples.selectExpr("substring_index(phrase, ' ', 2) as phrase", "posts"))
    return pairs.unionByName(long).join(inner, ["phrase", "posts"], "left_anti").select("phrase", "words", "posts")
