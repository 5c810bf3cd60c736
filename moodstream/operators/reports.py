"""Analytics over stored posts.

Every report is an aggregation whose per-partition partial results are combined before the
shuffle, so a city or an author holding a large share of the posts costs one partial row
per partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.dates import MS_PER_HOUR, utc_day, utc_hour
from moodstream.functions.text import Dictionaries, emoji_counts, normalize, simple_lower
from moodstream.operators.common import top_k_per_group


def _created() -> Column:
    return F.col("tweet.created_at")


def _level() -> Column:
    return F.col("feeling.level")


def _mood_stats(level):
    return [
        F.count(F.lit(1)).alias("posts"),
        F.sum(level).cast("bigint").alias("level_sum"),
    ]


def daily_city_mood(posts: DataFrame) -> DataFrame:
    """Per city and UTC day: posts, level sum and mean, positive/negative/neutral counts."""
    dated = posts.where(_created() != 0).withColumn("day", utc_day(_created()))
    agg = dated.groupBy("city", "day").agg(
        *_mood_stats(_level()),
        F.count_if(_level() > 0).alias("positive"),
        F.count_if(_level() < 0).alias("negative"),
        F.count_if(_level() == 0).alias("neutral"),
    )
    return agg.select(
        "city", "day", "posts", "level_sum", (F.col("level_sum") / F.col("posts")).alias("mean_level"),
        "positive", "negative", "neutral",
    )


def hourly_mood_profile(posts: DataFrame) -> DataFrame:
    """Per city and UTC hour of day, pooled over all days."""
    hourly = posts.where(_created() != 0).withColumn("hour", utc_hour(_created()))
    agg = hourly.groupBy("city", "hour").agg(*_mood_stats(_level()))
    return agg.select("city", "hour", "posts", "level_sum", (F.col("level_sum") / F.col("posts")).alias("mean_level"))


def mood_by_language(posts: DataFrame) -> DataFrame:
    """Per city and declared post language (``unknown`` when missing or null)."""
    lang = F.coalesce(F.col("origin.lang"), F.lit("unknown"))
    return posts.withColumn("lang", lang).groupBy("city", "lang").agg(*_mood_stats(_level()))


def author_activity_top(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most stored posts per city, ties to the lower user id."""
    authors = (
        posts.where(F.col("user.id") != 0)
        .groupBy("city", F.col("user.id").alias("user_id"))
        .agg(
            *_mood_stats(_level()),
            F.max_by(F.col("user.screen_name"), F.col("id")).alias("screen_name"),
        )
    )
    ranked = top_k_per_group(
        authors, ["city"], [F.col("posts").desc(), F.col("user_id").asc()], k, spread_by=["user_id"]
    )
    return ranked.select("city", F.col("rank").cast("int"), "user_id", "screen_name", "posts", "level_sum")


def mood_extremes(by_bucket: DataFrame) -> DataFrame:
    """Per city, the windows with the highest and the lowest level sum, ties to the earliest."""
    ms = F.unix_millis("bucket")
    agg = by_bucket.groupBy("city").agg(
        F.max_by(F.struct("bucket", "level"), F.struct(F.col("level"), -ms)).alias("best"),
        F.min_by(F.struct("bucket", "level"), F.struct(F.col("level"), ms)).alias("worst"),
    )
    return agg.select(
        "city",
        F.col("best.bucket").alias("best_bucket"),
        F.col("best.level").alias("best_level"),
        F.col("worst.bucket").alias("worst_bucket"),
        F.col("worst.level").alias("worst_level"),
    )


def approx_distinct_authors_daily(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per city and day: exact posts and an HLL estimate of distinct authors.

    The DataSketches HLL sketch keeps exact coupon lists for small days (so small counts
    come out exact) and about 0.8% relative error at ``lg_config_k`` 14.  Daily sketches can
    be kept and merged with ``hll_union_agg`` for long periods.
    """
    dated = posts.where((_created() != 0) & (F.col("user.id") != 0)).withColumn("day", utc_day(_created()))
    agg = dated.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.hll_sketch_agg(F.col("user.id"), lg_config_k).alias("sketch"),
    )
    return agg.select("city", "day", "posts", F.hll_sketch_estimate("sketch").alias("authors"))


def approx_level_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact post count and approximate median and 90th percentile of level.

    ``percentile_approx`` returns levels of actual posts whose rank is within n/accuracy of
    the exact rank.
    """
    agg = posts.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(_level(), [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("city", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def late_arrival_report(posts: DataFrame, late_ms: int = MS_PER_HOUR) -> DataFrame:
    """Per city and day of creation: posts, posts delivered over an hour late, worst lag."""
    created = _created()
    # A creation time beyond what microseconds can hold has no lag, but the post still counts.
    lag_us = F.try_subtract(F.unix_micros(F.col("origin.msg_ts")), F.try_multiply(created, F.lit(1000)))
    lag_s = F.try_subtract(lag_us, F.pmod(lag_us, F.lit(1_000_000))) / F.lit(1_000_000)
    dated = posts.where(created != 0).select(
        "city", utc_day(created).alias("day"), lag_us.alias("lag_us"), lag_s.cast("bigint").alias("lag_s")
    )
    return dated.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("lag_us") > late_ms * 1000).alias("late_posts"),
        F.max("lag_s").alias("max_lag_seconds"),
    )


def cross_city_posts(posts: DataFrame) -> DataFrame:
    """Ids stored under two or more cities, with the cities and whether the texts agree."""
    agg = posts.groupBy("id").agg(
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.count(F.lit(1)).alias("n"),
        (F.min("tweet.text") == F.max("tweet.text")).alias("same_text"),
    )
    return agg.where(F.col("n") >= 2).select(
        "id", "cities", F.size("cities").cast("bigint").alias("n_cities"), "same_text"
    )


def emoji_histogram(posts: DataFrame, scorer: Dictionaries) -> DataFrame:
    """(city, id, emoji, n): occurrences of each dictionary emoji per post; no shuffle."""
    counts = emoji_counts(scorer.emoji_list(F.col("tweet.text")))
    return posts.select("city", "id", F.inline(counts))


def top_emoji_by_city(histogram: DataFrame, k: int = 5) -> DataFrame:
    per_city = histogram.groupBy("city", "emoji").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )
    ranked = top_k_per_group(per_city, ["city"], [F.col("occurrences").desc(), F.col("emoji").asc()], k)
    return ranked.select("city", F.col("rank").cast("int"), "emoji", "occurrences", "posts")


def emoji_usage_by_city_day(posts: DataFrame, scorer: Dictionaries) -> DataFrame:
    dated = posts.where(_created() != 0).withColumn("day", utc_day(_created()))
    hist = dated.select("city", "day", F.inline(emoji_counts(scorer.emoji_list(F.col("tweet.text")))))
    return hist.groupBy("city", "day", "emoji").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("n").cast("bigint").alias("occurrences")
    )


def lexicon_coverage(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per city: posts, scored posts, decoded tokens and how many of them ``lexicon`` (word, value) knows.

    Tokens are counted per city and word before they meet the lexicon.  The first token of a post,
    which may be empty, also stands for the post itself.
    """
    tokens = posts.select("city", _level().alias("level"), F.posexplode_outer(F.split(F.col("feeling.text"), " ")).alias("pos", "word"))
    first = F.coalesce("pos", F.lit(0)) == 0
    counted = tokens.groupBy("city", "word").agg(
        F.count_if(first).alias("posts"), F.count_if(first & (F.col("level") != 0)).alias("scored_posts"), F.count_if(F.col("word") != "").alias("tokens")
    )
    known = counted.join(lexicon, "word", "left")
    sums = {
        "posts": F.col("posts"),
        "scored_posts": F.col("scored_posts"),
        "tokens": F.col("tokens"),
        "matched": F.when(F.col("value").isNotNull(), F.col("tokens")),
        "positive": F.when(F.col("value") > 0, F.col("tokens")),
        "negative": F.when(F.col("value") < 0, F.col("tokens")),
    }
    return known.groupBy("city").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in sums.items()])


def hashtag_mood(posts: DataFrame) -> DataFrame:
    """Per city and hashtag (in lower case): the posts that carry it and their mood.

    Reads ``origin.hashtags``; a post counts once for a hashtag that it lists repeatedly.
    """
    tags = F.array_distinct(F.transform("origin.hashtags", simple_lower))
    tagged = posts.select("city", _level().alias("level"), F.explode(tags).alias("hashtag"))
    agg = tagged.groupBy("city", "hashtag").agg(*_mood_stats(F.col("level")))
    return agg.withColumn("mean_level", F.col("level_sum") / F.col("posts"))


def lexicon_candidates(posts: DataFrame, known: DataFrame) -> DataFrame:
    """Words of the posts that ``known`` (word) lacks, with the number and mood of the posts that use them.

    Each post counts once for a word.  Words are counted before they meet the lexicon, so a very
    common word reaches the join as one row.
    """
    words = F.array_distinct(F.split(normalize(F.col("tweet.text")), " "))
    used = posts.select(_level().alias("level"), F.explode(words).alias("word")).where(F.col("word") != "")
    counted = used.groupBy("word").agg(*_mood_stats(F.col("level"))).join(known, "word", "left_anti")
    return counted.withColumn("mean_level", F.col("level_sum") / F.col("posts"))
