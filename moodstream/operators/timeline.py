"""Mood over time.

The timeline sums post mood levels per city in five-minute windows aligned to the epoch:
a sum, not a mean, and a window exists only when at least one post falls in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodstream.operators.common import global_row_number
from moodstream.functions.dates import FIVE_MINUTES_MS, MS_PER_HOUR, bucket_start, floor_to, ms_to_timestamp, utc_wall_clock
from moodstream.schema import CITIES


def bucketed(posts: DataFrame, ms: Column, level: Column, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """(bucket, city, level) rows from any frame of posts."""
    return posts.select(bucket_start(ms, width_ms).alias("bucket"), F.col("city"), level.alias("level"))


def stored_bucketed(stored: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    return bucketed(stored, F.col("tweet.created_at"), F.col("feeling.level"), width_ms)


def level_bucketed(levels: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """(bucket, city, level) rows from (city, created_at, level) stored levels."""
    return bucketed(levels, F.col("created_at"), F.col("level"), width_ms)


def mood_by_bucket(rows: DataFrame) -> DataFrame:
    """(bucket, city, level, posts): level sums and post counts per window and city."""
    return rows.groupBy("bucket", "city").agg(
        F.sum("level").cast("bigint").alias("level"), F.count(F.lit(1)).alias("posts")
    )


def mood_timeline(rows: DataFrame, cities=CITIES) -> DataFrame:
    """(bucket, <city>...): one row per window, one summed column per city, 0 when absent.

    Written as one aggregation of conditional sums, so Spark combines partial sums on each
    partition before the single shuffle on the window.
    """
    sums = [
        F.coalesce(F.sum(F.when(F.col("city") == c, F.col("level"))), F.lit(0)).cast("bigint").alias(c)
        for c in cities
    ]
    return rows.groupBy("bucket").agg(*sums)





def align_series(store: DataFrame, topics: DataFrame) -> DataFrame:
    """Two histories of mood side by side: (bucket, city, store_level, store_rows, topic_level, topic_posts).

    ``store`` holds (bucket, city, level) rows of the old store, ``topics`` the output of
    :func:`mood_by_bucket`.  A window that only one side has is kept, with 0 for the other.
    Both sides are stacked and summed once, so neither can multiply the other's rows.
    """
    zero = F.lit(0).cast("bigint")
    stacked = store.select(
        "bucket", "city", F.col("level").alias("store_level"), F.lit(1).cast("bigint").alias("store_rows"),
        zero.alias("topic_level"), zero.alias("topic_posts"),
    ).unionByName(topics.select(
        "bucket", "city", zero.alias("store_level"), zero.alias("store_rows"),
        F.col("level").alias("topic_level"), F.col("posts").alias("topic_posts"),
    ))
    counts = ("store_level", "store_rows", "topic_level", "topic_posts")
    return stacked.groupBy("bucket", "city").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def post_mood_context(levels: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """(city, id, level, bucket_before, mood_before): each post beside its city's mood in the last window before it.

    ``levels`` holds (city, id, created_at, level) of the stored posts and is read twice; write it first.  The window that
    a post falls in hasn't ended when it is posted, so all posts of a window share the one before.  Windows
    are put in order, not posts: a city has at most one for every ``width_ms``.  Posts without a date are
    left out, and so is the window at the epoch as a predecessor, where they would fall.
    """
    start = floor_to(F.col("created_at"), width_ms).alias("start")
    windows = levels.groupBy("city", start).agg(F.sum("level").cast("bigint").alias("mood"))
    dated = F.when(F.col("start") != 0, F.struct("start", "mood"))
    earlier = Window.partitionBy("city").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = windows.select("city", "start", F.last(dated, ignorenulls=True).over(earlier).alias("before"))
    posts = levels.where("created_at <> 0").select("city", "id", "level", start)
    return posts.join(before, ["city", "start"]).select(
        "city", "id", "level", ms_to_timestamp(F.col("before.start")).alias("bucket_before"), F.col("before.mood").alias("mood_before")
    )


def hourly_ticker(by_bucket: DataFrame) -> DataFrame:
    """Each city's mood by UTC hour like a share price: open, high, low, close and change.

    Open and close are the levels of the hour's first and last window in the output of
    :func:`mood_by_bucket`.  ``change`` compares the close with that of the city's last earlier hour
    with posts, and is NULL for its first.  The window function sees one row per city and hour.
    Windows whose start no timestamp can hold belong to no hour and are left out.
    """
    hours = by_bucket.where(F.col("bucket").isNotNull()).groupBy(
        "city", bucket_start(F.unix_millis("bucket"), MS_PER_HOUR).alias("hour")
    ).agg(
        F.min_by("level", "bucket").alias("open"),
        F.max("level").alias("high"),
        F.min("level").alias("low"),
        F.max_by("level", "bucket").alias("close"),
        F.sum("posts").cast("bigint").alias("posts"),
    )
    before = F.lag("close").over(Window.partitionBy("city").orderBy("hour"))
    return hours.select("city", "hour", "open", "high", "low", "close", (F.col("close") - before).alias("change"), "posts")


def report_lines(timeline: DataFrame, cities=CITIES) -> DataFrame:
    """(line_no, line): a tab-separated report with a header, in bucket order.

    Dates are printed like ``Sun Mar 01 07:35:00 UTC 2026`` in UTC.  Line numbers come
    from a global sort, which Spark performs as a range-partitioned distributed sort.
    """
    date = F.date_format(utc_wall_clock(F.col("bucket")), "EEE MMM dd HH:mm:ss 'UTC' yyyy")
    body = timeline.select(
        F.col("bucket"),
        F.concat_ws("\t", date, *[F.col(c).cast("string") for c in cities]).alias("line"),
    )
    numbered = global_row_number(body, ["bucket"], "line_no").withColumn("line_no", F.col("line_no") + 1)
    header = timeline.sparkSession.range(1).select(
        F.lit(1).cast("bigint").alias("line_no"), F.lit("\t".join(("Date",) + tuple(cities))).alias("line")
    )
    return header.unionByName(numbered.select(F.col("line_no").cast("bigint"), "line"))
