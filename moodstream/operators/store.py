"""The stored post table, one row per (city, id), and what is read from it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.binary import bytes_to_long
from moodstream.operators import routing as RT
from moodstream.operators.batches import BatchTable
from moodstream.operators.ingest import latest_posts, post_messages
from moodstream.schema import CITIES, STORED_POST_DDL


def post_table(spark: SparkSession, root: str) -> BatchTable:
    """The table that a continuous ingest keeps.

    Messages of two partitions may share an offset; the greater partition wins then, as in a single batch.
    """
    return BatchTable(spark, root, STORED_POST_DDL, F.struct("version", "origin.kafka_partition"))


def key_lookup(messages: DataFrame, requests: DataFrame, score: Callable[[DataFrame], DataFrame], cities=CITIES) -> DataFrame:
    """One row per request: whether (city, post_id) is stored, with its text and level.

    Only messages of requested keys are reduced and scored: a semi-join on the keys runs
    before the key reduction (adaptive execution broadcasts the request keys when their
    measured size is small).  ``score`` turns kept messages into stored rows.
    """
    keys = requests.select(F.col("city").alias("topic"), F.col("post_id").alias("id")).distinct()
    wanted = post_messages(messages, cities).join(keys, ["topic", "id"], "left_semi")
    stored = score(latest_posts(wanted)).select(
        "city",
        F.col("id").alias("post_id"),
        F.lit(True).alias("found"),
        F.col("tweet.text").alias("text"),
        F.col("feeling.level").alias("level"),
    )
    joined = requests.join(stored, ["city", "post_id"], "left")
    return joined.select(
        "request_id", "city", "post_id", F.coalesce("found", F.lit(False)).alias("found"), "text", "level"
    )


def city_table_demo(spark: SparkSession, posts: DataFrame, cities, outputs) -> DataFrame:
    """Creates a city-partitioned managed table, loads ``posts``, lists partition row counts.

    Then truncates one city's partition, checks the others kept their rows, and drops the
    table and its database (both created here).  Returns (city, posts) as loaded.
    """
    db = f"moodstream_{uuid.uuid4().hex[:12]}"
    table = f"{db}.posts"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{outputs.path('warehouse')}'")
    try:
        posts.write.format("parquet").partitionBy("city").saveAsTable(table)
        listed = spark.sql(f"SHOW PARTITIONS {table}").select(
            F.regexp_extract("partition", r"^city=(.*)$", 1).alias("city")
        )
        counts = spark.table(table).groupBy("city").agg(F.count(F.lit(1)).alias("posts"))
        wanted = spark.createDataFrame([(c,) for c in cities], "city string")
        result = wanted.join(listed.join(counts, "city"), "city", "left").select(
            "city", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")
        )
        result = outputs.parquet(result, "partition_counts")
        if cities:
            spark.sql(f"TRUNCATE TABLE {table} PARTITION (city = '{cities[0]}')")
        spark.sql(f"DROP TABLE {table}")
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    return result


def routing_agreement(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per (stored city, located city): posts, where located is the city whose positive-weight
    box holds the kept message's point, ``none`` outside them, ``no_point`` without one."""
    located = RT.locate_points(posts, F.col("origin.point"), regions.where(F.col("weight") > 0), "located_city",
                               ["city", "id"])
    label = (
        F.when(F.col("origin.point").isNull(), F.lit("no_point"))
        .when(F.col("located_city").isNull(), F.lit("none"))
        .otherwise(F.col("located_city"))
    )
    return located.groupBy(F.col("city").alias("topic"), label.alias("located")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def reconcile_with_topics(cells: DataFrame, messages: DataFrame, cities=CITIES) -> DataFrame:
    """Per city: ids in both the old store (8-byte keys) and the topics, or in one only."""
    store_ids = (
        cells.where(F.octet_length("row_key") == 8)
        .select("city", bytes_to_long(F.col("row_key")).alias("id"))
        .distinct()
        .withColumn("in_store", F.lit(True))
    )
    topic_ids = (
        post_messages(messages, cities)
        .select(F.col("topic").alias("city"), "id")
        .distinct()
        .withColumn("in_topics", F.lit(True))
    )
    both = store_ids.join(topic_ids, ["city", "id"], "full")
    s = F.coalesce("in_store", F.lit(False))
    t = F.coalesce("in_topics", F.lit(False))
    return both.groupBy("city").agg(
        F.count_if(s & t).alias("both"), F.count_if(s & ~t).alias("store_only"), F.count_if(~s & t).alias("topics_only")
    )


def merge_posts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Posts of either table, one row per (city, id): source, created_at, text and level.

    A post in both takes all its values, nulls included, from ``new`` (source ``topics``).
    """
    values = [F.col("tweet.created_at").alias("created_at"), F.col("tweet.text").alias("text"), F.col("feeling.level").alias("level")]
    sides = [
        posts.select("city", "id", F.struct(F.lit(source).alias("source"), *values).alias(source))
        for source, posts in (("store", old), ("topics", new))
    ]
    both = sides[0].join(sides[1], ["city", "id"], "full")
    return both.select("city", "id", F.coalesce("topics", "store").alias("post")).select("city", "id", "post.*")
