"""Authors ranked by who replies to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.json import long_text
from moodstream.session import remove_folder, run_folder

_PASSED_ON = 0.85


def followers(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All authors (user_id), and who follows whom (follower, followed) by replying to a stored post.

    ``posts`` are stored posts with user.id and tweet.in_reply_to_status_id.  Several replies to one author count
    once, replies to oneself don't count.
    """
    authored = posts.where("user.id <> 0").select("id", F.col("user.id").alias("user_id"), long_text(F.col("tweet.in_reply_to_status_id")).alias("reply_to"))
    owners = authored.select(F.col("id").alias("reply_to"), F.col("user_id").alias("followed")).distinct()
    replies = authored.where("reply_to <> 0").select(F.col("user_id").alias("follower"), "reply_to").distinct()
    links = replies.join(owners, "reply_to").where("follower <> followed").select("follower", "followed").distinct()
    return authored.select("user_id").distinct(), links


def author_influence(posts: DataFrame, precision: float = 1e-9, most_steps: int = 200) -> DataFrame:
    """(user_id, influence, repliers): influence passes from an author to those whom they follow.

    Everyone has a small influence of their own and shares the greater part of what they receive among the authors
    they follow, or among all authors if they follow nobody.  It averages 1.

    What is shared among all is the same for everyone, so it only scales the result; the steps spread a
    unit from each author along the links, and stop once nothing changes.  Reply chains without a circle are done
    after as many steps as the longest has links.  Each step is written to the shared folder.
    """
    spark = posts.sparkSession
    folder = run_folder(spark, "author_influence")
    authors, links = followers(posts)
    authors.write.parquet(f"{folder}/authors")
    links.withColumn("share", _PASSED_ON / F.count("*").over(Window.partitionBy("follower"))).write.parquet(f"{folder}/links")
    authors, links = spark.read.parquet(f"{folder}/authors"), spark.read.parquet(f"{folder}/links")
    followed = links.groupBy(F.col("followed").alias("user_id"))

    current, before = authors.withColumn("units", F.lit(1.0)), None
    for step in range(most_steps):
        received = links.join(current, links.follower == current.user_id).groupBy("followed").agg(F.sum(F.col("share") * F.col("units")).alias("received"))
        new = current.join(received, current.user_id == received.followed, "left")
        new = new.select("user_id", (1 + F.coalesce("received", F.lit(0.0))).alias("units"), F.col("units").alias("before"))
        path = run_folder(spark, f"author_influence-step{step}")
        new.write.parquet(path)
        new = spark.read.parquet(path)
        change = new.agg(F.max(F.abs(F.col("units") - F.col("before")) / F.col("units"))).first()[0]
        if before:
            remove_folder(spark, before)
        current, before = new.drop("before"), path
        if not change or change < precision:
            break
    idle = current.join(links.select(F.col("follower").alias("user_id")).distinct(), "user_id", "left_anti")
    everyone, unshared = current.count(), idle.agg(F.sum("units")).first()[0] or 0.0
    scale = (1 - _PASSED_ON) / (1 - _PASSED_ON * unshared / everyone) if everyone else 0.0
    repliers = followed.agg(F.count("*").alias("repliers"))
    return current.join(repliers, "user_id", "left").select("user_id", (F.col("units") * scale).alias("influence"), F.coalesce("repliers", F.lit(0)).alias("repliers"))
