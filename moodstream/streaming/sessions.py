"""Author sessions, kept up to date while messages stream in.

The stream keeps the latest version of every post in Spark's checkpointed state and writes what each
micro-batch changed.  Sessions are put together from those posts when they are read, so late and edited posts
extend, join or split them like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.functions.dates import floor_to, ms_to_timestamp
from moodstream.functions.text import Dictionaries
from moodstream.operators.batches import BatchTable
from moodstream.operators.feeling import levels_by_join
from moodstream.operators.ingest import _coerced_long
from moodstream.schema import CITIES
from moodstream.streaming.mood import scored_post_versions

LONGEST_PAUSE_MS = 30 * 60 * 1000
_DDL = "city STRING, id BIGINT, offset BIGINT, kafka_partition INT, created_ms BIGINT, user_id BIGINT, level BIGINT"


def authored_table(spark: SparkSession, root: str) -> BatchTable:
    """Author, time and level of every version of a post that the stream wrote."""
    return BatchTable(spark, root, _DDL, F.struct("offset", "kafka_partition"))


def start_sessions(messages: DataFrame, scorer: Dictionaries, table_root: str, checkpoint: str,
                   cities=CITIES, available_now: bool = True, lexicon: DataFrame | None = None):
    """Starts writing the posts that each micro-batch brings or changes, with their authors."""
    user_id = _coerced_long(J.stored_text(F.col("v"), "$.user.id")).alias("user_id")
    versions = scored_post_versions(messages, scorer, cities, more=[user_id])
    values = ("offset", "kafka_partition", "created_ms", "user_id", "level" if lexicon is None else "decoded")
    latest = versions.groupBy("city", "id").agg(F.max_by(F.struct(*values), F.struct("offset", "kafka_partition")).alias("m")).select("city", "id", "m.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        if lexicon is not None:
            batch = batch.join(levels_by_join(batch, ["city", "id"], "decoded", lexicon), ["city", "id"], "left").fillna(0, ["level"])
        authored_table(batch.sparkSession, table_root).write(batch.drop("decoded"), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def author_sessions(posts: DataFrame, pause_ms: int = LONGEST_PAUSE_MS) -> DataFrame:
    """(city, user_id, session_start, session_end, posts, level_sum): runs of posts with no longer pause than ``pause_ms``.

    ``posts`` holds (city, user_id, created_ms, level); posts without a date or author are left out.  Posts of one
    author within the same stretch of ``pause_ms`` always share a session, so they are summed up first.  What must be put in
    order is then bounded by time, not by how much an author posts.
    """
    author, pause = ["city", "user_id"], F.lit(pause_ms)
    stretch = floor_to(F.col("created_ms"), pause_ms).alias("stretch")
    sums = posts.where("created_ms <> 0 and user_id <> 0").groupBy(*author, stretch).agg(
        F.min("created_ms").alias("first"), F.max("created_ms").alias("last"), F.count("*").alias("posts"), F.sum("level").alias("level_sum")
    )
    order = Window.partitionBy(*author).orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True)).cast("int")
    sessions = sums.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order)).groupBy(*author, "session")
    return sessions.agg(
        ms_to_timestamp(F.min("first")).alias("session_start"),
        ms_to_timestamp(F.max("last")).alias("session_end"),
        F.sum("posts").alias("posts"),
        F.sum("level_sum").alias("level_sum"),
    ).drop("session")
