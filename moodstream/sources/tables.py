"""Readers of the input tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``; its schema comes from the
Parquet footer, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def topic_messages(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Routed messages; ``topics`` keeps only those topics (pushed into the Parquet scan)."""
    df = spark.read.parquet(table_path(data_dir, "topic_messages"))
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, offset); exported copies are identical rows."""
    return messages.dropDuplicates(["topic", "kafka_partition", "offset"])
