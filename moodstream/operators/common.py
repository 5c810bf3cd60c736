"""Distributed building blocks shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodstream.session import cut_lineage


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds expensive columns that are computed exactly once per row.

    Catalyst pushes filters below the projection that defines the columns they test, and
    in doing so substitutes each column's defining expression into the filter, once per
    use.  For a JSON parse used by a dozen later tests that multiplies the parse.  Columns
    produced by a generator are opaque to that rewrite, so the expressions are evaluated
    inside ``inline(array(struct(...)))``, which yields exactly one row per input row.
    """
    gen = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    return df.select("*", gen)


def global_row_number(df: DataFrame, order_by: list, name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """Adds 1-based row numbers in ``order_by`` order without moving all rows to one task.

    Rows are range-partitioned and sorted on the order columns, numbered within their
    partition, and shifted by the row counts of the partitions before them.  Only one
    count per partition (a table as small as the partition count) is broadcast.

    Range bounds come from a sample of the input, and an input computed by a shuffle may
    present its rows in another order each time it is evaluated.  The locally numbered rows
    are therefore written once under the shared checkpoint folder, and both the counts and
    the final numbers are taken from that one copy.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id())
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    local = cut_lineage(numbered, spark, "row_numbers", "numbered")
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before")
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_before")
    )


def top_k_per_group(df: DataFrame, group_by: list, order_by: list, k: int, rank_name: str = "rank",
                    spread_by=None, spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, ranked 1..k.

    A group may hold a large share of all rows, so ranking happens twice: first within
    ``spread`` hash slices of each group (by ``spread_by``), keeping k rows per slice, then
    over the at most ``spread * k`` survivors of each group.  The global top k is always
    among the slice winners, so the result is exact.
    """
    if spread_by is not None and spread > 1:
        slice_col = F.pmod(F.xxhash64(*spread_by), F.lit(spread))
        first = Window.partitionBy(*group_by, slice_col).orderBy(*order_by)
        df = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
