"""Mixing document sources to target weights, as a fair queue would serve them.

Every source is a queue of its documents in shuffled order, served again from the start when it
runs out.  A document's virtual finish time is the number of words that its source has sent by
then, divided by the source's target.  Sending all documents in the order of their finish times
keeps every source at its share at any moment, and cutting that order at the budget gives the mix.

Sums that run along an order (of a source, of the whole mix) are made in slices: one sum per slice
first, then the running sum inside each.  No task sorts more than a slice, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.session import cut_lineage

_WORD = r"[^\x20\x09-\x0D]+"
_SLICE_ROWS = 1 << 16
#: Fewer documents than this can be longer than 1 / _LONG of their source.
_LONG = 100


def word_count(text: str) -> Column:
    """Number of words, which white space parts; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Adds ``target``: the words to take from each source of (source, weight, source_size).

    All sizes together are shared out by weight.  No source gets more than ``most_repeats`` times its
    size; what it cannot take is shared among the others by their weights, until none is above.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    each, before = 0.0, None  # words for each unit of weight
    while each != before:
        full = most <= F.col("weight") * F.lit(each)
        size, taken, weight = sources.agg(F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        before, each = each, max(each, ((size or 0) - (taken or 0.0)) / weight) if weight else each
    return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(each)))


def _running_sum(rows: DataFrame, value: str, within: list[str], slice_: str, order: list[str], name: str) -> DataFrame:
    """Adds the sum of ``value`` over the row and all before it, by slice and then ``order``, in each group of ``within``."""
    sums = rows.groupBy(*within, slice_).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*within, slice_, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*within, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_within", F.sum(value).over(so_far)).join(before, [*within, slice_]).withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")


def measured_sources(docs: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a number for their row, their size and source number; and the sources with size and weight.

    ``weights`` has source and weight, one row for each source; null is a source too.  Sources without
    a weight have weight 0.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.monotonically_increasing_id().alias("row"))
    sized = cut_lineage(sized, spark, "mix_sources", "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.monotonically_increasing_id())
    given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = sources.join(given, sources.source.eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    return sized, cut_lineage(sources, spark, "mix_sources", "sources")


def mix_sources(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mixes all documents so that each source has its target share of the words.

    Returns two tables.  The documents: row (a number for the input row), doc_id, source, size (words),
    source_size and target (words of and wanted from its source).  The mix: row, size, repeat (0 for the
    first time the document is taken), finish (its virtual time) and position (words before it in the mix).
    The mix has as many words as all documents, less what the document at the cut would exceed.

    A queue starts with the documents that hold over 1 % of their source's words, the longest first, so that
    the cut seldom falls on one of them and sources come close to their targets; the others are shuffled.
    Documents longer than their source's whole target come last.

    ``docs`` has doc_id, text and source, ``weights`` source and weight.  Null and empty texts have size 0
    and null is a source like any other.  The order of a source depends on doc_id and size only, so the same documents
    always give the same mix; repeated rows are documents of their own.  Other columns are not read.
    """
    spark = docs.sparkSession
    sized, sources = measured_sources(docs, weights)
    targets = cut_lineage(source_targets(sources, most_repeats), spark, "mix_sources", "targets")
    named = sized.join(targets.withColumnRenamed("source", "_source"), sized.source.eqNullSafe(F.col("_source"))).drop("_source", "weight")

    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    slices = max(most_repeats * rows // _SLICE_ROWS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bits = slices.bit_length()  # the mix does not depend on the number of slices
    shuffled, long = F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("size") * _LONG > F.col("source_size")
    queued = named.where("size > 0 and target > 0").withColumn("_place", F.when(long, -F.col("size")).otherwise(shuffled))
    never = F.col("size") > F.col("target")
    queued = queued.withColumn("_slice", F.when(never, 1 << bits).when(long, -1).otherwise(F.shiftrightunsigned(shuffled, 64 - bits)))
    queued = _running_sum(queued, "size", ["number"], "_slice", ["_place", "doc_id", "row"], "sent")
    queued = cut_lineage(queued.select("row", "doc_id", "size", "number", "source_size", "target", "sent"), spark, "mix_sources", "queues")

    repeats = F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("repeat")
    finish = ((F.col("repeat") * F.col("source_size") + F.col("sent")) / F.col("target")).alias("finish")
    served = queued.select("*", repeats).select("row", "doc_id", "size", "number", "repeat", finish)
    served = served.withColumn("_slice", F.floor(F.col("finish") * F.lit(float(1 << bits))))
    # Queues progress evenly, so equal slices of virtual time hold about equally many words.
    by_time = served.groupBy("_slice").agg(F.sum("size").alias("_sum"))
    full = by_time.withColumn("_end", F.sum("_sum").over(Window.orderBy("_slice"))).where(F.col("_end") >= words).agg(F.min("_slice")).first()[0]
    if full is not None:
        served = served.where(F.col("_slice") <= full)
    mix = _running_sum(served, "size", [], "_slice", ["finish", "number", "doc_id", "row"], "_end").where(F.col("_end") <= words)
    mix = mix.select("row", "size", "repeat", "finish", (F.col("_end") - F.col("size")).alias("position"))
    return named.select("row", "doc_id", "source", "size", "source_size", "target"), mix


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of ``mix_sources`` with ``taken``, the words that the mix takes of each, repeats counted."""
    taken = mix.groupBy("row").agg(F.sum("size").alias("taken"))
    return documents.join(taken, "row", "left").fillna(0, ["taken"])
