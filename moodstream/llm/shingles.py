"""Joining documents whose sets of word n-grams are similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrays import Words, byte_slices, mix
from moodstream.llm.blocks import compare_in_blocks
from moodstream.operators.components import components
from moodstream.llm.recurrence import PACKED, bucket_count, by_owner_rows, entries, hash_buckets, owner_buckets, pack, recurring, unpack
from moodstream.llm.trie import similar_sets
from moodstream.session import cut_lineage

_UNIT_ELEMENTS = 1_000_000
_REMEMBERED_SETS = 1_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words, letters A-Z in lower case.

    A shorter text has its whole word sequence as its one shingle; a text without words has none.
    """
    found = Words(texts, lower=True)
    runs = found.runs(words)
    for first, last in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        if last - first >= words:
            yield np.unique(runs[first : last - words + 1])
        elif last > first:
            place = np.arange(1, last - first + 1, dtype=np.uint64)
            yield mix((found.hashes[first:last] * (place * np.uint64(2) + np.uint64(1))).sum(keepdims=True))
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A 63-bit hash of a whole set; texts that differ only in case, spaces or repeats share it."""
    return int(mix(mix(shingles ^ np.uint64(len(shingles))).sum(keepdims=True))[0] >> np.uint64(1))


def _set_table(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and the key of each document's set (null for an empty set)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            sets = [(len(x), set_key(x) if len(x) else None) for x in shingle_sets(batch.column("text"), words)]
            sizes, keys = zip(*sets, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_key long")


def _shared_shingles(docs: DataFrame, words: int, buckets: int) -> DataFrame:
    """For each distinct set the shingles that another set has too: owner (its key), hashes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # copies within a task go on once; the rest meet in the bucket
        for batch in byte_slices(batches, "text", 4 << 20):
            owners, hashes = [], []
            for shingles in shingle_sets(batch.column("text"), words):
                key = set_key(shingles) if len(shingles) else None
                if key is None or key in sent:
                    continue
                if len(sent) >= _REMEMBERED_SETS:
                    sent.clear()
                sent.add(key)
                owners.append(np.full(len(shingles), key, np.int64))
                hashes.append(shingles)
            if hashes:
                yield from entries(np.concatenate(owners), np.concatenate(hashes), buckets, by_owner=True)

    return recurring(docs.select("text").mapInArrow(send, PACKED), buckets, by_owner=True)


def _apart(rows: DataFrame) -> DataFrame:
    """The same rows, to be joined by a shuffle however small the other side is.

    A broadcast join would leave the Python steps before and after it in one task.  Each task would then need
    two Python workers, and Spark keeps both for later tasks, with all the memory they took.
    """
    return rows.hint("merge")


def _rarest_shared(sets: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share one of their rarest elements, enough to connect all similar sets.

    With every set in one global order, rarest element first, two similar sets share an element
    among the first ``size - needed + 1`` of each.  Elements that no other set has come first in
    that order and are only counted.  Each set is paired with the smallest holder of each such
    element, not with all holders.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x, np.uint64) for x in batch.column("shared").to_pylist()]
            hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
            owners = np.repeat(batch.column("node").to_numpy(), [len(x) for x in sets])
            yield pack(hash_buckets(hashes, buckets), owners, hashes, buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, hashes, _, _ = unpack(list(batches))
        _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        yield from byte_slices(iter([pack(owner_buckets(owners, buckets), owners, hashes, buckets, counts[codes])]), "hashes")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for row in batch.to_pylist():
                elements, counts = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["counts"], "<u4")
                alone, needed = row["total"] - len(elements), -(-percent * row["total"] // 100)
                rarest = elements[np.lexsort((elements, counts))][: max(0, row["total"] - needed + 1 - alone)]
                owners.append(np.full(len(rarest), row["node"], np.int64))
                hashes.append(rarest)
            chosen = np.concatenate(hashes)
            yield pack(hash_buckets(chosen, buckets), np.concatenate(owners), chosen, buckets)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, hashes, _, _ = unpack(list(batches))
        order = np.lexsort((owners, hashes))
        owners, hashes = owners[order], hashes[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
        smallest = np.repeat(owners[starts], np.diff(np.r_[starts, len(hashes)]))
        pairs = np.unique(np.stack([smallest, owners], 1)[smallest != owners], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    asked = sets.select("node", "shared").mapInArrow(ask, PACKED)
    counted = by_owner_rows(asked.repartitionById(buckets, asked.bucket).mapInArrow(count, PACKED), buckets)
    chosen = _apart(counted).join(sets.select("node", "total"), counted.owner == sets.node).mapInArrow(choose, PACKED)
    return chosen.repartitionById(buckets, chosen.bucket).mapInArrow(pair, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents whose sets of word n-grams have a Jaccard similarity of ``percent`` % or more.

    One row per input row: doc_id, n_shingles (size of its set) and component_id, the smallest
    doc_id that a chain of similar documents reaches, itself included.

    Words are what lies between white space, A-Z in lower case.  Null and empty texts have no
    shingles and are linked with nothing.  Equal sets are one set from the start, so copies cost
    nothing further and rows may repeat; a null doc_id takes part but never names a group (its
    component_id is null if it is alone).  Other columns are not read.

    Steps: find the shingles that more than one set has; keep the sets that have enough of them
    to be similar to any other (most documents end here); gather those that share one of their
    rarest shingles; compare the members of each such group along a prefix tree.
    """
    spark = docs.sparkSession
    table = cut_lineage(_set_table(docs, words), spark, "similar_documents", "sizes")
    buckets = bucket_count(spark, table.agg(F.sum("n_shingles")).first()[0] or 0)
    totals = table.where("set_key is not null").groupBy("set_key").agg(F.max("n_shingles").alias("total"))
    shared = _shared_shingles(docs, words, buckets).withColumnRenamed("owner", "node")

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x["node"], x["total"], np.unique(np.frombuffer(x["hashes"], np.uint64))) for x in batch.to_pylist()]
            rows = [(node, total, x.tobytes(), len(x)) for node, total, x in rows if 100 * len(x) >= percent * total]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)],
                ["node", "total", "shared", "size"],
            )

    sets = _apart(shared).join(totals, shared.node == totals.set_key).select("node", "total", "hashes")
    sets = cut_lineage(sets.mapInArrow(enough, "node long, total long, shared binary, size long"), spark, "similar_documents", "sets")
    groups = components(_rarest_shared(sets, buckets, percent))

    def compare(left: pa.Table, right: pa.Table | None) -> Iterator[pa.Table]:
        both = left if right is None else pa.concat_tables([left, right])
        members = [np.frombuffer(x, np.uint64) for x in both.column("shared").to_pylist()]
        nodes, total = both.column("node").to_numpy(), both.column("total").to_numpy()
        links = [*similar_sets(members, total, percent, None if right is None else len(left))]
        if links:
            a, b = np.array(links).T
            yield pa.table({"a": nodes[a], "b": nodes[b]})

    members = cut_lineage(sets.join(groups, "node"), spark, "similar_documents", "groups")
    links = compare_in_blocks(members, "component", "node", "size", _UNIT_ELEMENTS, compare, ["a", "b"])
    found = components(links)
    named = table.join(found, table.set_key == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("_group")
    )
    named = cut_lineage(named, spark, "similar_documents", "named")
    smallest = named.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_least"))
    return named.join(smallest, "_group", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def without_similar(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows, with all their columns, but only one of each group of similar documents: that with the smallest doc_id.

    A row is told from others by its doc_id and text together, so an id may stand for several texts
    or be null (null comes last).  Of rows that are equal in both, one stays.  Texts without words are
    in no group and all stay.  See ``similar_documents`` for what is similar.
    """
    spark = docs.sparkSession
    key, row = F.xxhash64("doc_id", "text"), f"{max(docs.columns, key=len)}_row"  # longer than any column of docs, so that no name clashes
    grouped = similar_documents(docs.select(key.alias("doc_id"), "text"), words, percent).where("n_shingles > 0")
    counted = grouped.groupBy(F.col("doc_id").alias(row), F.col("component_id").alias("_group")).agg(F.count("*").alias("_copies"))
    members = counted.join(docs.select(key.alias(row), "doc_id").distinct(), row)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(row).alias("row"))
    groups = members.groupBy("_group").agg(F.min(order).alias("_first"), F.sum("_copies").alias("_rows")).where("_rows > 1")
    first = F.col(row) == F.col("_first.row")
    found = members.join(groups, "_group").where(~first | (F.col("_copies") > 1)).select(row, first.alias("_stays"))
    found = cut_lineage(found, spark, "without_similar", "copies")

    keyed, repeated = docs.withColumn(row, key), found.where("_stays")
    kept = keyed.join(found, row, "left_anti")
    if not repeated.isEmpty():  # equal rows share their key, so one of them is picked apart from the others
        kept = kept.union(keyed.join(repeated, row, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)
