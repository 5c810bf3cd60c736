"""Linking vectors that point in nearly the same direction.

Each pass sorts all vectors by a row of random signs: on which side of one random plane after the other
they lie.  Near vectors are seldom parted by an early plane, so they mostly come to stand close to each
other, and each vector is compared with those in a bounded window around it.  Verified pairs of all passes
are united.

Planes go through the mean of all vectors, so that they also part vectors that lie densely.  How many
passes are needed is measured, not assumed: partners at exactly the threshold are made for a sample of vectors and
sorted along with the others, and passes go on until these have met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.blocks import compare_in_blocks
from moodstream.operators.components import components
from moodstream.llm.sampling import in_sample
from moodstream.operators.common import global_row_number
from moodstream.session import cut_lineage

_PLANES = 62
_PASSES_AT_ONCE = 4


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, each divided by its norm, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _random(*seed: int) -> np.random.Generator:
    return np.random.Generator(np.random.PCG64(seed))


def _means(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean direction of all vectors of each length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size in pc.unique(batch.column("size")).to_pylist():
                rows = _matrix(batch.filter(pc.equal(batch.column("size"), size)).column("vector"))
                sums[size] = sums.get(size, 0) + rows.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int32()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["size", "sums"])

    parts = vectors.select("size", "vector").mapInArrow(add, "size int, sums array<double>").select("size", F.posexplode("sums").alias("place", "sum"))
    counts = {x["size"]: x["n"] for x in vectors.groupBy("size").agg(F.count("*").alias("n")).collect()}
    found = {size: np.zeros(size) for size in counts}
    for x in parts.groupBy("size", "place").agg(F.sum("sum").alias("sum")).collect():
        found[x["size"]][x["place"]] = x["sum"] / counts[x["size"]]
    return found


def _partners(rows: np.ndarray, nodes: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector one at exactly the given cosine, in a random direction."""
    aside = np.stack([_random(node).standard_normal(rows.shape[1]) for node in nodes.tolist()]) if len(nodes) else np.zeros_like(rows)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    return cosine * rows + np.sqrt(1 - cosine**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)


def _sorted_places(vectors: DataFrame, means: dict[int, np.ndarray], passes: range, cosine: float) -> DataFrame:
    """Where each vector stands in the order of each pass: node and place, one pass after the other.

    Vectors marked as ``probe`` send their partner too, as node -1 - node.
    """

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pc.unique(batch.column("size")).to_pylist():
                same = batch.filter(pc.equal(batch.column("size"), size))
                rows, nodes, probe = _matrix(same.column("vector")), same.column("node").to_numpy(), same.column("probe").to_numpy(zero_copy_only=False)
                rows, nodes = np.r_[rows, _partners(rows[probe], nodes[probe], cosine)] - means[size], np.r_[nodes, -1 - nodes[probe]]
                for k in passes:
                    sides = rows @ _random(k, size).standard_normal((size, _PLANES)) > 0
                    keys = sides @ (1 << np.arange(_PLANES, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(nodes), k, np.int32)), pa.array(np.full(len(nodes), size, np.int32)), pa.array(keys), pa.array(nodes)],
                        ["pass", "size", "key", "node"],
                    )

    keyed = vectors.select("size", "node", "vector", "probe").mapInArrow(signs, "pass int, size int, key long, node long")
    return global_row_number(keyed, ["pass", "size", "key", "node"], "place").select("pass", "node", "place")


def _linked_rows(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the first row that they lead to."""
    np.fill_diagonal(alike, True)
    first = np.arange(len(alike))
    linked = np.flatnonzero(alike.sum(axis=1) > 1)
    alike = alike[np.ix_(linked, linked)]
    while len(linked):
        least = np.where(alike, first[linked], len(first)).min(axis=1)
        if (least == first[linked]).all():
            break
        first[linked] = least
    return first


def _near_links(vectors: DataFrame, cosine: float, window: int, probes: int = 1_000) -> DataFrame:
    """Verified links (a, b) that connect all near vectors which came to stand close to each other in any pass.

    The sorted order is cut into blocks of ``window`` vectors, and each block is compared with itself and the one before.
    """
    spark = vectors.sparkSession
    rows = vectors.count()
    probe = F.lit(False) if rows <= window else in_sample("node", rows, probes)  # up to that, one pass compares all
    vectors = cut_lineage(vectors.withColumn("probe", probe), spark, "near_vectors", "probed")
    means, waiting = _means(vectors), {x["node"] for x in vectors.where("probe").select("node").collect()}  # about ``probes``

    def compare(table: pa.Table) -> pa.Table:
        found = []
        for size in pc.unique(table.column("size")).to_pylist():
            same = table.filter(pc.equal(table.column("size"), size))
            nodes, unit = same.column("node").to_numpy(), _matrix(same.column("vector"))
            first = _linked_rows(unit @ unit.T >= cosine)
            linked = nodes[first] != nodes
            found.append(pa.table({"a": nodes[linked], "b": nodes[first[linked]]}))
        return pa.concat_tables(found)

    links, start, allowed = None, 0, len(waiting) // 1_000
    while True:
        passes = range(start, start + (_PASSES_AT_ONCE if waiting else 1))
        block = F.floor((F.col("place") - 1) / window).alias("block")
        places = cut_lineage(_sorted_places(vectors, means, passes, cosine).select("pass", "node", block), spark, "near_vectors", "places")
        around = places.select("node", F.explode(F.array(F.col("block"), F.col("block") + 1)).alias("block"))
        near = around.join(vectors.select("node", "size", "vector"), "node").groupBy("block").applyInArrow(compare, "a long, b long")
        near = cut_lineage(near.distinct(), spark, "near_vectors", "links")
        links, start = near if links is None else links.union(near), passes.stop
        if waiting:
            partner = places.where("node < 0").select("pass", (-1 - F.col("node")).alias("node"), F.col("block").alias("other"))
            met = places.join(F.broadcast(partner), ["pass", "node"]).where(F.abs(F.col("block") - F.col("other")) <= 1)
            waiting -= {x["node"] for x in met.select("node").distinct().collect()}
            vectors = vectors.withColumn("probe", F.col("node").isin(*waiting) if waiting else F.lit(False))
        if len(waiting) <= allowed:
            return links


def near_vectors(embeddings: DataFrame, cosine: float = 0.9, window: int = 1_000) -> DataFrame:
    """Links vectors whose cosine similarity is ``cosine`` or more, in double precision.

    One row per input row: vec_id, n_links (other vectors it is linked with directly), component_id
    (the smallest vec_id that links lead to, itself included) and kept (true for that vector).

    Up to ``window`` different vectors are all compared with each other.  Of more, pairs are searched until 99.9 % of
    planted pairs at the threshold were found; nearer pairs are found sooner.
    The passes find the connected groups; then all members of each group are compared, so the
    link counts are complete however large a group is.  Equal vectors are one vector with a
    count from the start.  Vectors that are null, empty, zero or hold a null or non-finite
    component are linked with nothing, like rows with a null vec_id; vectors of different
    lengths are never linked.  Repeated rows count as separate vectors, and so do different vectors under one
    vec_id.  Other columns are not read.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding")
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & ~unusable & F.exists("embedding", lambda x: x != 0)
    vectors = rows.where(usable).groupBy(F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    vectors = vectors.select("*", F.size("vector").alias("size"), F.lit(1).cast("long").alias("one"), F.monotonically_increasing_id().alias("node"))
    vectors = cut_lineage(vectors, spark, "near_vectors", "vectors")
    groups = components(_near_links(vectors.select("node", "size", "vector"), cosine, window))

    def count(left: pa.Table, right: pa.Table | None) -> Iterator[pa.Table]:
        a, b = left, left if right is None else right
        alike = _matrix(a.column("vector")) @ _matrix(b.column("vector")).T >= cosine
        if right is None:
            np.fill_diagonal(alike, True)
            yield pa.table({"node": a.column("node"), "links": alike @ b.column("copies").to_numpy() - 1})
        else:
            yield pa.table({"node": a.column("node"), "links": alike @ b.column("copies").to_numpy()})
            yield pa.table({"node": b.column("node"), "links": alike.T @ a.column("copies").to_numpy()})

    members = cut_lineage(vectors.join(groups, "node"), spark, "near_vectors", "groups")
    links = compare_in_blocks(members, "component", "node", "one", window, count, ["node", "links"])
    least = members.groupBy("component").agg(F.min("least").alias("least"))
    found = members.select("node", "vector", "component").join(least, "component").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
    alone = vectors.join(groups, "node", "left_anti").where("copies > 1").select("vector", "least", (F.col("copies") - 1).alias("links"))
    linked = found.select("vector", "least", "links").union(alone)  # only these rows differ from what a lone vector gets
    component = F.coalesce("least", "vec_id")
    return rows.join(linked, (rows.embedding == linked.vector) & rows.vec_id.isNotNull(), "left").select(
        "vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
