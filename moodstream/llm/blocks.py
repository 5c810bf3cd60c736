"""Comparing all members of each group with each other, in units of bounded size.

Groups come in all sizes: most hold a few members, one may hold a large share of all rows.
Small groups share a unit.  A group above the limit is cut into blocks, and each pair of blocks
is a unit of its own, so no task ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: compare(left, right): members of two blocks, or of one whole group when right is None.
Compare = Callable[[pa.Table, pa.Table | None], Iterator[pa.Table]]


def compare_in_blocks(members: DataFrame, group: str, member: str, weight: str, limit: int, compare: Compare, columns: list[str]) -> DataFrame:
    """Runs ``compare`` so that every two members of a group meet exactly once.

    ``columns`` names what ``compare`` returns, all longs.  ``weight`` is a long column (a member's size); ``limit`` bounds the weight of a block, but
    for a single heavier member.  Groups of one are left out.  ``members`` should be a written
    table, as it is read more than once.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("_weight"), F.count("*").alias("_count")).where("_count > 1")
    total = sizes.where(F.col("_weight") <= limit).agg(F.sum("_weight")).first()[0] or 0
    shared = int(total // limit) + 1
    parts = F.ceil(F.col("_weight") / F.lit(limit)).cast("int")
    rows = (
        members.join(sizes, group)
        .withColumn("_parts", parts)
        .withColumn("_part", F.pmod(F.xxhash64(member), "_parts").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("_low", F.least("_part", "_other"))
        .withColumn("_high", F.greatest("_part", "_other"))
        .withColumn("_unit", F.when(F.col("_parts") == 1, F.pmod(F.xxhash64(group), F.lit(shared))).otherwise(F.xxhash64(group, "_low", "_high")))
        .drop("_weight", "_count", "_other")
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(group, "ascending"), ("_low", "ascending"), ("_high", "ascending")])
        found, first = [], 0
        keys = list(zip(*(table.column(x).to_pylist() for x in (group, "_low", "_high")), strict=True))
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[first]:
                part = table.slice(first, i - first)
                _, low, high = keys[first]
                if low == high:
                    found += compare(part, None)
                else:
                    side = part.column("_part")
                    found += compare(part.filter(pc.equal(side, low)), part.filter(pc.equal(side, high)))
                first = i
        return pa.concat_tables(found) if found else empty

    empty = pa.schema([(x, pa.int64()) for x in columns]).empty_table()
    return rows.groupBy("_unit").applyInArrow(run, ", ".join(f"{x} long" for x in columns))
