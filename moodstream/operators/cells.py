"""The old per-city wide-column store, in long cell form.

A cell is (city, row_key, family, qualifier, version, value); the latest version of a
cell is its current value.  Row-level steps (reading a row's ``tweet:id``, moving a row)
need all cells of a row together, so cells are hash-partitioned on (city, row_key) once
and every later per-row step reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodstream.functions.binary import (
    bytes_to_long,
    decimal_text_long,
    decode_long_cell,
    long_to_bytes,
    utf8_bytes,
    utf8_text,
)
from moodstream.functions.dates import ms_to_timestamp, utc_day
from moodstream.schema import FAMILIES, LONG_QUALIFIERS, is_long_field

CELL_KEY = ["city", "row_key", "family", "qualifier"]
ROW_KEY = ["city", "row_key"]


def latest_cells(cells: DataFrame, by_row: bool = False) -> DataFrame:
    """The greatest version of every cell: (city, row_key, family, qualifier, version, value).

    With ``by_row`` the cells are first hash-partitioned on (city, row_key), which also
    satisfies the per-cell grouping, so later per-row windows need no further shuffle.
    """
    if by_row:
        cells = cells.repartition(*ROW_KEY)
    return cells.groupBy(*CELL_KEY).agg(
        F.max("version").alias("version"), F.max_by("value", "version").alias("value")
    )


def _row_window():
    return Window.partitionBy(*ROW_KEY)


def _cell_is(family: str, qualifier: str) -> Column:
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def rekey_plan(latest: DataFrame) -> DataFrame:
    """Latest cells with ``new_key``: where the row moves, NULL when it stays.

    A row moves when its key is longer than 10 bytes and its latest ``tweet:id`` is the
    decimal text of a 64-bit integer (optional sign); it moves to that id as 8 bytes.
    """
    parsed = F.when(_cell_is("tweet", "id"), decimal_text_long(F.col("value")))
    new_id = F.max(parsed).over(_row_window())
    moves = (F.octet_length("row_key") > 10) & new_id.isNotNull()
    return latest.withColumn("new_key", F.when(moves, long_to_bytes(new_id)))


def rekey_rows(latest: DataFrame) -> DataFrame:
    """Latest cells after moving old long-keyed rows to their id key.

    At the new key, moved cells replace cells with the same family and qualifier, other
    cells stay; when several old rows move to one key, the greatest old key wins per cell.
    Output: (city, row_key, family, qualifier, version, value); a moved cell keeps its
    version.
    """
    return move_rows(rekey_plan(latest))


def move_rows(planned: DataFrame) -> DataFrame:
    """Carries out a :func:`rekey_plan`."""
    moved = F.col("new_key").isNotNull()
    target = planned.select(
        "city",
        F.coalesce("new_key", "row_key").alias("row_key"),
        "family",
        "qualifier",
        F.struct("version", "value").alias("cell"),
        F.struct(moved.alias("moved"), F.col("row_key").alias("from_key")).alias("priority"),
    )
    best = target.groupBy(*CELL_KEY).agg(F.max_by("cell", "priority").alias("cell"))
    return best.select(*CELL_KEY, "cell.version", "cell.value")


def retype_value(qualifier: Column, value: Column) -> Column:
    """Long cells holding decimal text become 8 big-endian bytes; everything else is kept."""
    n = decimal_text_long(value)
    return F.when(qualifier.isin(*LONG_QUALIFIERS) & n.isNotNull(), long_to_bytes(n)).otherwise(value)


def retype_values(latest: DataFrame) -> DataFrame:
    """Latest cells with long cells rewritten as binary (versions kept)."""
    return latest.select(*CELL_KEY, "version", retype_value(F.col("qualifier"), F.col("value")).alias("value"))


def plan_repair(cells: DataFrame) -> DataFrame:
    """The latest cells with the key that each row moves to, from which :func:`repair` and :func:`repair_report` follow.

    Write it first where both are wanted, so that the store is read and reduced once.
    """
    return rekey_plan(latest_cells(cells, by_row=True))


def repair(planned: DataFrame) -> DataFrame:
    """Re-key, then re-type: the latest cells of the repaired store, with ``retyped`` for values that changed.

    Re-keying reads ``tweet:id`` as text, so it must run before the ids become binary.
    """
    value = retype_value(F.col("qualifier"), F.col("value"))
    return move_rows(planned).select(*CELL_KEY, "version", value.alias("value"), (value != F.col("value")).alias("retyped"))


def repair_report(planned: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per city: rows scanned, rows re-keyed, long-keyed rows skipped, rows retyped."""
    rows = planned.groupBy(*ROW_KEY).agg(
        F.max(F.col("new_key").isNotNull()).alias("moved"),
        F.max(F.octet_length("row_key") > 10).alias("long_key"),
    )
    scan = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if("moved").alias("rekeyed"),
        F.count_if(F.col("long_key") & ~F.col("moved")).alias("skipped"),
    )
    retyped = repaired.where("retyped").select(*ROW_KEY).distinct().groupBy("city").agg(F.count(F.lit(1)).alias("retyped"))
    return scan.join(retyped, "city", "left").select(
        "city", "scanned", "rekeyed", "skipped", F.coalesce("retyped", F.lit(0)).cast("bigint").alias("retyped")
    )


def apply_puts(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Latest cells after applying single-cell puts.

    At equal versions a put beats a stored cell and the put with the greater edit_id beats
    other puts.  Delete requests are ignored here.
    """
    stored = cells.select(*CELL_KEY, "version", "value", F.lit(0).alias("is_put"), F.lit(None).cast("bigint").alias("edit_id"))
    puts = edits.where(F.col("op") == "put").select(
        *CELL_KEY, "version", "value", F.lit(1).alias("is_put"), "edit_id"
    )
    both = stored.unionByName(puts)
    best = both.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("version", "value"), F.struct("version", "is_put", "edit_id")).alias("c")
    )
    return best.select(*CELL_KEY, F.col("c.version").alias("version"), F.col("c.value").alias("value"))


def delete_rows(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """All cell versions except those of rows named by ``deleteall`` requests."""
    doomed = edits.where(F.col("op") == "deleteall").select(*ROW_KEY).distinct()
    return cells.join(doomed, ROW_KEY, "left_anti")


def key_range(cells: DataFrame, city: str, start: bytes, stop: bytes | None = None, family: str | None = None) -> DataFrame:
    """Latest cells of a city's rows with start <= row_key < stop (unsigned bytewise order).

    A missing ``stop`` scans to the end.  The comparisons are pushed into the Parquet scan.
    """
    cond = (F.col("city") == city) & (F.col("row_key") >= F.lit(bytearray(start)))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(bytearray(stop)))
    if family is not None:
        cond = cond & (F.col("family") == family)
    return latest_cells(cells.where(cond))



def city_level_scan(cells: DataFrame) -> DataFrame:
    """(city, row_key, ts, level): rows whose created_at and level cells both decode."""
    wanted = cells.where(_cell_is("tweet", "created_at") | _cell_is("feeling", "level"))
    latest = latest_cells(wanted, by_row=True)
    per_row = latest.groupBy(*ROW_KEY).agg(
        F.max(F.when(_cell_is("tweet", "created_at"), decode_long_cell(F.col("value")))).alias("created_ms"),
        F.max(F.when(_cell_is("feeling", "level"), decode_long_cell(F.col("value")))).alias("level"),
    )
    return per_row.where(F.col("created_ms").isNotNull() & F.col("level").isNotNull()).select(
        "city", "row_key", ms_to_timestamp(F.col("created_ms")).alias("ts"), "level"
    )


def mood_history(cells: DataFrame) -> DataFrame:
    """(city, day, rows, level_sum): what :func:`city_level_scan` would have given at the end of each day with writes.

    A row's creation time and level hold from the day they were written until overwritten.  Each change of a row
    enters the day's balance, and the balances are added up over the days, so no day's store is ever rebuilt.
    """
    day = utc_day(F.col("version")).alias("day")
    created, level = _cell_is("tweet", "created_at"), _cell_is("feeling", "level")
    written = cells.where(created | level).groupBy(*ROW_KEY, day).agg(*[
        F.max_by(F.when(which, F.struct("value")), F.when(which, F.col("version"))).alias(name) for which, name in ((created, "created"), (level, "level"))
    ])
    so_far = Window.partitionBy(*ROW_KEY).orderBy("day")
    values = [decode_long_cell(F.last(name, ignorenulls=True).over(so_far)["value"]) for name in ("created", "level")]
    state = written.select(*ROW_KEY, "day", F.when(values[0].isNotNull(), values[1]).alias("now")).withColumn("was", F.lag("now").over(so_far))
    changes = state.select(
        "city",
        "day",
        (F.col("now").isNotNull().cast("long") - F.col("was").isNotNull().cast("long")).alias("rows"),
        (F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("level_sum"),
    )
    days = cells.select("city", day).distinct().select("*", F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("level_sum"))
    balance = changes.union(days).groupBy("city", "day").agg(F.sum("rows").alias("rows"), F.sum("level_sum").alias("level_sum"))
    until = Window.partitionBy("city").orderBy("day")
    return balance.select("city", "day", *[F.sum(x).over(until).alias(x) for x in ("rows", "level_sum")])


def integrity_report(cells: DataFrame) -> DataFrame:
    """Per city: key kinds, encodings of latest long cells and stale versions.

    One pass: versions are counted by cell, cells by row and rows by city, after a single shuffle of the store.
    """
    value = F.when(F.col("qualifier").isin(*LONG_QUALIFIERS), F.col("value"))
    per_cell = cells.repartition(*ROW_KEY).groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.max_by(value, "version").alias("long")
    )
    text, eight = decimal_text_long(F.col("long")).isNotNull(), F.octet_length("long") == 8
    per_row = per_cell.groupBy(*ROW_KEY).agg(
        F.count_if(text).alias("text_longs"),
        F.count_if(~text & eight).alias("binary_longs"),
        F.count_if(~text & ~eight).alias("bad_longs"),
        F.sum(F.col("versions") - 1).alias("stale_versions"),
    )
    size = F.octet_length("row_key")
    return per_row.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(size > 10).alias("long_keys"),
        F.count_if(size == 8).alias("eight_byte_keys"),
        F.count_if((size <= 10) & (size != 8)).alias("other_keys"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("text_longs", "binary_longs", "bad_longs", "stale_versions")],
    )


# -- rows <-> cells ------------------------------------------------------------------------
def _field_bytes(family: str, name: str) -> Column:
    col = F.col(f"{family}.{name}")
    return long_to_bytes(col) if is_long_field(name) else utf8_bytes(col)


def rows_to_cells(posts: DataFrame) -> DataFrame:
    """One cell per stored post and field: 8 big-endian bytes for longs, UTF-8 for text."""
    cells = F.array(
        *[
            F.struct(F.lit(family).alias("family"), F.lit(name).alias("qualifier"), _field_bytes(family, name).alias("value"))
            for family, fields in FAMILIES.items()
            for name in fields
        ]
    )
    exploded = posts.select("city", long_to_bytes(F.col("id")).alias("row_key"), "version", F.inline(cells))
    return exploded.select("city", "row_key", "family", "qualifier", "version", "value")


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Typed rows from the latest cells of 8-byte keys (the inverse of :func:`rows_to_cells`).

    Long fields decode as in :func:`moodstream.functions.binary.decode_long_cell`.
    """
    latest = latest_cells(cells)
    structs = []
    for family, fields in FAMILIES.items():
        parts = []
        for name in fields:
            raw = F.max(F.when(_cell_is(family, name), F.col("value")))
            parts.append((raw, name))
        structs.append((family, parts))
    aggs = [F.max("version").alias("version")]
    for family, parts in structs:
        for raw, name in parts:
            aggs.append(raw.alias(f"{family}__{name}"))
    rows = latest.groupBy(*ROW_KEY).agg(*aggs)

    def typed(family, name):
        raw = F.col(f"{family}__{name}")
        return (decode_long_cell(raw) if is_long_field(name) else utf8_text(raw)).alias(name)

    return rows.select(
        "city",
        bytes_to_long(F.col("row_key")).alias("id"),
        "version",
        *[F.struct(*[typed(family, name) for name in fields]).alias(family) for family, fields in FAMILIES.items()],
    )
