"""Jobs over the old per-city wide-column store (cells in long form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.binary import decode_long_cell, utf8_text
from moodstream.operators import cells as C
from moodstream.operators import store as S
from moodstream.operators import timeline as TL
from moodstream.plans.inputs import Inputs
from moodstream.plans.outputs import RunOutputs

_OUT = ["city", "row_key", "family", "qualifier", "value"]

# Key range of the sample scan: New York rows with ids in [2.030e18, 2.031e18).
RANGE_CITY = "nyc"
RANGE_START = 2030000000000000000
RANGE_STOP = 2031000000000000000


# Plain SQL (with window functions) over the raw tables, as a second
# statement of what the jobs below return.

LATEST_CELLS_SQL = """
SELECT city, row_key, family, qualifier, version, value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY city, row_key, family, qualifier ORDER BY version DESC) AS rn
    FROM store_cells
) AS ranked
WHERE rn = 1
"""

DELETE_STORE_ROWS_SQL = """
SELECT c.city, c.row_key, c.family, c.qualifier, c.version, c.value
FROM store_cells AS c
WHERE NOT EXISTS (
    SELECT 1 FROM store_edits AS e
    WHERE e.op = 'deleteall' AND e.city = c.city AND e.row_key = c.row_key)
"""

APPLY_CELL_PUTS_SQL = """
WITH candidates AS (
    SELECT city, row_key, family, qualifier, version, value, 0 AS from_put, NULL AS edit_id
    FROM store_cells
    UNION ALL
    SELECT city, row_key, family, qualifier, version, value, 1 AS from_put, edit_id
    FROM store_edits WHERE op = 'put'
)
SELECT city, row_key, family, qualifier, version, value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY city, row_key, family, qualifier
        ORDER BY version DESC, from_put DESC, edit_id DESC NULLS LAST) AS rn
    FROM candidates
) AS ranked
WHERE rn = 1
"""

KEY_RANGE_SCAN_SQL = f"""
SELECT row_key, qualifier, version, value
FROM ({LATEST_CELLS_SQL}) AS latest
WHERE city = '{RANGE_CITY}' AND family = 'feeling'
  AND row_key >= unhex('{RANGE_START:016x}') AND row_key < unhex('{RANGE_STOP:016x}')
"""


def _cells(spark, data_dir) -> DataFrame:
    return Inputs(spark, data_dir).table("store_cells")


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store compacted to the latest version of every cell."""
    return C.latest_cells(_cells(spark, data_dir))


def repair_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows under old long text keys moved to the 8-byte key of their post id (written)."""
    moved = C.rekey_rows(C.latest_cells(_cells(spark, data_dir), by_row=True))
    return RunOutputs(spark, "repair_row_keys").parquet(moved, "store").select(*_OUT)


def repair_long_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long cells stored as decimal text rewritten as 8-byte binary (written)."""
    retyped = C.retype_values(C.latest_cells(_cells(spark, data_dir)))
    return RunOutputs(spark, "repair_long_values").parquet(retyped, "store").select(*_OUT)


def _repaired(cells: DataFrame, out: RunOutputs) -> DataFrame:
    """Writes the repaired store and, beside it, the repair report."""
    planned = out.parquet(C.plan_repair(cells), "planned")
    repaired = out.parquet(C.repair(planned), "store")
    out.parquet(C.repair_report(planned, repaired), "report")
    return repaired.drop("retyped")


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both repairs in order, with the repair report written beside the repaired store."""
    return _repaired(_cells(spark, data_dir), RunOutputs(spark, "repair_store")).select(*_OUT)


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scanned, re-keyed, skipped and retyped per city."""
    planned = RunOutputs(spark, "repair_report").parquet(C.plan_repair(_cells(spark, data_dir)), "planned")
    return C.repair_report(planned, C.repair(planned))


def apply_cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.apply_puts(inp.table("store_cells"), inp.table("store_edits"))


def delete_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return C.delete_rows(inp.table("store_cells"), inp.table("store_edits"))


def key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeling cells of New York rows whose keys fall in the sample id range."""
    start = RANGE_START.to_bytes(8, "big", signed=True)
    stop = RANGE_STOP.to_bytes(8, "big", signed=True)
    cells = C.key_range(_cells(spark, data_dir), RANGE_CITY, start, stop, family="feeling")
    return cells.select("row_key", "qualifier", "version", "value")


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.integrity_report(_cells(spark, data_dir))


def rescore_store_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows whose stored level is missing or differs from a fresh English score."""
    inp = Inputs(spark, data_dir)
    wanted = inp.table("store_cells").where(
        ((F.col("family") == "tweet") & (F.col("qualifier") == "text"))
        | ((F.col("family") == "feeling") & (F.col("qualifier") == "level"))
    )
    latest = C.latest_cells(wanted, by_row=True)
    rows = latest.groupBy("city", "row_key").agg(
        F.max(F.when(F.col("qualifier") == "text", F.col("value"))).alias("text"),
        F.max(F.when(F.col("qualifier") == "level", F.col("value"))).alias("level"),
    )
    texts = rows.where(F.col("text").isNotNull()).select(
        "city", "row_key", decode_long_cell(F.col("level")).alias("stored_level"), utf8_text(F.col("text")).alias("text")
    )
    scored = inp.with_level(texts, ["city", "row_key"], "text").drop("text").withColumnRenamed("level", "new_level")
    return scored.where(F.col("stored_level").isNull() | (F.col("stored_level") != F.col("new_level")))


def reconcile_store_with_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return S.reconcile_with_topics(inp.table("store_cells"), inp.messages(inp.cities), inp.cities)


def city_level_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time and level of every store row that has both, all cities together."""
    return C.city_level_scan(_cells(spark, data_dir))


def _bucketed_cells(cells: DataFrame) -> DataFrame:
    return TL.bucketed(C.city_level_scan(cells), F.unix_millis("ts"), F.col("level"))


def _timeline_from_cells(cells: DataFrame, cities) -> DataFrame:
    return TL.mood_timeline(_bucketed_cells(cells), cities)


def mood_timeline_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mood per city per five-minute window, read from the old store."""
    inp = Inputs(spark, data_dir)
    return _timeline_from_cells(inp.table("store_cells"), inp.cities)


def repaired_store_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the store (written, with its report), then report its five-minute timeline."""
    inp = Inputs(spark, data_dir)
    repaired = _repaired(inp.table("store_cells"), RunOutputs(spark, "repaired_store_timeline"))
    return _timeline_from_cells(repaired, inp.cities)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old store's mood series beside that of the topics, window by window, to see where they differ."""
    inp = Inputs(spark, data_dir)
    topics = TL.mood_by_bucket(TL.level_bucketed(inp.stored_levels()))
    return TL.align_series(_bucketed_cells(inp.table("store_cells")), topics)


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves the old store into the new post table: its repaired posts merged with those of the topics.

    A post that both hold is taken from the topics.  The merged table is written by city.  Cells of
    rows whose key is no post id, even after the repair, are written to a quarantine.
    """
    inp = Inputs(spark, data_dir)
    out = RunOutputs(spark, "migrate_store")
    repaired = _repaired(inp.table("store_cells"), out)
    is_post = F.octet_length("row_key") == 8
    out.parquet(repaired.where(~is_post), "quarantine")
    posts = inp.stored_fields(tweet=("created_at", "text"), feeling=("level",))
    return out.parquet(S.merge_posts(C.cells_to_rows(repaired.where(is_post)), posts), "posts", partition_by=["city"])


def store_mood_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old store as it stood at the end of each day: rows with a mood, and their total."""
    return C.mood_history(_cells(spark, data_dir))
