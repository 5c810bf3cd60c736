"""Jobs whose result SQL can state, compared with DuckDB running that SQL on the raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from moodstream.plans import feed as PF
from moodstream.plans import store as PS

TABLES = ["store_cells", "store_edits", "feed_lines", "region_boxes"]

CASES = {
    "latest_cells": (PS.latest_cells, PS.LATEST_CELLS_SQL),
    "delete_store_rows": (PS.delete_store_rows, PS.DELETE_STORE_ROWS_SQL),
    "apply_cell_puts": (PS.apply_cell_puts, PS.APPLY_CELL_PUTS_SQL),
    "key_range_scan": (PS.key_range_scan, PS.KEY_RANGE_SCAN_SQL),
    "route_feed_weighted": (PF.route_feed_weighted, PF.ROUTE_FEED_WEIGHTED_SQL),
    "parse_regions": (PF.parse_regions, PF.PARSE_REGIONS_SQL),
}


def _duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    return bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, odd_dir, which, name):
    data_dir = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    got_df = job(spark, data_dir)
    cols = got_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    con = _duck(data_dir)
    res = con.execute(sql)
    assert [d[0] for d in res.description] == cols
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)
    assert got == want


def test_key_range_scan_on_a_size_with_rows_in_range(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = sorted((tuple(_norm(v) for v in r) for r in PS.key_range_scan(spark, data_dir).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(data_dir).execute(PS.KEY_RANGE_SCAN_SQL).fetchall()), key=repr)
    assert got and got == want
