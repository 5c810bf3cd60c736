"""Tables that grow by batches: merged folders, replays, and merges that stop midway."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodstream.operators import batches as B

SCHEMA = "city string, id long, version long, text string"


def _table(spark, tmp_path) -> B.BatchTable:
    return B.BatchTable(spark, str(tmp_path / "table"), SCHEMA, F.struct("version"), most=3)


def _folders(tmp_path) -> list:
    return sorted(str(x.relative_to(tmp_path / "table")) for x in (tmp_path / "table").glob("tier=*/batch=*"))


def _write(spark, table, batch, rows) -> None:
    table.write(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch)


def test_batches_are_merged_and_the_old_folders_removed(spark, tmp_path):
    table, choose, latest = _table(spark, tmp_path), random.Random(1), {}
    for batch in range(14):
        rows = [(choose.choice(["paris", "nyc"]), i, batch * 100 + i, f"text {batch}") for i in choose.sample(range(9), 4)]
        _write(spark, table, batch, rows)
        if batch % 5 == 0:
            _write(spark, table, batch, rows)  # the batch is replayed after a failure
        latest |= {x[:2]: x[2:] for x in rows}
        assert len(_folders(tmp_path)) <= 6
    assert {tuple(r[:2]): tuple(r[2:]) for r in table.read().collect()} == latest
    table.compact()
    assert len(_folders(tmp_path)) == 1 and table.stored().count() == len(latest)
    table.compact()
    assert len(_folders(tmp_path)) == 1
    _write(spark, table, 14, [("paris", 1, 9_999, "later")])
    latest["paris", 1] = (9_999, "later")
    assert {tuple(r[:2]): tuple(r[2:]) for r in table.read().collect()} == latest


def test_a_merge_that_stops_midway_loses_nothing(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    _write(spark, table, 0, [("paris", 1, 1, "old"), ("nyc", 2, 1, "kept")])
    _write(spark, table, 1, [("paris", 1, 2, "new")])
    monkeypatch.setattr(B, "remove_folder", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.compact()
    assert sorted(tuple(r) for r in table.read().collect()) == [("nyc", 2, 1, "kept"), ("paris", 1, 2, "new")]


def test_folders_of_an_earlier_run_are_left_alone(spark, tmp_path):
    spark.createDataFrame([("paris", 5, 1, "earlier")], SCHEMA).write.partitionBy("city").parquet(str(tmp_path / "table/tier=0/batch=0"))
    table = _table(spark, tmp_path)
    for batch in range(1, 5):
        _write(spark, table, batch, [("paris", batch, 1, "x")])
    table.compact()
    assert "tier=0/batch=0" in _folders(tmp_path) and table.read().count() == 5


def _rows(df) -> list:
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())
