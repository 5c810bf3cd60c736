"""Old-store jobs against pandas versions of their rules, on the sample and odd tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodstream.functions.binary import utf8_bytes
from moodstream.functions.text import Dictionaries
from moodstream.operators.cells import rows_to_cells
from moodstream.operators.ingest import ingest_posts
from moodstream.plans import store as PS
from moodstream.schema import MESSAGE_DDL

LONG_QUALIFIERS = {"created_at", "level", "id", "char_count", "emoji_count", "unique_emoji_count",
                   "most_used_emoji_count"}
CELL = ["city", "row_key", "family", "qualifier"]


def _cells(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/store_cells.parquet")
    df["row_key"] = df["row_key"].map(bytes)
    df["value"] = df["value"].map(bytes)
    return df


def _edits(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/store_edits.parquet")
    df["row_key"] = df["row_key"].map(bytes)
    df["value"] = df["value"].map(lambda v: None if v is None else bytes(v))
    return df


def _latest(cells: pd.DataFrame) -> pd.DataFrame:
    ordered = cells.sort_values("version", kind="stable")
    return ordered.groupby(CELL, sort=False).tail(1)


def _rows(df: pd.DataFrame, cols) -> set:
    return set(df[cols].itertuples(index=False, name=None))


def _spark_rows(df, cols) -> set:
    out = set()
    for r in df.select(*cols).collect():
        out.add(tuple(bytes(r[c]) if isinstance(r[c], (bytes, bytearray)) else r[c] for c in cols))
    return out


def _as_long(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text):
        n = int(text)
        if -(1 << 63) <= n < (1 << 63):
            return n
    return None


def _long_bytes(n: int) -> bytes:
    return n.to_bytes(8, "big", signed=True)


def _retype(qualifier: str, value: bytes) -> bytes:
    if qualifier in LONG_QUALIFIERS:
        n = _as_long(value.decode("utf-8", errors="replace"))
        if n is not None:
            return _long_bytes(n)
    return value


def _rekey(latest: pd.DataFrame) -> pd.DataFrame:
    ids = latest[(latest["family"] == "tweet") & (latest["qualifier"] == "id")]
    targets = {}
    for city, key, value in zip(ids["city"], ids["row_key"], ids["value"]):
        n = _as_long(value.decode("utf-8", errors="replace"))
        if len(key) > 10 and n is not None:
            targets[(city, key)] = _long_bytes(n)
    moving = latest.apply(lambda r: (r["city"], r["row_key"]) in targets, axis=1)
    moved = latest[moving].copy()
    moved["new_key"] = [targets[(c, k)] for c, k in zip(moved["city"], moved["row_key"])]
    moved = moved.sort_values("row_key", key=lambda s: s.map(bytes)).groupby(
        ["city", "new_key", "family", "qualifier"]).tail(1)
    moved = moved.drop(columns="row_key").rename(columns={"new_key": "row_key"})
    kept = latest[~moving]
    moved_cells = _rows(moved, CELL)
    kept = kept[[c not in moved_cells for c in kept[CELL].itertuples(index=False, name=None)]]
    return pd.concat([kept, moved])


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_latest_cells(spark, data_dir):
    want = _rows(_latest(_cells(data_dir)), CELL + ["version", "value"])
    got = PS.latest_cells(spark, data_dir)
    assert _spark_rows(got, CELL + ["version", "value"]) == want
    assert got.count() == len(want)


def test_delete_store_rows(spark, data_dir):
    cells, edits = _cells(data_dir), _edits(data_dir)
    gone = _rows(edits[edits["op"] == "deleteall"], ["city", "row_key"])
    keep = cells[[k not in gone for k in cells[["city", "row_key"]].itertuples(index=False, name=None)]]
    got = PS.delete_store_rows(spark, data_dir)
    assert _spark_rows(got, CELL + ["version", "value"]) == _rows(keep, CELL + ["version", "value"])


def test_apply_cell_puts(spark, data_dir):
    cells, edits = _cells(data_dir), _edits(data_dir)
    puts = edits[edits["op"] == "put"].assign(rank=lambda d: 1 + d["edit_id"].rank(method="first"))
    both = pd.concat([cells.assign(rank=0), puts[CELL + ["version", "value", "rank"]]])
    both = both.sort_values(["version", "rank"], kind="stable")
    want = _rows(both.groupby(CELL, sort=False).tail(1), CELL + ["version", "value"])
    got = PS.apply_cell_puts(spark, data_dir)
    assert _spark_rows(got, CELL + ["version", "value"]) == want


def test_repair_long_values(spark, data_dir):
    latest = _latest(_cells(data_dir)).copy()
    latest["value"] = [_retype(q, v) for q, v in zip(latest["qualifier"], latest["value"])]
    got = PS.repair_long_values(spark, data_dir)
    assert _spark_rows(got, CELL + ["value"]) == _rows(latest, CELL + ["value"])


def test_repair_row_keys(spark, data_dir):
    want = _rows(_rekey(_latest(_cells(data_dir))), CELL + ["value"])
    got = PS.repair_row_keys(spark, data_dir)
    assert _spark_rows(got, CELL + ["value"]) == want


def test_repair_store_is_rekey_then_retype(spark, data_dir):
    fixed = _rekey(_latest(_cells(data_dir))).copy()
    fixed["value"] = [_retype(q, v) for q, v in zip(fixed["qualifier"], fixed["value"])]
    got = PS.repair_store(spark, data_dir)
    assert _spark_rows(got, CELL + ["value"]) == _rows(fixed, CELL + ["value"])


def _targets(latest: pd.DataFrame) -> dict:
    ids = latest[(latest["family"] == "tweet") & (latest["qualifier"] == "id")]
    out = {}
    for city, key, value in zip(ids["city"], ids["row_key"], ids["value"]):
        n = _as_long(value.decode("utf-8", errors="replace"))
        if len(key) > 10 and n is not None:
            out[(city, key)] = _long_bytes(n)
    return out


def test_repair_report(spark, data_dir):
    cells = _cells(data_dir)
    latest = _latest(cells)
    targets = _targets(latest)
    rekeyed = _rekey(latest)
    changed = rekeyed[[_retype(q, v) != v for q, v in zip(rekeyed["qualifier"], rekeyed["value"])]]
    want = set()
    for city, g in cells.groupby("city"):
        keys = set(g["row_key"])
        moved = {k for (c, k) in targets if c == city}
        skipped = {k for k in keys if len(k) > 10} - moved
        retyped = set(changed[changed["city"] == city]["row_key"])
        want.add((city, len(keys), len(moved), len(skipped), len(retyped)))
    assert {tuple(r) for r in PS.repair_report(spark, data_dir).collect()} == want


def test_store_integrity_report(spark, data_dir):
    cells = _cells(data_dir)
    latest = _latest(cells)
    longs = latest[latest["qualifier"].isin(LONG_QUALIFIERS)]
    want = set()
    for city, g in cells.groupby("city"):
        keys = set(g["row_key"])
        lg = longs[longs["city"] == city]
        text = [_as_long(v.decode("utf-8", errors="replace")) is not None for v in lg["value"]]
        eight = [len(v) == 8 for v in lg["value"]]
        stale = len(g) - len(latest[latest["city"] == city])
        want.add((city, len(keys), sum(len(k) > 10 for k in keys), sum(len(k) == 8 for k in keys),
                  sum(len(k) <= 10 and len(k) != 8 for k in keys), sum(text),
                  sum(e and not t for t, e in zip(text, eight)), sum(not e and not t for t, e in zip(text, eight)), stale))
    assert {tuple(r) for r in PS.store_integrity_report(spark, data_dir).collect()} == want


def test_key_lookup_and_reconcile(spark, data_dir):
    from pyspark.sql import functions as F

    from moodstream.plans import posts as PP

    stored = {(r["city"], r["id"]): (r["text"], r["level"]) for r in PP.ingest_posts(spark, data_dir).select(
        "city", "id", F.col("tweet.text").alias("text"), F.col("feeling.level").alias("level")).collect()}
    requests = pd.read_parquet(f"{data_dir}/key_requests.parquet")
    want = set()
    for rid, city, pid in zip(requests["request_id"], requests["city"], requests["post_id"]):
        hit = stored.get((city, pid))
        want.add((rid, city, pid, hit is not None, hit[0] if hit else None, hit[1] if hit else None))
    assert {tuple(r) for r in PP.key_lookup(spark, data_dir).collect()} == want

    cells = _cells(data_dir)
    store_ids: dict = {}
    for city, key in zip(cells["city"], cells["row_key"]):
        if len(key) == 8:
            store_ids.setdefault(city, set()).add(int.from_bytes(key, "big", signed=True))
    topic_ids: dict = {}
    for city, pid in stored:
        topic_ids.setdefault(city, set()).add(pid)
    cities = set(store_ids) | set(topic_ids)
    want = {(c, len(store_ids.get(c, set()) & topic_ids.get(c, set())), len(store_ids.get(c, set()) - topic_ids.get(c, set())),
             len(topic_ids.get(c, set()) - store_ids.get(c, set()))) for c in cities}
    assert {tuple(r) for r in PS.reconcile_store_with_topics(spark, data_dir).collect()} == want


def test_rescore_store_texts(spark, data_dir):
    from . import brute

    lexicon, emoji = brute.dictionaries(data_dir)
    latest = _latest(_cells(data_dir))
    texts = latest[(latest["family"] == "tweet") & (latest["qualifier"] == "text")]
    levels = latest[(latest["family"] == "feeling") & (latest["qualifier"] == "level")]
    stored = {}
    for c, k, v in zip(levels["city"], levels["row_key"], levels["value"]):
        s = v.decode("utf-8", errors="replace")
        n = int(s) if re.fullmatch(r"-?[0-9]+", s) and -(1 << 63) <= int(s) < (1 << 63) else None
        stored[(c, k)] = n if n is not None else int.from_bytes(v, "big", signed=True) if len(v) == 8 else None
    want = set()
    for c, k, v in zip(texts["city"], texts["row_key"], texts["value"]):
        new = brute.feeling(v.decode("utf-8", errors="replace"), lexicon, emoji)["level"]
        old = stored.get((c, k))
        if old is None or old != new:
            want.add((c, k, old, new))
    got = {(r["city"], bytes(r["row_key"]), r["stored_level"], r["new_level"])
           for r in PS.rescore_store_texts(spark, data_dir).collect()}
    assert got == want


def test_text_cells_hold_utf8_without_encoding_again(spark):
    texts = ["", "null", "café \U0001f600", "a\u0000b", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", utf8_bytes(F.col("text")).alias("value"))
    assert [x.value for x in rows.orderBy("n").collect()] == [None if x is None else x.encode() for x in texts]
    assert "encode(" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_exported_text_of_odd_payloads_is_utf8(spark):
    # A payload made up for the test: half of a surrogate pair, a nested object, a null and a missing field.
    payload = '{"id": 5, "text": "x \\ud83d y", "source": null, "place": {"name": "é"}, "user": {"name": "\U0001f600"}}'
    message = spark.createDataFrame([("paris", 0, 1, None, None, payload)], MESSAGE_DDL)
    cells = rows_to_cells(ingest_posts(message, Dictionaries())).collect()
    found = {(x.family, x.qualifier): bytes(x.value) for x in cells}
    assert found["tweet", "text"] == b"x ? y" and found["tweet", "source"] == b"null" and found["tweet", "geo"] == b""
    assert found["tweet", "place"] == '{"name":"é"}'.encode() and found["user", "name"] == "\U0001f600".encode()
