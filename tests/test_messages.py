"""Triage and ingest of routed messages against Python's own JSON parser."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodstream.operators import ingest as I
from moodstream.plans import posts as PP

CITIES = ("paris", "london", "nyc")
KEY = ["topic", "kafka_partition", "offset"]


def _reject_constant(name):
    raise ValueError(name)


def classify(value: str):
    """(outcome, id) of one payload by the triage rules."""
    if value is None:
        return "malformed_json", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    if "text" not in obj:
        return "notice", None
    pid = obj.get("id")
    if isinstance(pid, bool):
        pid = None
    elif isinstance(pid, str):
        pid = int(pid) if re.fullmatch(r"-?[0-9]+", pid) else None
    elif not isinstance(pid, int):
        pid = None
    if pid is None or not -(1 << 63) <= pid < (1 << 63):
        return "bad_id", None
    return "post", pid


def _messages(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/topic_messages.parquet").drop_duplicates(KEY)


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_stored_keys_are_latest_post_offsets(spark, data_dir):
    msgs = _messages(data_dir)
    msgs = msgs[msgs["topic"].isin(CITIES)]
    latest: dict = {}
    for t, o, v in zip(msgs["topic"], msgs["offset"], msgs["value"]):
        outcome, pid = classify(v)
        if outcome == "post":
            latest[(t, pid)] = max(latest.get((t, pid), -1), o)
    got = {(r["city"], r["id"]): r["version"] for r in PP.ingest_posts(spark, data_dir).select("city", "id", "version").collect()}
    assert got == latest


def test_hand_made_messages(spark):
    # Made-up payloads covering each triage outcome and the repeat cases.
    rows = [
        ("paris", 0, 1, '{"id": 7, "text": "good"}'),
        ("paris", 0, 1, '{"id": 7, "text": "good"}'),
        ("paris", 0, 2, '{"id": "7", "text": "good again"}'),
        ("paris", 0, 3, '{"delete": {"status": {"id": 8}}}'),
        ("paris", 0, 4, '{"id": "abc", "text": "x"}'),
        ("paris", 0, 5, '{"id": null, "text": "x"}'),
        ("paris", 0, 6, '{"id": 9, "text": "x"} trailing'),
        ("paris", 0, 7, "  \n"),
        ("paris", 0, 8, "[]"),
        ("paris", 0, 9, "null"),
        ("paris", 0, 10, '{"id": 9, "text": null}'),
        ("paris", 0, 11, '{"id": 1.5, "text": "x"}'),
        ("paris", 0, 12, '{"id": 99999999999999999999, "text": "x"}'),
        ("paris", 0, 13, '  {"id": -3, "full_text": "only full"}  '),
        ("london", 0, 1, '{"id": 7, "text": "elsewhere"}'),
    ]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, offset bigint, value string").withColumn(
        "msg_ts", F.timestamp_seconds(F.lit(1772323200) + F.col("offset"))
    )
    got = {(r["topic"], r["offset"]): (r["outcome"], r["id"]) for r in I.message_triage(df).collect()}
    assert len(got) == len(rows) - 1
    for t, _, o, v in rows:
        assert got[(t, o)] == classify(v), v
    stored = {(r["city"], r["id"]): (r["version"], r["tweet"]["text"])
              for r in I.ingest_posts(df, I.Dictionaries()).collect()}
    assert stored == {("paris", 7): (2, "good again"), ("paris", 9): (10, "null"), ("london", 7): (1, "elsewhere")}


def test_late_arrival_report(spark, data_dir):
    import datetime as dt

    msgs = _messages(data_dir)
    ts_of = {(t, o): ts for t, o, ts in zip(msgs["topic"], msgs["offset"], msgs["msg_ts"])}
    epoch = dt.datetime(1970, 1, 1)
    per_day: dict = {}
    for r in PP.ingest_posts(spark, data_dir).select("city", "version", "tweet.created_at").collect():
        created = r["created_at"]
        if created == 0:
            continue
        lag_us = ts_of[(r["city"], r["version"])].value // 1000 - created * 1000
        day = (epoch + dt.timedelta(milliseconds=created)).date()
        n, late, worst = per_day.get((r["city"], day), (0, 0, None))
        lag_s = lag_us // 1_000_000
        per_day[(r["city"], day)] = (n + 1, late + (lag_us > 3_600_000_000), lag_s if worst is None else max(worst, lag_s))
    got = {tuple(r) for r in PP.late_arrival_report(spark, data_dir).collect()}
    assert got == {(c, d, n, late, worst) for (c, d), (n, late, worst) in per_day.items()}


def test_feed_posts_keep_the_last_line_of_each_post(spark):
    from moodstream.plans.feed import posts_of_lines

    # Made-up lines: a post edited in a later file at a smaller line number, and a notice.
    rows = [
        ("a.json", 9, "paris", '{"id": 1, "text": "old"}'),
        ("b.json", 2, "paris", '{"id": 1, "text": "new"}'),
        ("b.json", 1, "paris", '{"id": 1, "text": "between"}'),
        ("a.json", 1, "london", '{"id": 1, "text": "elsewhere"}'),
        ("a.json", 2, "london", '{"delete": {}}'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, topic string, value string")
    stored = I.stored_posts(posts_of_lines(lines), I.Dictionaries())
    got = {(r["city"], r["id"], r["tweet"]["text"]) for r in stored.select("city", "id", "tweet").collect()}
    assert got == {("paris", 1, "new"), ("london", 1, "elsewhere")}
