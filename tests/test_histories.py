"""Hashtags, unknown words, hourly ticker, aligned series and the store migration against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodstream.operators import reports as R
from moodstream.operators.ingest import latest_projection
from moodstream.functions.text import Dictionaries
from moodstream.plans import posts as PP
from moodstream.plans import store as PS
from moodstream.schema import MESSAGE_DDL

from . import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    """The folder, and its stored posts with the payload each came from, found without Spark's JSON rules."""
    data_dir = small_dir if request.param == "small" else odd_dir
    posts = PP.ingest_posts(spark, data_dir).select(
        "city", "id", "version", "origin.kafka_partition", F.col("tweet.text").alias("text"),
        F.col("tweet.created_at").alias("created_at"), F.col("feeling.level").alias("level"),
    ).toPandas()
    messages = pd.read_parquet(f"{data_dir}/topic_messages.parquet").drop_duplicates(["topic", "kafka_partition", "offset"])
    keys = {"topic": "city", "offset": "version"}
    return data_dir, posts.merge(messages.rename(columns=keys), on=["city", "kafka_partition", "version"], validate="1:1")


def _sums(pairs) -> dict:
    found: dict = {}
    for key, level in pairs:
        posts, total = found.get(key, (0, 0))
        found[key] = (posts + 1, total + level)
    return {key: (n, total, total / n) for key, (n, total) in found.items()}


def test_hashtag_mood(spark, case):
    data_dir, posts = case
    pairs = []
    for city, value, level in zip(posts["city"], posts["value"], posts["level"]):
        listed = (json.loads(value).get("entities") or {}).get("hashtags") or []
        tags = {"".join(map(brute.simple_lower, x["text"])) for x in listed if x.get("text")}
        pairs += [((city, tag), int(level)) for tag in tags]
    got = {(r["city"], r["hashtag"]): (r["posts"], r["level_sum"], r["mean_level"]) for r in PP.hashtag_mood(spark, data_dir).collect()}
    assert got and got == _sums(pairs)


def test_hashtags_of_odd_shapes_and_edited_posts(spark):
    # Payloads made up for the test.
    entities = [
        {"hashtags": [{"text": "Sun"}, {"text": "SUN"}, {"text": "İΣ é"}, {"text": ""}, {"text": 5}, {"text": None}, "rain", None, []]},
        {"hashtags": {"text": "no"}}, {"hashtags": None}, None, [], "{\"hashtags\": [{\"text\": \"no\"}]}", {},
    ]
    rows = [("paris", 0, 10 + i, None, None, json.dumps({"id": i, "text": "good", "entities": e})) for i, e in enumerate(entities)]
    rows += [("paris", 0, 1, None, None, json.dumps({"id": 0, "text": "good", "entities": {"hashtags": [{"text": "old"}]}}))]
    messages = spark.createDataFrame(rows, MESSAGE_DDL)
    posts = latest_projection(messages, Dictionaries(lexicon={"good": 1}), feeling=("level",), origin=("hashtags",))
    assert {(r["hashtag"], r["posts"], r["level_sum"]) for r in R.hashtag_mood(posts).collect()} == {("sun", 1, 1), ("iσ é", 1, 1)}


def test_lexicon_candidates(spark, case):
    data_dir, posts = case
    words = pd.read_parquet(f"{data_dir}/lexicon_words.parquet")
    known = set(words[words["lang"] == "en"]["word"])
    pairs = [
        (word, int(level))
        for text, level in zip(posts["text"], posts["level"])
        for word in set(brute.decode(text, {}).split(" ")) - known - {""}
    ]
    got = {r["word"]: (r["posts"], r["level_sum"], r["mean_level"]) for r in PP.lexicon_candidates(spark, data_dir).collect()}
    assert got and got == _sums(pairs)


def test_lexicon_coverage(spark, case):
    data_dir, posts = case
    lexicon, emoji = brute.dictionaries(data_dir)
    want: dict = {}
    for city, text, level in zip(posts["city"], posts["text"], posts["level"]):
        tokens = [t for t in brute.decode(text, emoji).split(" ") if t]
        weights = [lexicon[t] for t in tokens if t in lexicon]
        found = (1, level != 0, len(tokens), len(weights), sum(w > 0 for w in weights), sum(w < 0 for w in weights))
        want[city] = tuple(a + b for a, b in zip(want.get(city, (0,) * 6), found))
    assert {r[0]: tuple(r[1:]) for r in PP.lexicon_coverage(spark, data_dir).collect()} == want


def _ticker(posts) -> dict:
    windows: dict = {}
    for city, ms, level in zip(posts["city"], posts["created_at"], posts["level"]):
        total, n = windows.get((city, ms // 300_000), (0, 0))
        windows[city, ms // 300_000] = (total + int(level), n + 1)
    hours: dict = {}
    for (city, window), (level, n) in sorted(windows.items()):
        hours.setdefault((city, window // 12), []).append((level, n))
    want, last = {}, {}
    for (city, hour), found in hours.items():
        levels = [level for level, _ in found]
        start = dt.datetime(1970, 1, 1) + dt.timedelta(hours=int(hour))
        change = levels[-1] - last[city] if city in last else None
        want[city, start] = (levels[0], max(levels), min(levels), levels[-1], change, sum(n for _, n in found))
        last[city] = levels[-1]
    return want


def test_align_series(spark, case):
    data_dir, posts = case
    want: dict = {}
    for r in PS.city_level_scan(spark, data_dir).select("city", F.unix_millis("ts"), "level").collect():
        side = want.setdefault((r[1] // 300_000, r[0]), [0, 0, 0, 0])
        side[0] += r[2]
        side[1] += 1
    for city, ms, level in zip(posts["city"], posts["created_at"], posts["level"]):
        side = want.setdefault((ms // 300_000, city), [0, 0, 0, 0])
        side[2] += int(level)
        side[3] += 1
    got = PS.align_series(spark, data_dir).withColumn("bucket", F.unix_millis("bucket")).collect()
    assert {(r[0] // 300_000, r[1]): [*r[2:]] for r in got} == want
    assert len(got) == len(want)


def _long(value):
    if value is None:
        return None
    text = value.decode(errors="replace")
    if text.removeprefix("-").isascii() and text.removeprefix("-").isdigit() and -(1 << 63) <= int(text) < 1 << 63:
        return int(text)
    return int.from_bytes(value, "big", signed=True) if len(value) == 8 else None


def test_migrate_store(spark, case):
    data_dir, posts = case
    rows: dict = {}
    for city, key, family, name, value in PS.repair_store(spark, data_dir).collect():
        rows.setdefault((city, bytes(key)), {})[family, name] = bytes(value)
    want = {}
    for (city, key), cells in rows.items():
        if len(key) == 8:
            text = cells.get(("tweet", "text"))
            want[city, int.from_bytes(key, "big", signed=True)] = (
                "store", _long(cells.get(("tweet", "created_at"))), None if text is None else text.decode(), _long(cells.get(("feeling", "level"))),
            )
    for r in posts.itertuples():
        want[r.city, r.id] = ("topics", r.created_at, r.text, r.level)
    got = PS.migrate_store(spark, data_dir).collect()
    assert {(r["city"], r["id"]): (r["source"], r["created_at"], r["text"], r["level"]) for r in got} == want
    assert len(got) == len(want) and {r["source"] for r in got} == {"store", "topics"}
