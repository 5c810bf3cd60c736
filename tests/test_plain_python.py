"""Jobs against plain-Python versions of their rules, worked out from the raw messages."""

from __future__ import annotations

import datetime as dt
import json
import math
import subprocess
import sys
import threading
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moodstream.operators import cells as C
from moodstream.operators.eras import best_cuts
from moodstream.operators.influence import author_influence
from moodstream.plans import feed as PF
from moodstream.plans import posts as PP
from moodstream.plans import store as PS
from moodstream.plans.outputs import print_files
from moodstream.schema import FAMILIES, is_long_field

from . import brute
from .test_dates import MISSING, created_ms
from .test_messages import classify
from .test_routing import _boxes, _inside, draw_topic, point_of

CITIES = ("paris", "london", "nyc")
EPOCH = dt.datetime(1970, 1, 1)


def _text(x) -> str:
    return "null" if x is None else x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def _digits(x) -> int:
    return created_ms(x) if isinstance(x, (int, str)) and not isinstance(x, bool) and str(x).lstrip("-").isdigit() else 0


def model(messages, data_dir: str) -> list[dict]:
    """The stored posts of (topic, order, value) messages, the greatest order winning."""
    lexicon, emoji = brute.dictionaries(data_dir)
    kept = {}
    for topic, order, value in messages:
        outcome, pid = classify(value)
        if topic in CITIES and outcome == "post" and order >= kept.get((topic, pid), (order,))[0]:
            kept[topic, pid] = (order, value)
    posts = []
    for (city, pid), (order, value) in kept.items():
        post = json.loads(value)
        text, user = _text(post["text"]), post.get("user")
        scored = brute.feeling(text, lexicon, emoji)
        posts.append({
            "city": city, "id": pid, "order": order, "post": post, "text": text, "created": created_ms(post.get("created_at", MISSING)),
            "level": scored["level"], "feeling": scored, "user_id": _digits(user.get("id")) if isinstance(user, dict) else 0, "value": value,
            "emoji": Counter(x for x in text if x in emoji),
        })
    return posts


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    data_dir = small_dir if request.param == "small" else odd_dir
    table = pd.read_parquet(f"{data_dir}/topic_messages.parquet")
    messages = zip(table["topic"], zip(table["offset"], table["kafka_partition"], strict=True), table["value"], strict=True)
    return data_dir, model(messages, data_dir)


def _rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _day(ms: int) -> dt.date:
    return (EPOCH + dt.timedelta(milliseconds=ms)).date()


def _timeline(posts) -> dict:
    found = defaultdict(lambda: dict.fromkeys(CITIES, 0))
    for x in posts:
        found[EPOCH + dt.timedelta(milliseconds=x["created"] // 300_000 * 300_000)][x["city"]] += x["level"]
    return dict(found)


def test_reports_over_stored_posts(spark, case):
    data_dir, posts = case
    hours, langs, usage, cities = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(dict)
    for x in posts:
        lang = x["post"].get("lang")
        langs[x["city"], "unknown" if lang is None else _text(lang)].append(x["level"])
        cities[x["id"]][x["city"]] = x["text"]
        if x["created"]:
            hours[x["city"], x["created"] // 3_600_000 % 24].append(x["level"])
            for emoji, n in x["emoji"].items():
                usage[x["city"], _day(x["created"]), emoji].append(n)
    assert _rows(PP.hourly_mood_profile(spark, data_dir)) == sorted(((*k, len(v), sum(v), sum(v) / len(v)) for k, v in hours.items()), key=repr)
    assert _rows(PP.mood_by_language(spark, data_dir)) == sorted(((*k, len(v), sum(v)) for k, v in langs.items()), key=repr)
    assert _rows(PP.emoji_usage_by_city_day(spark, data_dir)) == sorted(((*k, len(v), sum(v)) for k, v in usage.items()), key=repr)
    several = [(i, sorted(x), len(x), len(set(x.values())) == 1) for i, x in cities.items() if len(x) > 1]
    assert several and _rows(PP.cross_city_posts(spark, data_dir)) == sorted(several, key=repr)


def test_estimates_stay_within_their_bounds(spark, case):
    data_dir, posts = case
    authors, levels = defaultdict(list), defaultdict(list)
    for x in posts:
        levels[x["city"]].append(x["level"])
        if x["created"] and x["user_id"]:
            authors[x["city"], _day(x["created"])].append(x["user_id"])
    found = {(r["city"], r["day"]): (r["posts"], r["authors"]) for r in PP.approx_distinct_authors_daily(spark, data_dir).collect()}
    assert found == {k: (len(v), len(set(v))) for k, v in authors.items()}  # exact below 100 authors
    for r in PP.approx_level_quantiles(spark, data_dir).collect():
        ordered = sorted(levels[r["city"]])
        assert r["n"] == len(ordered)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            low, high = ordered.index(value), len(ordered) - ordered[::-1].index(value)
            assert low - 0.01 * len(ordered) - 1 <= share * len(ordered) <= high + 0.01 * len(ordered) + 1


def test_routing_agreement(spark, case):
    data_dir, posts = case
    boxes, want = sorted(_boxes(data_dir, positive_only=True)), Counter()
    for x in posts:
        p = point_of(x["value"])
        want[x["city"], "no_point" if p is None else next((city for city, box in boxes if _inside(p, box)), "none")] += 1
    assert {(r[0], r[1]): r[2] for r in PP.routing_agreement(spark, data_dir).collect()} == want


def test_posts_become_cells_and_city_tables(spark, case):
    data_dir, posts = case
    found = {(r["city"], bytes(r["row_key"]), r["family"], r["qualifier"]): bytes(r["value"]) for r in PP.rows_to_cells(spark, data_dir).collect()}
    assert len(found) == 66 * len(posts)
    for x in posts:
        key = (x["city"], x["id"].to_bytes(8, "big", signed=True))
        values = {("tweet", "text"): x["text"], ("tweet", "id"): x["id"], ("tweet", "created_at"): x["created"], ("user", "id"): x["user_id"]}
        values |= {("feeling", name): value for name, value in x["feeling"].items()} | {("feeling", "error"): ""}
        for (family, name), value in values.items():
            want = value.to_bytes(8, "big", signed=True) if is_long_field(name) else str(value).encode()
            assert found[(*key, family, name)] == want, (family, name)
    assert {(f, q) for _, _, f, q in found} == {(f, q) for f, names in FAMILIES.items() for q in names}
    counts = Counter(x["city"] for x in posts)
    assert dict(PP.city_tables(spark, data_dir).collect()) == {c: counts[c] for c in CITIES}
    stored = PP.ingest_posts(spark, data_dir)
    back = C.cells_to_rows(C.rows_to_cells(stored))
    assert back.exceptAll(stored.select(*back.columns)).count() == 0 and back.count() == len(posts)


def test_console_prints_files_at_the_same_time(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one"), (2, "two")], "n int, line string").repartitionByRange(2, "n").write.parquet(str(tmp_path / "lines"))
    together, save, printed = threading.Barrier(2, timeout=60), DataFrameWriter.save, []

    def wait_and_save(writer, *args, **options):
        together.wait()  # raises an error unless both files are being printed
        printed.append(save(writer, *args, **options))

    monkeypatch.setattr(DataFrameWriter, "save", wait_and_save)
    print_files(spark.read.parquet(str(tmp_path / "lines")), ["line"], rows_per_file=1)
    assert len(printed) == 2


def test_archive_and_timelines_of_the_feed(spark, case):
    data_dir, _ = case
    table = pd.read_parquet(f"{data_dir}/feed_lines.parquet")
    lines = [*zip(table["file_name"], table["line_no"], table["value"], strict=True)]
    assert _rows(PF.archive_raw_feed(spark, data_dir)) == sorted(lines, key=repr)
    drawn = model(((draw_topic(v), (f, n), v) for f, n, v in lines), data_dir)
    assert {r[0]: r.asDict() | {"bucket": None} for r in PF.feed_to_timeline(spark, data_dir).collect()} == {k: v | {"bucket": None} for k, v in _timeline(drawn).items()}
    boxes = sorted(_boxes(data_dir, positive_only=True))
    located = [(next((city for city, box in boxes if p and _inside(p, box)), None), (f, n), v) for f, n, v in lines for p in [point_of(v)]]
    found = {r[0]: r.asDict() | {"bucket": None} for r in PF.feed_to_timeline_by_location(spark, data_dir).collect()}
    assert found == {k: v | {"bucket": None} for k, v in _timeline(model(located, data_dir)).items()}


def test_timeline_of_the_repaired_store(spark, case):
    data_dir, _ = case
    rows = defaultdict(dict)
    for r in PS.repair_store(spark, data_dir).collect():  # compared with plain Python in test_store.py
        rows[r["city"], bytes(r["row_key"])][r["family"], r["qualifier"]] = bytes(r["value"])
    posts = []
    for (city, _), cells in rows.items():
        values = [cells.get(x) for x in (("tweet", "created_at"), ("feeling", "level"))]
        if all(x is not None and len(x) == 8 for x in values):
            created, level = (int.from_bytes(x, "big", signed=True) for x in values)
            posts.append({"city": city, "created": created, "level": level})
    found = {r["bucket"]: {c: r[c] for c in CITIES} for r in PS.repaired_store_timeline(spark, data_dir).collect()}
    assert posts and found == _timeline(posts)


def test_mood_before_each_post(spark, case):
    data_dir, posts = case
    windows = defaultdict(Counter)
    for x in posts:
        windows[x["city"]][x["created"] // 300_000 * 300_000] += x["level"]
    want = []
    for x in posts:
        if x["created"]:
            before = max((b for b in windows[x["city"]] if b and b + 300_000 <= x["created"]), default=None)
            shown = (None, None) if before is None else (EPOCH + dt.timedelta(milliseconds=before), windows[x["city"]][before])
            want.append((x["city"], x["id"], x["level"], *shown))
    assert _rows(PP.post_mood_context(spark, data_dir)) == sorted(want, key=repr)


def _sessions(posts) -> list:
    by_author, found = defaultdict(list), []
    for city, user, created, level in posts:
        if created and user:
            by_author[city, user].append((created, level))
    for key, own in by_author.items():
        own.sort()
        for i, (created, level) in enumerate(own):
            if not i or created - own[i - 1][0] > 1_800_000:
                found.append([*key, created, created, 0, 0])
            found[-1][3:] = [created, found[-1][4] + 1, found[-1][5] + level]
    stamp = [[*x[:2], *(EPOCH + dt.timedelta(milliseconds=ms) for ms in x[2:4]), *x[4:]] for x in found]
    return sorted(map(tuple, stamp), key=repr)


def test_store_mood_history(spark, case):
    data_dir, _ = case
    cells = spark.read.parquet(f"{data_dir}/store_cells.parquet")
    days = cells.select("city", F.floor(F.col("version") / 86_400_000).cast("int").alias("day")).distinct().collect()
    want = []
    for city, day in days:  # the store is cut off at each day's end and scanned anew
        then = C.city_level_scan(cells.where((F.col("city") == city) & (F.col("version") < (day + 1) * 86_400_000)))
        rows, total = then.agg(F.count("*"), F.sum("level")).first()
        want.append((city, dt.date(1970, 1, 1) + dt.timedelta(days=day), rows, total or 0))
    assert _rows(PS.store_mood_history(spark, data_dir)) == sorted(want, key=repr)


def _all_cuts(first: int, days: int, shortest: int):
    """Every list of era starts from ``first`` on."""
    yield [first]
    for second in range(first + shortest, days - shortest + 1):
        yield from ([first, *rest] for rest in _all_cuts(second, days, shortest))


def test_era_cuts_have_the_least_cost():
    rng = np.random.default_rng(6)
    for days in (1, 5, 6, 7, 9, 12):
        for _ in range(12):
            levels = [rng.integers(-3, 4, rng.integers(1, 5)) + (4 if i > days // 2 and rng.random() < 0.8 else 0) for i in range(days)]
            every = np.concatenate(levels)

            def cost(starts):
                parts = [np.concatenate(levels[a:b]) for a, b in zip(starts, [*starts[1:], days], strict=True)]
                return sum(((x - x.mean()) ** 2).sum() + 2 * every.var() * math.log(days) for x in parts)

            found = best_cuts(*(np.array([f(x) for x in levels]) for f in (len, sum, lambda x: (x * x).sum())), shortest=3)
            cuts = [[0]] if days < 6 else [*_all_cuts(0, days, 3)]
            least = min(map(cost, cuts))
            assert found == min((c for c in cuts if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))


def test_mood_eras_of_a_clear_shift(spark, case):
    from moodstream.operators.eras import mood_eras

    rows = [("paris", 86_400_000 * (20_000 + d), (1 if d < 15 else -1) + d % 2 * 0) for d in range(30) for _ in range(3)] + [("paris", 0, 50), ("nyc", 86_400_000, 2)]
    start = dt.date(1970, 1, 1)
    found = _rows(mood_eras(spark.createDataFrame(rows, "city string, created_at long, level long")))
    days = [start + dt.timedelta(days=20_000 + x) for x in (0, 14, 15, 29)]
    assert found == sorted([("nyc", start + dt.timedelta(days=1), start + dt.timedelta(days=1), 1, 2.0), ("paris", days[0], days[1], 45, 1.0), ("paris", days[2], days[3], 45, -1.0)], key=repr)
    data_dir, posts = case
    dated = Counter(x["city"] for x in posts if x["created"])
    totals = Counter()
    for r in PP.mood_eras(spark, data_dir).collect():
        totals[r["city"]] += r["posts"]
    assert totals == dated


def _influence(authors: list, links: set) -> dict:
    """The linear equations, solved at once."""
    n, place = len(authors), {a: i for i, a in enumerate(authors)}
    out = Counter(a for a, _ in links)
    matrix = np.zeros((n, n))
    for a, b in links:
        matrix[place[b], place[a]] = 1 / out[a]
    for a in authors:
        if not out[a]:
            matrix[:, place[a]] = 1 / n
    return dict(zip(authors, np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15)), strict=True))


def test_influential_authors(spark, case):
    data_dir, posts = case
    owners = defaultdict(set)
    for x in posts:
        if x["user_id"]:
            owners[x["id"]].add(x["user_id"])
    links = {(x["user_id"], b) for x in posts if x["user_id"] and _digits(x["post"].get("in_reply_to_status_id")) for b in owners[_digits(x["post"].get("in_reply_to_status_id"))] if b != x["user_id"]}
    want, repliers = _influence(sorted({x["user_id"] for x in posts} - {0}), links), Counter(b for _, b in links)
    found = {r["user_id"]: (r["influence"], r["repliers"]) for r in PP.influential_authors(spark, data_dir).collect()}
    assert found.keys() == want.keys() and all(abs(found[a][0] - want[a]) < 1e-6 and found[a][1] == repliers[a] for a in want)


def test_influence_goes_round_in_circles(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (int(u),), (str(r),)) for i, (u, r) in enumerate(zip(rng.integers(0, 9, 60), rng.integers(-5, 60, 60), strict=True))]
    table = spark.createDataFrame(rows, "id long, user struct<id: long>, tweet struct<in_reply_to_status_id: string>")
    user = {i: u[0] for i, u, _ in rows}
    links = {(user[i], user[int(r[0])]) for i, _, r in rows if int(r[0]) > 0 and user[i] and user[int(r[0])] and user[i] != user[int(r[0])]}
    want = _influence(sorted(set(user.values()) - {0}), links)
    found = {r["user_id"]: r["influence"] for r in author_influence(table).collect()}
    assert found.keys() == want.keys() and all(abs(found[a] - want[a]) < 1e-6 for a in want)
    assert abs(sum(found.values()) / len(found) - 1) < 1e-6
