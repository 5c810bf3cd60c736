"""Routing of landing-folder lines: weighted draws, region boxes and point matching."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
import pytest

from moodstream.functions.routing import DEFAULT_WEIGHTS
from moodstream.operators import routing as RT
from moodstream.plans import feed as PF


def draw_topic(value: str) -> str:
    n = int(hashlib.md5(("42:" + value).encode("utf-8")).hexdigest()[:8], 16) % 100
    return "paris" if n < 20 else "london" if n < 60 else "nyc"


def parse_box(bbox: str):
    parts = bbox.split(",")
    if len(parts) != 4:
        return None
    try:
        lon1, lat1, lon2, lat2 = (float(p.strip()) for p in parts)
    except ValueError:
        return None
    return min(lon1, lon2), min(lat1, lat2), max(lon1, lon2), max(lat1, lat2)


def point_of(value):
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    c = obj.get("coordinates")
    if not isinstance(c, dict) or c.get("type") != "Point":
        return None
    xy = c.get("coordinates")
    if not isinstance(xy, list) or len(xy) != 2:
        return None
    if not all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in xy):
        return None
    return float(xy[0]), float(xy[1])


def _boxes(data_dir: str, positive_only: bool = False):
    regions = pd.read_parquet(f"{data_dir}/region_boxes.parquet")
    out = []
    for city, bbox, weight in zip(regions["city"], regions["bbox"], regions["weight"]):
        box = parse_box(bbox)
        if box is not None and (weight > 0 or not positive_only):
            out.append((city, box))
    return out


def _inside(p, box) -> bool:
    w, s, e, n = box
    return w <= p[0] <= e and s <= p[1] <= n


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _feed(data_dir):
    return pd.read_parquet(f"{data_dir}/feed_lines.parquet")


def test_weighted_draw_matches_md5(spark, data_dir):
    feed = _feed(data_dir)
    want = {(f, n, draw_topic(v), v) for f, n, v in zip(feed["file_name"], feed["line_no"], feed["value"])}
    got = {tuple(r) for r in PF.route_feed_weighted(spark, data_dir).select("file_name", "line_no", "topic", "value").collect()}
    assert got == want


def test_weighted_shares_approach_weights(spark):
    df = spark.range(200_000).selectExpr("cast(id as string) as value")
    shares = {r["topic"]: r["count"] / 200_000 for r in RT.route_weighted(df, DEFAULT_WEIGHTS).groupBy("topic").count().collect()}
    assert abs(shares["paris"] - 0.2) < 0.01
    assert abs(shares["london"] - 0.4) < 0.01
    assert abs(shares["nyc"] - 0.4) < 0.01


def test_parse_regions(spark, data_dir):
    regions = pd.read_parquet(f"{data_dir}/region_boxes.parquet")
    want = set()
    for city, bbox, weight in zip(regions["city"], regions["bbox"], regions["weight"]):
        box = parse_box(bbox)
        if box is not None:
            want.add((city, *box, int(weight)))
    got = {tuple(r) for r in PF.parse_regions(spark, data_dir).collect()}
    assert got == want


def test_geo_filter_and_location_routing(spark, data_dir):
    feed = _feed(data_dir)
    every, topics = _boxes(data_dir), _boxes(data_dir, positive_only=True)
    kept, routed = set(), set()
    for f, n, v in zip(feed["file_name"], feed["line_no"], feed["value"]):
        p = point_of(v)
        if p is None:
            continue
        if any(_inside(p, b) for _, b in every):
            kept.add((f, n, v))
        cities = sorted(c for c, b in topics if _inside(p, b))
        if cities:
            routed.add((f, n, cities[0], v))
    assert {tuple(r) for r in PF.geo_filter_feed(spark, data_dir).collect()} == kept
    got = PF.route_feed_by_location(spark, data_dir).select("file_name", "line_no", "topic", "value")
    assert {tuple(r) for r in got.collect()} == routed


def test_grid_join_agrees_with_inline_boxes(spark, data_dir, monkeypatch):
    inline = {tuple(r) for r in PF.route_feed_by_location(spark, data_dir).collect()}
    inline_kept = {tuple(r) for r in PF.geo_filter_feed(spark, data_dir).collect()}
    monkeypatch.setattr(RT, "MAX_INLINE_BOXES", 0)
    assert RT.collect_boxes(RT.parse_regions(spark.read.parquet(f"{data_dir}/region_boxes.parquet"))) is None
    assert {tuple(r) for r in PF.route_feed_by_location(spark, data_dir).collect()} == inline
    assert {tuple(r) for r in PF.geo_filter_feed(spark, data_dir).collect()} == inline_kept


def test_compact_pretty_json(spark, data_dir):
    files = pd.read_parquet(f"{data_dir}/pretty_posts.parquet")
    got = {r["file_name"]: (r["ok"], r["value"]) for r in PF.compact_pretty_json(spark, data_dir).collect()}
    assert set(got) == set(files["file_name"])
    for name, body in zip(files["file_name"], files["body"]):
        try:
            parsed = json.loads(body)
        except ValueError:
            assert got[name] == (False, None), name
            continue
        ok, value = got[name]
        assert ok and "\n" not in value and "\r" not in value
        assert json.loads(value) == parsed
