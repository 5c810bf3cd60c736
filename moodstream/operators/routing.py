"""Routing landing-folder posts to city topics.

Two routings exist: a seeded weighted draw (20/40/40 by default) that never parses the
payload, and routing by place, which sends a post to the city whose box holds its point.

Region boxes are configuration: a handful of rows.  They are collected once (behind a
size check) and compiled into a ``CASE`` over comparisons, so matching points costs a few
comparisons per row with no join and no shuffle.  Beyond the size bound, boxes are
matched with an equi-join on grid cells instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.functions.routing import DEFAULT_SEED, weighted_topic
from moodstream.operators.payload import with_json

# Boxes compiled into the plan at most; larger region sets use the grid join.
MAX_INLINE_BOXES = 512

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_regions(region_boxes: DataFrame) -> DataFrame:
    """(city, west, south, east, north, weight) from ``lon,lat,lon,lat`` corner text.

    Corners may come in any order; boxes whose text is not exactly four decimal numbers
    (white space around each allowed) are left out.
    """
    parts = F.split(F.col("bbox"), ",")
    nums = [F.regexp_replace(parts[i], r"^\s+|\s+$", "") for i in range(4)]
    ok = F.size(parts) == 4
    for n in nums:
        ok = ok & n.rlike(_NUMBER)
    vals = [n.try_cast("double") for n in nums]
    return region_boxes.where(ok).select(
        "city",
        F.least(vals[0], vals[2]).alias("west"),
        F.least(vals[1], vals[3]).alias("south"),
        F.greatest(vals[0], vals[2]).alias("east"),
        F.greatest(vals[1], vals[3]).alias("north"),
        F.col("weight").cast("int").alias("weight"),
    )


def route_weighted(feed: DataFrame, weights, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``topic`` by a seeded draw over the raw payload; nothing is parsed or dropped."""
    return feed.withColumn("topic", weighted_topic(F.col("value"), weights, seed))


def collect_boxes(regions: DataFrame, min_weight: int | None = None):
    """Parsed boxes as Python tuples (city, west, south, east, north), size-checked."""
    if min_weight is not None:
        regions = regions.where(F.col("weight") >= min_weight)
    rows = regions.select("city", "west", "south", "east", "north").limit(MAX_INLINE_BOXES + 1).collect()
    if len(rows) > MAX_INLINE_BOXES:
        return None
    return [tuple(r) for r in rows]


def _inside(p: Column, box) -> Column:
    _, west, south, east, north = box
    return p["lon"].between(west, east) & p["lat"].between(south, north)


def with_point(feed: DataFrame) -> DataFrame:
    """Adds ``point`` (lon, lat) of each line's JSON post; NULL without a usable point."""
    return with_json(feed, "value", "_v", objects_only=True).withColumn("point", J.point(F.col("_v"))).drop("_v")


def locate(p: Column, boxes) -> Column:
    """City of the first box, in city-name order, that holds point ``p`` (edges included)."""
    expr = None
    for box in sorted(boxes, key=lambda b: (b[0], b[1:])):
        cond = _inside(p, box)
        expr = F.when(cond, F.lit(box[0])) if expr is None else expr.when(cond, F.lit(box[0]))
    return F.lit(None).cast("string") if expr is None else expr


def in_any(p: Column, boxes) -> Column:
    cond = F.lit(False)
    for box in boxes:
        cond = cond | _inside(p, box)
    return p.isNotNull() & cond


# -- grid join for large region sets -----------------------------------------------------------
def _cell_index(c: Column, cell_deg: float) -> Column:
    return F.floor(c / F.lit(cell_deg)).cast("long")


def _grid_cells(regions: DataFrame, cell_deg: float) -> DataFrame:
    """One row per box and grid cell it overlaps."""
    xs = F.sequence(_cell_index(F.col("west"), cell_deg), _cell_index(F.col("east"), cell_deg))
    ys = F.sequence(_cell_index(F.col("south"), cell_deg), _cell_index(F.col("north"), cell_deg))
    return regions.select("*", F.explode(xs).alias("gx")).select("*", F.explode(ys).alias("gy"))


def match_boxes_by_grid(points: DataFrame, regions: DataFrame, keys: list, cell_deg: float = 1.0, shares: int = 64) -> DataFrame:
    """Rows of ``points`` joined to every box holding their point, via grid-cell equi-join.

    A city fills few cells, so the points of each are dealt into ``shares`` by their ``keys``, and every share
    meets its own copy of the boxes.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    cells = _grid_cells(regions, cell_deg).withColumnRenamed("city", "box_city").select("*", every)
    keyed = points.select(
        "*",
        _cell_index(F.col("point.lon"), cell_deg).alias("gx"),
        _cell_index(F.col("point.lat"), cell_deg).alias("gy"),
        F.pmod(F.xxhash64(*keys), F.lit(shares)).cast("int").alias("share"),
    )
    joined = keyed.join(cells, ["gx", "gy", "share"])
    return joined.where(
        F.col("point.lon").between(F.col("west"), F.col("east")) & F.col("point.lat").between(F.col("south"), F.col("north"))
    ).drop("gx", "gy", "share")


def geo_filter(feed: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines whose JSON post has a point inside any region box (edges included)."""
    located = with_point(feed)
    boxes = collect_boxes(regions)
    if boxes is not None:
        return located.where(in_any(F.col("point"), boxes)).drop("point")
    keys = ["file_name", "line_no"]
    hits = match_boxes_by_grid(located.where(F.col("point").isNotNull()), regions, keys)
    return located.join(hits.select(*keys).distinct(), keys, "left_semi").drop("point")


def locate_points(df: DataFrame, point: Column, regions: DataFrame, out: str, keys: list) -> DataFrame:
    """Adds ``out``: the least-named city whose box holds ``point`` (NULL when none does).

    ``keys`` name one row of ``df``; the grid join's matches are joined back on them.
    """
    boxes = collect_boxes(regions)
    if boxes is not None:
        return df.withColumn(out, locate(point, boxes))
    hits = match_boxes_by_grid(df.select(*keys, point.alias("point")).where(F.col("point").isNotNull()), regions, keys)
    best = hits.groupBy(*keys).agg(F.min("box_city").alias(out))
    return df.join(best, keys, "left")


def route_by_location(feed: DataFrame, regions: DataFrame) -> DataFrame:
    """Adds ``topic``: the least-named city among boxes of positive weight holding the point.

    Lines without a point, or outside every candidate box, are dropped.
    """
    located = with_point(feed)
    routed = locate_points(located, F.col("point"), regions.where(F.col("weight") > 0), "topic",
                           ["file_name", "line_no"])
    return routed.where(F.col("topic").isNotNull()).drop("point")


def compact_json(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``ok`` and ``value``: the body's single JSON value written on one line.

    Bodies that are not exactly one JSON value (surrounding white space allowed) give
    ok false and a NULL value.  Object keys come out sorted.
    """
    parsed = with_json(df, body, "_j")
    return parsed.select(
        "*",
        F.col("_j").isNotNull().alias("ok"),
        F.to_json(F.col("_j")).alias("value"),
    ).drop("_j")
