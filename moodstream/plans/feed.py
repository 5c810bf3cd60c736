"""Jobs over the landing folder of unrouted posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.functions.routing import DEFAULT_SEED, DEFAULT_WEIGHTS
from moodstream.operators import routing as RT
from moodstream.operators import timeline as TL
from moodstream.operators import triage as TR
from moodstream.operators.ingest import with_payload
from moodstream.plans.inputs import Inputs
from moodstream.plans.outputs import RunOutputs

_ROUTED = ["file_name", "line_no", "topic", "value"]

# Plain SQL over the raw tables, a second statement of what the jobs below return.

ROUTE_FEED_WEIGHTED_SQL = """
SELECT file_name, line_no,
       CASE WHEN draw < 20 THEN 'paris' WHEN draw < 60 THEN 'london' ELSE 'nyc' END AS topic,
       value
FROM (
    SELECT *, CAST('0x' || substr(md5('42:' || value), 1, 8) AS UBIGINT) % 100 AS draw
    FROM feed_lines
) AS drawn
"""

PARSE_REGIONS_SQL = r"""
WITH parts AS (
    SELECT city, weight, string_split(bbox, ',') AS p FROM region_boxes
), numbers AS (
    SELECT city, weight,
           regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS a,
           regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS b,
           regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS c,
           regexp_replace(p[4], '^\s+|\s+$', '', 'g') AS d
    FROM parts WHERE len(p) = 4
), boxes AS (
    SELECT city, weight, CAST(a AS DOUBLE) AS lon1, CAST(b AS DOUBLE) AS lat1,
           CAST(c AS DOUBLE) AS lon2, CAST(d AS DOUBLE) AS lat2
    FROM numbers
    WHERE regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
SELECT city, least(lon1, lon2) AS west, least(lat1, lat2) AS south,
       greatest(lon1, lon2) AS east, greatest(lat1, lat2) AS north, CAST(weight AS INTEGER) AS weight
FROM boxes
"""


def route_feed_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing line routed by the seeded 20/40/40 draw, written to per-topic folders."""
    feed = Inputs(spark, data_dir).table("feed_lines")
    routed = RT.route_weighted(feed, DEFAULT_WEIGHTS, DEFAULT_SEED).select(*_ROUTED)
    return RunOutputs(spark, "route_feed_weighted").parquet(routed, "topics", partition_by=["topic"]).select(*_ROUTED)


def archive_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing job's second output: a text archive of every routed payload."""
    feed = Inputs(spark, data_dir).table("feed_lines")
    routed = RT.route_weighted(feed, DEFAULT_WEIGHTS, DEFAULT_SEED)
    out = RunOutputs(spark, "archive_raw_feed")
    out.parquet(routed.select(*_ROUTED), "topics", partition_by=["topic"])
    return out.json_lines(routed.select("file_name", "line_no", "value"), "archive")


def parse_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.parse_regions(Inputs(spark, data_dir).table("region_boxes"))


def geo_filter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines whose post's point lies in any configured box."""
    inp = Inputs(spark, data_dir)
    kept = RT.geo_filter(inp.table("feed_lines"), RT.parse_regions(inp.table("region_boxes")))
    return kept.select("file_name", "line_no", "value")


def route_feed_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing posts routed to the city whose box holds their point, written per topic."""
    inp = Inputs(spark, data_dir)
    routed = RT.route_by_location(inp.table("feed_lines"), RT.parse_regions(inp.table("region_boxes")))
    return RunOutputs(spark, "route_feed_by_location").parquet(routed.select(*_ROUTED), "topics", partition_by=["topic"]).select(*_ROUTED)


def compact_pretty_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-line JSON files rewritten as single-line records."""
    files = Inputs(spark, data_dir).table("pretty_posts")
    return RT.compact_json(files, "body").select("file_name", "ok", "value")


def posts_of_lines(lines: DataFrame) -> DataFrame:
    """The last line, by file name and line number, of each post in each topic, as ``stored_posts`` takes them."""
    posts = with_payload(lines).where(F.col("outcome") == J.POST)
    last = posts.groupBy("topic", "id").agg(F.max_by(F.struct("line_no", "v"), F.struct("file_name", "line_no")).alias("m"))
    return last.select(
        F.col("topic").alias("city"),
        "id",
        F.col("m.line_no").alias("version"),
        F.lit(0).alias("kafka_partition"),
        F.lit(None).cast("timestamp").alias("msg_ts"),
        F.col("m.v").alias("v"),
    )


def _end_to_end(spark: SparkSession, inp: Inputs, routed: DataFrame, job: str) -> DataFrame:
    out = RunOutputs(spark, job)
    topics = out.parquet(routed.select(*_ROUTED), "topics", partition_by=["topic"])
    lines = topics.where(F.col("topic").isin(*inp.cities))
    out.parquet(TR.rejected_posts(lines, ["topic", "file_name", "line_no"]), "quarantine")
    stored = out.parquet(inp.scored(posts_of_lines(lines)), "posts", partition_by=["city"])
    return TL.mood_timeline(TL.stored_bucketed(stored), inp.cities)


def feed_to_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route by weighted draw, ingest and score, then report mood per city per five minutes."""
    inp = Inputs(spark, data_dir)
    routed = RT.route_weighted(inp.table("feed_lines"), DEFAULT_WEIGHTS, DEFAULT_SEED)
    return _end_to_end(spark, inp, routed, "feed_to_timeline")


def feed_to_timeline_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route by place, ingest and score, then report mood per city per five minutes."""
    inp = Inputs(spark, data_dir)
    routed = RT.route_by_location(inp.table("feed_lines"), RT.parse_regions(inp.table("region_boxes")))
    return _end_to_end(spark, inp, routed, "feed_to_timeline_by_location")
