"""Places where a city's posts gather."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.operators.components import components
from moodstream.session import cut_lineage

_EARTH_KM = 6371.0
#: Cubes are split into eighths of their side this often before single points are compared.
_SPLITS = 3


def _cube(size: float):
    """The three numbers of the cube of this size that holds a point."""
    return [F.floor((F.col(x) + _EARTH_KM + 1) / size).alias(f"c{x}") for x in "xyz"]


def _touching(pairs: DataFrame, points: DataFrame, side: float, reach: float) -> DataFrame:
    """The pairs (a, b) of nodes that have points (node, x, y, z) within ``reach`` of each other, once each.

    Small cubes of both nodes are compared first: if all of their points are within reach the nodes touch, if none can be the
    cubes are dropped, and what is left open is split further.
    """
    spark = pairs.sparkSession
    small = side / 8**_SPLITS

    def box(split: int):
        return F.struct(*[F.shiftright(F.floor((F.col(x) + _EARTH_KM + 1) / small), 3 * (_SPLITS - split)).alias(x) for x in "xyz"])

    whole = F.struct(*[F.lit(0).cast("long").alias(x) for x in "xyz"])
    left = pairs.select("a", "b", whole.alias("a_box"), whole.alias("b_box"))
    touching = None
    for split in range(1, _SPLITS + 1):
        size = small * 8 ** (_SPLITS - split)
        filled = points.select("node", (box(split - 1) if split > 1 else whole).alias("outer"), box(split).alias("inner")).distinct()
        met = left.join(filled.toDF("a", "a_box", "a_inner"), ["a", "a_box"]).join(filled.toDF("b", "b_box", "b_inner"), ["b", "b_box"])
        apart = [F.abs(F.col(f"a_inner.{x}") - F.col(f"b_inner.{x}")) for x in "xyz"]
        farthest = sum((x + 1) ** 2 for x in apart) * size**2
        nearest = sum(F.greatest(x - 1, F.lit(0)) ** 2 for x in apart) * size**2
        met = met.select("a", "b", F.col("a_inner").alias("a_box"), F.col("b_inner").alias("b_box"), (farthest <= reach**2 * (1 - 1e-9)).alias("sure"), nearest.alias("nearest"))
        met = cut_lineage(met.where(F.col("nearest") <= reach**2 * (1 + 1e-9)).drop("nearest"), spark, "mood_hotspots", "touching")
        sure = met.where("sure").select("a", "b").distinct()
        touching = sure if touching is None else touching.union(sure)
        left = met.join(sure, ["a", "b"], "left_anti").drop("sure")
    ends = points.select("node", box(_SPLITS).alias("box"), "x", "y", "z")
    single = left.join(ends.toDF("a", "a_box", "px", "py", "pz"), ["a", "a_box"]).join(ends.toDF("b", "b_box", "x", "y", "z"), ["b", "b_box"])
    return touching.union(single.where(_squared_distance() <= reach**2).select("a", "b").distinct())


def _squared_distance():
    return sum((F.col(f"p{x}") - F.col(x)) ** 2 for x in "xyz")


def mood_hotspots(posts: DataFrame, radius_km: float = 2.0, least_posts: int = 5) -> DataFrame:
    """(city, place, posts, level_sum, lon, lat): places with many posts close together, the largest of a city first.

    ``posts`` holds (city, id, lon, lat, level).  A post is central if ``least_posts`` posts, itself included, lie within
    ``radius_km``; central posts that near to each other are of one place.  Posts of no place share place 0,
    without a point.  Posts without a point on earth are left out.

    Points are sorted into cubes in which everything lies within the radius.  So all posts of a cube with
    enough of them are central, and only those of thinly filled cubes are compared with the cubes around.  To see
    whether two cubes touch, small cubes inside them are compared first; single points only where those leave it open.
    """
    spark = posts.sparkSession
    on_earth = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)  # NaN is above every number
    lon, lat = F.radians("lon"), F.radians("lat")
    space = {"x": F.cos(lat) * F.cos(lon) * _EARTH_KM, "y": F.cos(lat) * F.sin(lon) * _EARTH_KM, "z": F.sin(lat) * _EARTH_KM}
    reach = 2 * _EARTH_KM * math.sin(radius_km / _EARTH_KM / 2)  # the straight line through the earth
    side = reach / math.sqrt(3) * (1 - 1e-9)

    # Posts at the same point are one row from here on.
    stats = [F.count("*").alias("posts"), F.sum("level").alias("level_sum"), F.min("id").alias("least_id")]
    points = posts.where(on_earth).groupBy("city", "lon", "lat").agg(*stats).withColumns(space).select("*", *_cube(side))
    points = cut_lineage(points, spark, "mood_hotspots", "points")
    cube = ["city", "cx", "cy", "cz"]
    cubes = points.groupBy(cube).agg(F.sum("posts").alias("held"))

    near = [(a, b, c) for a in range(-2, 3) for b in range(-2, 3) for c in range(-2, 3)]
    near = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("abc", x)]) for x in near])).alias("o")
    moved = [(F.col(f"c{x}") + F.col(f"o.{n}")).alias(f"c{x}") for x, n in zip("xyz", "abc")]

    thin = points.join(cubes.where(F.col("held") < least_posts).select(cube), cube)
    asked = thin.select("city", "lon", "lat", *[F.col(x).alias(f"p{x}") for x in "xyz"], *cube[1:], near).select("city", "lon", "lat", "px", "py", "pz", *moved)
    around = asked.join(points.select(*cube, "x", "y", "z", "posts"), cube).where(_squared_distance() <= reach**2)
    central = around.groupBy("city", "lon", "lat").agg(F.sum("posts").alias("around")).where(F.col("around") >= least_posts).drop("around")
    central = thin.join(central, ["city", "lon", "lat"], "left_semi").unionByName(points.join(cubes.where(F.col("held") >= least_posts).select(cube), cube))

    # Central posts of one cube are of one place, so the graph's nodes are cubes.
    cities = sorted(x.city for x in points.select("city").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, cities)), F.col("city")) if cities else F.lit(0)
    node, bits = number, math.ceil(math.log2(2 * (_EARTH_KM + 1) / side + 1))
    for x in "xyz":
        node = F.shiftleft(node.cast("long"), bits) + F.col(f"c{x}")
    central = cut_lineage(central.withColumn("node", node), spark, "mood_hotspots", "central")
    nodes = central.select(*cube, "node").distinct()
    pairs = nodes.select("city", F.col("node").alias("a"), *cube[1:], near).select("city", "a", *moved)
    pairs = pairs.join(nodes, cube).select("a", F.col("node").alias("b")).where("a < b")
    joined = components(_touching(pairs, central.select("node", "x", "y", "z"), side, reach))

    placed = central.join(joined, "node", "left").select("city", "lon", "lat", F.coalesce("component", "node").alias("component"))
    placed = points.join(placed, ["city", "lon", "lat"], "left")
    first = F.min_by(F.struct("lon", "lat"), "least_id").alias("first")
    places = placed.groupBy("city", "component").agg(*[F.sum(x).alias(x) for x in ("posts", "level_sum")], F.min("least_id").alias("least_id"), first)
    ranked = Window.partitionBy("city").orderBy(F.col("component").isNull(), F.desc("posts"), "least_id")
    inside = F.col("component").isNotNull()
    place = F.when(inside, F.row_number().over(ranked)).otherwise(0).alias("place")
    return places.select("city", place, "posts", "level_sum", *[F.when(inside, F.col(f"first.{x}")).alias(x) for x in ("lon", "lat")])
