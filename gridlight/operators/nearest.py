"""The nearest of many places for each of many points, anywhere on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# The cube around the globe is halved this many times; the smallest boxes are about 6 km wide.
LEVELS = 11
AXES = ("u", "v", "w")


def great_circle_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance between two points given in degrees, on a sphere."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((x1, x2), (y1, y2))]
    h = half[1] * half[1] + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * half[0] * half[0]
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _box_at(level: int) -> Column:
    """The box of a row at a level, from its smallest box's position along the three axes."""
    place = F.lit(0).cast("long")
    for axis in AXES:
        place = F.shiftleft(place, LEVELS) + F.shiftright(F.col(f"_{axis}"), LEVELS - level)
    return place


def _placed(points: DataFrame) -> DataFrame:
    """Distinct points (``x, y``) with their position in space and their smallest box as ``box``."""
    lon, lat = F.radians("x"), F.radians("y")
    space = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    placed = points.select("x", "y").where("abs(x) < double('infinity') and abs(y) < double('infinity')").distinct().withColumns(space)
    steps = {f"_{a}": F.least(F.floor((F.col(a) + 1) * 2 ** (LEVELS - 1)), F.lit(2**LEVELS - 1)).cast("long") for a in AXES}
    return placed.withColumns(steps).withColumn("box", _box_at(LEVELS)).checkpoint()


def _boxes(placed: DataFrame, level: int, side: str) -> DataFrame:
    """The boxes of a level that hold points, with the box around them and the extent of their points."""
    extent = [f(a).alias(f"{side}_{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    return placed.groupBy(_box_at(level - 1).alias(f"{side}_outer"), _box_at(level).alias(side)).agg(*extent)


def nearest_km(points: DataFrame, places: DataFrame) -> DataFrame:
    """``x, y, km``: the distance from each distinct point to the nearest place; no row if there is no place.

    Boxes of points are paired with boxes of places, from the whole globe down.
    At each level a box keeps only the boxes that can hold the nearest place of
    one of its points: those not farther away at their nearest than another one
    at its farthest.  So no distance ends the search, and only points and places of
    the smallest boxes left are compared.
    """
    points, places = _placed(points), _placed(places)
    pairs = None
    for level in range(1, LEVELS + 1):
        a, b = _boxes(points, level, "a"), _boxes(places, level, "b")
        if pairs is None:
            pairs = a.join(b, F.col("a_outer") == F.col("b_outer"))
        else:
            pairs = pairs.join(a, "a_outer").join(b, "b_outer")
        least, most = F.lit(0.0), F.lit(0.0)
        for axis in AXES:
            gaps = F.col(f"a_low_{axis}") - F.col(f"b_high_{axis}"), F.col(f"b_low_{axis}") - F.col(f"a_high_{axis}")
            spans = [-gap for gap in gaps]
            least += F.pow(F.greatest(*gaps, F.lit(0.0)), F.lit(2))
            most += F.pow(F.greatest(*spans), F.lit(2))
        reach = F.min("most").over(Window.partitionBy("a"))
        near = pairs.select("a", "b", least.alias("least"), most.alias("most")).withColumn("reach", reach)
        # the margin covers rounding; it only keeps a box more
        pairs = near.where(F.col("least") <= F.col("reach") + 1e-12).select(F.col("a").alias("a_outer"), F.col("b").alias("b_outer")).checkpoint()
    own = points.select("x", "y", F.col("box").alias("a_outer"))
    other = places.select(F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("box").alias("b_outer"))
    km = great_circle_km(F.col("x"), F.col("y"), F.col("_x"), F.col("_y"))
    return own.join(pairs, "a_outer").join(other, "b_outer").groupBy("x", "y").agg(F.min(km).alias("km"))
