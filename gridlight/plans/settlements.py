"""Where light is: settlements as connected areas of lit cells, and people far from any light.

A light tile spans two degrees and has 96 by 96 cells, numbered row by row from its
north-west corner.  Tiles are numbered eastwards from 180 W, row by row from the
south pole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions.measures import light_column, pop_column
from gridlight.functions.numeric import is_finite
from gridlight.functions.ratios import people
from gridlight.operators.components import connected_components
from gridlight.operators.joins import skew_aware_join
from gridlight.operators.nearest import nearest_km
from gridlight.plans import common
from gridlight.plans.studies import people_by_light_cell

SIDE = 96  # cells along a tile's side
TILE_CELLS = SIDE * SIDE
TILES_AROUND, TILES_UP = 180, 90


def label_tile(obs: np.ndarray) -> np.ndarray:
    """For each distinct lit cell of a tile, the smallest cell that it is connected to by cells sharing a side."""
    outside = (SIDE + 2) ** 2
    place = (obs // SIDE + 1) * (SIDE + 2) + obs % SIDE + 1
    label = np.full(outside + 1, outside)
    label[place] = place
    while True:
        near = np.minimum.reduce([label[place + step] for step in (0, 1, -1, SIDE + 2, -SIDE - 2)])
        # what the nearest label has found meanwhile is taken over, too, which halves long ways
        near = np.minimum(near, label[near])
        if np.array_equal(near, label[place]):
            return (near // (SIDE + 2) - 1) * SIDE + near % (SIDE + 2) - 1
        label[place] = near


def _label_tile_rows(cells: pd.DataFrame) -> pd.DataFrame:
    region = cells["part"] * TILE_CELLS + label_tile(cells["obs"].to_numpy(dtype=np.int64))
    return cells.assign(region=region)


def connected_regions(lit: DataFrame) -> DataFrame:
    """The distinct cells ``lit`` (``part, obs`` and other columns) with their connected area as ``region``.

    An area is named by its smallest cell: ``part * 9216 + obs``.  Each tile is
    labelled by itself, its size bounded by the grid.  Then only the areas that
    meet at tile borders are linked, so an area may span any number of tiles.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lit.schema) + ", region long"
    local = lit.groupBy("part").applyInPandas(_label_tile_rows, schema).checkpoint()

    row, column = F.expr(f"obs div {SIDE}"), F.col("obs") % SIDE
    east = F.expr(f"part div {TILES_AROUND} * {TILES_AROUND} + (part + 1) % {TILES_AROUND}")
    links = None
    for edge, across, part, along in (
        (column == SIDE - 1, column == 0, east, row),
        (row == 0, row == SIDE - 1, F.col("part") + TILES_AROUND, column),
    ):
        near = local.where(edge).select(part.alias("part"), along.alias("along"), F.col("region").alias("a"))
        far = local.where(across).select("part", along.alias("along"), F.col("region").alias("b"))
        found = near.join(far, ["part", "along"]).select("a", "b")
        links = found if links is None else links.unionByName(found)
    joined = connected_components(links).withColumnsRenamed({"node": "region", "component": "_joined"})
    return local.join(joined, "region", "left").withColumn("region", F.coalesce("_joined", "region")).drop("_joined")


def lit_settlements(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """One row per connected area of cells whose light in 2010 exceeds ``threshold``, with its light and people.

    ``part`` and ``obs`` are its smallest cell.  Cells outside the grid are ignored.
    """
    t = common.open_tables(spark, tables_dir)
    cells = common.light_cells(t).where(F.col("part").between(0, TILES_AROUND * TILES_UP - 1) & F.col("obs").between(0, TILE_CELLS - 1))
    lit = cells.groupBy("part", "obs").agg(F.avg(light_column("F18", 2010, "sum")).alias("light")).where(F.col("light") > threshold)
    held = people_by_light_cell(t).select(
        F.col("nl_part").cast("long").alias("part"), F.col("nl_obs").alias("obs"), F.col("_people2010").alias("people")
    )
    regions = connected_regions(lit).join(held, ["part", "obs"], "left").groupBy("region")
    found = regions.agg(F.count("*").alias("cells"), F.sum("light").alias("light"), F.sum("people").alias("people"))
    return found.select(
        F.expr(f"region div {TILE_CELLS}").alias("part"), (F.col("region") % TILE_CELLS).cast("int").alias("obs"), "cells", "light", "people"
    )


def unlit_people_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fragment with people but without light in 2010, and its distance to the nearest lit fragment.

    ``km`` is null if no fragment is lit.
    """
    t = common.open_tables(spark, tables_dir)
    light = common.light_cells(t).select("obs", "part", F.col(light_column("F18", 2010, "sum")).alias("light"))
    fragments = common.fragments(t).withColumns({"x": F.col("geometry.coordinates")[0], "y": F.col("geometry.coordinates")[1]})
    seen = skew_aware_join(fragments.drop("geometry", "nl_area"), light.where("light >= 0"), ["nl_obs", "nl_part"], ["obs", "part"])
    seen = seen.drop("obs", "part").checkpoint()
    held = common.pop_cells(t).select("obs", "part", F.col(f"`{pop_column('10', 'sum')}`").alias("figure"))
    unlit = skew_aware_join(seen.where("light = 0"), held, ["pop_obs", "pop_part"], ["obs", "part"])
    unlit = unlit.withColumn("people", people(F.col("figure"), F.col("int_area"), F.col("pop_area")))
    unlit = unlit.where(is_finite(F.col("people")) & (F.col("people") > 0))
    groups = unlit.select("nl_part", "nl_obs", "pop_part", "pop_obs", "x", "y", "people").checkpoint()
    return groups.join(nearest_km(groups, seen.where("light > 0")), ["x", "y"], "left").select(*groups.columns, "km")
