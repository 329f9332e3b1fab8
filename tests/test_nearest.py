"""Distances to the nearest place against all pairs."""

import math
import random

import numpy as np
import pytest

from gridlight.operators.nearest import nearest_km
from gridlight.plans import settlements
from gridlight.plans.sql_views import ALL_VIEWS_SQL

from .conftest import assert_same_rows, duck_for, sf_dir


def all_pairs_km(points, places):
    """The least distance of each point, from the angle between directions in space."""
    def space(rows):
        lon, lat = np.radians(np.array(rows, dtype=float)).T
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    a, b = space(points), space(places)
    return [6371 * 2 * math.asin(min(1.0, np.sqrt(((b - p) ** 2).sum(axis=1).min()) / 2)) for p in a]


def test_nearest_places_match_all_pairs(spark):
    draw = random.Random(3)
    places = [(draw.gauss(20, 3), draw.gauss(45, 3)) for _ in range(600)] + [(179.99, -10.0), (0.0, 90.0), (-70.0, -50.0)]
    points = [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(300)]
    points += [(draw.gauss(20, 4), draw.gauss(45, 4)) for _ in range(300)] + [(-179.99, -10.0), (123.0, 90.0), (0.0, -90.0), places[0]]
    frames = [spark.createDataFrame(rows + rows[:5], "x double, y double") for rows in (points, places)]
    got = {(r.x, r.y): r.km for r in nearest_km(*frames).collect()}
    assert len(got) == len(set(points))
    assert [got[p] for p in points] == pytest.approx(all_pairs_km(points, places), abs=1e-6)
    assert got[places[0]] == 0
    assert nearest_km(frames[0], frames[1].limit(0)).count() == 0


def test_unlit_people_of_the_tables(spark):
    d = sf_dir("sf0.01")
    con = duck_for(d)
    lit = con.sql(f'{ALL_VIEWS_SQL} SELECT DISTINCT x, y FROM frag JOIN light n ON n.part = nl_part AND n.obs = nl_obs WHERE "F182010_sum" > 0').fetchall()
    groups = con.sql(f"""{ALL_VIEWS_SQL} SELECT * FROM (
        SELECT nl_part, nl_obs, pop_part, pop_obs, x, y, "10ag_sum" * int_area / pop_area AS people
        FROM frag JOIN light n ON n.part = nl_part AND n.obs = nl_obs JOIN pop p ON p.part = pop_part AND p.obs = pop_obs
        WHERE "F182010_sum" = 0) WHERE isfinite(people) AND people > 0""").fetchall()
    assert groups and lit
    want = [(*g, km) for g, km in zip(groups, all_pairs_km([g[4:6] for g in groups], lit))]
    assert_same_rows(settlements.unlit_people_distance(spark, d).collect(), want, digits=6)
