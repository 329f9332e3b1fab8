"""Connected areas of lit cells against a plain search over the globe's grid."""

import random

from pyspark.sql import functions as F

from gridlight.plans import settlements
from gridlight.plans.sql_views import ALL_VIEWS_SQL

from .conftest import assert_same_rows, duck_for, sf_dir


def searched(cells):
    """Areas of ``{(part, obs): value}`` as sorted lists of cells, found one step at a time."""
    def place(part, obs):
        return part // 180 * 96 + 95 - obs // 96, part % 180 * 96 + obs % 96

    left = {place(*cell): cell for cell in cells}
    areas = []
    while left:
        start = next(iter(left))
        area, edge = [left.pop(start)], [start]
        while edge:
            y, x = edge.pop()
            for near in ((y + 1, x), (y - 1, x), (y, (x + 1) % 17280), (y, (x - 1) % 17280)):
                if near in left:
                    area.append(left.pop(near))
                    edge.append(near)
        areas.append(sorted(area))
    return areas


def test_areas_across_borders_match_a_plain_search(spark):
    draw = random.Random(5)
    # corners where four tiles meet: in the middle, at the antimeridian and at the south pole
    tiles = [181, 182, 361, 362, 179, 0, 359, 180, 16199, 16020]
    cells = {(p, o) for p in tiles for o in range(9216) if draw.random() < (0.62 if min(o % 96, o // 96) < 12 or max(o % 96, o // 96) > 83 else 0.3)}
    # a snake that winds through a whole tile and leaves it
    cells |= {(900, r * 96 + c) for r in range(96) for c in range(96) if r % 2 == 0 or c == (95 if r % 4 == 1 else 0)} | {(901, 0)}
    df = spark.createDataFrame(sorted(cells), "part long, obs int")
    got = settlements.connected_regions(df).groupBy("region").agg(F.count("*").alias("n")).collect()
    want = [(a[0][0] * 9216 + a[0][1], len(a)) for a in searched(cells)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_settlements_of_the_tables(spark):
    d = sf_dir("sf0.01")
    con = duck_for(d)
    light = con.sql(f"""{ALL_VIEWS_SQL} SELECT part, obs, avg("F182010_sum") AS v FROM light
        WHERE part BETWEEN 0 AND 16199 AND obs BETWEEN 0 AND 9215 GROUP BY ALL HAVING v > 0""").fetchall()
    people = con.sql(f"""{ALL_VIEWS_SQL} SELECT nl_part, nl_obs, sum(v) FROM (
        SELECT nl_part, nl_obs, "10ag_sum" * int_area / pop_area AS v FROM frag JOIN pop ON part = pop_part AND obs = pop_obs)
        WHERE isfinite(v) GROUP BY ALL""").fetchall()
    light, people = ({(p, o): v for p, o, v in rows} for rows in (light, people))
    want = []
    for area in searched(light):
        held = [people[cell] for cell in area if cell in people]
        want.append((*area[0], len(area), sum(light[cell] for cell in area), sum(held) if held else None))
    assert len(want) > 10
    assert_same_rows(settlements.lit_settlements(spark, d).collect(), want)
