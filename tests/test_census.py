"""Census estimates against SQL, their accuracy, and their independence of the figures they stand for."""

import pytest
from pyspark.sql import functions as F

from gridlight.plans import census

from .conftest import arrow_rows, assert_same_rows, duck_for, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_match_reference_sql(spark, scale):
    d = sf_dir(scale)
    got = arrow_rows(census.census_gap_fill(spark, d).toArrow())
    assert_same_rows(got, arrow_rows(duck_for(d).sql(census.CENSUS_GAP_FILL_SQL).to_arrow_table()), digits=7)


def test_estimates_halve_the_error_of_the_nearest_census(spark):
    rows = census.census_gap_fill(spark, sf_dir("sf0.01")).toPandas()
    known = {(r.part, r.obs, r.year): r.people for r in rows.itertuples() if r.people == r.people}
    ours, nearest = [], []
    for r in rows.itertuples():
        others = [y for y in census.YEARS if y != r.year and (r.part, r.obs, y) in known]
        if r.people > 0 and others:
            near = known[r.part, r.obs, min(others, key=lambda y: (abs(y - r.year), y))]
            ours.append(abs(r.estimate - r.people) / r.people)
            nearest.append(abs(near - r.people) / r.people)
    assert len(ours) > 1000
    assert sorted(ours)[len(ours) // 2] <= sorted(nearest)[len(nearest) // 2] / 2


def write_tiles(spark, folder, figures):
    """Population tiles made up for the test: ``figures`` maps a tile to the lines after its header."""
    header = "obs,90ag_sum,95ag_sum,00ag_sum,05ag_sum,10ag_sum"
    rows = [(f"/data/zonal/pop/pop_{part}.csv", k, line) for part, lines in figures.items() for k, line in enumerate([header, *lines], 1)]
    spark.createDataFrame(rows, "src_file string, line_no long, line string").write.parquet(f"{folder}/pop_lines.parquet")
    return str(folder)


def test_estimate_ignores_the_figures_of_its_own_tile_and_census(spark, tmp_path):
    others = {2: ["1,10,11,12,13,15", "2,7,7,8,9,9"], 3: ["1,100,130,150,170,200", "2,,5,6,7,8", ",1,1,1,1,1"]}
    found = []
    for name, first in (("a", "100"), ("b", "987654.321"), ("c", "")):
        tiles = {1: [f"1,{first},120,140,160,180", f"2,{first},0,0,0,0", f"3,{first},,,,"], **others}
        rows = census.census_gap_fill(spark, write_tiles(spark, tmp_path / name, tiles)).where("part = 1 and year = 1990")
        found.append(sorted((r.obs, r.estimate) for r in rows.collect()))
    assert found[0] == found[1] == found[2]
    assert found[0][1:] == [(2, 0.0), (3, None)]


def test_single_tile_gets_finite_estimates(spark, tmp_path):
    rows = census.census_gap_fill(spark, write_tiles(spark, tmp_path / "one", {5: ["1,10,,20,1e308,1.5e308"]}))
    assert rows.where(F.col("estimate").isNull() | (F.abs("estimate") == float("inf"))).count() == 0
