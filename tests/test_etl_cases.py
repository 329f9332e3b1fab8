"""The light-population documents on small inputs built here, with odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlight.plans import aggregates, etl, reports
from gridlight.sources import csv_tiles, features

from .conftest import TABLES, sf_dir

LIGHT_HEADER = "obs," + ",".join(csv_tiles.LIGHT_MEASURES)
POP_HEADER = "obs," + ",".join(csv_tiles.POP_MEASURES)
RECORD_SCHEMA = (
    "src_file string, record_no int, shape_type int, deleted boolean, "
    "rings array<array<struct<x:double,y:double>>>, nl_obs string, pop_area string, pop_part string, "
    "int_area string, nl_area string, nl_part string, pop_obs string"
)


def square(x0, y0, s=1.0):
    pts = [(x0, y0), (x0, y0 + s), (x0 + s, y0 + s), (x0 + s, y0), (x0, y0)]
    return [[{"x": float(a), "y": float(b)} for a, b in pts]]


def light_line(obs, value):
    return f"{obs}," + ",".join(str(value) for _ in csv_tiles.LIGHT_MEASURES)


def pop_line(obs, value):
    return f"{obs}," + ",".join(str(value) for _ in csv_tiles.POP_MEASURES)


def lines(spark, files):
    rows = [(p, i + 1, line) for p, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "src_file string, line_no int, line string")


def test_join_semantics(spark):
    light = lines(spark, {
        "/l/light_tile_1.csv": [LIGHT_HEADER, light_line(0, 8.0), light_line(5, 2.0), light_line(5, 4.0)],
        "/l/light_tile_2.csv": [LIGHT_HEADER, light_line(0, 100.0)],
    })
    pop = lines(spark, {"/p/pop_tile_9.csv": [POP_HEADER, pop_line(0, 2.0), pop_line(7, 0.0)]})
    records = spark.createDataFrame([
        # cell 0 of light tile 1: one match; obs 0 also exists in tile 2 and must not match there
        ("/o/a.shp", 1, 5, False, square(0, 0), "0", "4", "9", "2", "4", "1", "0"),
        # light cell 5 appears twice in its tile: two documents
        ("/o/a.shp", 2, 5, False, square(2, 0), "5", "4", "9", "2", "4", "1", "0"),
        # blank light id: dropped (0 is a real cell, a blank id is not 0)
        ("/o/a.shp", 3, 5, False, square(4, 0), " ", "4", "9", "2", "4", "1", "0"),
        # population cell with zero people: infinite ratio, kept
        ("/o/a.shp", 4, 15, False, square(6, 0), "0", "4", "9", "2", "4", "1", "7"),
        # unmatched population cell, deleted record, null shape: no document
        ("/o/a.shp", 5, 5, False, square(8, 0), "0", "4", "9", "2", "4", "1", "3"),
        ("/o/a.shp", 6, 5, True, square(8, 0), "0", "4", "9", "2", "4", "1", "0"),
        ("/o/a.shp", 7, 0, False, None, "0", "4", "9", "2", "4", "1", "0"),
        # an exact copy of record 1 under a new number: a second document
        ("/o/a.shp", 8, 5, False, square(0, 0), "0", "4", "9", "2", "4", "1", "0"),
    ], RECORD_SCHEMA)
    docs = etl.documents(
        spark, features.fragments(records),
        csv_tiles.pop_cells(pop, "/p"), csv_tiles.light_cells(light, "/l"),
    )
    got = Counter((r.nl_obs, r.nl_part, r.pop_obs, r.geometry.coordinates[0], r.gini90_F10) for r in docs.collect())
    # ratio = light * 2 / 4 / pop * 2 / 4
    assert got == Counter({
        (0, 1, 0, 0.5, 8.0 * 2 / 4 / 2.0 * 2 / 4): 2,
        (5, 1, 0, 2.5, 2.0 * 2 / 4 / 2.0 * 2 / 4): 1,
        (5, 1, 0, 2.5, 4.0 * 2 / 4 / 2.0 * 2 / 4): 1,
        (0, 1, 7, 6.5, float("inf")): 1,
    })
    assert docs.columns[:8] == ["nl_obs", "pop_area", "pop_part", "int_area", "nl_area", "nl_part", "geometry", "pop_obs"]
    assert docs.columns[-7:] == ["gini90_F10", "gini95_F12", "gini00_F14", "gini00_F15", "gini05_F15", "gini05_F16", "gini10_F18"]
    assert not [c for c in docs.columns if c.startswith("F") or c in ("obs", "part")]


def stored_tables(spark, folder, **changed):
    """A copy of the smallest tables in ``folder`` with some of them changed."""
    for name in TABLES:
        df = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        changed.get(name, lambda df: df)(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_reports_keep_their_rows_without_documents(spark, tmp_path):
    one = "/data/overlay/overlay_tile_1.shp"
    null_shapes = lambda df: df.limit(3).withColumns({"shape_type": F.lit(0), "rings": F.lit(None).cast(df.schema["rings"].dataType), "src_file": F.lit(one)})
    d = stored_tables(spark, tmp_path, fragments=null_shapes)
    counts = aggregates.nonfinite_ratio_counts(spark, d).collect()
    assert len(counts) == 7 and all(r["rows"] == r["finite"] == r["nulls"] == 0 for r in counts)
    quantiles = aggregates.approx_ratio_quantiles(spark, d).collect()
    assert len(quantiles) == 7 and all(r["n"] == 0 and r["p50"] is None for r in quantiles)
    fields = reports.coercion_report(spark, d).collect()
    assert len(fields) == 7 and {(r["src_file"], r["records"], r["blank"], r["invalid"]) for r in fields} == {(one, 0, 0, 0)}


def test_job_takes_its_three_folders_and_names_an_empty_one(spark, tmp_path):
    d = sf_dir("sf0.001")
    for folder in ("overlay", "light", "pop"):
        with pytest.raises(ValueError, match="/data/nowhere"):
            etl.light_population_etl(spark, d, str(tmp_path / "out"), **{folder: "/data/nowhere"})
    docs = etl.light_population_etl(spark, d, str(tmp_path / "out"), options={"compression": "gzip"})
    assert docs.count() > 0 and all(f.endswith(".gz.parquet") for f in docs.inputFiles())


def test_documents_of_one_tile_read_only_its_records_and_lines(spark):
    plan = etl.tile_documents(spark, sf_dir("sf0.001"), tile=3828)._jdf.queryExecution().optimizedPlan().toString()
    assert "0*3828" in plan and "= 3828" in plan
