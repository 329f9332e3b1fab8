"""The studies against DuckDB SQL, and what must not change their results."""

import pytest
from pyspark.sql import functions as F

from gridlight.operators.inequality import ranked_by_value, weighted_gini
from gridlight.plans import studies

from .conftest import arrow_rows, assert_same_rows, duck_for, sf_dir

CASES = [
    (studies.cell_tile_index, studies.CELL_TILE_INDEX_SQL),
    (studies.light_population_panel, studies.LIGHT_POPULATION_PANEL_SQL),
    (studies.calibrated_light_totals, studies.CALIBRATED_LIGHT_TOTALS_SQL),
    (studies.baseline_cell_gini, studies.BASELINE_CELL_GINI_SQL),
    (studies.light_lorenz_curve, studies.LIGHT_LORENZ_CURVE_SQL),
    (studies.inequality_decomposition, studies.INEQUALITY_DECOMPOSITION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_study_matches_reference_sql(spark, scale, job, sql):
    d = sf_dir(scale)
    got, want = arrow_rows(job(spark, d).toArrow()), arrow_rows(duck_for(d).sql(sql).to_arrow_table())
    assert got and len(got) == len(want)
    assert_same_rows(got, want, digits=7)


def test_weighted_gini_matches_all_pairs_and_ignores_splits(spark):
    rows = [(k % 2, float(k * k % 17), 1.0 + k % 5) for k in range(60)]
    shares = spark.createDataFrame(rows, "g int, light double, people double")
    halves = shares.withColumns({"light": F.col("light") / 2, "people": F.col("people") / 2})
    found = [
        {r.g: round(r.gini, 12) for r in weighted_gini(ranked_by_value(df, ["g"], "light", "people"), ["g"], "light", "people").collect()}
        for df in (shares, halves.unionByName(halves))
    ]
    want = {}
    for g in (0, 1):
        own = [(light, p) for k, light, p in rows if k == g]
        light, people = (sum(r[k] for r in own) for k in (0, 1))
        apart = sum(p * q * abs(a / p - b / q) for a, p in own for b, q in own)
        want[g] = round(apart / (2 * people**2 * light / people), 12)
    assert found == [want, want]


def test_index_lines_without_numbers_give_no_row(spark, tmp_path):
    lines = ["pop_raster,part,obs\r", "A,007,12\r", "A,7,12\r", "a,7,12", ",7,12", "A,7.0,12", "A,x,12", "A,7,", "A,99999999999999999999,1", "A,7"]
    rows = [("/idx/idx_9.csv", k, line) for k, line in enumerate(lines, 1)] + [("/idx/old/idx_1.csv", 1, "obs,part,pop_raster"), ("/idx/old/idx_1.csv", 2, "1,2,B")]
    spark.createDataFrame(rows, "src_file string, line_no long, line string").write.parquet(str(tmp_path / "index_lines.parquet"))
    assert sorted(map(tuple, studies.cell_tile_index(spark, str(tmp_path), "/idx").collect())) == [(12, "A", 7), (12, "a", 7)]
