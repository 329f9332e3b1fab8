"""Aggregates over the cell tables and the light-population documents.

Totals per tile and year, satellite comparisons, light per person, the
spread of the ratios (Gini, quantiles) and per-tile cell counts.  All are
map-side-combinable aggregations except the exact Gini, which uses a
distributed sort (see ``gridlight.operators.inequality``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions.measures import CENSUS_YEARS, light_column, pop_column, satellite_years
from gridlight.functions.numeric import is_finite, value_class
from gridlight.functions.ratios import RATIO_COLUMNS, RATIO_SPECS, light_share, people
from gridlight.operators.inequality import gini_approx, gini_exact
from gridlight.plans import common
from gridlight.plans.etl import documents_from_tables, joined_cells
from gridlight.sources import features
from gridlight.tables import InputTables


def _tables(spark: SparkSession, tables_dir: str) -> InputTables:
    return common.open_tables(spark, tables_dir)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_from_tables(_tables(spark, tables_dir), check=False)


def ratios_long(docs: DataFrame, keep=("nl_part",)) -> DataFrame:
    """One row per document and ratio column: ``*keep, ratio, value``."""
    entries = F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("value")) for r in RATIO_COLUMNS])
    return docs.select(*keep, F.explode(entries).alias("_r")).select(*keep, "_r.ratio", "_r.value")


def nonfinite_ratio_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ratio: how many documents hold NULL, NaN, +inf, -inf or a finite value; seven rows even without documents."""

    def counts(ratio: str) -> dict:
        kind = value_class(F.col(ratio))
        names = {"nulls": "null", "nans": "nan", "pos_inf": "pos_inf", "neg_inf": "neg_inf", "finite": "finite"}
        return {"ratio": F.lit(ratio), "rows": F.count(F.lit(1))} | {n: F.count_if(kind == c) for n, c in names.items()}

    return common.totals_as_rows(_docs(spark, tables_dir), [], [counts(r) for r in RATIO_COLUMNS])


def light_measures_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide light cells as one row per cell, satellite, year and statistic."""
    cells = common.light_cells(_tables(spark, tables_dir))
    entries = F.array(*[
        F.struct(F.lit(s).alias("satellite"), F.lit(y).alias("year"), F.lit(st).alias("stat"),
                 F.col(light_column(s, y, st)).alias("value"))
        for s, y in satellite_years() for st in ("sum", "mean")
    ])
    return cells.select("part", "obs", F.explode(entries).alias("_m")).select(
        "part", "obs", "_m.satellite", "_m.year", "_m.stat", "_m.value"
    )


def light_tile_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per light tile, satellite and year: cells with a sum, the total light and the mean DN."""

    def totals(satellite: str, year: int) -> dict:
        light, mean = (F.col(light_column(satellite, year, stat)) for stat in ("sum", "mean"))
        return {
            "satellite": F.lit(satellite),
            "year": F.lit(year),
            "cells": F.count(light),
            "light_sum": F.coalesce(F.sum(light), F.lit(0.0)),
            "mean_dn": F.avg(mean),
        }

    return common.totals_as_rows(common.light_cells(_tables(spark, tables_dir)), ["part"], [totals(s, y) for s, y in satellite_years()])


def population_tile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per population tile and census year: cells with a count, total population, empty cells."""

    def totals(year: int, prefix: str) -> dict:
        count = F.col(pop_column(prefix, "sum"))
        return {"year": F.lit(year), "cells": F.count(count), "population": F.sum(count), "empty_cells": F.count_if(count == F.lit(0.0))}

    return common.totals_as_rows(common.pop_cells(_tables(spark, tables_dir)), ["part"], [totals(y, p) for y, p in CENSUS_YEARS])


# Satellites that observed the same years: (earlier, later, shared years).
SATELLITE_PAIRS = (
    ("F14", "F15", (2000, 2001, 2002, 2003)),
    ("F15", "F16", (2004, 2005, 2006, 2007)),
)


def satellite_pair_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per light tile and shared year: both satellites' light totals, difference and ratio."""

    def totals(sat_a: str, sat_b: str, year: int) -> dict:
        a, b = (F.col(light_column(s, year, "sum")) for s in (sat_a, sat_b))
        counted = a.isNotNull() & b.isNotNull()
        return {
            "year": F.lit(year),
            "sat_a": F.lit(sat_a),
            "sat_b": F.lit(sat_b),
            "cells": F.count_if(counted),
            "sum_a": F.coalesce(F.sum(F.when(counted, a)), F.lit(0.0)),
            "sum_b": F.coalesce(F.sum(F.when(counted, b)), F.lit(0.0)),
        }

    cells = common.light_cells(_tables(spark, tables_dir))
    found = common.totals_as_rows(cells, ["part"], [totals(a, b, y) for a, b, years in SATELLITE_PAIRS for y in years])
    return found.select(
        "part", "year", "sat_a", "sat_b", "cells", "sum_a", "sum_b",
        (F.col("sum_b") - F.col("sum_a")).alias("diff"),
        F.when(F.col("sum_a") != F.lit(0.0), F.col("sum_b") / F.col("sum_a")).alias("ratio"),
    )


def light_per_capita_by_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per light tile and ratio spec: apportioned light, people and light per person."""
    t = _tables(spark, tables_dir)
    joined = joined_cells(common.fragments(t), common.pop_cells(t), common.light_cells(t), key_source=common.fragment_keys(t))

    def totals(ratio: str, light_name: str, pop_name: str) -> dict:
        light = light_share(F.col(f"`{light_name}`"), F.col("int_area"), F.col("nl_area"))
        persons = people(F.col(f"`{pop_name}`"), F.col("int_area"), F.col("pop_area"))
        finite = is_finite(light) & is_finite(persons)
        return {
            "ratio": F.lit(ratio),
            "rows": F.count_if(finite),
            "light": F.sum(F.when(finite, light)),
            "people": F.sum(F.when(finite, persons)),
        }

    found = common.totals_as_rows(joined, ["nl_part"], [totals(*spec) for spec in RATIO_SPECS]).where(F.col("rows") > 0)
    return found.withColumn("per_capita", F.when(F.col("people") != F.lit(0.0), F.col("light") / F.col("people")))


def _finite_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = ratios_long(_docs(spark, tables_dir))
    return long.where(is_finite(F.col("value")))


def light_gini_by_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Gini coefficient of each ratio's finite values per light tile."""
    return gini_exact(_finite_ratios(spark, tables_dir), ["nl_part", "ratio"], "value")


def approx_light_gini_by_tile(spark: SparkSession, tables_dir: str, alpha: float = 0.01) -> DataFrame:
    """Gini per light tile and ratio within 0.01 of the exact value, without sorting rows."""
    return gini_approx(_finite_ratios(spark, tables_dir), ["nl_part", "ratio"], "value", alpha)


def approx_ratio_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """p10, p50, p90 of each ratio's finite values, rank error about 1/accuracy of n; NULL where there are none.

    Grouped by ratio, since the sketches of all tasks and ratios together
    would be much for one task.
    """
    none = spark.createDataFrame([(r, None) for r in RATIO_COLUMNS], "ratio string, value double")  # a row for each ratio, even without documents
    long = ratios_long(_docs(spark, tables_dir), keep=()).unionByName(none)
    finite = is_finite(F.col("value"))
    q = F.percentile_approx(F.when(finite, F.col("value")), [0.1, 0.5, 0.9], accuracy)
    found = long.groupBy("ratio").agg(F.count_if(finite).alias("n"), q.alias("q"))
    return found.select("ratio", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))])


def approx_distinct_cells(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per light tile: fragments, and an estimate of the distinct light cells they touch."""
    frag = features.typed_fragment_keys(common.overlay_records(_tables(spark, tables_dir))).where(
        F.col("nl_part").isNotNull() & F.col("nl_obs").isNotNull()
    )
    agg = frag.groupBy("nl_part").agg(
        F.count(F.lit(1)).alias("fragments"), F.approx_count_distinct("nl_obs", rsd).alias("_cells")
    )
    return agg.select("nl_part", "fragments", F.least(F.col("_cells"), F.col("fragments")).alias("cells"))


def _reference_sql():
    from gridlight.plans import sql_views as v
    from gridlight.plans.etl import LIGHT_POPULATION_DOCUMENTS_SQL

    unpivot = " UNION ALL ".join(f"SELECT nl_part, '{r}' AS ratio, {r} AS value FROM docs" for r in RATIO_COLUMNS)
    docs = f"WITH docs AS ({LIGHT_POPULATION_DOCUMENTS_SQL}),\nlong AS ({unpivot})"
    years = " UNION ALL ".join(
        f"SELECT part, {y} AS year, \"{pop_column(p, 'sum')}\" AS v FROM pop" for y, p in CENSUS_YEARS
    )
    finite = "value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)"
    return {
        "NONFINITE_RATIO_COUNTS_SQL": f"""{docs}
SELECT ratio, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan(value)) AS nans, count(*) FILTER (WHERE value = 'Infinity'::DOUBLE) AS pos_inf,
  count(*) FILTER (WHERE value = '-Infinity'::DOUBLE) AS neg_inf, count(*) FILTER (WHERE {finite}) AS finite
FROM long GROUP BY ratio""",
        "LIGHT_GINI_BY_TILE_SQL": f"""{docs},
f AS (SELECT nl_part, ratio, value, row_number() OVER (PARTITION BY nl_part, ratio ORDER BY value) AS r,
        count(*) OVER (PARTITION BY nl_part, ratio) AS n FROM long WHERE {finite})
SELECT nl_part, ratio, count(*) AS n,
  CASE WHEN sum(value) <> 0 THEN sum((2 * r - n - 1) * value) / (count(*) * sum(value)) END AS gini
FROM f GROUP BY ALL""",
        "POPULATION_TILE_TOTALS_SQL": f"""WITH {v.POP_CELLS_SQL},
y AS ({years})
SELECT part, year, count(v) AS cells, sum(v) AS population, count(*) FILTER (WHERE v = 0) AS empty_cells
FROM y GROUP BY ALL""",
    }


_SQL = _reference_sql()
NONFINITE_RATIO_COUNTS_SQL = _SQL["NONFINITE_RATIO_COUNTS_SQL"]
LIGHT_GINI_BY_TILE_SQL = _SQL["LIGHT_GINI_BY_TILE_SQL"]
POPULATION_TILE_TOTALS_SQL = _SQL["POPULATION_TILE_TOTALS_SQL"]


def _more_reference_sql():
    from gridlight.plans import sql_views as v

    years = " UNION ALL ".join(
        f"SELECT part, '{s}' AS satellite, {y} AS year, \"{light_column(s, y, 'sum')}\" AS s, "
        f"\"{light_column(s, y, 'mean')}\" AS m FROM light" for s, y in satellite_years()
    )
    pairs = " UNION ALL ".join(
        f"SELECT part, {y} AS year, '{a}' AS sat_a, '{b}' AS sat_b, \"{light_column(a, y, 'sum')}\" AS a, "
        f"\"{light_column(b, y, 'sum')}\" AS b FROM light" for a, b, ys in SATELLITE_PAIRS for y in ys
    )
    specs = " UNION ALL ".join(
        f"SELECT nl_part, '{out}' AS ratio, (\"{lc}\" * int_area) / nl_area AS l, (\"{pc}\" * int_area) / pop_area AS p FROM j"
        for out, lc, pc in RATIO_SPECS
    )
    return {
        "LIGHT_TILE_YEAR_TOTALS_SQL": f"""WITH {v.LIGHT_CELLS_SQL},
y AS ({years})
SELECT part, satellite, year, count(s) AS cells, coalesce(sum(s), 0.0) AS light_sum, avg(m) AS mean_dn FROM y GROUP BY ALL""",
        "SATELLITE_PAIR_DIFFERENCES_SQL": f"""WITH {v.LIGHT_CELLS_SQL},
y AS ({pairs}),
g AS (SELECT part, year, sat_a, sat_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS cells,
  coalesce(sum(a) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL), 0.0) AS sum_a,
  coalesce(sum(b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL), 0.0) AS sum_b FROM y GROUP BY ALL)
SELECT part, year, sat_a, sat_b, cells, sum_a, sum_b, sum_b - sum_a AS diff,
  CASE WHEN sum_a <> 0 THEN sum_b / sum_a END AS ratio FROM g""",
        "LIGHT_PER_CAPITA_BY_TILE_SQL": f"""{v.ALL_VIEWS_SQL},
j AS (SELECT f.nl_part, f.int_area, f.nl_area, f.pop_area, p.* EXCLUDE (obs, part), n.* EXCLUDE (obs, part)
      FROM frag f JOIN pop p ON p.obs = f.pop_obs AND p.part = f.pop_part
      JOIN light n ON n.obs = f.nl_obs AND n.part = f.nl_part),
s AS ({specs})
SELECT nl_part, ratio, count(*) AS rows, sum(l) AS light, sum(p) AS people,
  CASE WHEN sum(p) <> 0 THEN sum(l) / sum(p) END AS per_capita
FROM s WHERE NOT isnan(l) AND NOT isinf(l) AND NOT isnan(p) AND NOT isinf(p) GROUP BY ALL""",
    }


_SQL = _more_reference_sql()
LIGHT_TILE_YEAR_TOTALS_SQL = _SQL["LIGHT_TILE_YEAR_TOTALS_SQL"]
SATELLITE_PAIR_DIFFERENCES_SQL = _SQL["SATELLITE_PAIR_DIFFERENCES_SQL"]
LIGHT_PER_CAPITA_BY_TILE_SQL = _SQL["LIGHT_PER_CAPITA_BY_TILE_SQL"]


def _long_reference_sql():
    from gridlight.plans import sql_views as v

    rows = " UNION ALL ".join(
        f"SELECT part, obs, '{s}' AS satellite, {y} AS year, '{st}' AS stat, \"{light_column(s, y, st)}\" AS value FROM light"
        for s, y in satellite_years() for st in ("sum", "mean")
    )
    return {"LIGHT_MEASURES_LONG_SQL": f"WITH {v.LIGHT_CELLS_SQL}\n{rows}"}


LIGHT_MEASURES_LONG_SQL = _long_reference_sql()["LIGHT_MEASURES_LONG_SQL"]
