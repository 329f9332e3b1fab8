"""Studies of light and people: a yearly panel, comparable satellites, and inequality between people.

The inequality studies share one table: the light and the people of every joined
fragment for each pair of a light and a population measure, with the 1-degree
baseline cell that its centroid lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions.measures import CENSUS_YEARS, SATELLITE_YEARS, light_column, pop_column, satellite_years
from gridlight.functions.numeric import is_finite
from gridlight.functions.ratios import RATIO_SPECS, light_share, people
from gridlight.operators.inequality import ranked_by_value, weighted_gini
from gridlight.operators.joins import skew_aware_join
from gridlight.plans import common
from gridlight.plans.etl import joined_cells
from gridlight.sinks.documents import read_documents, write_documents
from gridlight.sources import csv_tiles, features
from gridlight.tables import InputTables

INDEX_FOLDER = "/data/zonal/idx"


def cell_tile_index(spark: SparkSession, tables_dir: str, folder: str = INDEX_FOLDER) -> DataFrame:
    """``obs, pop_raster, part``: which tiles of each population raster a 1-degree baseline cell touches.

    Lines without whole numbers for ``obs`` and ``part`` or without a raster give no row.
    """
    lines = csv_tiles.input_lines(common.open_tables(spark, tables_dir).index_lines(), folder)
    texts = csv_tiles.named_fields(lines, ["obs", "pop_raster", "part"])
    whole = {name: F.when(F.trim(name).rlike("^[+-]?[0-9]+$"), F.trim(name).try_cast(kind)) for name, kind in (("obs", "int"), ("part", "long"))}
    cells = texts.select(whole["obs"].alias("obs"), "pop_raster", whole["part"].alias("part"))
    return cells.where("obs is not null and part is not null and pop_raster <> ''").distinct()


def people_by_light_cell(t: InputTables) -> DataFrame:
    """People of each census year in every light cell, from the fragments it shares with population cells."""
    fragments = features.typed_fragment_keys(common.overlay_records(t)).select("nl_obs", "nl_part", "pop_obs", "pop_part", "int_area", "pop_area")
    joined = skew_aware_join(fragments, common.pop_cells(t), ["pop_obs", "pop_part"], ["obs", "part"])
    held = {year: people(F.col(f"`{pop_column(p, 'sum')}`"), F.col("int_area"), F.col("pop_area")) for year, p in CENSUS_YEARS}
    return joined.groupBy("nl_part", "nl_obs").agg(*[F.sum(F.when(is_finite(n), n)).alias(f"_people{year}") for year, n in held.items()])


def light_population_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light, people and light per person of every light cell in each year that a satellite observed.

    People come from the latest census not after the year, or the first one.
    """
    t = common.open_tables(spark, tables_dir)
    years = sorted({year for _, year in satellite_years()})
    sums = {y: [F.col(light_column(s, y, "sum")) for s, seen in SATELLITE_YEARS if y in seen] for y in years}

    def mean(columns) -> F.Column:
        total, n = F.lit(0.0), F.lit(0)
        for c in columns:
            total, n = total + F.coalesce(F.sum(c), F.lit(0.0)), n + F.count(c)
        return F.when(n > 0, total / n)

    cells = common.light_cells(t).where("obs is not null").groupBy("part", "obs").agg(*[mean(c).alias(f"_light{y}") for y, c in sums.items()])
    held = people_by_light_cell(t)
    joined = cells.join(held, (F.col("part") == F.col("nl_part")) & (F.col("obs") == F.col("nl_obs")), "left")
    census = {y: max([c for c, _ in CENSUS_YEARS if c <= y], default=CENSUS_YEARS[0][0]) for y in years}
    entries = [F.struct(F.lit(y).alias("year"), F.col(f"_light{y}").alias("light"), F.col(f"_people{census[y]}").alias("people")) for y in years]
    per_person = F.when(F.col("people") != F.lit(0.0), F.col("light") / F.col("people"))
    return joined.select("part", "obs", F.inline(F.array(*entries))).withColumn("light_per_person", per_person)


# Years in which each satellite is fitted to the reference satellite.
REFERENCE_SATELLITE = "F15"
FITTED_YEARS = (("F14", (2000, 2001, 2002, 2003)), ("F16", (2004, 2005, 2006, 2007)))


def calibration_lines(cells: DataFrame) -> DataFrame:
    """``satellite, year, slope, intercept``: least-squares lines from a satellite's light to the reference satellite's.

    Each is fitted over the cells where both have a value, all in one
    aggregation; one with fewer than two distinct values is left out.
    """

    def fit(satellite: str, year: int) -> dict:
        x, y = (F.col(light_column(s, year, "sum")) for s in (satellite, REFERENCE_SATELLITE))
        known = F.when(y.isNotNull(), x)
        fitted = F.min(known) < F.max(known)
        return {
            "satellite": F.lit(satellite), "year": F.lit(year),
            "slope": F.when(fitted, F.regr_slope(y, x)), "intercept": F.when(fitted, F.regr_intercept(y, x)),
        }

    return common.totals_as_rows(cells, [], [fit(s, y) for s, years in FITTED_YEARS for y in years]).where("slope is not null")


def calibrated_light_totals(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Light totals per tile, satellite and year, also on the scale of the reference satellite.

    The fitted lines are written to ``output`` as a table of their own.
    """
    cells = common.light_cells(common.open_tables(spark, tables_dir))
    lines = calibration_lines(cells)
    output = common.output_location(spark, "calibration_lines", output)
    write_documents(lines, output)
    lines = read_documents(spark, output, lines.schema)

    def totals(satellite: str, year: int) -> dict:
        x = F.col(light_column(satellite, year, "sum"))
        return {"satellite": F.lit(satellite), "year": F.lit(year), "cells": F.count(x), "light_sum": F.sum(x)}

    found = common.totals_as_rows(cells, ["part"], [totals(s, y) for s, years in FITTED_YEARS for y in years]).where("cells > 0")
    calibrated = F.col("intercept") * F.col("cells") + F.col("slope") * F.col("light_sum")
    joined = found.join(F.broadcast(lines), ["satellite", "year"])  # one line per satellite and year
    return joined.select("part", "satellite", "year", "cells", "light_sum", calibrated.alias("calibrated_sum"), "slope", "intercept")


def light_and_people(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``region, *keep, ratio, light, people`` of every joined fragment and ratio where both are finite and people live.

    ``region`` is the number of the 1-degree baseline cell that holds the
    centroid, row by row from 90 N, 180 W.
    """
    t = common.open_tables(spark, tables_dir)
    joined = joined_cells(common.fragments(t), common.pop_cells(t), common.light_cells(t), key_source=common.fragment_keys(t))
    x, y = (F.col("geometry.coordinates")[k] for k in (0, 1))
    region = (F.lit(360) * F.floor(F.lit(90.0) - y) + F.floor(x + F.lit(180.0))).cast("int")
    entries = [
        F.struct(
            F.lit(out).alias("ratio"),
            light_share(F.col(f"`{light}`"), F.col("int_area"), F.col("nl_area")).alias("light"),
            people(F.col(f"`{pop}`"), F.col("int_area"), F.col("pop_area")).alias("people"),
        )
        for out, light, pop in RATIO_SPECS
    ]
    rows = joined.select(region.alias("region"), *keep, F.inline(F.array(*entries)))
    return rows.where(is_finite(F.col("light")) & is_finite(F.col("people")) & (F.col("people") > 0))


def baseline_cell_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unequally light is spread over people within each 1-degree cell: a Gini coefficient per ratio, weighted by people."""
    rows = light_and_people(spark, tables_dir).withColumnRenamed("region", "obs")
    keys = ["obs", "ratio"]
    # rows of equal light per person count as one from here on
    alike = rows.groupBy(*keys, (F.col("light") / F.col("people")).alias("v")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("light").alias("light"), F.sum("people").alias("people")
    ).checkpoint()
    totals = alike.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("people").alias("people"), F.sum("light").alias("light"))
    gini = weighted_gini(ranked_by_value(alike, keys, "light", "people"), keys, "light", "people")
    return totals.join(gini, keys).select("obs", "ratio", "rows", "people", "light", F.round("gini", 9).alias("gini"))


def light_lorenz_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all light that falls to each percent of all people, those with the least light per person first, per ratio.

    People at the same light per person share a percent's border in proportion.
    """
    rows = light_and_people(spark, tables_dir).where("light >= 0").select("ratio", "light", "people")
    ranked = ranked_by_value(rows, ["ratio"], "light", "people").checkpoint()
    totals = F.broadcast(ranked.groupBy("ratio").agg(F.sum("light").alias("all_light"), F.sum("people").alias("all_people")))  # one row per ratio
    shares = ranked.join(totals, "ratio").select(
        "ratio", "value", "light", "people", "amount_below", "all_light", "all_people", (F.lit(100.0) * F.col("weight_below") / F.col("all_people")).alias("low"),
        (F.lit(100.0) * (F.col("weight_below") + F.col("people")) / F.col("all_people")).alias("high"),
    )
    # percents whose border lies among these people; rounding may put one at two neighbouring values, where the share is the same
    near = F.lit(1e-9)
    first, last = F.floor(F.col("low") - near).cast("int") + 1, F.floor(F.col("high") + near).cast("int")
    first, last = F.greatest(first, F.lit(1)), F.least(last, F.lit(99))
    at = shares.where(first <= last).withColumn("percent", F.explode(F.sequence(first, last)))
    part = (F.col("percent") - F.col("low")) * F.col("all_people") / F.lit(100.0)
    part = F.greatest(F.lit(0.0), F.least(part, F.col("people")))
    reached = F.min((F.col("amount_below") + F.col("value") * part) / F.when(F.col("all_light") > 0, F.col("all_light")))
    border = at.groupBy("ratio", "percent").agg(F.round(reached, 9).alias("light_share"))
    whole = totals.select("ratio", F.lit(100).alias("percent"), F.when(F.col("all_light") > 0, F.lit(1.0)).alias("light_share"))
    return border.unionByName(whole)


def inequality_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theil's index of light per person for each ratio, split into between regions, between cells and inside cells.

    For shares l of all light and p of all people, it is the sum of ``l * ln(l / p)``;
    between groups, the same sum over the groups' totals.
    """
    rows = light_and_people(spark, tables_dir, keep=("nl_part", "nl_obs")).where("light >= 0")
    light, held = F.col("light"), F.col("people")
    term = F.when(light > 0, light * F.ln(light / held)).otherwise(F.lit(0.0))

    def summed(df: DataFrame, keys: list[str], terms: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("light").alias("light"), F.sum("people").alias("people"), *[F.sum(t).alias(t) for t in terms])

    cells = summed(rows.withColumn("rows", term), ["ratio", "region", "nl_part", "nl_obs"], ["rows"]).withColumn("cells", term)
    regions = summed(cells, ["ratio", "region"], ["rows", "cells"]).withColumn("regions", term)
    whole = summed(regions, ["ratio"], ["rows", "cells", "regions"])
    # with L light and P people in all, the index is sum(light * ln(light / people)) / L - ln(L / P)
    index = {name: F.col(name) / light - F.ln(light / held) for name in ("rows", "cells", "regions")}
    parts = {
        "total": index["rows"], "between_regions": index["regions"],
        "between_cells": index["cells"] - index["regions"], "inside_cells": index["rows"] - index["cells"],
    }
    return whole.select("ratio", *[F.when(light > 0, F.abs(F.round(F.greatest(p, F.lit(0.0)), 9))).alias(name) for name, p in parts.items()])


def _reference_sql():
    from gridlight.plans import sql_views as v

    specs = " UNION ALL ".join(
        f"SELECT region, nl_part, nl_obs, '{out}' AS ratio, (\"{light}\" * int_area) / nl_area AS l, (\"{pop}\" * int_area) / pop_area AS p FROM j"
        for out, light, pop in RATIO_SPECS
    )
    counted = f"""{v.ALL_VIEWS_SQL},
j AS (SELECT CAST(360 * floor(90 - f.y) + floor(f.x + 180) AS INTEGER) AS region, f.nl_part, f.nl_obs, f.int_area, f.nl_area, f.pop_area,
        p.* EXCLUDE (obs, part), n.* EXCLUDE (obs, part)
      FROM frag f JOIN pop p ON p.obs = f.pop_obs AND p.part = f.pop_part JOIN light n ON n.obs = f.nl_obs AND n.part = f.nl_part),
s AS (SELECT * FROM ({specs}) WHERE isfinite(l) AND isfinite(p) AND p > 0)"""
    light = " UNION ALL ".join(
        f"SELECT part, obs, {y} AS year, \"{light_column(s, y, 'sum')}\" AS l FROM light WHERE obs IS NOT NULL" for s, y in satellite_years()
    )
    census = " ".join(f"WHEN year >= {c} THEN {c}" for c, _ in sorted(CENSUS_YEARS, reverse=True))
    held = " UNION ALL ".join(
        f"SELECT nl_part, nl_obs, {c} AS census, (\"{pop_column(p, 'sum')}\" * int_area) / pop_area AS p FROM f" for c, p in CENSUS_YEARS
    )
    fits = " UNION ALL ".join(
        f"SELECT part, '{s}' AS satellite, {y} AS year, \"{light_column(s, y, 'sum')}\" AS x, \"{light_column(REFERENCE_SATELLITE, y, 'sum')}\" AS y FROM light"
        for s, ys in FITTED_YEARS for y in ys
    )
    theil = "sum(CASE WHEN l > 0 THEN l / al * ln((l / al) / (p / ap)) ELSE 0 END)"
    grouped = lambda name, keys: f"{name} AS (SELECT ratio, {theil} AS t FROM (SELECT {keys}, sum(l) AS l, sum(p) AS p, any_value(al) AS al, any_value(ap) AS ap FROM w GROUP BY {keys}) GROUP BY ratio)"
    return {
        "CELL_TILE_INDEX_SQL": f"""WITH f AS (SELECT src_file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM index_lines
  WHERE regexp_full_match(src_file, '{INDEX_FOLDER}/[^/]+\\.csv')),
h AS (SELECT src_file, f AS h FROM f WHERE line_no = 1)
SELECT DISTINCT TRY_CAST(f[list_position(h, 'obs')] AS INTEGER) AS obs, f[list_position(h, 'pop_raster')] AS pop_raster,
  TRY_CAST(f[list_position(h, 'part')] AS BIGINT) AS part
FROM f JOIN h USING (src_file) WHERE line_no > 1 AND regexp_full_match(f[list_position(h, 'obs')], '[0-9]+')
  AND regexp_full_match(f[list_position(h, 'part')], '[0-9]+') AND f[list_position(h, 'pop_raster')] <> ''""",
        "LIGHT_POPULATION_PANEL_SQL": f"""{v.ALL_VIEWS_SQL},
f AS (SELECT frag.*, pop.* EXCLUDE (obs, part) FROM frag JOIN pop ON pop.obs = pop_obs AND pop.part = pop_part),
people AS (SELECT nl_part, nl_obs, census, sum(p) AS people FROM ({held}) WHERE isfinite(p) GROUP BY ALL),
years AS (SELECT part, obs, year, avg(l) AS light, CASE {census} END AS census FROM ({light}) GROUP BY part, obs, year)
SELECT part, obs, year, light, people, CASE WHEN people <> 0 THEN light / people END AS light_per_person
FROM years LEFT JOIN people ON nl_part = part AND nl_obs = obs AND people.census = years.census""",
        "CALIBRATED_LIGHT_TOTALS_SQL": f"""WITH {v.LIGHT_CELLS_SQL},
xy AS ({fits}),
lines AS (SELECT satellite, year, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM xy WHERE x IS NOT NULL AND y IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT x) > 1)
SELECT part, satellite, year, count(*) AS cells, sum(x) AS light_sum, sum(intercept + slope * x) AS calibrated_sum, slope, intercept
FROM xy JOIN lines USING (satellite, year) WHERE x IS NOT NULL GROUP BY ALL""",
        "BASELINE_CELL_GINI_SQL": f"""{counted},
o AS (SELECT *, coalesce(sum(l) OVER b, 0) AS lb, coalesce(sum(p) OVER b, 0) AS pb FROM s
  WINDOW b AS (PARTITION BY region, ratio ORDER BY l / p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT region AS obs, ratio, count(*) AS rows, sum(p) AS people, sum(l) AS light,
  CASE WHEN sum(l) <> 0 THEN round(sum(l * pb - p * lb) / (sum(l) * sum(p)), 9) END AS gini FROM o GROUP BY ALL""",
        "LIGHT_LORENZ_CURVE_SQL": f"""{counted},
o AS (SELECT ratio, l, p, coalesce(sum(l) OVER b, 0) AS lb, coalesce(sum(p) OVER b, 0) AS pb, sum(l) OVER (PARTITION BY ratio) AS al,
    sum(p) OVER (PARTITION BY ratio) AS ap FROM s WHERE l >= 0
  WINDOW b AS (PARTITION BY ratio ORDER BY l / p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT ratio, CAST(k AS INTEGER) AS percent, CASE WHEN any_value(al) > 0 THEN
  round(max(CASE WHEN pb <= k * ap / 100 THEN (lb + l * least(1, (k * ap / 100 - pb) / p)) / al END), 9) END AS light_share
FROM o, range(1, 101) r(k) GROUP BY ALL""",
        "INEQUALITY_DECOMPOSITION_SQL": f"""{counted},
w AS (SELECT *, sum(l) OVER (PARTITION BY ratio) AS al, sum(p) OVER (PARTITION BY ratio) AS ap FROM s WHERE l >= 0),
r AS (SELECT ratio, {theil} AS t, any_value(al) AS al FROM w GROUP BY ratio),
{grouped('g', 'ratio, region')},
{grouped('c', 'ratio, region, nl_part, nl_obs')}
SELECT ratio, round(r.t, 9) AS total, round(g.t, 9) AS between_regions, round(greatest(c.t - g.t, 0), 9) AS between_cells,
  round(greatest(r.t - c.t, 0), 9) AS inside_cells FROM r JOIN g USING (ratio) JOIN c USING (ratio)""",
    }


# Reference SQL (DuckDB) of the studies.
_SQL = _reference_sql()
CELL_TILE_INDEX_SQL = _SQL["CELL_TILE_INDEX_SQL"]
LIGHT_POPULATION_PANEL_SQL = _SQL["LIGHT_POPULATION_PANEL_SQL"]
CALIBRATED_LIGHT_TOTALS_SQL = _SQL["CALIBRATED_LIGHT_TOTALS_SQL"]
BASELINE_CELL_GINI_SQL = _SQL["BASELINE_CELL_GINI_SQL"]
LIGHT_LORENZ_CURVE_SQL = _SQL["LIGHT_LORENZ_CURVE_SQL"]
INEQUALITY_DECOMPOSITION_SQL = _SQL["INEQUALITY_DECOMPOSITION_SQL"]
