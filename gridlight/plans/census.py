"""Estimates for censuses that whole tiles lack."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions.measures import CENSUS_YEARS, pop_column
from gridlight.functions.numeric import is_finite
from gridlight.plans import common
from gridlight.session import bounded_broadcast

YEARS = tuple(year for year, _ in CENSUS_YEARS)
PAIRS = tuple(combinations(YEARS, 2))


def _growth_sums(cells: DataFrame) -> DataFrame:
    """Per tile and pair of censuses: cells with people in both, and their summed log growth.

    Decimals add up exactly, so taking a tile out of the total leaves no trace of it.
    """
    sums = []
    for a, b in PAIRS:
        both = (F.col(f"_{a}") > 0) & (F.col(f"_{b}") > 0)
        growth = F.when(both, F.ln(f"_{b}") - F.ln(f"_{a}")).cast("decimal(18,12)")
        sums += [F.count(growth).alias(f"_n{a}_{b}"), F.coalesce(F.sum(growth), F.lit(0)).cast("decimal(38,12)").alias(f"_s{a}_{b}")]
    return cells.groupBy("part").agg(*sums)


def census_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People of every population cell and census, with an estimate that needs no figure of the same tile and census.

    Each other census of the cell is carried to the wanted year by the mean growth
    between the two in all other tiles, and the estimate is the mean of these.
    Where no other tile has both censuses, no growth is assumed.
    """
    cells = common.pop_cells(common.open_tables(spark, tables_dir)).where("obs is not null")
    figures = {year: F.col(f"`{pop_column(prefix, 'sum')}`") for year, prefix in CENSUS_YEARS}
    people = cells.groupBy("part", "obs").agg(*[F.avg(F.when(is_finite(c), c)).alias(f"_{year}") for year, c in figures.items()])

    tiles = _growth_sums(people)
    total = tiles.agg(*[F.sum(c).alias(c) for c in tiles.columns if c != "part"]).first()

    def elsewhere(name: str) -> Column:
        return F.lit(total[name] or 0) - F.col(name)

    rates = []
    for a, b in PAIRS:
        n = elsewhere(f"_n{a}_{b}")
        rates.append(F.when(n > 0, elsewhere(f"_s{a}_{b}").cast("double") / n).otherwise(0.0).alias(f"_g{a}_{b}"))

    def carried(source: int, target: int) -> Column:
        log = F.col(f"_g{source}_{target}") if source < target else -F.col(f"_g{target}_{source}")
        return F.col(f"_{source}") * F.exp(log)

    def row(year: int) -> Column:
        known = F.filter(F.array(*[carried(y, year) for y in YEARS if y != year]), lambda v: v.isNotNull())
        # each share is divided first, so that the sum of very large figures stays finite
        mean = F.aggregate(known, F.lit(0.0), lambda total, v: total + v / F.size(known))
        return F.struct(
            F.lit(year).alias("year"), F.col(f"_{year}").alias("people"), F.when(F.size(known) > 0, mean).alias("estimate")
        )

    rows = people.join(bounded_broadcast(tiles.select("part", *rates)), "part").select("part", "obs", F.inline(F.array(*map(row, YEARS))))
    return rows.withColumn("filled", F.coalesce("people", "estimate"))


def _census_gap_fill_sql() -> str:
    from gridlight.plans.sql_views import POP_CELLS_SQL

    means = ", ".join(
        f'({year}, avg("{pop_column(p, "sum")}") FILTER (isfinite("{pop_column(p, "sum")}")))' for year, p in CENSUS_YEARS
    )
    return f"""WITH {POP_CELLS_SQL},
wide AS (SELECT part, obs, [{means}] AS figures FROM pop WHERE obs IS NOT NULL GROUP BY part, obs),
long AS (SELECT part, obs, f[1] AS year, f[2] AS people FROM (SELECT part, obs, unnest(figures) AS f FROM wide)),
growth AS (
  SELECT a.part, a.year AS source, b.year AS target, ln(b.people / a.people) AS g
  FROM long a JOIN long b ON a.part = b.part AND a.obs = b.obs AND a.year <> b.year
  WHERE a.people > 0 AND b.people > 0
),
rates AS (
  SELECT t.part, source, target, avg(g) AS g
  FROM (SELECT DISTINCT part FROM long) t JOIN growth ON growth.part <> t.part GROUP BY ALL
),
estimates AS (
  SELECT a.part, a.obs, b.year, avg(a.people * exp(coalesce(g, 0))) AS estimate
  FROM long a JOIN long b ON a.part = b.part AND a.obs = b.obs AND a.year <> b.year
  LEFT JOIN rates r ON r.part = a.part AND r.source = a.year AND r.target = b.year
  GROUP BY ALL
)
SELECT part, obs, year, people, estimate, coalesce(people, estimate) AS filled
FROM long JOIN estimates USING (part, obs, year)"""


# Reference SQL (DuckDB) of the estimates, with the growth of all other tiles averaged for each tile.
CENSUS_GAP_FILL_SQL = _census_gap_fill_sql()
