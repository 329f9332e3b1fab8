"""Approximate aggregates against exact values computed by DuckDB."""

import bisect

from gridlight.functions.ratios import RATIO_COLUMNS
from gridlight.plans import aggregates, etl, sql_views

from .conftest import duck_for, sf_dir


def finite_ratio_values(con):
    cols = ", ".join(RATIO_COLUMNS)
    rows = con.execute(f"SELECT nl_part, {cols} FROM ({etl.LIGHT_POPULATION_DOCUMENTS_SQL})").fetchall()
    out = {}
    for r in rows:
        for name, v in zip(RATIO_COLUMNS, r[1:]):
            if v is not None and v == v and abs(v) != float("inf"):
                out.setdefault((r[0], name), []).append(v)
    return out


def test_quantiles_within_rank_error(spark):
    d = sf_dir("sf0.01")
    values = {}
    for (_, name), vs in finite_ratio_values(duck_for(d)).items():
        values.setdefault(name, []).extend(vs)
    got = {r.ratio: r for r in aggregates.approx_ratio_quantiles(spark, d).collect()}
    assert set(got) == set(RATIO_COLUMNS)
    for name in RATIO_COLUMNS:
        xs = sorted(values.get(name, []))
        n = len(xs)
        assert got[name].n == n
        for q, v in ((0.1, got[name].p10), (0.5, got[name].p50), (0.9, got[name].p90)):
            if n == 0:
                assert v is None
                continue
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            assert lo <= hi, f"{v} is not one of the values"
            # some rank of v within 1% of n from q*n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (name, q, v, lo, hi, n)


def test_distinct_cells_estimate(spark):
    d = sf_dir("sf0.01")
    exact = dict(
        ((r[0], (r[1], r[2])) for r in duck_for(d).execute(
            f"WITH {sql_views.TYPED_FRAGMENTS_SQL} SELECT nl_part, count(*), count(DISTINCT nl_obs) FROM frag "
            "WHERE nl_part IS NOT NULL AND nl_obs IS NOT NULL GROUP BY 1").fetchall())
    )
    got = {r.nl_part: (r.fragments, r.cells) for r in aggregates.approx_distinct_cells(spark, d).collect()}
    assert set(got) == set(exact)
    close = 0
    for part, (frags, cells) in got.items():
        assert frags == exact[part][0] and cells <= frags
        close += abs(cells - exact[part][1]) <= 0.05 * exact[part][1]
    assert close >= 0.95 * len(got)


def test_approx_gini_close_to_exact(spark):
    d = sf_dir("sf0.01")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_for(d).execute(aggregates.LIGHT_GINI_BY_TILE_SQL).fetchall()}
    got = {(r.nl_part, r.ratio): (r.n, r.gini) for r in aggregates.approx_light_gini_by_tile(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (n, g) in got.items():
        assert n == exact[k][0]
        assert (g is None) == (exact[k][1] is None)
        if g is not None:
            assert abs(g - exact[k][1]) <= 0.01, (k, g, exact[k][1])
