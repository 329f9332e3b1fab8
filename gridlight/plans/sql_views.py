"""Reference SQL (DuckDB dialect) for the typed inputs, used to test the jobs.

Each constant is a ``WITH`` list of views over the decoded input tables
(``fragments``, ``light_lines``, ``pop_lines``, ``dbf_fields``,
``folder_files``), written independently of the Spark code so that tests can
compare the two.  Query constants in the plan modules append a final
``SELECT`` to these views.
"""

from __future__ import annotations

from gridlight.functions.measures import LIGHT_MEASURES, POP_MEASURES
from gridlight.tables import DEFAULT_LAYOUT

OVERLAY = DEFAULT_LAYOUT.overlay
LIGHT = DEFAULT_LAYOUT.light
POP = DEFAULT_LAYOUT.pop


def _direct_csv(folder: str) -> str:
    return f"regexp_full_match(src_file, '{folder}/[^/]+\\.csv')"


def _cells(view: str, table: str, folder: str, measures) -> str:
    cols = ",\n  ".join(
        f"TRY_CAST(trim(f[list_position(h, '{m}')]) AS DOUBLE) AS \"{m}\"" for m in measures
    )
    return f"""{view}_f AS (
  SELECT src_file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM {table} WHERE {_direct_csv(folder)}
),
{view}_h AS (SELECT src_file, f AS h FROM {view}_f WHERE line_no = 1),
{view} AS (
  SELECT TRY_CAST(trim(f[list_position(h, 'obs')]) AS INTEGER) AS obs,
  {cols},
  CAST(regexp_extract(src_file, '(\\d+)\\.csv$', 1) AS BIGINT) AS part
  FROM {view}_f JOIN {view}_h USING (src_file) WHERE line_no > 1
)"""


def _id(col: str) -> str:
    d = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return (
        f"CASE WHEN {d} >= -2147483648 AND {d} <= 2147483647 AND {d} = floor({d}) "
        f"THEN CAST({d} AS INTEGER) END"
    )


def _measure(col: str) -> str:
    return f"coalesce(TRY_CAST(trim({col}) AS DOUBLE), 0.0)"


# Per polygon record: edges of all rings relative to the first point, each
# ring closed by joining its last point to its first.
_EDGES = """flatten(list_transform(rings, lambda r: list_transform(range(1, len(r) + 1), lambda i: {
      'px': r[i].x - ox, 'py': r[i].y - oy,
      'qx': r[(i % len(r)) + 1].x - ox, 'qy': r[(i % len(r)) + 1].y - oy})))"""

CENTROID_RECORDS_SQL = f"""polygons AS (
  SELECT * FROM fragments
  WHERE NOT deleted AND shape_type IN (5, 15, 25)
    AND coalesce(list_sum(list_transform(rings, lambda r: len(r))), 0) > 0
),
shifted AS (
  SELECT *, flatten(rings)[1].x AS ox, flatten(rings)[1].y AS oy FROM polygons
),
edged AS (SELECT *, {_EDGES} AS edges FROM shifted),
sums AS (
  SELECT *,
    list_sum(list_transform(edges, lambda e: e.px * e.qy - e.qx * e.py)) AS a2,
    list_sum(list_transform(edges, lambda e: (e.px * e.qy - e.qx * e.py) * (e.px + e.qx))) AS cx,
    list_sum(list_transform(edges, lambda e: (e.px * e.qy - e.qx * e.py) * (e.py + e.qy))) AS cy,
    list_sum(list_transform(edges, lambda e: sqrt((e.qx - e.px) ^ 2 + (e.qy - e.py) ^ 2))) AS l,
    list_sum(list_transform(edges, lambda e: sqrt((e.qx - e.px) ^ 2 + (e.qy - e.py) ^ 2) * (e.px + e.qx) / 2)) AS mx,
    list_sum(list_transform(edges, lambda e: sqrt((e.qx - e.px) ^ 2 + (e.qy - e.py) ^ 2) * (e.py + e.qy) / 2)) AS my,
    list_sum(list_transform(edges, lambda e: e.px)) AS sx,
    list_sum(list_transform(edges, lambda e: e.py)) AS sy,
    len(edges) AS n
  FROM edged
),
centroids AS (
  SELECT *,
    ox + CASE WHEN a2 <> 0 THEN cx / (3 * a2) WHEN l <> 0 THEN mx / l ELSE sx / n END AS x,
    oy + CASE WHEN a2 <> 0 THEN cy / (3 * a2) WHEN l <> 0 THEN my / l ELSE sy / n END AS y
  FROM sums
)"""

TYPED_FRAGMENTS_SQL = f"""{CENTROID_RECORDS_SQL},
frag AS (
  SELECT src_file, record_no,
    {_id('nl_obs')} AS nl_obs, {_measure('pop_area')} AS pop_area, {_id('pop_part')} AS pop_part,
    {_measure('int_area')} AS int_area, {_measure('nl_area')} AS nl_area, {_id('nl_part')} AS nl_part,
    x, y, {_id('pop_obs')} AS pop_obs
  FROM centroids
  WHERE regexp_full_match(src_file, '{OVERLAY}/[^/]+\\.shp')
)"""

LIGHT_CELLS_SQL = _cells("light", "light_lines", LIGHT, LIGHT_MEASURES)
POP_CELLS_SQL = _cells("pop", "pop_lines", POP, POP_MEASURES)

ALL_VIEWS_SQL = f"WITH {TYPED_FRAGMENTS_SQL},\n{LIGHT_CELLS_SQL},\n{POP_CELLS_SQL}"


def ieee_div(a: str, b: str) -> str:
    """Division of doubles; DuckDB already follows IEEE for a zero divisor."""
    return f"(({a}) / ({b}))"
