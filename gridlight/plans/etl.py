"""The light-population job and its variants.

The job joins every overlay fragment to the population cell and the
night-light cell it lies in, adds the seven area-weighted ratios, drops the
night-light measures and both copies of the cell keys, and writes one
document per row, replacing the target.

Plan shape: the overlay records are reduced to eight narrow columns (the
centroid is computed once per record, JVM-side) before any shuffle; the CSV
tiles are parsed with per-file header positions, and only the seven light
sums the ratios need survive column pruning.  The two joins shuffle on the
cell key; cell keys holding very many fragments are split off and joined
against a size-checked broadcast of their few cell rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions.ratios import RATIO_SPECS, add_ratios
from gridlight.operators.columns import drop_by_pattern, drop_join_keys
from gridlight.operators.joins import HOT_KEY_ROWS, hot_keys, skew_aware_join
from gridlight.plans import common
from gridlight.sinks.documents import read_documents, write_documents
from gridlight.tables import DEFAULT_LAYOUT, InputLayout, InputTables


def joined_cells(
    fragments: DataFrame,
    pop: DataFrame,
    light: DataFrame,
    hot_rows: int = HOT_KEY_ROWS,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Fragments with their population and light cells; the cell keys are dropped.

    Both joins are inner on the cell key.  Keys holding very many fragments
    are found in one pass and joined apart (see ``skew_aware_join``), so no
    task receives a hot cell's rows alone.  ``key_source`` may supply the
    typed ids more cheaply than ``fragments`` (any superset of its rows will
    do: which keys take the hot path does not change the result).
    """
    hot = hot_keys(
        fragments if key_source is None else key_source,
        {"pop": [F.col("pop_obs"), F.col("pop_part")], "light": [F.col("nl_obs"), F.col("nl_part")]},
        hot_rows,
    )
    # light first: the second shuffle then carries the few sums that the ratios need, not every population measure
    with_light = skew_aware_join(
        fragments, light, ["nl_obs", "nl_part"], ["obs", "part"], hot=hot["light"], materialize=True
    )
    joined = skew_aware_join(drop_join_keys(with_light), pop, ["pop_obs", "pop_part"], ["obs", "part"], hot=hot["pop"])
    measures = [c for cells in (pop, light) for c in cells.columns if c not in ("obs", "part")]
    return drop_join_keys(joined).select(*fragments.columns, *[f"`{c}`" for c in measures])


def documents(
    spark: SparkSession,
    fragments: DataFrame,
    pop: DataFrame,
    light: DataFrame,
    formula: str = "as_written",
    specs=RATIO_SPECS,
    hot_rows: int = HOT_KEY_ROWS,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Fragments, population and light cells to ratio documents (lazy).

    The same rows as the SQL star join, with the night-light measures and
    the cell keys dropped after the ratios are added.
    """
    with_ratios = add_ratios(joined_cells(fragments, pop, light, hot_rows, key_source), specs, formula)
    return drop_by_pattern(with_ratios, "F.+", among=light.columns)


def _with_own_names(light: DataFrame, fragments: DataFrame, pop: DataFrame) -> DataFrame:
    """``light`` with ``light_`` before the names that the fragments or population cells have, too (cell keys apart)."""
    taken = {c.lower() for c in (*fragments.columns, *pop.columns)} - {"obs", "part"}
    return light.withColumnsRenamed({c: f"light_{c}" for c in light.columns if c.lower() in taken})


def documents_from_tables(
    tables: InputTables,
    formula: str = "as_written",
    compat: bool = False,
    check: bool = True,
    tile: int | None = None,
    specs=RATIO_SPECS,
    all_columns: bool = False,
) -> DataFrame:
    """Documents of the stored tables; with ``tile`` only those of one light tile, from its own records and lines.

    ``specs`` are the ratios as (output, light measure, population measure).
    With ``all_columns`` the cells have every column that their files' headers
    name, so measures that are not built in can be used and carried along.
    """
    counts = common.check_input_folders(tables) if check else {}
    lay = tables.layout
    frags, keys = common.fragments(tables, compat=compat), common.fragment_keys(tables)
    if tile is not None:
        frags, keys = (df.where(F.col("nl_part") == F.lit(int(tile))) for df in (frags, keys))
    pop = common.pop_cells(tables, compat, counts.get(lay.pop), all_columns)
    light = common.light_cells(tables, compat, counts.get(lay.light), tile, all_columns)
    return documents(
        tables.spark,
        frags,
        pop,
        _with_own_names(light, frags, pop) if all_columns else light,
        formula,
        specs,
        # compat mode has ids of its own (0 for blank ones), so they are counted as it types them
        key_source=None if compat else keys,
    )


def run(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    formula: str = "as_written",
    compat: bool = False,
    layout: InputLayout = DEFAULT_LAYOUT,
    name: str = "light_population_etl",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Run the job end to end: write the documents to ``target`` and return them as read back.

    ``layout`` names the three input folders; one without input files is an
    error that names it.  ``fmt`` may be any format that the session knows, and
    ``options`` go to its writer and reader.
    """
    docs = documents_from_tables(common.open_tables(spark, tables_dir, layout), formula, compat)
    return replace_documents(docs, target, fmt, name, options)


def replace_documents(
    docs: DataFrame, target: str | None, fmt: str = "parquet", name: str = "documents", options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``docs`` to ``target``, replacing what it holds, and return them as read back."""
    spark, schema = docs.sparkSession, docs.schema
    target = common.output_location(spark, name, target)
    write_documents(docs, target, fmt, options)
    return read_documents(spark, target, schema, fmt, options)


def light_population_etl(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    overlay: str = DEFAULT_LAYOUT.overlay,
    light: str = DEFAULT_LAYOUT.light,
    pop: str = DEFAULT_LAYOUT.pop,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One document per fragment with the seven area-weighted ratios (left-to-right formula).

    ``overlay``, ``light`` and ``pop`` are the input folders.
    """
    return run(spark, tables_dir, target, fmt, layout=InputLayout(overlay, light, pop), options=options)


def documents_from_folders(
    spark: SparkSession,
    target: str,
    layout: InputLayout,
    fmt: str = "parquet",
    formula: str = "as_written",
    specs=RATIO_SPECS,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The whole job on three live folders: raw shapefiles and two folders of CSV tiles.

    The shapefiles are decoded first.  Every column that a CSV header names is
    read, and ``specs`` may name any of them.
    """
    tables = common.folder_tables(spark, layout)
    return replace_documents(documents_from_tables(tables, formula, specs=specs, all_columns=True), target, fmt, options=options)


def light_population_from_files(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    overlay: str = "/data/overlay_raw",
    light: str = DEFAULT_LAYOUT.light,
    pop: str = DEFAULT_LAYOUT.pop,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The same job on stored copies of the three folders' files: the ``overlay_files``, ``light_lines`` and ``pop_lines`` tables."""
    layout = InputLayout(overlay, light, pop)
    stored = common.open_tables(spark, tables_dir, layout)
    tables = common.raw_tables(spark, stored.overlay_files(), stored.light_lines(), stored.pop_lines(), layout)
    return replace_documents(documents_from_tables(tables, all_columns=True), target, fmt, "light_population_from_files", options)


def light_population_etl_apportioned(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The job with the apportioned ratio: light per person within the fragment."""
    return run(spark, tables_dir, target, formula="apportioned", name="light_population_etl_apportioned")


def light_population_etl_compat(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The job in compat mode: positional CSV union, blank ids as 0,
    attribute values read by their declared DBF type."""
    return run(spark, tables_dir, target, compat=True, name="light_population_etl_compat")


def tile_documents(spark: SparkSession, tables_dir: str, tile: int | None = None) -> DataFrame:
    """Documents of one night-light tile; by default the tile with the most documents
    (ties to the smallest id)."""
    tables = common.open_tables(spark, tables_dir)
    if tile is None:
        docs = documents_from_tables(tables)
        top = (
            docs.groupBy("nl_part").count()
            .orderBy(F.desc("count"), F.asc("nl_part"))
            .select("nl_part").first()
        )
        if top is None:
            return docs.limit(0)
        tile = top["nl_part"]
    return documents_from_tables(tables, tile=int(tile))


def _documents_sql(formula: str) -> str:
    from gridlight.functions.measures import POP_MEASURES
    from gridlight.plans.sql_views import ALL_VIEWS_SQL

    ratios = []
    for out, light, pop in RATIO_SPECS:
        L, P = f'n."{light}"', f'p."{pop}"'
        if formula == "as_written":
            r = f"(((({L} * f.int_area) / f.nl_area) / {P}) * f.int_area) / f.pop_area"
        else:
            r = f"(({L} * f.int_area) / f.nl_area) / (({P} * f.int_area) / f.pop_area)"
        ratios.append(f"{r} AS {out}")
    pops = ", ".join(f'p."{m}"' for m in POP_MEASURES)
    return f"""{ALL_VIEWS_SQL}
SELECT f.nl_obs, f.pop_area, f.pop_part, f.int_area, f.nl_area, f.nl_part,
  {{'type': 'Point', 'coordinates': [f.x, f.y]}} AS geometry, f.pop_obs,
  {pops},
  {', '.join(ratios)}
FROM frag f
JOIN pop p ON p.obs = f.pop_obs AND p.part = f.pop_part
JOIN light n ON n.obs = f.nl_obs AND n.part = f.nl_part"""


# Reference SQL (DuckDB) of the documents, with the ratio as written and apportioned.
LIGHT_POPULATION_DOCUMENTS_SQL = _documents_sql("as_written")
APPORTIONED_DOCUMENTS_SQL = _documents_sql("apportioned")

# Reference SQL (DuckDB) of the documents of the light tile with the most documents.
TILE_DOCUMENTS_SQL = f"""WITH docs AS ({LIGHT_POPULATION_DOCUMENTS_SQL}),
top AS (SELECT nl_part FROM docs GROUP BY nl_part ORDER BY count(*) DESC, nl_part LIMIT 1)
SELECT * FROM docs WHERE nl_part = (SELECT nl_part FROM top)"""


def _compat_sql() -> str:
    from gridlight.functions.measures import LIGHT_MEASURES, POP_MEASURES
    from gridlight.plans import sql_views as v

    def positional(view: str, table: str, folder: str, measures) -> str:
        cols = ",\n  ".join(
            f"TRY_CAST(trim(f[list_position(h, '{m}')]) AS DOUBLE) AS \"{m}\"" for m in measures
        )
        return f"""{view}_f AS (
  SELECT src_file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM {table} WHERE regexp_full_match(src_file, '{folder}/[^/]+\\.csv')
),
{view}_h AS (SELECT f AS h FROM {view}_f WHERE line_no = 1 ORDER BY src_file LIMIT 1),
{view} AS (
  SELECT TRY_CAST(trim(f[list_position(h, 'obs')]) AS INTEGER) AS obs, {cols},
  CAST(regexp_extract(src_file, '(\\d+)\\.csv$', 1) AS BIGINT) AS part
  FROM {view}_f, {view}_h WHERE line_no > 1
)"""

    dtype = ("CASE WHEN field_type = 'F' OR (field_type = 'N' AND decimals > 0) THEN 'double' "
             "WHEN field_type = 'N' AND width < 10 THEN 'int' WHEN field_type = 'N' THEN 'long' ELSE 'string' END")
    fields = ("nl_obs", "pop_area", "pop_part", "int_area", "nl_area", "nl_part", "pop_obs")
    pivot = ", ".join(f"max({dtype}) FILTER (WHERE field_name = '{n}') AS t_{n}" for n in fields)

    def cid(n):
        return (f"CASE WHEN {n} IS NULL OR trim({n}) = '' THEN 0 WHEN t_{n} = 'int' "
                f"THEN coalesce({v._id(n)}, 0) END")

    def cmeasure(n):
        return f"CASE WHEN t_{n} = 'double' THEN {v._measure(n)} ELSE 0.0 END"

    ratios = ", ".join(
        f"(((({'n.'}\"{lc}\" * f.int_area) / f.nl_area) / p.\"{pc}\") * f.int_area) / f.pop_area AS {out}"
        for out, lc, pc in RATIO_SPECS
    )
    pops = ", ".join(f'p."{m}"' for m in POP_MEASURES)
    return f"""WITH {v.CENTROID_RECORDS_SQL},
types AS (SELECT src_file, {pivot} FROM dbf_fields GROUP BY src_file),
frag AS (
  SELECT {cid('nl_obs')} AS nl_obs, {cmeasure('pop_area')} AS pop_area, {cid('pop_part')} AS pop_part,
    {cmeasure('int_area')} AS int_area, {cmeasure('nl_area')} AS nl_area, {cid('nl_part')} AS nl_part,
    x, y, {cid('pop_obs')} AS pop_obs
  FROM centroids LEFT JOIN types USING (src_file)
  WHERE regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')
),
{positional("light", "light_lines", v.LIGHT, LIGHT_MEASURES)},
{positional("pop", "pop_lines", v.POP, POP_MEASURES)}
SELECT f.nl_obs, f.pop_area, f.pop_part, f.int_area, f.nl_area, f.nl_part,
  {{'type': 'Point', 'coordinates': [f.x, f.y]}} AS geometry, f.pop_obs, {pops}, {ratios}
FROM frag f
JOIN pop p ON p.obs = f.pop_obs AND p.part = f.pop_part
JOIN light n ON n.obs = f.nl_obs AND n.part = f.nl_part"""


# Reference SQL (DuckDB) of the documents in compat mode.
COMPAT_DOCUMENTS_SQL = _compat_sql()
