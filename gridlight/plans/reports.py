"""Data-quality reports around the light-population job.

These answer the questions a team asks when the job's output looks wrong:
which fragments were dropped and why, which input files are stray, which
records are copies, which CSV lines cannot be read, how well fragments cover
their cells.  All are aggregations or key joins; none collects data on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions import coercion
from gridlight.functions.geometry import centroid_containment, point_count, ring_signed_area, total_signed_area
from gridlight.functions.numeric import ieee_divide
from gridlight.functions.ratios import RATIO_SPECS
from gridlight.plans import common
from gridlight.sources import csv_tiles, features
from gridlight.session import bounded_broadcast
from gridlight.sources.files import is_input_csv, stray_files, tile_id
from gridlight.tables import InputTables


def _tables(spark: SparkSession, tables_dir: str) -> InputTables:
    return common.open_tables(spark, tables_dir)


def _cell_keys(cells: DataFrame, obs: str, part: str, flag: str) -> DataFrame:
    return (
        cells.where(F.col("obs").isNotNull())
        .select(F.col("obs").alias(obs), F.col("part").alias(part))
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def unmatched_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments the job drops: 'null_id', 'no_population_cell' or 'no_light_cell'."""
    t = _tables(spark, tables_dir)
    frag = features.typed_fragment_keys(common.overlay_records(t))
    pop = _cell_keys(common.pop_cells(t), "_po", "_pp", "_has_pop")
    light = _cell_keys(common.light_cells(t), "_lo", "_lp", "_has_light")
    # rows without an id match nothing, so they skip the joins, where they would all meet in one task
    any_null = F.col("nl_obs").isNull() | F.col("nl_part").isNull() | F.col("pop_obs").isNull() | F.col("pop_part").isNull()
    no_id = frag.where(any_null).select("src_file", "record_no", F.lit("null_id").alias("reason"))
    frag = frag.where(~any_null)
    j = frag.join(
        pop, (frag.pop_obs == pop._po) & (frag.pop_part.cast("long") == pop._pp), "left"
    )
    j = j.join(light, (j.nl_obs == light._lo) & (j.nl_part.cast("long") == light._lp), "left")
    reason = F.when(F.col("_has_pop").isNull(), F.lit("no_population_cell")).when(F.col("_has_light").isNull(), F.lit("no_light_cell"))
    return no_id.unionByName(j.select("src_file", "record_no", reason.alias("reason")).where(F.col("reason").isNotNull()))


def duplicate_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of records in one file with equal shape and attributes: first record and size.

    Records are grouped by a SHA-256 digest of their shape and attributes, so
    rings are read once and never shuffled.  In the digested text absent
    values differ from empty ones.
    """
    rec = features.centroid_records(common.overlay_records(_tables(spark, tables_dir)))
    content = F.to_json(F.struct("shape_type", "rings", *features.attribute_columns(rec)))
    return (
        rec.select("src_file", "record_no", F.unhex(F.sha2(content, 256)).alias("digest"))
        .groupBy("src_file", "digest")
        .agg(F.min("record_no").alias("first_record"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("src_file", "first_record", "copies")
    )


def _all_cells(t: InputTables) -> DataFrame:
    light = common.light_cells(t).select(F.lit("light").alias("source"), "part", "obs")
    pop = common.pop_cells(t).select(F.lit("pop").alias("source"), "part", "obs")
    return light.unionByName(pop)


def duplicate_cell_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that occur on two or more data lines of the input tiles."""
    cells = _all_cells(_tables(spark, tables_dir)).where(F.col("obs").isNotNull())
    return (
        cells.groupBy("source", "part", "obs").agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
    )


def _input_lines(t: InputTables) -> DataFrame:
    light = t.light_lines().where(is_input_csv(F.col("src_file"), t.layout.light)).withColumn("source", F.lit("light"))
    pop = t.pop_lines().where(is_input_csv(F.col("src_file"), t.layout.pop)).withColumn("source", F.lit("pop"))
    return light.unionByName(pop)


def csv_header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column orders the tiles of each folder use, with the number of files using each."""
    lines = _input_lines(_tables(spark, tables_dir))
    return (
        lines.where(F.col("line_no") == 1)
        .select("source", csv_tiles.strip_cr(F.col("line")).alias("header"))
        .groupBy("source", "header").agg(F.count(F.lit(1)).alias("files"))
    )


def stray_input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files under the input folders that no job reads."""
    t = _tables(spark, tables_dir)
    lay = t.layout
    return stray_files(t.folder_files(), lay.overlay, lay.light, lay.pop)


def shape_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per overlay file: records, deleted, null shapes, usable polygons and their oddities."""
    rec = _tables(spark, tables_dir).fragments()
    pts = point_count(F.col("rings"))
    live = ~F.col("deleted")
    with_flags = rec.select(
        "src_file",
        F.col("deleted"),
        (live & (pts == 0)).alias("null_shape"),
        (live & F.col("shape_type").isin(*features.POLYGON_TYPES) & (pts > 0)).alias("polygon"),
        F.col("rings"),
        pts.alias("points"),
    )
    poly = F.col("polygon")
    return with_flags.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("deleted")).alias("deleted"),
        F.count_if(F.col("null_shape")).alias("null_shapes"),
        F.count_if(poly).alias("polygons"),
        F.count_if(poly & (total_signed_area(F.col("rings")) == F.lit(0.0))).alias("zero_area"),
        F.count_if(poly & (F.size("rings") >= 2)).alias("multi_ring"),
        F.max(F.when(poly, F.col("points"))).alias("max_points"),
    )


def coercion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per overlay file and attribute: records with a centroid, blank values and unusable values.

    A file without such records appears with zeros.
    """
    records = common.overlay_records(_tables(spark, tables_dir))
    used = F.coalesce(features.has_centroid(), F.lit(False))

    def counts(field: str) -> dict:
        text = F.col(field).cast("string")
        blank = coercion.is_blank(text)
        typed = coercion.coerce_id(text) if field in coercion.ID_FIELDS else coercion.as_number(text)
        return {
            "field": F.lit(field),
            "records": F.count_if(used),
            "blank": F.count_if(used & blank),
            "invalid": F.count_if(used & ~blank & typed.isNull()),
        }

    fields = ("nl_obs", "nl_part", "pop_obs", "pop_part", "int_area", "nl_area", "pop_area")
    return common.totals_as_rows(records, ["src_file"], [counts(n) for n in fields])


def centroid_outside_polygon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon records whose centroid lies outside the polygon (even-odd rule, boundary inside)."""
    rec = features.centroid_records(common.overlay_records(_tables(spark, tables_dir)))
    c = rec.select("src_file", "record_no", centroid_containment(F.col("rings")).alias("_c"))
    return c.where(~F.col("_c.inside")).select("src_file", "record_no", F.col("_c.x").alias("x"), F.col("_c.y").alias("y"))


def ring_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon records whose rings break the rules the centroid relies on."""
    rec = features.centroid_records(common.overlay_records(_tables(spark, tables_dir)))
    rings = F.col("rings")
    open_rings = F.aggregate(
        rings, F.lit(0),
        lambda acc, r: acc + F.when((F.size(r) > 0) & (F.element_at(r, 1) != F.element_at(r, -1)), 1).otherwise(0),
    )
    short_rings = F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.when(F.size(r) < 4, 1).otherwise(0))
    areas = F.transform(rings, ring_signed_area)
    checked = rec.withColumn("_areas", areas).select(
        "src_file", "record_no",
        open_rings.alias("open_rings"),
        short_rings.alias("short_rings"),
        F.coalesce(F.element_at(F.col("_areas"), 1) > 0, F.lit(False)).alias("ccw_first"),
        (-F.aggregate(F.col("_areas"), F.lit(0.0), lambda acc, a: acc + a)).alias("total_area"),
    )
    return checked.where(
        (F.col("open_rings") > 0) | (F.col("short_rings") > 0) | F.col("ccw_first") | (F.col("total_area") <= 0)
    )


def tile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per light tile: cells with statistics, cells used by fragments, and how many match."""
    t = _tables(spark, tables_dir)
    cells = (
        common.light_cells(t).where(F.col("obs").isNotNull())
        .select("part", "obs").distinct().withColumn("_stat", F.lit(1))
    )
    frag = features.typed_fragment_keys(common.overlay_records(t)).where(
        F.col("nl_part").isNotNull() & F.col("nl_obs").isNotNull()
    )
    used = frag.groupBy(F.col("nl_part").cast("long").alias("part"), F.col("nl_obs").alias("obs")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    both = cells.join(used, ["part", "obs"], "full")
    return both.groupBy("part").agg(
        F.count("_stat").alias("stat_cells"),
        F.count("_n").alias("used_cells"),
        F.count_if(F.col("_stat").isNotNull() & F.col("_n").isNotNull()).alias("matched_cells"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("fragments"),
        F.coalesce(F.sum(F.when(F.col("_stat").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("matched_fragments"),
    )


def unused_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics cells no fragment refers to, with their number of data lines."""
    t = _tables(spark, tables_dir)
    frag = features.typed_fragment_keys(common.overlay_records(t))
    refs = frag.select(F.lit("light").alias("source"), F.col("nl_part").cast("long").alias("part"), F.col("nl_obs").alias("obs")).unionByName(
        frag.select(F.lit("pop").alias("source"), F.col("pop_part").cast("long").alias("part"), F.col("pop_obs").alias("obs"))
    ).where(F.col("part").isNotNull() & F.col("obs").isNotNull()).distinct()
    cells = (
        _all_cells(t).where(F.col("obs").isNotNull())
        .groupBy("source", "part", "obs").agg(F.count(F.lit(1)).alias("lines"))
    )
    return cells.join(refs, ["source", "part", "obs"], "left_anti")


def dbf_layout_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared types of the seven fragment attributes per file, and how many files share each layout."""
    per_file = features.file_value_types(_tables(spark, tables_dir).dbf_fields())
    layout = F.concat_ws(",", *[F.coalesce(F.col(f"_t_{n}"), F.lit("absent")) for n in coercion.FRAGMENT_FIELDS])
    return per_file.groupBy(layout.alias("layout")).agg(F.count(F.lit(1)).alias("files"))


def fragment_area_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per light cell: its fragments' total area against the cell's area."""
    frag = features.typed_fragment_keys(common.overlay_records(_tables(spark, tables_dir))).where(
        F.col("nl_part").isNotNull() & F.col("nl_obs").isNotNull()
    )
    agg = frag.groupBy("nl_part", "nl_obs").agg(
        F.count(F.lit(1)).alias("fragments"),
        F.sum("int_area").alias("covered"),
        F.max("nl_area").alias("cell_area"),
    )
    return agg.withColumn("share", ieee_divide(F.col("covered"), F.col("cell_area")))


def late_tile_deliveries(spark: SparkSession, tables_dir: str, cutoff: str = "2017-05-01 00:00:00") -> DataFrame:
    """Input CSV tiles modified after ``cutoff``, with their tile id and data line count."""
    t = _tables(spark, tables_dir)
    lay = t.layout
    path = F.col("path")
    source = F.when(is_input_csv(path, lay.light), F.lit("light")).when(is_input_csv(path, lay.pop), F.lit("pop"))
    # listings may store wall-clock times without a zone; read them in the session zone
    late = (
        t.folder_files().select("path", source.alias("source"), F.col("modified").cast("timestamp").alias("modified"))
        .where(F.col("source").isNotNull() & (F.col("modified") > F.to_timestamp(F.lit(cutoff))))
    )
    counts = (
        _input_lines(t).where(F.col("line_no") > 1).withColumnRenamed("src_file", "path")
        .join(bounded_broadcast(late.select("path")), "path", "left_semi")
        .groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    )
    return late.join(counts, "path", "left").select(
        "path", "source", tile_id(F.col("path")).alias("part"), "modified",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
    )


# Columns a tile must have for the ratios to be computed.
REQUIRED_LIGHT = ("obs",) + tuple(light for _, light, _ in RATIO_SPECS)
REQUIRED_POP = ("obs",) + tuple(dict.fromkeys(pop for _, _, pop in RATIO_SPECS))


def checked_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``lines`` with the ``reason`` why a data line cannot be read as a cell: NULL if it can, and on line 1.

    The first of 'field_count', 'bad_obs' and 'bad_number' counts.  Empty measure
    fields are valid.  ``headers`` are the files' ``header_layouts``.
    """
    data = lines.withColumn("_f", csv_tiles.split_fields(F.col("line"))).join(headers, "src_file", "left")
    obs_text = F.when(F.col("_obs") > 0, F.try_element_at(F.col("_f"), F.col("_obs")))
    bad_number = csv_tiles.has_odd_field(F.col("line")) & F.exists(
        F.transform(
            F.col("_f"),
            lambda v, i: (i + 1 != F.col("_obs")) & (F.trim(v) != "") & coercion.typed_number(v, "double").isNull(),
        ),
        lambda b: b,
    )
    reason = (
        F.when(F.size("_f") != F.col("_n"), F.lit("field_count"))
        .when(coercion.typed_number(obs_text, "int").isNull(), F.lit("bad_obs"))
        .when(bad_number, F.lit("bad_number"))
    )
    in_file = (F.col("line_no") > 1) & F.col("_n").isNotNull()
    return data.select("src_file", "line_no", "line", F.when(in_file, reason).alias("reason"))


def header_layouts(lines: DataFrame, required) -> DataFrame:
    """For each file: its header's number of fields, the place of ``obs`` in it, and whether it has all ``required`` columns."""
    return lines.where(F.col("line_no") == 1).select(
        "src_file", csv_tiles.split_fields(F.col("line")).alias("_h")
    ).select(
        "src_file",
        F.size("_h").alias("_n"),
        F.array_position("_h", F.lit("obs")).cast("int").alias("_obs"),
        F.forall(F.array(*[F.lit(r) for r in required]), lambda r: F.array_contains(F.col("_h"), r)).alias("_complete"),
    )


def line_failures(lines: DataFrame, required) -> DataFrame:
    """``src_file, line_no, line, reason`` for every line of ``lines`` that cannot be read as a cell.

    Data lines fail as in ``checked_lines``; a header lacking a required column
    adds a 'missing_column' row on line 1.
    """
    headers = header_layouts(lines, required)
    failing_data = checked_lines(lines.where(F.col("line_no") > 1), bounded_broadcast(headers)).where(F.col("reason").isNotNull())
    failing_headers = (
        lines.where(F.col("line_no") == 1).join(headers.where(~F.col("_complete")).select("src_file"), "src_file")
        .select("src_file", "line_no", "line", F.lit("missing_column").alias("reason"))
    )
    return failing_data.unionByName(failing_headers)


def readable_lines(lines: DataFrame, required) -> DataFrame:
    """``lines`` without the data lines that ``line_failures`` lists, each told by itself."""
    headers = bounded_broadcast(header_layouts(lines, required).dropDuplicates(["src_file"]))
    return checked_lines(lines, headers).where(F.col("reason").isNull()).drop("reason")


def csv_tile_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validate every line of both folders' tiles; quarantine failures, keep valid lines as cells.

    Writes ``quarantine`` (failing lines with their reason) and the two cell
    tables built from the remaining lines under ``output``; returns the
    failures.  A file that lacks a measure keeps its valid lines, with NULL
    there.
    """
    t = _tables(spark, tables_dir)
    lay = t.layout
    out = common.output_location(spark, "csv_tile_validation", output).rstrip("/")
    inputs = (
        (t.light_lines().where(is_input_csv(F.col("src_file"), lay.light)), REQUIRED_LIGHT, csv_tiles.LIGHT_COLUMNS, "light_cells"),
        (t.pop_lines().where(is_input_csv(F.col("src_file"), lay.pop)), REQUIRED_POP, csv_tiles.POP_COLUMNS, "pop_cells"),
    )
    failures = None
    for lines, required, columns, name in inputs:
        failed = line_failures(lines, required)
        failures = failed if failures is None else failures.unionByName(failed)
        csv_tiles.parse_cells(readable_lines(lines, required), columns, folder_label=name).write.mode("errorifexists").partitionBy("part").parquet(f"{out}/{name}")
    failures.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.schema(failures.schema).parquet(f"{out}/quarantine").select("src_file", "line_no", "reason")


def _reference_sql():
    from gridlight.plans import sql_views as v

    return {
        "UNMATCHED_FRAGMENTS_SQL": f"""WITH {v.TYPED_FRAGMENTS_SQL},
{v.LIGHT_CELLS_SQL},
{v.POP_CELLS_SQL}
SELECT src_file, record_no,
  CASE WHEN nl_obs IS NULL OR nl_part IS NULL OR pop_obs IS NULL OR pop_part IS NULL THEN 'null_id'
       WHEN NOT EXISTS (SELECT 1 FROM pop p WHERE p.obs = f.pop_obs AND p.part = f.pop_part) THEN 'no_population_cell'
       WHEN NOT EXISTS (SELECT 1 FROM light n WHERE n.obs = f.nl_obs AND n.part = f.nl_part) THEN 'no_light_cell'
  END AS reason
FROM frag f WHERE reason IS NOT NULL""",
        "DUPLICATE_CELL_KEYS_SQL": f"""WITH {v.LIGHT_CELLS_SQL},
{v.POP_CELLS_SQL}
SELECT source, part, obs, count(*) AS lines FROM (
  SELECT 'light' AS source, part, obs FROM light UNION ALL SELECT 'pop', part, obs FROM pop)
WHERE obs IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""",
        "FRAGMENT_AREA_CLOSURE_SQL": f"""WITH {v.TYPED_FRAGMENTS_SQL}
SELECT nl_part, nl_obs, count(*) AS fragments, sum(int_area) AS covered, max(nl_area) AS cell_area,
  sum(int_area) / max(nl_area) AS share
FROM frag WHERE nl_part IS NOT NULL AND nl_obs IS NOT NULL GROUP BY ALL""",
        "TILE_COVERAGE_SQL": f"""WITH {v.TYPED_FRAGMENTS_SQL},
{v.LIGHT_CELLS_SQL},
s AS (SELECT DISTINCT part, obs FROM light WHERE obs IS NOT NULL),
u AS (SELECT CAST(nl_part AS BIGINT) AS part, nl_obs AS obs, count(*) AS n FROM frag
      WHERE nl_part IS NOT NULL AND nl_obs IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.part, u.part) AS part, count(s.obs) AS stat_cells, count(u.obs) AS used_cells,
  count(CASE WHEN s.obs IS NOT NULL AND u.obs IS NOT NULL THEN 1 END) AS matched_cells,
  coalesce(sum(u.n), 0)::BIGINT AS fragments,
  coalesce(sum(CASE WHEN s.obs IS NOT NULL THEN u.n END), 0)::BIGINT AS matched_fragments
FROM s FULL JOIN u ON s.part = u.part AND s.obs = u.obs GROUP BY 1""",
        "CSV_HEADER_VARIANTS_SQL": f"""SELECT source, header, count(*) AS files FROM (
  SELECT 'light' AS source, regexp_replace(line, '\\r$', '') AS header FROM light_lines
  WHERE line_no = 1 AND regexp_full_match(src_file, '{v.LIGHT}/[^/]+\\.csv')
  UNION ALL
  SELECT 'pop', regexp_replace(line, '\\r$', '') FROM pop_lines
  WHERE line_no = 1 AND regexp_full_match(src_file, '{v.POP}/[^/]+\\.csv'))
GROUP BY ALL""",
        "STRAY_INPUT_FILES_SQL": f"""SELECT path, folder FROM (
  SELECT path, CASE WHEN starts_with(path, '{v.OVERLAY}/') THEN '{v.OVERLAY}'
    WHEN starts_with(path, '{v.LIGHT}/') THEN '{v.LIGHT}' WHEN starts_with(path, '{v.POP}/') THEN '{v.POP}' END AS folder
  FROM folder_files)
WHERE folder IS NOT NULL AND NOT (
  (folder = '{v.OVERLAY}' AND regexp_full_match(path, '{v.OVERLAY}/[^/]+\\.(shp|shx|dbf|prj|cpg)'))
  OR (folder <> '{v.OVERLAY}' AND regexp_full_match(path, folder || '/[^/]+\\.csv')))""",
    }


_SQL = _reference_sql()
UNMATCHED_FRAGMENTS_SQL = _SQL["UNMATCHED_FRAGMENTS_SQL"]
DUPLICATE_CELL_KEYS_SQL = _SQL["DUPLICATE_CELL_KEYS_SQL"]
FRAGMENT_AREA_CLOSURE_SQL = _SQL["FRAGMENT_AREA_CLOSURE_SQL"]
TILE_COVERAGE_SQL = _SQL["TILE_COVERAGE_SQL"]
CSV_HEADER_VARIANTS_SQL = _SQL["CSV_HEADER_VARIANTS_SQL"]
STRAY_INPUT_FILES_SQL = _SQL["STRAY_INPUT_FILES_SQL"]


def _more_reference_sql():
    from gridlight.plans import sql_views as v

    attrs = "nl_obs, pop_area, pop_part, int_area, nl_area, nl_part, pop_obs, FID_light, FID_pop, Shape_Leng, Shape_Area"
    overlay = f"regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')"
    dtype = ("CASE WHEN field_type = 'F' OR (field_type = 'N' AND decimals > 0) THEN 'double' "
             "WHEN field_type = 'N' AND width < 10 THEN 'int' WHEN field_type = 'N' THEN 'long' ELSE 'string' END")
    fields = ("nl_obs", "pop_area", "pop_part", "int_area", "nl_area", "nl_part", "pop_obs")
    layout = " || ',' || ".join(f"coalesce(max(ty) FILTER (WHERE field_name = '{n}'), 'absent')" for n in fields)
    checks = []
    for n in ("nl_obs", "nl_part", "pop_obs", "pop_part", "int_area", "nl_area", "pop_area"):
        blank = f"({n} IS NULL OR trim({n}) = '')"
        typed = v._id(n) if n.endswith(("obs", "part")) else f"TRY_CAST(trim({n}) AS DOUBLE)"
        checks.append(f"SELECT src_file, '{n}' AS field, {blank} AS blank, (NOT {blank} AND {typed} IS NULL) AS invalid FROM centroids WHERE {overlay}")
    return {
        "DUPLICATE_FRAGMENTS_SQL": f"""WITH {v.CENTROID_RECORDS_SQL}
SELECT src_file, min(record_no) AS first_record, count(*) AS copies FROM centroids WHERE {overlay}
GROUP BY src_file, shape_type, rings, {attrs} HAVING count(*) >= 2""",
        "DBF_LAYOUT_VARIANTS_SQL": f"""WITH t AS (SELECT src_file, field_name, {dtype} AS ty FROM dbf_fields),
f AS (SELECT src_file, {layout} AS layout FROM t GROUP BY src_file)
SELECT layout, count(*) AS files FROM f GROUP BY layout""",
        "COERCION_REPORT_SQL": f"""WITH {v.CENTROID_RECORDS_SQL},
c AS ({' UNION ALL '.join(checks)}),
files AS (SELECT DISTINCT src_file FROM fragments WHERE regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')),
fields AS (SELECT unnest(['nl_obs', 'nl_part', 'pop_obs', 'pop_part', 'int_area', 'nl_area', 'pop_area']) AS field)
SELECT src_file, field, count(c.blank) AS records, count(*) FILTER (WHERE c.blank) AS blank,
  count(*) FILTER (WHERE c.invalid) AS invalid FROM files CROSS JOIN fields LEFT JOIN c USING (src_file, field) GROUP BY ALL""",
        "UNUSED_CELLS_SQL": f"""WITH {v.TYPED_FRAGMENTS_SQL},
{v.LIGHT_CELLS_SQL},
{v.POP_CELLS_SQL},
cells AS (SELECT 'light' AS source, part, obs FROM light UNION ALL SELECT 'pop', part, obs FROM pop),
refs AS (SELECT 'light' AS source, nl_part AS part, nl_obs AS obs FROM frag UNION ALL SELECT 'pop', pop_part, pop_obs FROM frag)
SELECT source, part, obs, count(*) AS lines FROM cells c WHERE obs IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM refs r WHERE r.source = c.source AND r.part = c.part AND r.obs = c.obs)
GROUP BY ALL""",
        "LATE_TILE_DELIVERIES_SQL": f"""WITH files AS (
  SELECT path, CASE WHEN regexp_full_match(path, '{v.LIGHT}/[^/]+\\.csv') THEN 'light'
    WHEN regexp_full_match(path, '{v.POP}/[^/]+\\.csv') THEN 'pop' END AS source, modified FROM folder_files),
n AS (SELECT src_file AS path, count(*) AS lines FROM (SELECT src_file, line_no FROM light_lines UNION ALL SELECT src_file, line_no FROM pop_lines)
      WHERE line_no > 1 GROUP BY 1)
SELECT path, source, CAST(regexp_extract(path, '(\\d+)\\.csv$', 1) AS BIGINT) AS part, modified, coalesce(lines, 0) AS lines
FROM files LEFT JOIN n USING (path) WHERE source IS NOT NULL AND modified > TIMESTAMP '2017-05-01 00:00:00'""",
    }


_SQL = _more_reference_sql()
DUPLICATE_FRAGMENTS_SQL = _SQL["DUPLICATE_FRAGMENTS_SQL"]
DBF_LAYOUT_VARIANTS_SQL = _SQL["DBF_LAYOUT_VARIANTS_SQL"]
COERCION_REPORT_SQL = _SQL["COERCION_REPORT_SQL"]
UNUSED_CELLS_SQL = _SQL["UNUSED_CELLS_SQL"]
LATE_TILE_DELIVERIES_SQL = _SQL["LATE_TILE_DELIVERIES_SQL"]


def _shape_reference_sql():
    from gridlight.plans import sql_views as v

    overlay = f"regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')"
    ring_area = ("list_sum(list_transform(range(1, len(r)), lambda i: r[i].x * r[i + 1].y - r[i + 1].x * r[i].y)) / 2")
    return {
        "SHAPE_QUALITY_REPORT_SQL": f"""WITH {v.CENTROID_RECORDS_SQL},
pts AS (SELECT src_file, record_no, deleted, shape_type, rings,
  coalesce(list_sum(list_transform(rings, lambda r: len(r))), 0) AS points FROM fragments)
SELECT t.src_file, count(*) AS records, count(*) FILTER (WHERE t.deleted) AS deleted,
  count(*) FILTER (WHERE NOT t.deleted AND t.points = 0) AS null_shapes,
  count(c.record_no) AS polygons,
  count(*) FILTER (WHERE c.record_no IS NOT NULL AND c.a2 = 0) AS zero_area,
  count(*) FILTER (WHERE c.record_no IS NOT NULL AND len(t.rings) >= 2) AS multi_ring,
  CAST(max(CASE WHEN c.record_no IS NOT NULL THEN t.points END) AS INTEGER) AS max_points
FROM pts t LEFT JOIN centroids c ON c.src_file = t.src_file AND c.record_no = t.record_no
GROUP BY t.src_file""",
        "RING_VALIDATION_SQL": f"""WITH {v.CENTROID_RECORDS_SQL},
r AS (SELECT src_file, record_no,
  CAST(coalesce(list_sum(list_transform(rings, lambda r: CASE WHEN len(r) > 0 AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y) THEN 1 ELSE 0 END)), 0) AS INTEGER) AS open_rings,
  CAST(coalesce(list_sum(list_transform(rings, lambda r: CASE WHEN len(r) < 4 THEN 1 ELSE 0 END)), 0) AS INTEGER) AS short_rings,
  list_transform(rings, lambda r: coalesce({ring_area}, 0.0)) AS areas
  FROM centroids WHERE {overlay})
SELECT src_file, record_no, open_rings, short_rings, coalesce(areas[1] > 0, false) AS ccw_first,
  -coalesce(list_sum(areas), 0.0) AS total_area
FROM r WHERE open_rings > 0 OR short_rings > 0 OR coalesce(areas[1] > 0, false) OR -coalesce(list_sum(areas), 0.0) <= 0""",
        "CENTROID_OUTSIDE_POLYGON_SQL": f"""WITH {v.CENTROID_RECORDS_SQL},
t AS (SELECT src_file, record_no, x, y, edges, x - ox AS tx, y - oy AS ty FROM centroids WHERE {overlay}),
k AS (SELECT src_file, record_no, x, y,
  list_sum(list_transform(edges, lambda e: CASE WHEN (e.py > ty) <> (e.qy > ty)
    AND tx < (e.qx - e.px) * (ty - e.py) / (e.qy - e.py) + e.px THEN 1 ELSE 0 END)) AS crossings,
  list_bool_or(list_transform(edges, lambda e: (e.qx - e.px) * (ty - e.py) - (e.qy - e.py) * (tx - e.px) = 0
    AND tx BETWEEN least(e.px, e.qx) AND greatest(e.px, e.qx)
    AND ty BETWEEN least(e.py, e.qy) AND greatest(e.py, e.qy))) AS on_edge
  FROM t)
SELECT src_file, record_no, x, y FROM k WHERE crossings % 2 = 0 AND NOT coalesce(on_edge, false)""",
    }


_SQL = _shape_reference_sql()
SHAPE_QUALITY_REPORT_SQL = _SQL["SHAPE_QUALITY_REPORT_SQL"]
RING_VALIDATION_SQL = _SQL["RING_VALIDATION_SQL"]
CENTROID_OUTSIDE_POLYGON_SQL = _SQL["CENTROID_OUTSIDE_POLYGON_SQL"]


def _validation_reference_sql():
    from gridlight.plans import sql_views as v

    def folder(table, path):
        return f"""SELECT src_file, line_no, line, f, h FROM (
    SELECT l.src_file, l.line_no, l.line, string_split(regexp_replace(l.line, '\\r$', ''), ',') AS f, hh.h
    FROM {table} l JOIN (
      SELECT src_file, string_split(regexp_replace(line, '\\r$', ''), ',') AS h FROM {table}
      WHERE line_no = 1 AND regexp_full_match(src_file, '{path}/[^/]+\\.csv')) hh USING (src_file)
    WHERE regexp_full_match(l.src_file, '{path}/[^/]+\\.csv'))"""

    def checks(table, path, required):
        req = "[" + ", ".join(f"'{r}'" for r in required) + "]"
        return f"""(WITH x AS ({folder(table, path)})
  SELECT src_file, line_no,
    CASE WHEN len(f) <> len(h) THEN 'field_count'
         WHEN TRY_CAST(trim(f[list_position(h, 'obs')]) AS INTEGER) IS NULL THEN 'bad_obs'
         WHEN len(list_filter(list_transform(range(1, len(f) + 1), lambda i: CASE WHEN i <> coalesce(list_position(h, 'obs'), 0)
              AND trim(f[i]) <> '' AND TRY_CAST(trim(f[i]) AS DOUBLE) IS NULL THEN 1 END), lambda z: z IS NOT NULL)) > 0 THEN 'bad_number'
    END AS reason
  FROM x WHERE line_no > 1
  UNION ALL
  SELECT src_file, 1, 'missing_column' FROM x WHERE line_no = 1
    AND NOT list_bool_and(list_transform({req}, lambda r: list_contains(h, r))))"""

    light = checks("light_lines", v.LIGHT, REQUIRED_LIGHT)
    pop = checks("pop_lines", v.POP, REQUIRED_POP)
    return f"SELECT src_file, line_no, reason FROM ({light} UNION ALL {pop}) WHERE reason IS NOT NULL"


# Reference SQL (DuckDB) of the lines the validation sets aside.
CSV_TILE_VALIDATION_SQL = _validation_reference_sql()
