"""Jobs over single inputs and single steps of the light-population job.

Each function takes ``(spark, tables_dir)`` plus optional parameters and
returns a DataFrame; the building blocks live in ``gridlight.sources``,
``gridlight.functions`` and ``gridlight.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions import coercion
from gridlight.functions.geometry import geojson_point
from gridlight.functions.ratios import area_weighted_ratio
from gridlight.operators import joins
from gridlight.operators.columns import drop_by_pattern
from gridlight.operators.stamping import stamp_lines, write_stamped
from gridlight.plans import common
from gridlight.sinks.documents import commit_version, current_version, new_version_path, read_documents, write_documents
from gridlight.sources import csv_tiles, features
from gridlight.sources.files import is_input_csv, tile_ids, tile_manifest as manifest
from gridlight.tables import InputTables


def _tables(spark: SparkSession, tables_dir: str) -> InputTables:
    return common.open_tables(spark, tables_dir)


def tile_manifest(spark: SparkSession, tables_dir: str, folder: str | None = None, pattern: str = r".+\.csv$") -> DataFrame:
    """Files of one input folder that the jobs read: direct children whose whole path matches."""
    t = _tables(spark, tables_dir)
    return manifest(t.folder_files(), folder or t.layout.light, pattern)


def tile_id_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, part`` of every input CSV file of the light and population folders."""
    t = _tables(spark, tables_dir)
    return tile_ids(t.folder_files(), [t.layout.light, t.layout.pop])


def csv_tile_scan(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Typed cells of one light tile; by default the first input file in path order."""
    t = _tables(spark, tables_dir)
    lines = t.light_lines()
    if path is None:
        first = (
            lines.where((F.col("line_no") == 1) & is_input_csv(F.col("src_file"), t.layout.light))
            .agg(F.min("src_file").alias("p")).first()
        )
        if first is None or first["p"] is None:
            raise ValueError(f"no input CSV file in {t.layout.light}")
        path = first["p"]
    return csv_tiles.read_tile(lines, path, csv_tiles.LIGHT_COLUMNS)


def csv_tiles_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cells of every light tile, aligned by column name."""
    return common.light_cells(_tables(spark, tables_dir))


def union_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cells of every population tile, combined by column name, every row kept."""
    return common.pop_cells(_tables(spark, tables_dir))


def shapefile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live overlay record with its shape, attribute text and declared attribute types."""
    t = _tables(spark, tables_dir)
    return features.features(common.overlay_records(t), t.dbf_fields())


def shapefile_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon features as GeoJSON centroid points beside their attributes."""
    return features.points(common.overlay_records(_tables(spark, tables_dir)))


def fragment_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fragments: centroid point and the seven attributes."""
    return common.fragments(_tables(spark, tables_dir))


def polygon_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon records (types 5, 15, 25) that are not deleted."""
    rec = common.overlay_records(_tables(spark, tables_dir))
    return features.polygon_records(rec).select("src_file", "record_no", "shape_type")


def fragment_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven fragment attributes of each polygon record, typed."""
    return features.typed_records(common.overlay_records(_tables(spark, tables_dir)))


def polygon_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-weighted centroid of each polygon record with a point."""
    rec = features.with_centroid(common.overlay_records(_tables(spark, tables_dir)))
    return rec.select("src_file", "record_no", F.col("_c.x").alias("x"), F.col("_c.y").alias("y"))


def geojson_point_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each polygon record's centroid as a GeoJSON point."""
    rec = features.with_centroid(common.overlay_records(_tables(spark, tables_dir)))
    return rec.select("src_file", "record_no", geojson_point(F.col("_c.x"), F.col("_c.y")).alias("geometry"))


def merge_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid point followed by every attribute as its own text column, unchanged."""
    rec = common.overlay_records(_tables(spark, tables_dir))
    attrs = features.attribute_columns(rec)
    c = features.with_centroid(rec)
    return c.select(
        "src_file", "record_no",
        geojson_point(F.col("_c.x"), F.col("_c.y")).alias("geometry"),
        *[F.col(a) for a in attrs],
    )


def coerce_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three area attributes of each polygon record as doubles (0.0 if not a number)."""
    rec = features.polygon_records(common.overlay_records(_tables(spark, tables_dir)))
    return rec.select(
        "src_file", "record_no",
        *[coercion.coerce_measure(F.col(n).cast("string")).alias(n) for n in ("int_area", "nl_area", "pop_area")],
    )


def coerce_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four id attributes of each polygon record as ints (NULL unless a whole int)."""
    rec = features.polygon_records(common.overlay_records(_tables(spark, tables_dir)))
    return rec.select(
        "src_file", "record_no",
        *[coercion.coerce_id(F.col(n).cast("string")).alias(n) for n in ("nl_obs", "nl_part", "pop_obs", "pop_part")],
    )


def drop_light_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The light cell table without its ``F.+`` measure columns: cell keys only."""
    return drop_by_pattern(common.light_cells(_tables(spark, tables_dir)), "F.+")


def join_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fragment with the population cell it lies in (inner join on obs and tile)."""
    t = _tables(spark, tables_dir)
    return joins.join_population(common.fragments(t), common.pop_cells(t))


def join_nightlight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fragment with the night-light cell it lies in (inner join on obs and tile)."""
    t = _tables(spark, tables_dir)
    return joins.join_nightlight(common.fragments(t), common.light_cells(t))


def star_join_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments joined to both cell tables, every column kept."""
    t = _tables(spark, tables_dir)
    return joins.star_join(common.fragments(t), common.pop_cells(t), common.light_cells(t))


def area_weighted_ratio_rows(
    spark: SparkSession,
    tables_dir: str,
    light: str = "F101992_sum",
    pop: str = "90ag_sum",
    formula: str = "as_written",
) -> DataFrame:
    """One ratio per joined fragment for the chosen light and population measures."""
    from gridlight.plans.etl import joined_cells

    t = _tables(spark, tables_dir)
    frag = common.fragments(t).select("nl_obs", "nl_part", "pop_obs", "pop_part", "int_area", "nl_area", "pop_area")
    pop_cells = common.pop_cells(t).select("obs", "part", F.col(f"`{pop}`").alias("pop"))
    light_cells = common.light_cells(t).select("obs", "part", F.col(f"`{light}`").alias("light"))
    joined = joined_cells(frag, pop_cells, light_cells, key_source=common.fragment_keys(t))
    return joined.select(
        "int_area", "nl_area", "pop_area", "light", "pop",
        area_weighted_ratio(F.col("int_area"), F.col("light"), F.col("nl_area"), F.col("pop"), F.col("pop_area"), formula).alias("ratio"),
    )


def stamp_tile_id(spark: SparkSession, tables_dir: str, position: int = 6, output: str | None = None) -> DataFrame:
    """Stamped copies of the light tiles: written as text per tile, returned as lines."""
    t = _tables(spark, tables_dir)
    lines = t.light_lines().where(is_input_csv(F.col("src_file"), t.layout.light))
    stamped = stamp_lines(lines, position)
    write_stamped(stamped, common.output_location(spark, "stamp_tile_id", output))
    return stamped.drop("_digits")


def statistics_tables_write(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write both cell tables as Parquet partitioned by tile id; return the light table read back.

    Each call writes a new version folder under ``output``, marked as complete
    once it holds both tables; the newest complete one holds the current tables.
    """
    t = _tables(spark, tables_dir)
    output = common.output_location(spark, "statistics_tables", output)
    out = new_version_path(output)
    light = common.light_cells(t)
    pop = common.pop_cells(t)
    light_target, pop_target = f"{out}/light_cells", f"{out}/pop_cells"
    for df, target in ((light, light_target), (pop, pop_target)):
        # range on (part, obs): few files per tile, and a hot tile still spreads over tasks
        df.repartitionByRange("part", "obs").write.mode("errorifexists").partitionBy("part").parquet(target)
    commit_version(spark, out)
    return spark.read.schema(light.schema).parquet(f"{current_version(spark, output)}/light_cells").select(*light.columns)


def shapefile_decode(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Records of the stored raw shapefiles; the record and field-descriptor tables are written together, and the former is returned."""
    files = _tables(spark, tables_dir).overlay_files()
    return common.decode_overlay(spark, files, common.output_location(spark, "shapefile_decode", output))["fragments"]


def document_sink(spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "json") -> DataFrame:
    """Write the documents (replacing the target) and return them read back with an explicit schema."""
    from gridlight.plans.etl import documents_from_tables

    docs = documents_from_tables(_tables(spark, tables_dir))
    target = common.output_location(spark, "document_sink", target)
    write_documents(docs, target, fmt)
    return read_documents(spark, target, docs.schema, fmt)


# Reference SQL (DuckDB) for the steps above, over the decoded input tables.
def _reference_sql():
    from gridlight.functions.measures import LIGHT_MEASURES, POP_MEASURES
    from gridlight.plans import sql_views as v

    light_cols = ", ".join(f'"{m}"' for m in LIGHT_MEASURES)
    pop_cols = ", ".join(f'"{m}"' for m in POP_MEASURES)
    polygon = "NOT deleted AND shape_type IN (5, 15, 25)"
    overlay = f"regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')"
    return {
        "CSV_TILES_SCAN_SQL": f"WITH {v.LIGHT_CELLS_SQL}\nSELECT obs, {light_cols}, part FROM light",
        "UNION_TILES_SQL": f"WITH {v.POP_CELLS_SQL}\nSELECT obs, {pop_cols}, part FROM pop",
        "FRAGMENT_SCAN_SQL": f"WITH {v.TYPED_FRAGMENTS_SQL}\nSELECT nl_obs, pop_area, pop_part, int_area, nl_area, nl_part, "
        "{'type': 'Point', 'coordinates': [x, y]} AS geometry, pop_obs FROM frag",
        "POLYGON_CENTROID_SQL": f"WITH {v.CENTROID_RECORDS_SQL}\nSELECT src_file, record_no, x, y FROM centroids WHERE {overlay}",
        "POLYGON_FILTER_SQL": f"SELECT src_file, record_no, shape_type FROM fragments WHERE {polygon} AND {overlay}",
        "COERCE_ID_SQL": f"SELECT src_file, record_no, {v._id('nl_obs')} AS nl_obs, {v._id('nl_part')} AS nl_part, "
        f"{v._id('pop_obs')} AS pop_obs, {v._id('pop_part')} AS pop_part FROM fragments WHERE {polygon} AND {overlay}",
        "COERCE_MEASURE_SQL": f"SELECT src_file, record_no, {v._measure('int_area')} AS int_area, "
        f"{v._measure('nl_area')} AS nl_area, {v._measure('pop_area')} AS pop_area FROM fragments WHERE {polygon} AND {overlay}",
        "TILE_ID_FROM_PATH_SQL": "SELECT path, CAST(regexp_extract(path, '(\\d+)\\.csv$', 1) AS BIGINT) AS part FROM folder_files "
        f"WHERE regexp_full_match(path, '({v.LIGHT}|{v.POP})/[^/]+\\.csv')",
    }


_SQL = _reference_sql()
CSV_TILES_SCAN_SQL = _SQL["CSV_TILES_SCAN_SQL"]
UNION_TILES_SQL = _SQL["UNION_TILES_SQL"]
FRAGMENT_SCAN_SQL = _SQL["FRAGMENT_SCAN_SQL"]
POLYGON_CENTROID_SQL = _SQL["POLYGON_CENTROID_SQL"]
POLYGON_FILTER_SQL = _SQL["POLYGON_FILTER_SQL"]
COERCE_ID_SQL = _SQL["COERCE_ID_SQL"]
COERCE_MEASURE_SQL = _SQL["COERCE_MEASURE_SQL"]
TILE_ID_FROM_PATH_SQL = _SQL["TILE_ID_FROM_PATH_SQL"]


def _more_reference_sql():
    from gridlight.plans import sql_views as v

    polygon = "NOT deleted AND shape_type IN (5, 15, 25)"
    overlay = f"regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')"
    return {
        "TILE_MANIFEST_SQL": f"SELECT path FROM folder_files WHERE regexp_full_match(path, '{v.LIGHT}/[^/]+') "
        "AND regexp_full_match(path, '.+\\.csv')",
        "DROP_BY_PATTERN_SQL": f"WITH {v.LIGHT_CELLS_SQL}\nSELECT obs, part FROM light",
        "FRAGMENT_PROJECTION_SQL": f"SELECT src_file, record_no, {v._id('nl_obs')} AS nl_obs, {v._measure('pop_area')} AS pop_area, "
        f"{v._id('pop_part')} AS pop_part, {v._measure('int_area')} AS int_area, {v._measure('nl_area')} AS nl_area, "
        f"{v._id('nl_part')} AS nl_part, {v._id('pop_obs')} AS pop_obs FROM fragments WHERE {polygon} AND {overlay}",
        "AREA_WEIGHTED_RATIO_SQL": f"""{v.ALL_VIEWS_SQL}
SELECT f.int_area, f.nl_area, f.pop_area, n."F101992_sum" AS light, p."90ag_sum" AS pop,
  ((((n."F101992_sum" * f.int_area) / f.nl_area) / p."90ag_sum") * f.int_area) / f.pop_area AS ratio
FROM frag f JOIN pop p ON p.obs = f.pop_obs AND p.part = f.pop_part
JOIN light n ON n.obs = f.nl_obs AND n.part = f.nl_part""",
        "GEOJSON_POINT_SQL": f"WITH {v.CENTROID_RECORDS_SQL}\nSELECT src_file, record_no, "
        "{'type': 'Point', 'coordinates': [x, y]} AS geometry FROM centroids WHERE " + overlay,
    }


_SQL = _more_reference_sql()
TILE_MANIFEST_SQL = _SQL["TILE_MANIFEST_SQL"]
DROP_BY_PATTERN_SQL = _SQL["DROP_BY_PATTERN_SQL"]
FRAGMENT_PROJECTION_SQL = _SQL["FRAGMENT_PROJECTION_SQL"]
AREA_WEIGHTED_RATIO_SQL = _SQL["AREA_WEIGHTED_RATIO_SQL"]
GEOJSON_POINT_SQL = _SQL["GEOJSON_POINT_SQL"]


def _join_reference_sql():
    from gridlight.functions.measures import LIGHT_MEASURES, POP_MEASURES
    from gridlight.plans import sql_views as v

    frag = ("f.nl_obs, f.pop_area, f.pop_part, f.int_area, f.nl_area, f.nl_part, "
            "{'type': 'Point', 'coordinates': [f.x, f.y]} AS geometry, f.pop_obs")
    pop = "p.obs, " + ", ".join(f'p."{m}"' for m in POP_MEASURES) + ", p.part"
    light = "n.obs, " + ", ".join(f'n."{m}"' for m in LIGHT_MEASURES) + ", n.part"
    on_pop = "JOIN pop p ON p.obs = f.pop_obs AND p.part = f.pop_part"
    on_light = "JOIN light n ON n.obs = f.nl_obs AND n.part = f.nl_part"
    first_file = (
        "(SELECT * FROM light_lines WHERE src_file = (SELECT min(src_file) FROM light_lines "
        f"WHERE line_no = 1 AND regexp_full_match(src_file, '{v.LIGHT}/[^/]+\\.csv')))"
    )
    one_tile = v._cells("light", first_file, v.LIGHT, LIGHT_MEASURES)
    light_cols = ", ".join(f'"{m}"' for m in LIGHT_MEASURES)
    attrs = "nl_obs, pop_area, pop_part, int_area, nl_area, nl_part, pop_obs, FID_light, FID_pop, Shape_Leng, Shape_Area"
    named = lambda cols, view, kind: cols.replace(f"{view}.obs", f"{view}.obs AS {kind}_cell_obs").replace(f"{view}.part", f"{view}.part AS {kind}_cell_part")
    return {
        "JOIN_POPULATION_SQL": f"{v.ALL_VIEWS_SQL}\nSELECT {frag}, {pop} FROM frag f {on_pop}",
        "JOIN_NIGHTLIGHT_SQL": f"{v.ALL_VIEWS_SQL}\nSELECT {frag}, {light} FROM frag f {on_light}",
        "STAR_JOIN_VIEWS_SQL": f"{v.ALL_VIEWS_SQL}\nSELECT {frag}, {named(pop, 'p', 'pop')}, {named(light, 'n', 'nl')} FROM frag f {on_pop} {on_light}",
        "CSV_TILE_SCAN_SQL": f"WITH {one_tile}\nSELECT obs, {light_cols}, part FROM light",
        "MERGE_ATTRIBUTES_SQL": f"WITH {v.CENTROID_RECORDS_SQL}\nSELECT src_file, record_no, "
        "{'type': 'Point', 'coordinates': [x, y]} AS geometry, " + attrs + " FROM centroids WHERE "
        f"regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')",
    }


_SQL = _join_reference_sql()
JOIN_POPULATION_SQL = _SQL["JOIN_POPULATION_SQL"]
JOIN_NIGHTLIGHT_SQL = _SQL["JOIN_NIGHTLIGHT_SQL"]
STAR_JOIN_VIEWS_SQL = _SQL["STAR_JOIN_VIEWS_SQL"]
CSV_TILE_SCAN_SQL = _SQL["CSV_TILE_SCAN_SQL"]
MERGE_ATTRIBUTES_SQL = _SQL["MERGE_ATTRIBUTES_SQL"]


def _feature_reference_sql():
    from gridlight.plans import sql_views as v

    overlay = f"regexp_full_match(src_file, '{v.OVERLAY}/[^/]+\\.shp')"
    names = ("nl_obs", "pop_area", "pop_part", "int_area", "nl_area", "nl_part", "pop_obs",
             "FID_light", "FID_pop", "Shape_Leng", "Shape_Area")
    attrs = "MAP {" + ", ".join(f"'{n}': CASE WHEN trim({n}) <> '' THEN {n} END" for n in names) + "}"
    dtype = ("CASE WHEN field_type = 'F' OR (field_type = 'N' AND decimals > 0) THEN 'double' "
             "WHEN field_type = 'N' AND width < 10 THEN 'int' WHEN field_type = 'N' THEN 'long' ELSE 'string' END")
    return {
        "SHAPEFILE_POINTS_SQL": f"WITH {v.CENTROID_RECORDS_SQL}\nSELECT src_file AS path, record_no AS record, "
        "{'type': 'Point', 'coordinates': [x, y]} AS geometry, " + attrs + f" AS attrs FROM centroids WHERE {overlay}",
        "SHAPEFILE_FEATURES_SQL": f"""WITH types AS (
  SELECT src_file, map_from_entries(list({{'k': field_name, 'v': {dtype}}} ORDER BY field_no)) AS attr_types
  FROM dbf_fields GROUP BY src_file)
SELECT src_file AS path, record_no AS record, shape_type, rings, {attrs} AS attrs, attr_types
FROM fragments JOIN types USING (src_file) WHERE NOT deleted AND {overlay}""",
        "STAMP_TILE_ID_SQL": f"""SELECT src_file, line_no,
  array_to_string(list_transform(range(1, greatest(len(f), 6) + 1),
    lambda i: CASE WHEN i = 6 THEN d ELSE coalesce(f[i], '') END), ',') AS line
FROM (SELECT src_file, line_no, string_split(line, ',') AS f,
        regexp_extract(src_file, '(\\d+)\\.csv$', 1) AS d
      FROM light_lines WHERE regexp_full_match(src_file, '{v.LIGHT}/[^/]+\\.csv'))
WHERE d <> ''""",
    }


_SQL = _feature_reference_sql()
SHAPEFILE_POINTS_SQL = _SQL["SHAPEFILE_POINTS_SQL"]
SHAPEFILE_FEATURES_SQL = _SQL["SHAPEFILE_FEATURES_SQL"]
STAMP_TILE_ID_SQL = _SQL["STAMP_TILE_ID_SQL"]


def add_ratios_rows(spark: SparkSession, tables_dir: str, formula: str = "as_written") -> DataFrame:
    """Joined fragments and cells with the seven ratios added, every measure kept."""
    from gridlight.functions.ratios import add_ratios
    from gridlight.plans.etl import joined_cells

    t = _tables(spark, tables_dir)
    joined = joined_cells(common.fragments(t), common.pop_cells(t), common.light_cells(t), key_source=common.fragment_keys(t))
    return add_ratios(joined, formula=formula)


def drop_join_keys_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star join of fragments and both cell tables without either copy of ``obs`` and ``part``."""
    from gridlight.operators.columns import drop_join_keys

    t = _tables(spark, tables_dir)
    with_pop = drop_join_keys(joins.join_population(common.fragments(t), common.pop_cells(t)))
    return drop_join_keys(joins.join_nightlight(with_pop, common.light_cells(t)))


def _ratio_reference_sql():
    from gridlight.functions.measures import LIGHT_MEASURES, POP_MEASURES
    from gridlight.functions.ratios import RATIO_SPECS
    from gridlight.plans import sql_views as v

    frag = ("f.nl_obs, f.pop_area, f.pop_part, f.int_area, f.nl_area, f.nl_part, "
            "{'type': 'Point', 'coordinates': [f.x, f.y]} AS geometry, f.pop_obs")
    measures = ", ".join(f'p."{m}"' for m in POP_MEASURES) + ", " + ", ".join(f'n."{m}"' for m in LIGHT_MEASURES)
    ratios = ", ".join(
        f'((((n."{lc}" * f.int_area) / f.nl_area) / p."{pc}") * f.int_area) / f.pop_area AS {out}'
        for out, lc, pc in RATIO_SPECS
    )
    joins = ("FROM frag f JOIN pop p ON p.obs = f.pop_obs AND p.part = f.pop_part "
             "JOIN light n ON n.obs = f.nl_obs AND n.part = f.nl_part")
    return {
        "ADD_RATIOS_SQL": f"{v.ALL_VIEWS_SQL}\nSELECT {frag}, {measures}, {ratios} {joins}",
        "DROP_JOIN_KEYS_SQL": f"{v.ALL_VIEWS_SQL}\nSELECT {frag}, {measures} {joins}",
    }


_SQL = _ratio_reference_sql()
ADD_RATIOS_SQL = _SQL["ADD_RATIOS_SQL"]
DROP_JOIN_KEYS_SQL = _SQL["DROP_JOIN_KEYS_SQL"]
