"""Shared pieces of the jobs: typed inputs and scratch output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.session import checkpoint_dir
from gridlight.sinks.documents import commit_version, current_version, new_version_path
from gridlight.sources import csv_tiles, features, shapefiles
from gridlight.sources.files import full_path, is_direct_child
from gridlight.tables import DEFAULT_LAYOUT, InputLayout, InputTables


def output_location(spark: SparkSession, name: str, output: str | None = None) -> str:
    """``output`` if given, else a fresh folder for ``name`` under the shared checkpoint folder."""
    if output:
        return output
    return f"{checkpoint_dir(spark).rstrip('/')}/gridlight-output/{name}-{uuid.uuid4().hex[:12]}"


def overlay_records(tables: InputTables) -> DataFrame:
    """Records of the overlay shapefiles read by the jobs (``*.shp`` directly in the folder)."""
    rec = tables.fragments()
    return rec.where(is_direct_child(F.col("src_file"), tables.layout.overlay) & F.col("src_file").endswith(".shp"))


def light_cells(
    tables: InputTables, positional: bool = False, file_count: int | None = None, tile: int | None = None, all_columns: bool = False
) -> DataFrame:
    """Cells of all light tiles, or of one, whose lines are then picked by file name before they are parsed.

    With ``all_columns`` they have every column that the files' headers name.
    """
    lines = tables.light_lines()
    if tile is not None:
        lines = lines.where(F.col("src_file").rlike(rf"(^|\D)0*{int(tile)}\.csv$"))
    folder, columns = tables.layout.light, csv_tiles.LIGHT_COLUMNS
    columns = csv_tiles.header_columns(lines, folder, columns) if all_columns else columns
    return csv_tiles.read_cells(lines, folder, columns, positional, file_count)


def pop_cells(tables: InputTables, positional: bool = False, file_count: int | None = None, all_columns: bool = False) -> DataFrame:
    lines, folder, columns = tables.pop_lines(), tables.layout.pop, csv_tiles.POP_COLUMNS
    columns = csv_tiles.header_columns(lines, folder, columns) if all_columns else columns
    return csv_tiles.read_cells(lines, folder, columns, positional, file_count)


def fragments(tables: InputTables, compat: bool = False) -> DataFrame:
    dbf = tables.dbf_fields() if compat else None
    return features.fragments(overlay_records(tables), dbf, compat)


def fragment_keys(tables: InputTables) -> DataFrame:
    """Typed ids of the polygon records, without geometry: a cheap source of join-key counts."""
    return features.typed_records(overlay_records(tables))


def check_input_folders(tables: InputTables) -> dict[str, int]:
    """List the three input folders and fail, naming the folder, if one has no input file.

    One aggregation over the listing counts the input files of all three;
    the counts are returned by folder.
    """
    lay = tables.layout
    path = F.col("path")
    wanted = {
        lay.overlay: is_direct_child(path, lay.overlay) & path.endswith(".shp"),
        lay.light: is_direct_child(path, lay.light) & path.endswith(".csv"),
        lay.pop: is_direct_child(path, lay.pop) & path.endswith(".csv"),
    }
    counts = tables.folder_files().agg(*[F.count_if(c).alias(f"n{i}") for i, c in enumerate(wanted.values())]).first()
    found = {}
    for i, folder in enumerate(wanted):
        if counts[f"n{i}"] == 0:
            raise ValueError(f"no input file in folder {folder}")
        found[folder] = counts[f"n{i}"]
    return found


def open_tables(spark: SparkSession, tables_dir: str, layout: InputLayout = DEFAULT_LAYOUT) -> InputTables:
    return InputTables(spark, tables_dir, layout)


def decode_overlay(spark: SparkSession, files: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the ``fragments`` and ``dbf_fields`` tables of raw shapefiles as a new version of ``target``; return them read back."""
    version = new_version_path(target)
    for name, table in (("fragments", shapefiles.decode(files)), ("dbf_fields", shapefiles.field_descriptors(files))):
        table.write.parquet(f"{version}/{name}.parquet")
    commit_version(spark, version)
    current = current_version(spark, target)
    return {name: spark.read.parquet(f"{current}/{name}.parquet") for name in ("fragments", "dbf_fields")}


def raw_tables(spark: SparkSession, files: DataFrame, light_lines: DataFrame, pop_lines: DataFrame, layout: InputLayout) -> InputTables:
    """Input tables made of raw files: a folder's shapefiles, with the text lines of both folders of statistics.

    A folder without input files is an error that names it, before anything is written.
    """
    listing = files.select("path")
    for lines in (light_lines, pop_lines):
        listing = listing.unionByName(lines.where("line_no = 1").select(F.col("src_file").alias("path")))
    tables = InputTables(spark, "", layout, {"folder_files": listing, "light_lines": light_lines, "pop_lines": pop_lines})
    check_input_folders(tables)
    overlay = files.where(is_direct_child(F.col("path"), layout.overlay))
    tables.given |= decode_overlay(spark, overlay, output_location(spark, "overlay_records"))
    return tables


def folder_tables(spark: SparkSession, layout: InputLayout) -> InputTables:
    """Input tables of three live folders, which all executors must see."""
    folders = InputLayout(*[full_path(spark, folder) for folder in (layout.overlay, layout.light, layout.pop)])
    return raw_tables(
        spark, shapefiles.read_files(spark, folders.overlay),
        csv_tiles.read_lines(spark, folders.light), csv_tiles.read_lines(spark, folders.pop), folders,
    )


def totals_as_rows(df: DataFrame, keys: list[str], entries: list[dict[str, Column]]) -> DataFrame:
    """One row per key and entry; an entry maps column names to aggregates, the same names in each.

    All entries are aggregated side by side and only the totals become rows, so
    no input row is repeated.  Without keys there is a row per entry even if
    ``df`` is empty.
    """
    held = [F.struct(*[c.alias(n) for n, c in entry.items()]).alias(f"_entry{i}") for i, entry in enumerate(entries)]
    return df.groupBy(*keys).agg(*held).select(*keys, F.inline(F.array(*[f"_entry{i}" for i in range(len(entries))])))
