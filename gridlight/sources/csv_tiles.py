"""Zonal-statistics CSV tiles as typed cell tables.

A tile file holds one row per grid cell: ``obs`` then the measures, with a
header on line 1.  Files of one folder need not share a column order, so a
plain multi-file CSV read (which matches columns by position) would silently
swap measures.  Instead every file's header is read once, each wanted
column's position in that header is computed per file, and every data line
takes its values from those positions.  The per-file position table is small
(one row per file); it is broadcast when its size is checked to be bounded
and joined by shuffle otherwise.

Input is a *line table*: ``src_file, line_no, line``, one row per text line
with line numbers from 1.  ``read_lines`` builds one from a live folder; the
stored ``light_lines`` and ``pop_lines`` tables already have this shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.functions.coercion import NUMBER, typed_number
from gridlight.functions.fields import numbers_at
from gridlight.functions.measures import LIGHT_MEASURES, POP_MEASURES
from gridlight.session import BROADCAST_MAX_ROWS, bounded_broadcast, checked_broadcast
from gridlight.sources.files import is_input_csv, tile_id

LIGHT_COLUMNS: tuple[tuple[str, str], ...] = (("obs", "int"),) + tuple((c, "double") for c in LIGHT_MEASURES)
POP_COLUMNS: tuple[tuple[str, str], ...] = (("obs", "int"),) + tuple((c, "double") for c in POP_MEASURES)


def read_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Line table of the files directly in ``folder`` that match ``glob``.

    Each tile is read whole (a tile holds one grid, so its size is bounded)
    and split into numbered lines on the executors.
    """
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("src_file"), F.col("value"))
    )
    parts = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)
    return files.select(
        F.regexp_replace("src_file", "^file:", "").alias("src_file"),
        F.posexplode(trimmed).alias("pos", "line"),
    ).select("src_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def strip_cr(line: Column) -> Column:
    """The line without a trailing carriage return (CRLF files)."""
    return F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)


def split_fields(line: Column) -> Column:
    """Bare comma split of a line, keeping empty trailing fields."""
    return F.split(strip_cr(line), ",", -1)


# Finds the comma before a field that is neither blank nor a plain number.
ODD_FIELD = rf",(?! *(?:{NUMBER})? *(?:,|\r?$))"


def has_odd_field(line: Column) -> Column:
    """True if a field of the line holds something else than a plain number, as a header does."""
    return F.concat(F.lit(","), line).rlike(ODD_FIELD)


def input_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of the input files of ``folder``: direct children named ``*.csv``."""
    return lines.where(is_input_csv(F.col("src_file"), folder))


def _typed(value: Column, dtype: str) -> Column:
    return typed_number(value, dtype)


def header_positions(header: Column, names: list[str]) -> Column:
    """The place of each name in a file's header, from 1; 0 if the header lacks it."""
    return F.array(*[F.coalesce(F.array_position(header, F.lit(n)).cast("int"), F.lit(0)) for n in names])


def typed_cells(lines: DataFrame, columns) -> DataFrame:
    """Typed ``columns``, then ``part``, of each ``line`` with its file's ``header_positions`` as ``_at``."""
    read = lines.select(numbers_at(strip_cr(F.col("line")), F.col("_at"), [t for _, t in columns]).alias("_v"), "part")
    return read.select(*[F.col(f"_v._{i}").alias(n) for i, (n, _) in enumerate(columns)], "part")


def parse_cells(
    lines: DataFrame,
    columns=LIGHT_COLUMNS,
    positional: bool = False,
    folder_label: str = "",
    file_count: int | None = None,
) -> DataFrame:
    """Typed cell rows of a line table; the columns, then ``part``.

    Every line after line 1 of its file is one row, duplicates kept.  Values
    go to the column their file's header names (empty field: NULL).  ``part``
    is the tile id of the file name.  With ``positional`` every file is read by
    the positions of the header of the first file in path order, as a plain
    positional union of the files would.

    ``file_count``, when the caller already knows it from a listing, stands in
    for counting the header lines: it bounds the per-file table's size and
    says whether there is any input.
    """
    header_lines = lines.where(F.col("line_no") == 1)
    empty = f"no input CSV file in {folder_label or 'the given lines'}"
    data = lines.where(F.col("line_no") > 1)
    names = [n for n, _ in columns]
    if positional:
        first = header_lines.orderBy("src_file").select(strip_cr(F.col("line")).alias("h")).first()
        if first is None:
            raise ValueError(empty)
        header = first["h"].split(",")
        at = F.array(*[F.lit(header.index(n) + 1 if n in header else 0) for n in names])
        return typed_cells(data.select("line", at.alias("_at"), tile_id(F.col("src_file")).alias("part")), columns)

    header = split_fields(F.col("line"))
    files = header_lines.select(
        F.col("src_file"),
        tile_id(F.col("src_file")).alias("part"),
        header_positions(header, names).alias("_at"),
    )
    if file_count is None:
        files = checked_broadcast(files, empty)
    elif file_count == 0:
        raise ValueError(empty)
    elif file_count <= BROADCAST_MAX_ROWS:
        files = F.broadcast(files)
    return typed_cells(data.select("src_file", "line").join(files, "src_file"), columns)


def named_fields(lines: DataFrame, names: list[str]) -> DataFrame:
    """``src_file`` and the text of the named columns for every line after a file's header; null where the file has no such field."""
    fields = split_fields(F.col("line"))
    at = [F.array_position(fields, F.lit(n)).cast("int").alias(f"_p{i}") for i, n in enumerate(names)]
    headers = bounded_broadcast(lines.where("line_no = 1").select("src_file", *at))
    found = lines.where("line_no > 1").select("src_file", fields.alias("_f")).join(headers, "src_file")
    return found.select("src_file", *[F.when(F.col(f"_p{i}") > 0, F.try_element_at("_f", F.col(f"_p{i}"))).alias(n) for i, n in enumerate(names)])


def read_cells(
    lines: DataFrame, folder: str, columns=LIGHT_COLUMNS, positional: bool = False, file_count: int | None = None
) -> DataFrame:
    """Cells of every input file of ``folder``; fails naming the folder if it has none."""
    return parse_cells(input_lines(lines, folder), columns, positional, folder_label=folder, file_count=file_count)


def read_tile(lines: DataFrame, path: str, columns=LIGHT_COLUMNS) -> DataFrame:
    """Cells of the single tile file ``path``."""
    return parse_cells(lines.where(F.col("src_file") == path), columns, folder_label=path)


def union_tiles(tables: list[DataFrame]) -> DataFrame:
    """Multiset union of per-file cell tables, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def header_columns(lines: DataFrame, folder: str, known=LIGHT_COLUMNS) -> tuple[tuple[str, str], ...]:
    """``known``, then every other column that a header in ``folder`` names, as a double, by name.

    Column names differ by more than case; of those that do not, and of any
    called ``part``, which is the tile id, the first in this order counts.
    """
    headers = input_lines(lines, folder).where(F.col("line_no") == 1)
    names = headers.select(F.explode(split_fields(F.col("line"))).alias("name")).distinct().where("name <> ''").collect()
    columns, taken = list(known), {n.lower() for n, _ in known} | {"part"}
    for name in sorted(r.name for r in names):
        if name.lower() not in taken:
            columns.append((name, "double"))
            taken.add(name.lower())
    return tuple(columns)


def light_cells(lines: DataFrame, folder: str, positional: bool = False, file_count: int | None = None) -> DataFrame:
    return read_cells(lines, folder, LIGHT_COLUMNS, positional, file_count)


def pop_cells(lines: DataFrame, folder: str, positional: bool = False, file_count: int | None = None) -> DataFrame:
    return read_cells(lines, folder, POP_COLUMNS, positional, file_count)


def file_headers(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``src_file, header`` for every file directly in ``folder`` matching ``glob``.

    The header is the first line of the split that starts at byte 0 of each
    file; only those splits matter, and the choice is an aggregation, not a
    collect.
    """
    text = (
        spark.read.format("text").option("pathGlobFilter", glob).load(folder)
        .select(
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("value"),
            F.monotonically_increasing_id().alias("_order"),
        )
        .where(F.col("_start") == 0)
    )
    return text.groupBy("src_file").agg(F.min_by(strip_cr(F.col("value")), F.col("_order")).alias("header"))


def read_cells_from_folder(spark: SparkSession, folder: str, columns=LIGHT_COLUMNS, glob: str = "*.csv") -> DataFrame:
    """Typed cells of the CSV tiles in a live folder, read with Spark's splittable CSV source.

    Files are grouped by header; each group is one CSV scan that names the
    columns as that header does, and the groups are aligned by name.  A large
    file is split across tasks like any CSV file.  ``part`` is the tile id of
    the file name.
    """
    headers = file_headers(spark, folder, glob)
    variants = headers.groupBy("header").agg(F.collect_list("src_file").alias("files"))
    found = variants.collect()
    if not found:
        raise ValueError(f"no input CSV file in {folder}")
    wanted = dict(columns)
    parts = []
    for v in found:
        names = v["header"].split(",")
        schema = ", ".join(f"`{n}` string" for n in names)
        scan = (
            spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
            .option("enforceSchema", "true").csv(v["files"])
            .withColumn("_path", F.col("_metadata.file_path"))
        )
        parts.append(scan.select(
            *[(_typed(F.col(f"`{n}`"), t) if n in names else F.lit(None).cast(t)).alias(n)
              for n, t in wanted.items()],
            tile_id(F.regexp_replace(F.col("_path"), "^file:", "")).alias("part"),
        ))
    return union_tiles(parts)
