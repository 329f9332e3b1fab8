"""Raw overlay shapefiles as record and field-descriptor tables.

A shapefile is several files with one name: ``.shp`` holds the shapes, ``.dbf``
one row of attribute text per shape and ``.cpg``, if there is one, the encoding of
that text.  Input is a *file table*: ``path, content``, as Spark's ``binaryFile``
source gives it (which takes files of up to 2 GB).

A file is read by one task only to cut it into pieces of ``PIECE`` records.  Pieces
of both files with the same number meet in a join and are decoded wherever Spark
puts them, so one large shapefile is decoded by many tasks.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.sources.files import file_name

# Records that are decoded together.
PIECE = 1_000
# Encoding of attribute text in files without a .cpg.
DEFAULT_ENCODING = "ISO-8859-1"
# Shape types made of parts: polygons and lines, plain, with Z and M, with M.
PART_TYPES = {3, 5, 13, 15, 23, 25}
# Attributes of the overlay files, in the order of the record table.
OVERLAY_ATTRIBUTES = (
    "nl_obs", "pop_area", "pop_part", "int_area", "nl_area", "nl_part", "pop_obs",
    "FID_light", "FID_pop", "Shape_Leng", "Shape_Area", "place",
)

FIELD = "struct<name:string,kind:string,width:int,decimals:int>"
RECORD = "src_file string, record_no int, shape_type int, deleted boolean, rings array<array<struct<x:double,y:double>>>"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """File table of the shapefile parts directly in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,dbf,cpg}").load(folder)
    return files.select(F.regexp_replace("path", "^file:/*", "/").alias("path"), "content")


def _of_kind(files: DataFrame, extension: str) -> DataFrame:
    """(src_file, content): the files with an extension, each under the path of the ``.shp`` file it belongs to."""
    stem = F.expr(f"substring(path, 1, length(path) - {len(extension)})")
    return files.where(F.col("path").endswith(extension)).select(F.concat(stem, F.lit(".shp")).alias("src_file"), "content")


def _shape_pieces(path: str, content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(piece, records in the file, records end to end) of a ``.shp`` file; at least one piece, if empty."""
    if len(content) < 100 or struct.unpack_from(">i", content)[0] != 9994:
        raise ValueError(f"not a shapefile: {path}")
    end = 2 * struct.unpack_from(">i", content, 24)[0]
    starts = [100]
    while starts[-1] < min(end, len(content) - 7):
        starts.append(starts[-1] + 8 + 2 * struct.unpack_from(">i", content, starts[-1] + 4)[0])
        if starts[-1] <= starts[-2]:
            raise ValueError(f"a record of {path} has no valid length")
    if starts[-1] != end or end > len(content):
        raise ValueError(f"{path} ends within a record")
    for piece, first in enumerate(range(0, max(len(starts) - 1, 1), PIECE)):
        yield piece, len(starts) - 1, content[starts[first] : starts[min(first + PIECE, len(starts) - 1)]]


def _fields(path: str, content: bytes) -> tuple[int, int, int, list[dict]]:
    """(rows, length of the header, length of a row, fields) of a ``.dbf`` file."""
    rows, header, width = struct.unpack_from("<IHH", content.ljust(12), 4)
    if len(content) < header:
        raise ValueError(f"the .dbf of {path} ends within its header")
    fields = []
    for at in range(32, header - 1, 32):
        if content[at : at + 1] == b"\r":
            break
        name, kind, size, decimals = struct.unpack_from("<11sc4xBB", content, at)
        fields.append({"name": name.split(b"\0")[0].decode("latin-1"), "kind": kind.decode("latin-1"), "width": size, "decimals": decimals})
    if len(content) < header + rows * width or width != 1 + sum(f["width"] for f in fields):
        raise ValueError(f"the .dbf of {path} does not hold the rows that its header names")
    return rows, header, width, fields


def _cut(files: DataFrame, pieces, schema: str) -> DataFrame:
    """Rows of ``pieces(src_file, content)`` for every file, after its ``src_file``."""
    names = [c.split()[0] for c in schema.split(", ")]
    kind = files.sparkSession.createDataFrame([], schema).toArrow().schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("src_file"), batch.column("content")):
                for row in pieces(path.as_py(), content.as_py()):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, (path.as_py(), *row)))], kind)

    return files.mapInArrow(cut, schema)


def field_descriptors(files: DataFrame) -> DataFrame:
    """One row per ``.dbf`` field of every ``.shp`` file; ``codepage`` is the text of its ``.cpg``, null if there is none."""

    def described(path: str, content: bytes) -> Iterator[tuple]:
        for k, f in enumerate(_fields(path, content)[3], 1):
            yield k, f["name"], f["kind"], f["width"], f["decimals"]

    fields = _cut(
        _of_kind(files, ".dbf"), described, "src_file string, field_no int, field_name string, field_type string, width int, decimals int"
    )
    pages = _of_kind(files, ".cpg").select("src_file", F.btrim(F.decode("content", "ISO-8859-1"), F.lit(" \r\n")).alias("codepage"))
    shapes = _of_kind(files, ".shp").select("src_file")
    return fields.join(shapes, "src_file", "left_semi").join(pages, "src_file", "left")


def encoding(page: str | None, path: str) -> str:
    """The Python codec for the text of a ``.cpg`` file: a codec's name, or the number of a Windows or ISO 8859 page."""
    name = (page or DEFAULT_ENCODING).strip("﻿ \r\n\0").removeprefix("ANSI ")
    if name.isdigit():
        name = f"iso8859-{name[4:]}" if name.startswith("8859") else "utf-8" if name == "65001" else f"cp{name}"
    try:
        return codecs.lookup(name or DEFAULT_ENCODING).name
    except LookupError:
        raise ValueError(f"unknown encoding {page!r} in the .cpg of {path}") from None


def _shapes(records: bytes) -> tuple[list[int], list[int], list[list[np.ndarray] | None]]:
    """Record numbers, shape types and rings (x and y, as stored) of records laid end to end."""
    numbers, kinds, rings = [], [], []
    at = 0
    while at < len(records):
        number, size = struct.unpack_from(">ii", records, at)
        kind = struct.unpack_from("<i", records, at + 8)[0]
        parts = None
        if kind in PART_TYPES:
            n_parts, n_points = struct.unpack_from("<ii", records, at + 44)
            starts = np.frombuffer(records, "<i4", n_parts, at + 52)
            points = np.frombuffer(records, "<f8", 2 * n_points, at + 52 + 4 * n_parts).reshape(-1, 2)
            parts = np.split(points, starts[1:]) if n_parts else []
        numbers.append(number)
        kinds.append(kind)
        rings.append(parts)
        at += 8 + 2 * size
    return numbers, kinds, rings


def _ring_column(rings: list[list[np.ndarray] | None]) -> pa.Array:
    parts = [p for shape in rings for p in shape or ()]
    points = np.concatenate([np.empty((0, 2)), *parts])
    x, y = (pa.array(np.ascontiguousarray(points[:, k])) for k in (0, 1))
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    held = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([x, y], ["x", "y"]))
    shapes = np.concatenate([[0], np.cumsum([len(shape or ()) for shape in rings])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(shapes), held, mask=pa.array([shape is None for shape in rings], pa.bool_()))


def _texts(rows: bytes, width: int, fields: list[dict], codec: str) -> tuple[list[bool], dict[str, list[str | None]]]:
    """Deletion flags, and the text of every field by name: without spaces around it, None if blank."""
    starts = range(0, len(rows), width)
    texts, at = {}, 1
    for f in fields:
        cells = [rows[s + at : s + at + f["width"]].strip(b" \0") for s in starts]
        texts[f["name"]] = [c.decode(codec, "replace") or None for c in cells]
        at += f["width"]
    return [rows[s : s + 1] == b"*" for s in starts], texts


def _checked(same: Column, message: str) -> Column:
    return F.when(same, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(message), F.col("src_file"))).cast("boolean"))


def decode(files: DataFrame, attributes: tuple[str, ...] = OVERLAY_ATTRIBUTES) -> DataFrame:
    """One row per record of every ``.shp`` file, deleted and null shapes included.

    ``src_file``, ``record_no``, ``shape_type``, ``deleted``, ``rings`` (x and y
    of each ring in stored order; null for shapes without parts), then the text
    of the named attributes; one that a file lacks is null.  A ``.shp`` file
    without a ``.dbf``, or with another number of records, is an error that
    names it, and so is a file that does not follow its format.
    """
    shapes = _cut(_of_kind(files, ".shp"), _shape_pieces, "src_file string, piece int, shapes int, records binary")

    def row_pieces(path: str, content: bytes) -> Iterator[tuple]:
        rows, header, width, fields = _fields(path, content)
        for piece, first in enumerate(range(0, max(rows, 1), PIECE)):
            yield piece, rows, width, fields, content[header + first * width : header + min(first + PIECE, rows) * width]

    rows = _cut(_of_kind(files, ".dbf"), row_pieces, f"src_file string, piece int, rows int, width int, fields array<{FIELD}>, texts binary")
    pages = _of_kind(files, ".cpg").select("src_file", F.decode("content", "ISO-8859-1").alias("page"))
    keys = ["src_file", "piece"]
    paired = shapes.repartition(*keys).join(rows.repartition(*keys), keys, "left").join(pages, "src_file", "left")
    paired = paired.where(_checked(F.col("rows").isNotNull() | (F.col("piece") > 0), "no .dbf file for "))
    paired = paired.where(_checked(F.col("rows").eqNullSafe(F.col("shapes")), "the .dbf has another number of records than "))
    schema = ", ".join([RECORD, *[f"`{a}` string" for a in attributes]])
    names = files.sparkSession.createDataFrame([], schema).columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in ("src_file", "records", "width", "fields", "texts", "page")}
                path = row["src_file"]
                try:
                    numbers, kinds, rings = _shapes(row["records"])
                except (struct.error, ValueError) as e:
                    raise ValueError(f"a shape of {path} cannot be read: {e}") from e
                deleted, held = _texts(row["texts"], row["width"], row["fields"], encoding(row["page"], path))
                none = [None] * len(numbers)
                columns = [pa.array([path] * len(numbers), pa.string()), pa.array(numbers, pa.int32()), pa.array(kinds, pa.int32())]
                columns += [pa.array(deleted, pa.bool_()), _ring_column(rings)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(held.get(a, none), pa.string()) for a in attributes], names)

    return paired.select("src_file", "records", "width", "fields", "texts", "page").mapInArrow(decoded, schema)


def tile_of(path: Column) -> Column:
    """The digits before ``.shp`` at the end of a file name, as a long; null if there are none."""
    return F.regexp_extract(file_name(path), r"(\d+)\.shp$", 1).try_cast("long")
