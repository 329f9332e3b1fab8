"""Overlay shapefile records as features, centroid points and typed fragments.

A *record table* has one row per shapefile record: ``src_file`` (the
``.shp`` path), ``record_no`` (from 1), ``shape_type``, ``deleted`` (the DBF
deletion flag), ``rings`` and one text column per DBF attribute.  The stored
``fragments`` table has this shape.  Alongside it, ``dbf_fields`` describes
the declared type of every attribute of every file.

From records the module derives:

* features  - ``path, record, shape_type, rings, attrs, attr_types``
* points    - polygon features reduced to a GeoJSON centroid point
* fragments - the point plus the seven typed attributes the job joins on
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlight.functions.coercion import (
    AREA_FIELDS,
    FRAGMENT_FIELDS,
    ID_FIELDS,
    coerce_id,
    coerce_id_compat,
    coerce_measure,
    coerce_measure_compat,
    dbf_value_type,
    is_blank,
)
from gridlight.functions.geometry import batch_centroid, geojson_point, has_points
from gridlight.session import bounded_broadcast

RECORD_COLUMNS = ("src_file", "record_no", "shape_type", "deleted", "rings")
# Shapefile shape types that hold polygons: plain, with Z and M, with M.
POLYGON_TYPES = (5, 15, 25)


def attribute_columns(records: DataFrame) -> list[str]:
    """Names of the DBF attribute columns of a record table, in table order."""
    return [c for c in records.columns if c not in RECORD_COLUMNS]


def live_records(records: DataFrame) -> DataFrame:
    """Records that are features: DBF deletion flag not set."""
    return records.where(~F.col("deleted"))


def polygon_records(records: DataFrame) -> DataFrame:
    """Live records whose shape type is a polygon; all other records drop silently."""
    return live_records(records).where(F.col("shape_type").isin(*POLYGON_TYPES))


def has_centroid() -> Column:
    """True for the records that ``centroid_records`` keeps."""
    return ~F.col("deleted") & F.col("shape_type").isin(*POLYGON_TYPES) & has_points(F.col("rings"))


def centroid_records(records: DataFrame) -> DataFrame:
    """Polygon records that have at least one point, so that a centroid exists."""
    return polygon_records(records).where(has_points(F.col("rings")))


def blank_to_null(text: Column) -> Column:
    return F.when(~is_blank(text), text)


def attrs_map(records: DataFrame) -> Column:
    """``map<string,string>`` of every attribute's text, blank as NULL."""
    entries = []
    for name in attribute_columns(records):
        entries += [F.lit(name), blank_to_null(F.col(name).cast("string"))]
    return F.create_map(*entries)


def file_layouts(dbf_fields: DataFrame) -> DataFrame:
    """One row per overlay file: ``src_file, field_names, field_types`` (a name->type map)."""
    typed = dbf_fields.select(
        "src_file",
        "field_no",
        "field_name",
        dbf_value_type(F.col("field_type"), F.col("width"), F.col("decimals")).alias("value_type"),
    ).dropDuplicates(["src_file", "field_no"])
    # entries in field order, so the map reads the same on every run
    ordered = F.array_sort(F.collect_list(F.struct("field_no", "field_name", "value_type")))
    return typed.groupBy("src_file").agg(
        F.map_from_entries(F.transform(ordered, lambda e: F.struct(e.field_name, e.value_type))).alias("field_types")
    )


def features(records: DataFrame, dbf_fields: DataFrame) -> DataFrame:
    """Every live record as a feature with its attributes and their declared types.

    Deleted records give no row but keep their record numbers, so later
    records stay aligned.  A file without field descriptors is an error.
    """
    layouts = bounded_broadcast(file_layouts(dbf_fields))
    live = live_records(records)
    joined = live.join(layouts, "src_file", "left")
    types = F.when(
        F.col("field_types").isNull(),
        F.raise_error(F.concat(F.lit("no DBF field descriptors for "), F.col("src_file"))),
    ).otherwise(F.col("field_types"))
    attrs = attrs_map(records)
    return joined.select(
        F.col("src_file").alias("path"),
        F.col("record_no").alias("record"),
        F.col("shape_type"),
        F.col("rings"),
        F.map_filter(attrs, lambda k, v: F.array_contains(F.map_keys(F.col("field_types")), k)).alias("attrs"),
        types.alias("attr_types"),
    )


def with_centroid(records: DataFrame) -> DataFrame:
    """Centroid records plus their centroid as ``_c`` (computed once per row)."""
    return centroid_records(records).withColumn("_c", batch_centroid(F.col("rings")))


def points(records: DataFrame) -> DataFrame:
    """Polygon features reduced to their centroid: ``path, record, geometry, attrs``."""
    c = with_centroid(records)
    return c.select(
        F.col("src_file").alias("path"),
        F.col("record_no").alias("record"),
        geojson_point(F.col("_c.x"), F.col("_c.y")).alias("geometry"),
        attrs_map(records).alias("attrs"),
    )


def require_attributes(records: DataFrame, names=FRAGMENT_FIELDS) -> None:
    missing = [n for n in names if n not in records.columns]
    if missing:
        raise ValueError(f"overlay records lack required attributes: {', '.join(missing)}")


def typed_attributes() -> dict[str, Column]:
    """The seven fragment attributes typed from their text, in record order."""
    out = {}
    for name in FRAGMENT_FIELDS:
        text = F.col(name).cast("string")
        out[name] = coerce_id(text) if name in ID_FIELDS else coerce_measure(text)
    return out


def file_value_types(dbf_fields: DataFrame, names=FRAGMENT_FIELDS) -> DataFrame:
    """One row per file with the declared type of each named field (``_t_<name>``)."""
    typed = dbf_fields.select(
        "src_file",
        "field_name",
        dbf_value_type(F.col("field_type"), F.col("width"), F.col("decimals")).alias("value_type"),
    )
    return typed.groupBy("src_file").agg(
        *[F.max(F.when(F.col("field_name") == n, F.col("value_type"))).alias(f"_t_{n}") for n in names]
    )


def fragments(
    records: DataFrame, dbf_fields: DataFrame | None = None, compat: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed fragments: the seven attributes plus the centroid point.

    Ids are ints, NULL unless the text is a whole number in int range; areas
    are doubles, 0.0 unless the text is a number.  With ``compat`` (needs
    ``dbf_fields``) values are read by their declared field type, blank ids
    as 0.  Repeated records stay.  ``keep`` names further columns of the
    records, which come last.
    """
    require_attributes(records)
    c = with_centroid(records)
    geometry = geojson_point(F.col("_c.x"), F.col("_c.y")).alias("geometry")
    if not compat:
        typed = typed_attributes()
        cols = [typed[n].alias(n) for n in FRAGMENT_FIELDS]
    else:
        if dbf_fields is None:
            raise ValueError("compat typing needs the dbf_fields table")
        c = c.join(bounded_broadcast(file_value_types(dbf_fields)), "src_file", "left")
        cols = []
        for n in FRAGMENT_FIELDS:
            text, vtype = F.col(n).cast("string"), F.col(f"_t_{n}")
            expr = coerce_id_compat(text, vtype) if n in ID_FIELDS else coerce_measure_compat(text, vtype)
            cols.append(expr.alias(n))
    # record order: nl_obs, pop_area, pop_part, int_area, nl_area, nl_part, geometry, pop_obs
    ordered = cols[:6] + [geometry] + cols[6:]
    return c.select(*ordered, *keep)


def fragments_with_source(records: DataFrame) -> DataFrame:
    """Like ``fragments`` but keeping ``src_file, record_no`` in front, for reports."""
    require_attributes(records)
    c = with_centroid(records)
    typed = typed_attributes()
    return c.select(
        "src_file", "record_no",
        *[typed[n].alias(n) for n in FRAGMENT_FIELDS],
        F.col("_c.x").alias("x"), F.col("_c.y").alias("y"),
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Polygon records with the seven attributes typed; no geometry work."""
    require_attributes(records)
    typed = typed_attributes()
    return polygon_records(records).select(
        "src_file", "record_no", *[typed[n].alias(n) for n in FRAGMENT_FIELDS]
    )


def typed_fragment_keys(records: DataFrame) -> DataFrame:
    """Ids and areas of every centroid record, without computing the centroid.

    A record has a centroid exactly when it is a polygon with a point, so the
    rows are those of ``fragments`` while the rings are only counted.
    """
    require_attributes(records)
    typed = typed_attributes()
    return centroid_records(records).select(
        "src_file", "record_no", *[typed[n].alias(n) for n in FRAGMENT_FIELDS]
    )


__all__ = [
    "AREA_FIELDS", "ID_FIELDS", "POLYGON_TYPES", "attribute_columns", "centroid_records", "features",
    "file_layouts", "file_value_types", "fragments", "fragments_with_source", "live_records",
    "points", "polygon_records", "typed_fragment_keys", "typed_records",
]
