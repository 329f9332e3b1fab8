"""Planar polygon geometry as native Spark expressions.

A shape is ``rings: array<array<struct<x:double, y:double>>>`` in degrees,
as a shapefile stores it: shells clockwise, holes counter-clockwise.  The
functions here are higher-order Column expressions (``transform``,
``zip_with``, ``aggregate``), which Spark evaluates point by point.  Only
``batch_centroid``, for whole tables of shapes, hands Arrow batches to numpy.

Every ring is treated as closed: each point is joined to the next and the
last point to the first.  For a ring that already repeats its first point the
closing edge has zero length and adds nothing.

Sums are taken relative to the shape's first point.  Near longitude 179 a
sliver of 1e-6 degrees would otherwise lose its area to cancellation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def first_point(rings: Column) -> Column:
    """First point of the first ring that has one; NULL for an empty shape."""
    return F.coalesce(
        F.try_element_at(F.try_element_at(rings, F.lit(1)), F.lit(1)),
        F.try_element_at(F.flatten(rings), F.lit(1)),
    )


def point_count(rings: Column) -> Column:
    """Number of points over all rings; 0 for NULL rings."""
    return F.coalesce(
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.coalesce(F.size(r), F.lit(0))),
        F.lit(0),
    )


def has_points(rings: Column) -> Column:
    return point_count(rings) > 0


def _edge(p: Column, q: Column) -> Column:
    return F.struct(p.x.alias("px"), p.y.alias("py"), q.x.alias("qx"), q.y.alias("qy"))


def _edges(rings: Column, edge=_edge) -> Column:
    """``edge(p, q)`` for all edges of all rings, each ring closed; by default ``struct(px, py, qx, qy)``."""

    def ring_edges(r: Column) -> Column:
        successors = F.concat(F.slice(r, 2, F.size(r)), F.slice(r, 1, 1))
        return F.zip_with(r, successors, lambda p, q: edge(p, q))

    return F.flatten(F.transform(rings, ring_edges))


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def centroid(rings: Column) -> Column:
    """Area-weighted centroid ``struct<x:double, y:double>``, holes subtracting.

    For every edge p->q, ``c = p.x*q.y - q.x*p.y``; the centroid is
    ``(sum c*(p.x+q.x) / (3*sum c), sum c*(p.y+q.y) / (3*sum c))``.  When the
    total area is zero the length-weighted mean of edge midpoints is used, and
    when the length is zero too, the mean of the points.  No projection and no
    antimeridian handling: the point may fall outside the polygon.

    Each point is moved to the origin once and each edge's ``c`` computed once.
    Lengths are only summed for shapes without area.
    """
    zero = F.lit(0.0)

    def moved(o: Column) -> Column:
        return F.transform(rings, lambda r: F.transform(r, lambda p: F.struct((p.x - o.x).alias("x"), (p.y - o.y).alias("y"))))

    def area_sums(shape: Column) -> Column:
        parts = _edges(shape, lambda p, q: F.struct(
            (p.x * q.y - q.x * p.y).alias("c"), (p.x + q.x).alias("x"), (p.y + q.y).alias("y")
        ))
        return F.aggregate(parts, F.struct(zero.alias("a"), zero.alias("cx"), zero.alias("cy")), lambda acc, e: F.struct(
            (acc.a + e.c).alias("a"), (acc.cx + e.c * e.x).alias("cx"), (acc.cy + e.c * e.y).alias("cy")
        ))

    def without_area(shape: Column) -> Column:
        start = F.struct(*[zero.alias(n) for n in ("l", "mx", "my", "sx", "sy")], F.lit(0).alias("n"))

        def step(acc: Column, e: Column) -> Column:
            length = F.hypot(e.qx - e.px, e.qy - e.py)
            return F.struct(
                (acc.l + length).alias("l"),
                (acc.mx + length * (e.px + e.qx) / F.lit(2.0)).alias("mx"),
                (acc.my + length * (e.py + e.qy) / F.lit(2.0)).alias("my"),
                (acc.sx + e.px).alias("sx"),
                (acc.sy + e.py).alias("sy"),
                (acc.n + F.lit(1)).alias("n"),
            )

        def finish(acc: Column) -> Column:
            x, y = (F.when(acc.l != zero, m / acc.l).when(acc.n > 0, s / acc.n) for m, s in ((acc.mx, acc.sx), (acc.my, acc.sy)))
            return F.struct(x.alias("x"), y.alias("y"))

        return F.aggregate(_edges(shape), start, step, finish)

    def centre(shape: Column) -> Column:
        def of(s: Column) -> Column:
            by_area = F.struct((s.cx / (F.lit(3.0) * s.a)).alias("x"), (s.cy / (F.lit(3.0) * s.a)).alias("y"))
            return F.when(s.a != zero, by_area).otherwise(without_area(shape))

        return _with(area_sums(shape), of)

    def placed(o: Column) -> Column:
        back = lambda c: F.when(c.isNotNull(), F.struct((c.x + o.x).alias("x"), (c.y + o.y).alias("y")))
        return _with(_with(moved(o), centre), back)

    return _with(first_point(rings), placed)


def _batch_centroids(rings: pa.Array) -> pa.Array:
    """The centroids of a batch of shapes, all points side by side.

    ``bincount`` adds in the order of the points, as ``centroid`` does, so a shape
    whose parts cancel out has no area here either.
    """
    count, ring_list = len(rings), rings.values
    missing = rings.is_null().to_numpy(zero_copy_only=False)
    if not len(ring_list.values):
        none = pa.nulls(count, pa.float64())
        return pa.StructArray.from_arrays([none, none], ["x", "y"], mask=pa.array(missing | _any_null(rings)))
    ring_starts = ring_list.offsets.to_numpy()
    starts = ring_starts[rings.offsets.to_numpy()]
    shape = np.repeat(np.arange(count), np.diff(starts))
    total = lambda values: np.bincount(shape, values, count)

    # the next point along each ring; its last point meets its first
    after = np.arange(1, len(shape) + 1)
    held = np.diff(ring_starts) > 0
    after[ring_starts[1:][held] - 1] = ring_starts[:-1][held]

    size = np.diff(starts)
    moved, origin, unknown = [], [], []
    for axis in (0, 1):
        values = pc.struct_field(ring_list.values, [axis])
        unknown.append(total(values.is_null().to_numpy(zero_copy_only=False)) > 0)
        values = values.to_numpy(zero_copy_only=False)
        origin.append(np.where(size > 0, values[np.minimum(starts[:-1], len(values) - 1)], 0.0))
        moved.append(values - origin[axis][shape])
    with np.errstate(all="ignore"):
        (px, py), (qx, qy) = moved, (v[after] for v in moved)
        cross = px * qy - qx * py
        area = total(cross)
        centre = [total(cross * (p + q)) / (3.0 * area) for p, q in ((px, qx), (py, qy))]
        flat = (area == 0) | unknown[0] | unknown[1]
        if flat.any():
            length = np.hypot(qx - px, qy - py)
            along = total(length)
            for axis, (p, q) in enumerate(((px, qx), (py, qy))):
                by_length = (along != 0) & ~(unknown[0] | unknown[1])
                middle = np.where(by_length, total(length * (p + q) / 2.0) / along, total(p) / size)
                centre[axis] = np.where(flat, middle, centre[axis])
        found = [pa.array(c + o, mask=u | (size == 0)) for c, o, u in zip(centre, origin, unknown)]
    return pa.StructArray.from_arrays(found, ["x", "y"], mask=pa.array(missing | _any_null(rings)))


def _any_null(lists: pa.Array) -> np.ndarray:
    """For each list, whether it holds a null."""
    ends = lists.offsets.to_numpy()
    before = np.concatenate([[0], np.cumsum(lists.values.is_null().to_numpy(zero_copy_only=False))])
    return before[ends[1:]] > before[ends[:-1]]


def batch_centroid(rings: Column) -> Column:
    """``centroid`` for tables of many shapes: the same points, computed for a batch of shapes at a time."""
    return F.arrow_udf(_batch_centroids, "x double, y double")(rings)


def geojson_point(x: Column, y: Column) -> Column:
    """``{type: 'Point', coordinates: [x, y]}``, longitude first."""
    return F.struct(F.lit("Point").alias("type"), F.array(x, y).alias("coordinates"))


def total_signed_area(rings: Column) -> Column:
    """Sum of the rings' signed shoelace areas (clockwise negative), degrees squared."""
    o = first_point(rings)
    start = F.struct(o.x.alias("ox"), o.y.alias("oy"), F.lit(0.0).alias("a"))

    def step(acc: Column, e: Column) -> Column:
        px, py = e.px - acc.ox, e.py - acc.oy
        qx, qy = e.qx - acc.ox, e.qy - acc.oy
        return F.struct(acc.ox.alias("ox"), acc.oy.alias("oy"), (acc.a + (px * qy - qx * py)).alias("a"))

    return F.aggregate(_edges(rings), start, step, lambda acc: acc.a / F.lit(2.0))


def ring_signed_area(ring: Column) -> Column:
    """Signed area of one ring over its consecutive points as listed, without closing it."""
    pairs = F.zip_with(
        F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))),
        F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))),
        lambda p, q: p.x * q.y - q.x * p.y,
    )
    return F.aggregate(pairs, F.lit(0.0), lambda acc, v: acc + v) / F.lit(2.0)


def point_in_polygon(rings: Column, x: Column, y: Column) -> Column:
    """True if (x, y) lies inside under the even-odd rule, or on any ring's boundary."""
    o = first_point(rings)
    start = F.struct(
        o.x.alias("ox"), o.y.alias("oy"), (x - o.x).alias("tx"), (y - o.y).alias("ty"),
        F.lit(False).alias("inside"), F.lit(False).alias("edge"),
    )

    def step(acc: Column, e: Column) -> Column:
        px, py = e.px - acc.ox, e.py - acc.oy
        qx, qy = e.qx - acc.ox, e.qy - acc.oy
        tx, ty = acc.tx, acc.ty
        straddles = (py > ty) != (qy > ty)
        x_cross = F.when(straddles, (qx - px) * (ty - py) / (qy - py) + px)
        crosses = F.coalesce(straddles & (tx < x_cross), F.lit(False))
        cross = (qx - px) * (ty - py) - (qy - py) * (tx - px)
        on_edge = (
            (cross == F.lit(0.0))
            & (tx >= F.least(px, qx)) & (tx <= F.greatest(px, qx))
            & (ty >= F.least(py, qy)) & (ty <= F.greatest(py, qy))
        )
        return F.struct(
            acc.ox.alias("ox"), acc.oy.alias("oy"), tx.alias("tx"), ty.alias("ty"),
            (acc.inside != crosses).alias("inside"),
            (acc.edge | on_edge).alias("edge"),
        )

    return F.aggregate(_edges(rings), start, step, lambda acc: acc.inside | acc.edge)


def centroid_containment(rings: Column) -> Column:
    """``struct<x, y, inside>``: the centroid and whether it lies in the polygon.

    One expression, so that a filter on ``inside`` does not recompute the
    centroid once per coordinate.
    """
    c = centroid(rings)
    return F.aggregate(
        F.array(c),
        F.struct(F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"), F.lit(None).cast("boolean").alias("inside")),
        lambda acc, p: F.struct(p.x.alias("x"), p.y.alias("y"), point_in_polygon(rings, p.x, p.y).alias("inside")),
    )
