import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlight.functions.geometry import batch_centroid, centroid, point_in_polygon, ring_signed_area, total_signed_area

from .conftest import assert_same_rows

SCHEMA = "i int, rings array<array<struct<x:double,y:double>>>"


def ring(*pts):
    return [{"x": float(a), "y": float(b)} for a, b in pts]


def cw(x0, y0, x1, y1):
    return ring((x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0))


def ccw(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


E, X, Y = 1e-6, 179.123456, 70.654321
CASES = [
    ([cw(0, 0, 2, 2)], (1, 1)),
    ([ring((0, 0), (0, 3), (6, 0), (0, 0))], (2, 1)),
    ([ring((0, 0), (0, 3), (1, 3), (1, 1), (3, 1), (3, 0), (0, 0))], (1.1, 1.1)),
    ([cw(0, 0, 4, 4), ccw(1, 1, 2, 2)], (61 / 30, 61 / 30)),
    ([cw(0, 0, 1, 1), cw(3, 0, 5, 2)], (3.3, 0.9)),
    ([cw(X, Y, X + E, Y + E)], (179.1234565, 70.6543215)),
    ([ring((0, 0), (4, 0), (2, 0))], (2, 0)),
    ([ring((1, 1), (1, 1), (1, 1))], (1, 1)),
    # open ring: closed implicitly
    ([ring((0, 0), (0, 2), (2, 2), (2, 0))], (1, 1)),
]


def test_centroid_hand_cases(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(CASES)], SCHEMA)
    got = {r.i: (r.c.x, r.c.y) for r in df.select("i", centroid(F.col("rings")).alias("c")).collect()}
    for i, (_, (x, y)) in enumerate(CASES):
        assert math.isclose(got[i][0], x, rel_tol=1e-12, abs_tol=1e-12), (i, got[i])
        assert math.isclose(got[i][1], y, rel_tol=1e-12, abs_tol=1e-12), (i, got[i])


def test_l_shape_centroid_is_outside(spark):
    df = spark.createDataFrame([(0, CASES[2][0]), (1, CASES[3][0])], SCHEMA)
    out = df.select(
        "i", point_in_polygon(F.col("rings"), F.lit(1.1), F.lit(1.1)).alias("a"),
        point_in_polygon(F.col("rings"), F.lit(1.5), F.lit(1.5)).alias("in_hole"),
        point_in_polygon(F.col("rings"), F.lit(0.0), F.lit(2.0)).alias("on_edge"),
    ).orderBy("i").collect()
    assert out[0].a is False and out[0].on_edge is True
    assert out[1].in_hole is False and out[1].on_edge is True


def test_areas(spark):
    df = spark.createDataFrame([(0, [cw(0, 0, 4, 4), ccw(1, 1, 2, 2)])], SCHEMA)
    r = df.select(
        total_signed_area(F.col("rings")).alias("t"),
        ring_signed_area(F.col("rings")[0]).alias("shell"),
        ring_signed_area(F.col("rings")[1]).alias("hole"),
    ).first()
    assert r.t == -15.0 and r.shell == -16.0 and r.hole == 1.0


coord = st.integers(min_value=-64 * 100, max_value=64 * 100).map(lambda v: v / 64)
size = st.integers(min_value=1, max_value=64 * 4).map(lambda v: v / 64)


@settings(max_examples=25, deadline=None)
@given(x0=coord, y0=coord, w=size, h=size, dx=coord, dy=coord, k=st.integers(0, 3))
def test_centroid_moves_with_polygon_and_ignores_start(spark, x0, y0, w, h, dx, dy, k):
    base = cw(x0, y0, x0 + w, y0 + h)[:-1]
    rotated = base[k:] + base[:k]
    moved = [{"x": p["x"] + dx, "y": p["y"] + dy} for p in rotated]
    df = spark.createDataFrame([(0, [base + base[:1]]), (1, [moved + moved[:1]])], SCHEMA)
    a, b = [r.c for r in df.select("i", centroid(F.col("rings")).alias("c")).orderBy("i").collect()]
    assert math.isclose(a.x, x0 + w / 2, abs_tol=1e-9) and math.isclose(a.y, y0 + h / 2, abs_tol=1e-9)
    assert math.isclose(b.x, a.x + dx, abs_tol=1e-9) and math.isclose(b.y, a.y + dy, abs_tol=1e-9)


def test_centroid_does_not_repeat_the_terms_of_an_edge(spark):
    shape = spark.createDataFrame([], "rings array<array<struct<x:double, y:double>>>")
    text = shape.select(centroid(F.col("rings")).alias("c"))._jdf.queryExecution().analyzed().toString()
    # two to move a point to the origin, one in the edge's product, and two for each use of a length
    assert text.count(" - ") == 9


def test_batches_of_shapes_have_the_same_centroids(spark):
    at = lambda x, y: {"x": x, "y": y}
    nan = float("nan")
    odd = [
        None, [], [[]], [None], [[], cw(0, 0, 2, 2)], [cw(0, 0, 2, 2), None], [None, cw(0, 0, 2, 2)], [[None, at(1.0, 2.0)]],
        [[at(1.0, 2.0), at(None, 4.0), at(5.0, 6.0)]], [[at(None, 2.0), at(3.0, 4.0)]], [[at(1.0, 2.0), at(3.0, None)]],
        [[at(nan, 2.0), at(3.0, 4.0), at(3.0, 5.0)]], [[at(7.0, 8.0)]], [cw(0, 0, 2, 2), ccw(0, 0, 2, 2)],
    ]
    many = [[ring(*[(X + E * math.cos(k * n), Y + E * math.sin(k * k)) for k in range(n)])] for n in range(1, 60)]
    for shapes in (odd[:4], odd + [r for r, _ in CASES] + many):
        df = spark.createDataFrame(list(enumerate(shapes)), SCHEMA).coalesce(1)
        # lengths may differ in their last digit, which moves the centroid of a shape without area
        assert_same_rows(*[df.select("i", f(F.col("rings"))).collect() for f in (batch_centroid, centroid)], digits=14)


def test_fragments_take_their_centroids_from_batches(spark):
    from gridlight.sources.features import with_centroid

    records = spark.createDataFrame([], "shape_type int, deleted boolean, rings array<array<struct<x:double, y:double>>>")
    plan = with_centroid(records).select("_c.x", "_c.y")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "zip_with" not in plan
