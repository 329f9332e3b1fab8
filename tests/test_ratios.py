import math

import pytest
from pyspark.sql import functions as F

from gridlight.functions.numeric import ieee_divide, value_class
from gridlight.functions.ratios import area_weighted_ratio

INF, NAN = float("inf"), float("nan")
# area, nl, nl_area, pop, pop_area, as written, apportioned
CASES = [
    (2, 6, 4, 3, 8, 0.25, 4.0),
    (8, 6, 16, 3, 8, 1.0, 1.0),
    (2, 0, 4, 3, 8, 0.0, 0.0),
    (2, 6, 4, 0, 8, INF, INF),
    (2, 0, 4, 0, 8, NAN, NAN),
    (0, 6, 4, 3, 8, 0.0, NAN),
    (2, 6, 0, 3, 8, INF, INF),
    (2, 6, 4, 3, 0, INF, 0.0),
    (2, None, 4, 0, 8, None, None),
]


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(b):
        return math.isnan(a)
    return a == b


@pytest.mark.parametrize("formula,idx", [("as_written", 5), ("apportioned", 6)])
def test_ratio_cases(spark, formula, idx):
    rows = [tuple(None if v is None else float(v) for v in c[:5]) for c in CASES]
    df = spark.createDataFrame(rows, "area double, nl double, nl_area double, pop double, pop_area double")
    r = df.select(area_weighted_ratio(*[F.col(c) for c in df.columns], formula=formula).alias("r")).collect()
    for got, case in zip(r, CASES):
        assert same(got.r, case[idx]), (case, got.r)


def test_ieee_divide_signs(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (-1.0, 0.0), (1.0, -0.0), (0.0, 0.0), (NAN, 0.0), (None, 0.0), (1.0, None), (INF, 0.0), (6.0, 3.0)],
        "a double, b double",
    )
    out = [r.q for r in df.select(ieee_divide(F.col("a"), F.col("b")).alias("q")).collect()]
    expect = [INF, -INF, -INF, NAN, NAN, None, None, INF, 2.0]
    for got, exp in zip(out, expect):
        assert same(got, exp), (got, exp)


def test_value_class(spark):
    df = spark.createDataFrame([(None,), (NAN,), (INF,), (-INF,), (1.5,)], "v double")
    assert [r.c for r in df.select(value_class(F.col("v")).alias("c")).collect()] == [
        "null", "nan", "pos_inf", "neg_inf", "finite"]
