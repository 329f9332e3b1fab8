from pyspark.sql import functions as F

from gridlight.functions.coercion import (
    coerce_id, coerce_id_compat, coerce_measure, coerce_measure_compat, dbf_value_type,
)

# text, declared type, measure, measure compat, id, id compat
CASES = [
    ("7", "int", 7.0, 0.0, 7, 7),
    ("7", "long", 7.0, 0.0, 7, None),
    ("7.0", "double", 7.0, 7.0, 7, None),
    ("7.5", "double", 7.5, 7.5, None, None),
    ("3000000000", "long", 3e9, 0.0, None, None),
    ("abc", "string", 0.0, 0.0, None, None),
    ("7f", "string", 0.0, 0.0, None, None),
    ("5d", "string", 0.0, 0.0, None, None),
    ("nan", "string", 0.0, 0.0, None, None),
    ("Infinity", "string", 0.0, 0.0, None, None),
    ("0x1p3", "string", 0.0, 0.0, None, None),
    ("-1.5e2", "double", -150.0, -150.0, -150, None),
    (None, "int", 0.0, 0.0, None, 0),
    ("   ", "double", 0.0, 0.0, None, 0),
    (" 12.000000 ", "double", 12.0, 12.0, 12, None),
    ("*********", "int", 0.0, 0.0, None, 0),
    ("0", "int", 0.0, 0.0, 0, 0),
]


def test_coercion_cases(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "t string, ty string")
    out = df.select(
        coerce_measure(F.col("t")).alias("m"),
        coerce_measure_compat(F.col("t"), F.col("ty")).alias("mc"),
        coerce_id(F.col("t")).alias("i"),
        coerce_id_compat(F.col("t"), F.col("ty")).alias("ic"),
    ).collect()
    for got, case in zip(out, CASES):
        assert (got.m, got.mc, got.i, got.ic) == case[2:], (case, got)


def test_dbf_value_type(spark):
    df = spark.createDataFrame(
        [("N", 9, 0), ("N", 10, 0), ("N", 19, 6), ("F", 19, 11), ("C", 20, 0)],
        "t string, w int, d int",
    )
    got = [r.v for r in df.select(dbf_value_type(F.col("t"), F.col("w"), F.col("d")).alias("v")).collect()]
    assert got == ["int", "long", "double", "double", "string"]
