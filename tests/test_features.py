import pytest

from gridlight.sources import features

RECORDS = (
    "src_file string, record_no int, shape_type int, deleted boolean, "
    "rings array<array<struct<x:double,y:double>>>, nl_obs string, pop_area string, pop_part string, "
    "int_area string, nl_area string, nl_part string, pop_obs string"
)
FIELDS = "src_file string, field_no int, field_name string, field_type string, width int, decimals int, codepage string"
SQUARE = [[{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 2.0}, {"x": 2.0, "y": 2.0}, {"x": 2.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]]
NAMES = ("nl_obs", "pop_area", "pop_part", "int_area", "nl_area", "nl_part", "pop_obs")


def dbf(path, types):
    # made-up descriptors: (type letter, width, decimals) per field, in record order
    return [(path, i + 1, n, t, w, d, None) for i, (n, (t, w, d)) in enumerate(zip(NAMES, types))]


def test_features_types_and_blank_attributes(spark):
    recs = spark.createDataFrame([
        ("/o/a.shp", 1, 5, False, SQUARE, "7", " ", "3", "2.5", "4", "1", None),
        ("/o/a.shp", 2, 0, False, None, "8", "1", "3", "2", "4", "1", "0"),
        ("/o/a.shp", 3, 5, True, SQUARE, "9", "1", "3", "2", "4", "1", "0"),
    ], RECORDS)
    fields = spark.createDataFrame(dbf("/o/a.shp", [("N", 9, 0), ("F", 19, 11), ("N", 12, 0), ("N", 24, 15),
                                                    ("N", 24, 15), ("N", 9, 0), ("C", 10, 0)]), FIELDS)
    got = {r.record: r for r in features.features(recs, fields).collect()}
    assert sorted(got) == [1, 2]
    first = got[1]
    assert dict(first.attrs)["pop_area"] is None and dict(first.attrs)["pop_obs"] is None
    assert dict(first.attrs)["nl_obs"] == "7"
    assert dict(first.attr_types) == {
        "nl_obs": "int", "pop_area": "double", "pop_part": "long", "int_area": "double",
        "nl_area": "double", "nl_part": "int", "pop_obs": "string",
    }
    assert got[2].rings is None and got[2].shape_type == 0


def test_features_without_descriptors_fail_naming_the_file(spark):
    recs = spark.createDataFrame([("/o/lost.shp", 1, 5, False, SQUARE, "1", "1", "1", "1", "1", "1", "1")], RECORDS)
    fields = spark.createDataFrame(dbf("/o/other.shp", [("N", 9, 0)] * 7), FIELDS)
    with pytest.raises(Exception, match="lost.shp"):
        features.features(recs, fields).collect()


def test_fragments_default_and_compat(spark):
    recs = spark.createDataFrame([
        ("/o/a.shp", 1, 5, False, SQUARE, "7", "3", "", "2.5", "4.000000", "12.0", "x"),
    ], RECORDS)
    fields = spark.createDataFrame(dbf("/o/a.shp", [("N", 9, 0), ("N", 9, 0), ("N", 9, 0), ("N", 24, 15),
                                                    ("N", 24, 15), ("N", 19, 6), ("N", 9, 0)]), FIELDS)
    plain = features.fragments(recs).first()
    assert (plain.nl_obs, plain.pop_area, plain.pop_part, plain.int_area, plain.nl_area, plain.nl_part, plain.pop_obs) == (
        7, 3.0, None, 2.5, 4.0, 12, None)
    assert plain.geometry.type == "Point" and plain.geometry.coordinates == [1.0, 1.0]
    compat = features.fragments(recs, fields, compat=True).first()
    # int fields count, blank ids are 0, a double-typed id is NULL, an int-typed area is 0.0
    assert (compat.nl_obs, compat.pop_area, compat.pop_part, compat.int_area, compat.nl_part, compat.pop_obs) == (
        7, 0.0, 0, 2.5, None, 0)


def test_missing_attribute_column_is_an_error(spark):
    recs = spark.createDataFrame([("/o/a.shp", 1, 5, False, SQUARE, "7")],
                                 "src_file string, record_no int, shape_type int, deleted boolean, "
                                 "rings array<array<struct<x:double,y:double>>>, nl_obs string")
    with pytest.raises(ValueError, match="pop_area"):
        features.fragments(recs)
