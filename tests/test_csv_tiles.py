import os
import tempfile

import pytest

from gridlight.sources import csv_tiles

COLUMNS = (("obs", "int"), ("a", "double"), ("b", "double"))


def lines_df(spark, files):
    rows = [(path, i + 1, line) for path, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "src_file string, line_no int, line string")


def test_header_order_and_crlf(spark):
    files = {
        "/in/t_0007.csv": ["obs,a,b\r", "1,1.5,2\r", "0,,0\r", "1,9,9\r"],
        "/in/t_12.csv": ["obs,b,a", "1,20.0,10"],
    }
    got = csv_tiles.read_cells(lines_df(spark, files), "/in", COLUMNS).collect()
    assert sorted(tuple(r) for r in got) == sorted([
        (1, 1.5, 2.0, 7), (0, None, 0.0, 7), (1, 9.0, 9.0, 7), (1, 10.0, 20.0, 12)])


def test_positional_compat_uses_first_header(spark):
    files = {"/in/t_1.csv": ["obs,a,b", "1,1,2"], "/in/t_2.csv": ["obs,b,a", "1,20,10"]}
    got = csv_tiles.read_cells(lines_df(spark, files), "/in", COLUMNS, positional=True).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1.0, 2.0, 1), (1, 20.0, 10.0, 2)]


def test_only_direct_lowercase_csv_files(spark):
    files = {
        "/in/t_1.csv": ["obs,a,b", "1,1,2"],
        "/in/t_1.CSV": ["obs,a,b", "2,1,2"],
        "/in/t_1.csv.bak": ["obs,a,b", "3,1,2"],
        "/in/old/t_1.csv": ["obs,a,b", "4,1,2"],
    }
    got = csv_tiles.read_cells(lines_df(spark, files), "/in", COLUMNS).collect()
    assert [r.obs for r in got] == [1]


def test_missing_digits_fails_naming_the_path(spark):
    files = {"/in/summary.csv": ["obs,a,b", "1,1,2"]}
    with pytest.raises(Exception, match="summary.csv"):
        csv_tiles.read_cells(lines_df(spark, files), "/in", COLUMNS).collect()


def test_empty_folder_fails_naming_the_folder(spark):
    files = {"/other/t_1.csv": ["obs,a,b", "1,1,2"]}
    with pytest.raises(ValueError, match="/in"):
        csv_tiles.read_cells(lines_df(spark, files), "/in", COLUMNS)


def test_read_lines_from_real_files(spark):
    d = tempfile.mkdtemp(prefix="gridlight-lines-")
    with open(os.path.join(d, "night_part_5123.csv"), "w", newline="") as f:
        f.write("obs,a,b\r\n1,6.0,0\r\n0,7.0,11.0\r\n")
    with open(os.path.join(d, "v2_part_007.csv"), "w") as f:
        f.write("obs,b,a\n2,3,4")
    lines = csv_tiles.read_lines(spark, d)
    assert lines.count() == 5
    got = csv_tiles.read_cells(lines, d, COLUMNS).collect()
    assert sorted(tuple(r) for r in got) == [(0, 7.0, 11.0, 5123), (1, 6.0, 0.0, 5123), (2, 4.0, 3.0, 7)]


def test_line_validation_reasons(spark):
    from gridlight.plans.reports import line_failures

    # made-up broken tiles for the test
    files = {
        "/in/t_1.csv": ["obs,a,b\r", "1,1,2\r", "2,1\r", ",1,2\r", "x,1,2\r", "3,abc,2\r", "4,,\r", "5,1,2,9"],
        "/in/t_2.csv": ["a,b", "1,2"],
    }
    got = sorted(
        (r.src_file, r.line_no, r.reason)
        for r in line_failures(lines_df(spark, files), ("obs", "a")).collect()
    )
    assert got == [
        ("/in/t_1.csv", 3, "field_count"),
        ("/in/t_1.csv", 4, "bad_obs"),
        ("/in/t_1.csv", 5, "bad_obs"),
        ("/in/t_1.csv", 6, "bad_number"),
        ("/in/t_1.csv", 8, "field_count"),
        ("/in/t_2.csv", 1, "missing_column"),
        ("/in/t_2.csv", 2, "bad_obs"),
    ]


def test_only_plain_numbers_are_read(spark):
    # made-up fields: the first ones are numbers, a cast would take some of the others for one
    good = {"7": 7.0, " 7 ": 7.0, "+1.5e-3": 0.0015, "5.": 5.0, ".5": 0.5}
    odd = ["7f", "7d", "NaN", "Infinity", "0x1p3", "1-2", ".", "1 2", "e5", "-", "", " "]
    texts = [*good, *odd]
    # each text in a line of numbers alone, and in one with a word
    lines = ["obs,a,b", *[f"{i},{v},1" for i, v in enumerate(texts)], *[f"{i},{v},word\r" for i, v in enumerate(texts)]]
    got = csv_tiles.read_cells(lines_df(spark, {"/in/t_1.csv": lines}), "/in", COLUMNS).collect()
    assert sorted((r.obs, str(r.a)) for r in got) == sorted(2 * [(i, str(good.get(v))) for i, v in enumerate(texts)])
    ids = csv_tiles.read_cells(lines_df(spark, {"/in/t_1.csv": ["obs,a,b", ".,1,1", "1e0,1,1", " 3,1,1"]}), "/in", COLUMNS).collect()
    assert [r.obs for r in ids] == [None, None, 3]


def test_readable_lines_are_told_by_their_own_fields(spark):
    from gridlight.plans.reports import line_failures, readable_lines

    # made-up broken tiles for the test
    files = {"/in/t_1.csv": ["obs,a,b", "1,1,2\r", "2,1", "x,1,2", "3,1-2,2", "4,,", "5,NaN,1"], "/in/t_2.csv": ["a,b", "1,2"]}
    lines = lines_df(spark, files)
    readable = readable_lines(lines, ("obs", "a"))
    plan = readable._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "LeftAnti" not in plan
    place = lambda rows: {(r.src_file, r.line_no) for r in rows}
    kept, failed = place(readable.collect()), place(line_failures(lines, ("obs", "a")).where("line_no > 1").collect())
    assert kept == {("/in/t_1.csv", n) for n in (1, 2, 6)} | {("/in/t_2.csv", 1)}
    assert kept | failed == place(lines.collect()) and not kept & failed


def test_read_cells_from_folder_aligns_headers_and_splits(spark):
    d = tempfile.mkdtemp(prefix="gridlight-csvdir-")
    with open(os.path.join(d, "night_part_5123.csv"), "w", newline="") as f:
        f.write("obs,a,b\r\n1,6.0,0\r\n0,7.0,11.0\r\n0,7.5,\r\n")
    with open(os.path.join(d, "v2_part_007.csv"), "w") as f:
        f.write("obs,b,a\n2,3,4\n")
    with open(os.path.join(d, "big_99.csv"), "w") as f:
        f.write("obs,b,a\n" + "".join(f"{i},{i}.5,{i}\n" for i in range(20000)))
    with open(os.path.join(d, "ignored.csv.bak"), "w") as f:
        f.write("obs,a,b\n9,9,9\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        got = csv_tiles.read_cells_from_folder(spark, d, COLUMNS)
        rows = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    small = [r for r in rows if r[3] != 99]
    assert small == [(0, 7.0, 11.0, 5123), (0, 7.5, None, 5123), (1, 6.0, 0.0, 5123), (2, 4.0, 3.0, 7)]
    big = [r for r in rows if r[3] == 99]
    assert len(big) == 20000 and big[0] == (0, 0.0, 0.5, 99) and big[-1] == (19999, 19999.0, 19999.5, 99)


def test_lines_are_read_in_batches(spark):
    from gridlight.functions.coercion import INT_MAX
    from gridlight.streaming.ingest import cells_from_files

    # made-up lines: short and long ones, numbers out of range, an empty line and one that is missing
    lines = ["obs,b,x,a", f"{INT_MAX},+1,no,2", f"{INT_MAX + 1},1e400,,-1e-400", "7", "+8,1,2,3,4", "", "-0,-0.0,,"]
    wanted = [(INT_MAX, 2.0, 1.0, 3), (None, -0.0, float("inf"), 3), (7, None, None, 3), (8, 3.0, 1.0, 3), (None, None, None, 3), (0, None, -0.0, 3)]
    stored = lines_df(spark, {"/in/t_3.csv": [*lines, None]})
    files = spark.createDataFrame([("/in/t_3.csv", "\n".join(lines) + "\n")], "src_file string, text string")
    read = (csv_tiles.read_cells(stored, "/in", COLUMNS), [*wanted, (None, None, None, 3)]), (cells_from_files(files, COLUMNS), wanted)
    for cells, expected in read:
        assert "ArrowEvalPython" in cells._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(repr, map(tuple, cells.collect()))) == sorted(map(repr, expected))
