"""Shapefile decoding, byte by byte, and the job on raw files.  All shapes and names are made up for the tests."""

import os
import struct

import pytest

from gridlight.plans import common, etl, inputs
from gridlight.sources import shapefiles
from gridlight.tables import InputLayout

from .conftest import arrow_rows, assert_same_rows, duck_for, sf_dir

SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
HOLE = [(0.1, 0.1), (0.2, 0.1), (0.1, 0.2), (0.1, 0.1)]


def shape(kind, rings=()):
    points = [p for ring in rings for p in ring]
    if kind == 0:
        return struct.pack("<i", 0)
    starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
    body = struct.pack("<i4d2i", kind, 0, 0, 1, 1, len(rings), len(points)) + struct.pack(f"<{len(rings)}i", *starts)
    body += b"".join(struct.pack("<2d", *p) for p in points)
    if kind == 15:  # range and values of Z, then of M
        body += 2 * struct.pack(f"<{2 + len(points)}d", *[7.0] * (2 + len(points)))
    return body


def shp(shapes):
    records = b"".join(struct.pack(">ii", k, len(s) // 2) + s for k, s in enumerate(shapes, 1))
    return struct.pack(">i20xi", 9994, (100 + len(records)) // 2) + bytes(72) + records


def dbf(fields, rows):
    """``fields`` are (name, type, width, decimals); rows are (deleted, texts as bytes)."""
    head = b"".join(struct.pack("<11sc4xBB14x", n.encode(), t.encode(), w, d) for n, t, w, d in fields)
    width = 1 + sum(f[2] for f in fields)
    body = b"".join((b"*" if deleted else b" ") + b"".join(v.rjust(f[2]) for v, f in zip(values, fields)) for deleted, values in rows)
    return struct.pack("<B3xIHH20x", 3, len(rows), 33 + len(head), width) + head + b"\r" + body + b"\x1a"


def file_table(spark, files):
    return spark.createDataFrame([(f"/in/{name}", bytearray(content)) for name, content in files.items()], "path string, content binary")


def decoded(spark, files, attributes=("nl_obs", "place")):
    rows = shapefiles.decode(file_table(spark, files), attributes).collect()
    return {(r.src_file, r.record_no): r for r in rows}


def test_records_keep_their_shapes_flags_and_texts(spark):
    fields = [("place", "C", 8, 0), ("nl_obs", "N", 12, 6)]
    values = [(False, ["Élo".encode(), b"7.000000"]), (True, [b"b c", b"*" * 12]), (False, [b"", b""])]
    files = {
        "a.shp": shp([shape(5, [SQUARE, HOLE]), shape(15, [SQUARE]), shape(0)]), "a.dbf": dbf(fields, values), "a.cpg": b"UTF-8\n",
        "b.shp": shp([shape(5, [SQUARE])]), "b.dbf": dbf(fields[::-1], [(False, [b"0", "Élo".encode("latin-1")])]),
        "c.shp": shp([]), "c.dbf": dbf(fields, []), "readme.txt": b"x",
    }
    got = decoded(spark, files)
    assert len(got) == 4
    first, second, third, other = (got[k] for k in sorted(got))
    assert [[tuple(p) for p in ring] for ring in first.rings] == [SQUARE, HOLE]
    assert [[tuple(p) for p in ring] for ring in second.rings] == [SQUARE] and third.rings is None
    assert [(r.shape_type, r.deleted, r.nl_obs, r.place) for r in (first, second, third, other)] == [
        (5, False, "7.000000", "Élo"), (15, True, "*" * 12, "b c"), (0, False, None, None), (5, False, "0", "Élo"),
    ]
    described = {tuple(r) for r in shapefiles.field_descriptors(file_table(spark, files)).collect()}
    assert ("/in/a.shp", 2, "nl_obs", "N", 12, 6, "UTF-8") in described
    assert ("/in/b.shp", 2, "place", "C", 8, 0, None) in described and len(described) == 6


def test_large_files_are_decoded_in_pieces(spark):
    n = 2 * shapefiles.PIECE + 300
    rings = [[(float(k), 0.0), (0.0, float(k)), (1.0, 1.0), (float(k), 0.0)] for k in range(n)]
    files = {
        "a.shp": shp([shape(5, [ring]) if k % 7 else shape(0) for k, ring in enumerate(rings)]),
        "a.dbf": dbf([("nl_obs", "N", 9, 0)], [(k % 5 == 0, [str(k).encode()]) for k in range(n)]),
    }
    got = decoded(spark, files)
    assert len(got) == n
    for k in range(n):
        row = got["/in/a.shp", k + 1]
        assert (row.nl_obs, row.deleted, row.place) == (str(k), k % 5 == 0, None)
        assert row.rings is None if k % 7 == 0 else tuple(row.rings[0][1]) == (0.0, float(k))


ONE = dbf([("nl_obs", "N", 4, 0)], [(False, [b"1"])])


@pytest.mark.parametrize("files", [
    {"bad.shp": shp([shape(0)])},
    {"bad.shp": shp([]), "other.dbf": ONE},
    {"bad.shp": shp([shape(0)] * 2), "bad.dbf": ONE},
    {"bad.shp": shp([]), "bad.dbf": ONE},
    {"bad.shp": shp([shape(5, [SQUARE])])[:-8], "bad.dbf": ONE},
    {"bad.shp": b"text", "bad.dbf": ONE},
    {"bad.shp": shp([shape(0)]), "bad.dbf": ONE[:40]},
    {"bad.shp": shp([shape(0)]), "bad.dbf": ONE, "bad.cpg": b"no such page"},
], ids=["no dbf", "no dbf, no records", "fewer rows", "more rows", "cut short", "not a shapefile", "dbf cut short", "unknown encoding"])
def test_files_that_do_not_fit_are_named(spark, files):
    with pytest.raises(Exception, match="/in/bad.shp"):
        decoded(spark, files)


def plain_records(files):
    """(path, number, type, deleted, point count, nl_obs) of every record, read one after the other."""
    for path, content in files.items():
        if not path.endswith(".shp"):
            continue
        table, at, row = files[path[:-4] + ".dbf"], 100, 0
        header, width = struct.unpack_from("<HH", table, 8)
        offset, sizes = 1, {}
        for f in range(32, header - 1, 32):
            name = table[f : f + 11].split(b"\0")[0].decode()
            sizes[name] = offset, table[f + 16]
            offset += table[f + 16]
        start, size = sizes["nl_obs"]
        while at < len(content):
            number, words = struct.unpack_from(">ii", content, at)
            kind = struct.unpack_from("<i", content, at + 8)[0]
            points = struct.unpack_from("<i", content, at + 48)[0] if kind else -1
            cells = table[header + row * width :][:width]
            yield path, number, kind, cells[:1] == b"*", points, cells[start : start + size].decode().strip() or None
            at, row = at + 8 + 2 * words, row + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_files_match_a_plain_reader(spark, scale):
    d = sf_dir(scale)
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{d}/overlay_files.parquet").collect()}
    got = inputs.shapefile_decode(spark, d).selectExpr(
        "src_file", "record_no", "shape_type", "deleted", "coalesce(size(flatten(rings)), -1)", "nl_obs"
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain_records(files)))


def raw_documents(d, records):
    con = duck_for(d)
    con.register("decoded", records)
    con.execute("CREATE OR REPLACE VIEW fragments AS SELECT * FROM decoded")
    return arrow_rows(con.sql(etl.LIGHT_POPULATION_DOCUMENTS_SQL.replace("/data/overlay/", "/data/overlay_raw/")).to_arrow_table())


def test_job_on_raw_files_replaces_its_target(spark, tmp_path):
    d, target = sf_dir("sf0.01"), str(tmp_path / "documents")
    want = raw_documents(d, inputs.shapefile_decode(spark, d).toArrow())
    for _ in range(2):
        assert_same_rows(arrow_rows(etl.light_population_from_files(spark, d, target).toArrow()), want)
    with pytest.raises(ValueError, match="/data/none"):
        etl.light_population_from_files(spark, d, target, light="/data/none")
    assert etl.read_documents(spark, target, etl.light_population_from_files(spark, d).schema).count() == len(want)


def test_job_on_live_folders(spark, tmp_path):
    d = sf_dir("sf0.001")
    for r in spark.read.parquet(f"{d}/overlay_files.parquet").collect():
        path = tmp_path / "overlay" / os.path.basename(r.path)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(r.content)
    for kind, folder in (("light", "light"), ("pop", "pop")):
        (tmp_path / folder).mkdir()
        lines = spark.read.parquet(f"{d}/{kind}_lines.parquet").where(f"src_file rlike '^/data/zonal/{folder}/[^/]+[.]csv$'")
        for r in lines.selectExpr("src_file", "struct(line_no, line) as l").groupBy("src_file").agg({"l": "collect_list"}).collect():
            (tmp_path / folder / os.path.basename(r[0])).write_text("\n".join(x.line for x in sorted(r[1])) + "\n", newline="")
    layout = InputLayout(*[str(tmp_path / f) for f in ("overlay", "light", "pop")])
    got = etl.documents_from_folders(spark, str(tmp_path / "out"), layout)
    assert_same_rows(arrow_rows(got.toArrow()), arrow_rows(etl.light_population_from_files(spark, d).toArrow()))
    (tmp_path / "empty").mkdir()
    with pytest.raises(ValueError, match="empty"):
        common.folder_tables(spark, InputLayout(layout.overlay, str(tmp_path / "empty"), layout.pop))
