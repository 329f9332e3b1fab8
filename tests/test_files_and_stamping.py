import pytest

from gridlight.operators.stamping import stamp_lines
from gridlight.sources.files import stray_files, tile_ids, tile_manifest


def listing(spark, paths):
    return spark.createDataFrame([(p,) for p in paths], "path string")


def test_manifest_is_anchored_case_sensitive_and_flat(spark):
    files = listing(spark, ["/d/a_1.csv", "/d/a_1.CSV", "/d/a_1.csv.bak", "/d/sub/a_2.csv", "/dx/a_3.csv"])
    assert [r.path for r in tile_manifest(files, "/d").collect()] == ["/d/a_1.csv"]
    with pytest.raises(ValueError, match="/e"):
        tile_manifest(files, "/e")


def test_tile_ids_from_file_name(spark):
    files = listing(spark, ["/d/night_part_5123.csv", "/d/v2_part_007.csv", "/p/pop_7/x_00712.csv"])
    got = sorted((r.path, r.part) for r in tile_ids(files, ["/d", "/p/pop_7"]).collect())
    assert got == [("/d/night_part_5123.csv", 5123), ("/d/v2_part_007.csv", 7), ("/p/pop_7/x_00712.csv", 712)]


def test_stray_files(spark):
    files = listing(spark, [
        "/o/t_1.shp", "/o/t_1.dbf", "/o/README.txt", "/o/sub/t_2.shp",
        "/l/t_1.csv", "/l/_SUCCESS", "/l/t_1.csv.bak", "/p/t_1.csv", "/p/old/t_1.csv", "/elsewhere/x",
    ])
    got = sorted((r.path, r.folder) for r in stray_files(files, "/o", "/l", "/p").collect())
    assert got == [
        ("/l/_SUCCESS", "/l"), ("/l/t_1.csv.bak", "/l"), ("/o/README.txt", "/o"),
        ("/o/sub/t_2.shp", "/o"), ("/p/old/t_1.csv", "/p"),
    ]


def test_stamping(spark):
    lines = spark.createDataFrame(
        [("/d/t_77.csv", 1, "a,b,c"), ("/d/t_77.csv", 2, "1,2,3,4,5,6,7"), ("/d/t_007.csv", 1, "x,y\r"),
         ("/d/none.csv", 1, "a,b")],
        "src_file string, line_no int, line string",
    )
    got = sorted((r.src_file, r.line_no, r.line) for r in stamp_lines(lines).collect())
    assert got == [
        ("/d/t_007.csv", 1, "x,y\r,,,,007"),
        ("/d/t_77.csv", 1, "a,b,c,,,77"),
        ("/d/t_77.csv", 2, "1,2,3,4,5,77,7"),
    ]


def test_list_folder_feeds_the_manifest(spark):
    import os
    import tempfile

    from gridlight.sources.files import list_folder

    d = tempfile.mkdtemp(prefix="gridlight-list-")
    os.makedirs(os.path.join(d, "old"))
    for name in ("t_1.csv", "t_2.CSV", "t_3.csv.bak", "old/t_4.csv"):
        with open(os.path.join(d, name), "w") as f:
            f.write("obs,a\n1,2\n")
    listing = list_folder(spark, d)
    assert sorted(os.path.relpath(r.path, d) for r in listing.collect()) == [
        "old/t_4.csv", "t_1.csv", "t_2.CSV", "t_3.csv.bak"]
    assert [r.path for r in tile_manifest(listing, d).collect()] == [os.path.join(d, "t_1.csv")]
