"""Deliveries of overlay shapefiles replace the documents of their files and no others."""

import pytest
from pyspark.sql import functions as F

from gridlight.plans import deliveries, etl, inputs

from .conftest import arrow_rows, assert_same_rows, duck_for, sf_dir


def expected(d, decoded):
    """The documents of the stored records with the delivered files put in their place, from SQL."""
    con = duck_for(d)
    con.register("delivered", decoded)
    con.execute("""CREATE TABLE merged AS
        SELECT src_file, record_no, shape_type, deleted, rings, nl_obs, pop_area, pop_part, int_area, nl_area, nl_part, pop_obs
        FROM fragments WHERE src_file NOT IN (SELECT replace(src_file, '_raw', '') FROM delivered)
        UNION ALL
        SELECT replace(src_file, '_raw', ''), record_no, shape_type, deleted, rings, nl_obs, pop_area, pop_part, int_area, nl_area, nl_part, pop_obs
        FROM delivered""")
    con.execute("CREATE OR REPLACE VIEW fragments AS SELECT * FROM merged")
    sql = etl.LIGHT_POPULATION_DOCUMENTS_SQL.replace(
        "SELECT f.nl_obs, f.pop_area", "SELECT CAST(regexp_extract(f.src_file, '([0-9]+)\\.shp$', 1) AS BIGINT) AS overlay_tile, f.nl_obs, f.pop_area"
    )
    return arrow_rows(con.sql(sql).to_arrow_table())


def test_delivery_replaces_its_files_and_can_be_repeated(spark, tmp_path):
    d, collection = sf_dir("sf0.01"), str(tmp_path / "collection")
    want = expected(d, inputs.shapefile_decode(spark, d).toArrow())
    for _ in range(2):
        assert_same_rows(arrow_rows(deliveries.overlay_delivery_update(spark, d, collection).toArrow()), want)


def copy_tables(spark, source, target, files):
    for name in ("fragments", "folder_files", "light_lines", "pop_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    files.write.parquet(f"{target}/overlay_files.parquet")
    return str(target)


def test_undecodable_file_is_named_and_changes_nothing(spark, tmp_path):
    d, collection = sf_dir("sf0.001"), str(tmp_path / "collection")
    before = sorted(map(str, deliveries.overlay_delivery_update(spark, d, collection).collect()))
    files = spark.read.parquet(f"{d}/overlay_files.parquet")
    broken = files.where("path like '%.shp'").agg(F.min("path")).first()[0]
    cut = files.withColumn("content", F.when(F.col("path") == broken, F.expr("substring(content, 1, 150)")).otherwise(F.col("content")))
    with pytest.raises(Exception, match=broken.rsplit("/", 1)[-1]):
        deliveries.overlay_delivery_update(spark, copy_tables(spark, d, tmp_path / "cut", cut), collection)
    assert sorted(map(str, deliveries.read_collection(spark, collection).collect())) == before


def test_delivered_file_without_documents_removes_the_old_ones(spark, tmp_path):
    d, collection = sf_dir("sf0.001"), str(tmp_path / "collection")
    stored = deliveries.common.open_tables(spark, d)
    deliveries.add_delivery(stored, collection)
    before = deliveries.read_collection(spark, collection).groupBy("overlay_tile").count().collect()
    gone = max(before, key=lambda r: r["count"]).overlay_tile
    # the same file again, but with every record marked as deleted
    name = f"path rlike '[^0-9]0*{gone}[.]shp$'"
    stored.given = {
        "folder_files": stored.folder_files().where(f"{name} or path like '%.csv'"),
        "fragments": stored.fragments().where(name.replace("path", "src_file")).withColumn("deleted", F.lit(True)),
    }
    deliveries.add_delivery(stored, collection)
    after = deliveries.read_collection(spark, collection).groupBy("overlay_tile").count().collect()
    assert sorted(map(tuple, after)) == sorted(tuple(r) for r in before if r.overlay_tile != gone)
