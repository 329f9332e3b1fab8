import math
from pathlib import Path

from gridlight.sinks.documents import committed_versions, read_documents, write_documents


def test_replace_and_ignore_stopped_runs(spark, tmp_path):
    target = str(tmp_path / "docs")
    schema = "k int, v double, g struct<type:string,coordinates:array<double>>"
    first = spark.createDataFrame([(1, 1.0, ("Point", [1.0, 2.0]))], schema)
    second = spark.createDataFrame(
        [(2, float("nan"), ("Point", [0.0, 0.0])), (3, float("inf"), None), (4, None, None), (4, None, None)], schema)
    for fmt in ("json", "parquet"):
        t = f"{target}-{fmt}"
        write_documents(first, t, fmt)
        # a stopped run: rows written but never committed
        first.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{t}/run-99999999T-stopped")
        assert len(committed_versions(spark, t)) == 1
        write_documents(second, t, fmt)
        back = read_documents(spark, t, second.schema, fmt).orderBy("k").collect()
        assert [r.k for r in back] == [2, 3, 4, 4]
        assert math.isnan(back[0].v) and back[1].v == float("inf") and back[2].v is None
        assert back[0].g.coordinates == [0.0, 0.0] and back[1].g is None


def test_json_documents_are_compressed(spark, tmp_path):
    docs = spark.range(5000).selectExpr("id AS nl_obs", "0.5D AS pop_area", "named_struct('type', 'Point') AS geometry")
    sizes = {}
    for options in ({}, {"compression": "none"}):
        target = str(tmp_path / f"docs-{len(options)}")
        version = write_documents(docs, target, "json", options)
        assert sorted(read_documents(spark, target, docs.schema, "json").collect()) == sorted(docs.collect())
        sizes[len(options)] = sum(f.stat().st_size for f in Path(version).glob("part-*"))
    assert 4 * sizes[0] < sizes[1]
