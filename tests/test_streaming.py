import os
import tempfile

from pyspark.sql import functions as F

from gridlight.plans import common, etl
from gridlight.sinks.batches import BatchTable
from gridlight.sources.csv_tiles import LIGHT_MEASURES
from gridlight.streaming.etl_stream import completed_documents
from gridlight.streaming.ingest import cells_from_files, read_cell_table, start_cell_ingest

from .conftest import assert_same_rows, sf_dir

COLUMNS = (("obs", "int"), ("a", "double"), ("b", "double"))


def write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_ingest_takes_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="gridlight-ingest-")
    landing, table, ckpt = f"{root}/in", f"{root}/cells", f"{root}/ckpt"
    os.makedirs(landing)
    write(landing, "t_1.csv", "obs,a,b\r\n1,1.5,2\r\n2,,3\r\n", 1_490_000_000)
    write(landing, "t_2.csv", "obs,b,a\n1,20,10\n", 1_490_000_100)
    write(landing, "t_2.csv.bak", "obs,a,b\n9,9,9\n", 1_490_000_100)
    start_cell_ingest(spark, landing, table, ckpt, COLUMNS).awaitTermination()
    first = sorted(tuple(r) for r in read_cell_table(spark, table, COLUMNS).collect())
    assert first == [(1, 1.5, 2.0, 1), (1, 10.0, 20.0, 2), (2, None, 3.0, 1)]
    # a tile delivered late lands after the first run; the restart takes only it
    write(landing, "t_3.csv", "obs,a,b\n7,7,7\n", 1_480_000_000)
    start_cell_ingest(spark, landing, table, ckpt, COLUMNS).awaitTermination()
    again = sorted(tuple(r) for r in read_cell_table(spark, table, COLUMNS).collect())
    assert again == sorted(first + [(7, 7.0, 7.0, 3)])
    # a third run with nothing new adds nothing
    start_cell_ingest(spark, landing, table, ckpt, COLUMNS).awaitTermination()
    assert sorted(tuple(r) for r in read_cell_table(spark, table, COLUMNS).collect()) == again


def test_light_columns_cover_all_measures():
    assert len(LIGHT_MEASURES) == 48 and LIGHT_MEASURES[0] == "F101992_sum" and LIGHT_MEASURES[-1] == "F182013_mean"


def test_each_document_comes_once_whatever_arrives_first(spark, tmp_path):
    t = common.open_tables(spark, sf_dir("sf0.001"))
    inputs = {"fragments": common.fragments(t), "pop": common.pop_cells(t), "light": common.light_cells(t)}
    tables = {name: BatchTable(spark, str(tmp_path / name), df.schema) for name, df in inputs.items()}
    found = []
    for batch in range(3):
        for name, df in inputs.items():
            came = df.where(F.pmod(F.xxhash64(F.lit(name), *[F.col(f"`{c}`") for c in df.columns]), F.lit(3)) == batch)
            tables[name].write(came, batch)
            if batch == 1:  # a repeated attempt takes the place of the first
                tables[name].write(came, batch)
        found += completed_documents(tables, batch).collect()
    want = etl.documents_from_tables(t).collect()
    assert want
    assert_same_rows(found, want)


def test_header_is_read_once_per_file_and_not_for_each_line(spark):
    files = spark.createDataFrame([("/in/t_5.csv", "b,obs\r\n2.5,1\r\n,2\r\n")], "src_file string, text string")
    cells = cells_from_files(files, COLUMNS)
    assert sorted(map(tuple, cells.collect())) == [(1, None, 2.5, 5), (2, None, None, 5)]
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Generate explode")]
    assert "text#" not in above and "array_position" not in above
