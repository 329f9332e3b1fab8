import datetime
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("fragments", "dbf_fields", "light_lines", "pop_lines", "folder_files", "index_lines")


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("gridlight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlight-test-ck-"))
    yield s


def duck_for(directory: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    return con


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def multiset(rows, digits=9):
    return Counter(norm(tuple(r), digits) for r in rows)


def _is_map(v):
    return isinstance(v, list) and v and all(isinstance(e, tuple) and len(e) == 2 for e in v)


def _flat(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        v = list(v.values())
    elif _is_map(v):
        # maps are unordered: compare their entries sorted by key
        v = [x for kv in sorted(v, key=lambda kv: str(kv[0])) for x in kv]
    if isinstance(v, (list, tuple)):
        out = []
        for x in v:
            out.extend(_flat(x))
        return out
    return [v]


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _key_part(v):
    if v is None:
        return (0, 0, 0.0, "")
    if isinstance(v, float):
        return (1, 0, 0.0, "") if math.isnan(v) else (1, 1, v, "")
    if isinstance(v, (int, bool)):
        return (1, 1, float(v), "")
    return (2, 0, 0.0, str(v))


def _sort_key(row):
    return tuple(_key_part(v) for v in row)


def assert_same_rows(spark_rows, duck_rows, digits=9):
    """Equal as multisets, doubles compared to a relative tolerance of 10**-digits."""
    rel = 10.0 ** -digits
    a = sorted((_flat(tuple(r)) for r in spark_rows), key=_sort_key)
    b = sorted((_flat(tuple(r)) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"


def arrow_rows(table):
    """Rows of an Arrow table as tuples: structs as dicts, maps as (key, value) lists."""
    return [tuple(r.values()) for r in table.to_pylist()]
