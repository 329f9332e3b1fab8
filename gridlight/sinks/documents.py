"""Document sink that replaces a target as one atomic step.

A file target is a folder of *versions*.  Each write goes to a new version
folder ``run-<UTC time>-<random>``; Spark's output committer writes the
``_SUCCESS`` marker only after every task has committed.  Readers take the
newest version that has the marker.  So:

* a run that is stopped part-way leaves a version without a marker, which no
  reader sees, and a rerun needs no manual cleanup;
* while a run is in progress readers still see the previous complete result;
* after a run completes, only its rows are visible.

Nothing is deleted: earlier versions stay until an operator's retention job
removes them.  Formats without a path (a document database connector, for
example) are written with the connector's own overwrite mode.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PATH_FORMATS = ("parquet", "json", "orc")
VERSION_PREFIX = "run-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it does not exist."""
    fs, root, _ = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Version folders of ``target`` that hold a complete result, oldest first."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def commit_version(spark: SparkSession, version: str) -> None:
    """Mark a version folder of several tables as complete, once all of them are written.

    Spark marks each table's own folder; readers of the target look for the
    marker of the version, so they see all of its tables or none.
    """
    fs, root, jvm = _fs(spark, version)
    fs.create(jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS"), True).close()


def current_version(spark: SparkSession, target: str) -> str:
    """The newest complete version folder of ``target``."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"nothing complete at {target}")
    return versions[-1]


def new_version_path(target: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{target.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:12]}"


def write_documents(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Replace the documents at ``target`` with the rows of ``df``; return what was written.

    For path formats this is the new version folder; the write becomes visible
    when Spark commits the job.  JSON, which repeats every field's name in each
    document, is compressed unless ``options`` say otherwise.
    """
    options = ({"compression": "gzip"} if fmt == "json" else {}) | dict(options or {})
    spark = df.sparkSession
    if fmt in PATH_FORMATS:
        version = new_version_path(target)
        df.write.format(fmt).options(**options).mode("errorifexists").save(version)
        return version
    if "path" in {name.lower() for name in options}:
        raise ValueError(f"format {fmt} would overwrite a folder in place; use one of {', '.join(PATH_FORMATS)}")
    df.write.format(fmt).options(**options).mode("overwrite").save()
    return target


def read_documents(
    spark: SparkSession, target: str, schema: StructType, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The current documents of ``target``, read with an explicit schema.

    An explicit schema brings back NULLs that JSON omits and keeps NaN and
    infinities as doubles.
    """
    reader = spark.read.format(fmt).schema(schema).options(**dict(options or {}))
    if fmt in PATH_FORMATS:
        version = current_version(spark, target)
        if fmt == "json":
            reader = reader.option("allowNonNumericNumbers", "true")
        return reader.load(version)
    return reader.load()
