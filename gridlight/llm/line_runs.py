"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

``LineRuns`` keeps how many documents hold each line, as runs sorted by the line's
hash.  A new batch of documents is merged with the runs to leave out lines that one
of them already knows to be common; the counts of the others become a run of
their own.  Once a level is full, its runs are merged into one of the next level,
so a line is rewritten a number of times that grows with the logarithm of the
batches.  Runs are never changed: a small table names the current ones and is
written last, so a stopped batch leaves the runs of the one before.

Lines are compared without ASCII white space at both ends and with A-Z
lower-cased, by a 128-bit hash.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridlight.llm import texts
from gridlight.session import checkpoint_dir
from gridlight.sinks.documents import committed_versions, read_documents, write_documents

# Runs that a level holds before they are merged.
FANOUT = 4
# A line with at least this part of all lines is looked up in a broadcast set,
# which so has at most this many lines; all others are joined.
FREQUENT = 10_000


def line_hashes(text: bytes) -> list[bytes | None]:
    """The hash of each line of a text, None for a blank one."""
    return [xxhash.xxh3_128_digest(key) if key else None for key in (line.strip().lower() for line in text.split(b"\n"))]


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): the distinct hashes of each document's lines, blank ones left out."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            lines = [list(set(line_hashes(text)) - {None}) for text in values]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lines, pa.list_(pa.binary()))], ["doc_id", "lines"])

    return docs.select("doc_id", "text").mapInArrow(hashes, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lines array<binary>")


class LineRuns:
    """Counts of documents per line, in a folder that all executors see."""

    def __init__(self, spark: SparkSession, folder: str, common_from: int):
        self.spark, self.folder, self.common_from = spark, folder.rstrip("/"), common_from

    def runs(self) -> list[tuple[int, str]]:
        """(level, path) of the current runs."""
        index = f"{self.folder}/index"
        if not committed_versions(self.spark, index):
            return []
        return [tuple(r) for r in read_documents(self.spark, index, "level int, path string").collect()]

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        empty = self.spark.createDataFrame([], "line binary, n long")
        return reduce(DataFrame.unionByName, [self.spark.read.schema(empty.schema).parquet(path) for _, path in runs], empty)

    def _write(self, level: int, counts: DataFrame) -> tuple[int, str]:
        path = f"{self.folder}/run-{level}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("line").write.parquet(path)
        return level, path

    def add(self, lines: DataFrame) -> None:
        """Count a new batch of documents, given as their ``document_lines``."""
        runs = self.runs()
        counts = lines.select(F.explode("lines").alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        known = self._read(runs).where(F.col("n") >= self.common_from).select("line")
        runs.append(self._write(0, counts.join(known.hint("merge"), "line", "left_anti")))
        level = 0
        while len(full := [run for run in runs if run[0] == level]) >= FANOUT:
            merged = self._read(full).groupBy("line").agg(F.sum("n").alias("n"))
            runs = [run for run in runs if run[0] != level] + [self._write(level + 1, merged)]
            level += 1
        write_documents(self.spark.createDataFrame(runs, "level int, path string").coalesce(1), f"{self.folder}/index")

    def common(self) -> DataFrame:
        """(line, n) of the lines that enough documents hold; n may be too low, since common lines are not counted on."""
        return self._read(self.runs()).groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= self.common_from)


def drop_common_lines(docs: DataFrame, lines: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` without the lines in ``common``, followed by ``n_lines`` (before) and ``n_dropped``.

    ``lines`` are the ``document_lines`` of ``docs``.  Columns of ``docs`` with
    these two names are replaced.  A null or empty text is one blank line and
    becomes an empty text; blank lines always stay.
    """
    held = lines.select("doc_id", F.explode("lines").alias("line"))
    total = held.count()
    counts = held.groupBy("line").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") * FREQUENT >= total)
    frequent = counts.select("line").checkpoint()  # at most FREQUENT lines
    always = {bytes(r.line) for r in common.join(F.broadcast(frequent), "line", "left_semi").collect()}
    rare = held.join(F.broadcast(frequent), "line", "left_anti").join(common.select("line").hint("merge"), "line", "left_semi")
    drop = rare.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line").alias("__drop"))
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            out, counts = [], []
            for text, own in zip(values, part.column("__drop").to_pylist()):
                own = set(own or ())
                found = text.split(b"\n")
                kept = [line for line, h in zip(found, line_hashes(text)) if h is None or h not in own and h not in always]
                out.append(b"\n".join(kept).decode())
                counts.append((len(found), len(found) - len(kept)))
            columns = [pa.array(out, pa.string()) if n == "text" else part.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(c, pa.int64()) for c in zip(*counts)], [*names, "n_lines", "n_dropped"])

    joined = docs.join(drop, docs["doc_id"].eqNullSafe(drop["__id"]), "left").select(*[docs[n] for n in names], "__drop")
    return joined.mapInArrow(keep, schema)


def remove_shared_lines(docs: DataFrame, common_from: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``common_from`` documents hold, as ``drop_common_lines`` returns them.

    The documents are counted in ``batches`` parts, as later deliveries would be.
    """
    spark = docs.sparkSession
    lines = texts.saved(document_lines(docs).withColumn("batch", F.spark_partition_id() % batches), "document-lines")
    runs = LineRuns(spark, f"{checkpoint_dir(spark).rstrip('/')}/line-runs-{uuid.uuid4().hex}", common_from)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    return drop_common_lines(docs, lines, runs.common())


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them at least ten documents hold, and the SHA-256 of the rest."""
    kept = remove_shared_lines(texts.documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
