"""Helpers shared by the text operations: hash folds and bounded slices of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from gridlight.session import checkpoint_dir

# Bytes of text that a Python worker handles at once.  A longer text is
# handled alone, so memory follows the longest text and not the batch.
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``folds``; a null id counts as empty text."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(c.cast("string"), F.lit(""))) % folds


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``SLICE_BYTES`` of text.

    Yields each slice with its texts as UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            values = texts.slice(start, stop - start).cast(pa.large_binary()).to_pylist()
            yield part, [v or b"" for v in values]
            start = stop


def sample_sizes(counts: list[int], max_rows: int, least: int = 200) -> list[int]:
    """How many rows to take of each group, given how many it has.

    Groups keep their proportions, but a rare one gives up to ``least`` rows, or
    its part of half the sample if there are many groups.  Each group gives at
    least two, or its only one, even if that takes more than ``max_rows``.
    """
    if sum(counts) <= max_rows:
        return counts
    least = max(2, min(least, max_rows // (2 * len(counts))))
    rare = [n * max_rows < least * sum(counts) for n in counts]
    left = max_rows - sum(min(n, least) for n, r in zip(counts, rare) if r)
    frequent = sum(n for n, r in zip(counts, rare) if not r)
    return [min(n, least if r else max(least, n * left // frequent)) for n, r in zip(counts, rare)]


def sample_by(rows: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """A sample of ``rows`` by hash order in which every combination of values of ``columns`` occurs.

    ``sample_sizes`` sets the sizes; ``place`` counts the rows of a combination
    from 1.  ``columns`` hold no nulls.  Only rows whose hash is low enough for
    the size wanted are shuffled.
    """
    at = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11) / F.lit(2.0**53)
    groups = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first")).collect()
    # some more than the size, so that chance hardly ever leaves too few; the first row is always in
    limits = [
        (*g[:-2], size, max(g["first"], (size + 4 * size**0.5 + 8) / g["n"]))
        for g, size in zip(groups, sample_sizes([g["n"] for g in groups], max_rows))
    ]
    schema = StructType([*[rows.schema[c] for c in columns], StructField("__size", LongType()), StructField("__upto", DoubleType())])
    near = rows.withColumn("__at", at).join(F.broadcast(rows.sparkSession.createDataFrame(limits, schema)), columns)
    order = Window.partitionBy(*columns).orderBy("__at", *[c for c in rows.columns if c not in columns])
    placed = near.where(F.col("__at") <= F.col("__upto")).withColumn("place", F.row_number().over(order))
    return placed.where(F.col("place") <= F.col("__size")).select(*rows.columns, "place")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_columns: list[str], max_rows: int, max_chars: int
) -> DataFrame:
    """(text, labels...) of at most ``max_rows`` labelled documents, picked by ``sample_by`` so that rare labels occur.

    ``labels`` has ``doc_id`` and the label columns; rows where any of them is
    null are left out, and an id labelled more than once takes its largest
    labels.  Texts over ``max_chars`` characters are not used for fitting.  The
    picked ids are broadcast, which ``max_rows`` bounds.
    """
    known = labels.select("doc_id", *label_columns).dropna().groupBy("doc_id").agg(*[F.max(c).alias(c) for c in label_columns])
    picked = sample_by(known, label_columns, max_rows).select(
        F.col("doc_id").alias("__id"), *[F.col(c).alias(f"__{c}") for c in label_columns]
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(picked), texts.doc_id == picked["__id"]).select(
        "text", *[F.col(f"__{c}").alias(c) for c in label_columns]
    )


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read again."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of runs laid end to end: each start, counted up for its length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
