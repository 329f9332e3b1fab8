"""A table that grows by numbered batches, each held exactly once.

Every batch has a folder of its own, which a repeated attempt gives a new
version (see ``documents``).  Readers take the newest complete version of each
batch, so neither a stopped nor a repeated attempt shows up twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlight.sinks.documents import child_names, committed_versions, write_documents


class BatchTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch: int) -> None:
        write_documents(rows, f"{self.folder}/{batch}")

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Rows of the batches from ``first`` to ``last``, both included."""
        held = sorted(int(name) for name in child_names(self.spark, self.folder) if name.isdigit())
        versions = [
            committed_versions(self.spark, f"{self.folder}/{batch}")[-1:]
            for batch in held
            if batch >= first and (last is None or batch <= last)
        ]
        paths = [path for found in versions for path in found]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
