"""Decoded input tables and the folder layout they describe.

The jobs read their inputs as five tables stored side by side in one
directory (Parquet, one file or folder per table):

* ``fragments``    - one row per overlay shapefile record: shape and DBF text.
* ``dbf_fields``   - one row per DBF field descriptor of each overlay file.
* ``light_lines``  - one row per text line of each night-light CSV tile.
* ``pop_lines``    - one row per text line of each population CSV tile.
* ``folder_files`` - one row per file found in the input folders.

Two further tables hold raw input files:

* ``overlay_files`` - path and content of each file of an overlay delivery.
* ``index_lines``   - one row per text line of each CSV that maps cells to tiles.

Paths inside those tables name the original folders; ``InputLayout`` says
which folder holds which input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("fragments", "dbf_fields", "light_lines", "pop_lines", "folder_files")


@dataclass(frozen=True)
class InputLayout:
    """Folders of the three inputs, as their paths appear in the tables."""

    overlay: str = "/data/overlay"
    light: str = "/data/zonal/light"
    pop: str = "/data/zonal/pop"

    def folders(self) -> dict[str, str]:
        return {"overlay": self.overlay, "light": self.light, "pop": self.pop}


DEFAULT_LAYOUT = InputLayout()

# Tables whose rows carry heavy per-row work (geometry, CSV parsing); only
# these are worth spreading when they scan as too few tasks.
ROW_WORK_TABLES = ("fragments", "light_lines", "pop_lines")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan with fewer splits than the cluster has task slots one partition per slot.

    A table stored as one large row group scans as a single task, and the
    per-row work after it (centroids, CSV parsing) would run on one core.  A
    scan with fewer splits than slots is therefore spread round-robin.  What is
    shuffled for that stays below one split per slot, and a larger input is
    returned unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < slots:
        return df.repartition(slots)
    return df


class InputTables:
    """Lazy access to the decoded input tables of one directory.

    ``given`` tables take the place of the stored ones of the same name.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: InputLayout = DEFAULT_LAYOUT, given: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.given = given or {}

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return spread(df) if name in ROW_WORK_TABLES else df

    def fragments(self) -> DataFrame:
        return self.table("fragments")

    def dbf_fields(self) -> DataFrame:
        return self.table("dbf_fields")

    def light_lines(self) -> DataFrame:
        return self.table("light_lines")

    def pop_lines(self) -> DataFrame:
        return self.table("pop_lines")

    def overlay_files(self) -> DataFrame:
        return self.table("overlay_files")

    def index_lines(self) -> DataFrame:
        return self.table("index_lines")

    def folder_files(self) -> DataFrame:
        return self.table("folder_files")
