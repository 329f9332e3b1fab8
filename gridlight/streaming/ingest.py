"""Incremental ingest of CSV tiles as they land in their folder.

Each tile is read whole by the streaming file source (one row per file, its
size bounded by the tile grid), split into lines and parsed against its own
header, so no join is needed inside the stream.  The file source records
which files each micro-batch took in the checkpoint, and the Parquet file
sink records which batches were committed, so after a stop and restart every
file lands in the table exactly once.  Files are taken oldest first, so a
tile delivered weeks late is simply picked up by a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridlight.sources.csv_tiles import LIGHT_COLUMNS, header_positions, split_fields, typed_cells
from gridlight.sources.files import tile_id


# How much older than the newest file seen a landing file may be and still be
# taken.  The file source skips older files (its default is a week), which
# would lose tiles delivered late with their original modification time; it
# remembers the names of files seen within this age to take each exactly once.
# A century is an age that no tile reaches.
MAX_FILE_AGE = "36500d"


def tile_files_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Streaming ``src_file, text, modified`` of the ``*.csv`` files directly in ``folder``."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", "*.csv")
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        F.regexp_replace(F.col("_metadata.file_path"), "^file:", "").alias("src_file"),
        F.col("value").alias("text"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def cells_from_files(files: DataFrame, columns=LIGHT_COLUMNS) -> DataFrame:
    """Typed cells of whole-file rows: each data line against its own file's header."""
    lines = F.split(F.col("text"), "\n", -1)
    no_trailing = F.when(F.element_at(lines, -1) == F.lit(""), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    header = split_fields(F.element_at("_lines", 1))
    # all that a file's lines share is computed before they become rows, so once per file
    read = files.select("src_file", no_trailing.alias("_lines")).select(
        tile_id(F.col("src_file")).alias("part"),
        header_positions(header, [n for n, _ in columns]).alias("_at"),
        F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))).alias("_lines"),
    )
    return typed_cells(read.select("part", "_at", F.explode("_lines").alias("line")), columns)


def start_cell_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    columns=LIGHT_COLUMNS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the cells of newly landed tiles to the Parquet ``table``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running.  Restarting with the same ``checkpoint`` resumes
    where the last committed batch ended.
    """
    return append_cells(tile_files_stream(spark, folder, max_files_per_trigger), table, checkpoint, columns, available_now)


def append_cells(
    files: DataFrame, table: str, checkpoint: str, columns=LIGHT_COLUMNS, available_now: bool = True
) -> StreamingQuery:
    """Start appending the cells of streamed tile files (``src_file, text``) to the Parquet ``table``."""
    writer = (
        cells_from_files(files, columns).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("part")
        .outputMode("append")
    )
    return triggered(writer, available_now).start(table)


def triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """``writer`` set to take what has landed and stop, or to look for new files every minute."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def read_cell_table(spark: SparkSession, table: str, columns=LIGHT_COLUMNS) -> DataFrame:
    """The committed rows of an ingested cell table."""
    schema = ", ".join([f"`{n}` {t}" for n, t in columns] + ["part bigint"])
    return spark.read.schema(schema).parquet(table).select(*[n for n, _ in columns], "part")
