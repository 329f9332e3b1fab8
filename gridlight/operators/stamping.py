"""Stamp a CSV tile's id into a fixed field of every line.

Some downstream tools expect the tile id inside the file rather than in its
name.  Stamping rewrites every line (the header too): split on bare commas,
pad with empty fields up to ``position``, set that field to the digits of the
file name as written (leading zeros kept) and join again.  Other fields are
unchanged, including a carriage return on the last one.  Files whose name
has no digits before '.csv' are skipped.  The input is never modified; the
stamped copies are written to a separate folder, one subfolder per tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlight.sources.files import tile_digits


def stamp_lines(lines: DataFrame, position: int = 6) -> DataFrame:
    """``src_file, line_no, line`` with field ``position`` (from 1) set to the tile id."""
    if position < 1:
        raise ValueError("position counts from 1")
    digits = tile_digits(F.col("src_file"))
    fields = F.split(F.col("line"), ",", -1)
    missing = F.greatest(F.lit(position) - F.size(fields), F.lit(0))
    padded = F.concat(fields, F.array_repeat(F.lit(""), missing))
    stamped = F.transform(
        padded, lambda v, i: F.when(i == F.lit(position - 1), F.col("_digits")).otherwise(v)
    )
    return (
        lines.withColumn("_digits", digits)
        .where(F.col("_digits") != "")
        .select("src_file", "line_no", F.array_join(stamped, ",").alias("line"), "_digits")
    )


def write_stamped(stamped: DataFrame, out: str) -> None:
    """Write stamped lines as text, one folder per tile id, lines in file order.

    Lines are range-partitioned on (file, line number) and sorted within each
    task: a large file spreads over several tasks, and its part files, taken in
    name order, hold its lines in order.
    """
    (
        stamped.repartitionByRange("src_file", "line_no")
        .sortWithinPartitions("src_file", "line_no")
        .select(F.col("line").alias("value"), F.col("_digits").alias("part"))
        .write.mode("errorifexists")
        .partitionBy("part")
        .text(out)
    )
