"""Session-level helpers: size-checked broadcast and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a per-file lookup table may have and still be
# broadcast.  Per-file tables carry a path and a few dozen ints, so this keeps
# a broadcast well under 100 MB; beyond it the join shuffles instead.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    The count runs once, on the small side only, so a broadcast never grows
    past a known bound; a larger table falls back to a shuffle join, where
    adaptive execution handles skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checked_broadcast(df: DataFrame, empty_message: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Like ``bounded_broadcast`` but raise ``ValueError(empty_message)`` if ``df`` is empty.

    One counting job serves both checks.
    """
    n = df.limit(max_rows + 1).count()
    if n == 0:
        raise ValueError(empty_message)
    return F.broadcast(df) if n <= max_rows else df


def require_rows(df: DataFrame, message: str) -> None:
    """Raise ``ValueError(message)`` if ``df`` is empty (reads one row at most)."""
    if not df.take(1):
        raise ValueError(message)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises if it is unset: on a cluster only a shared folder survives the
    loss of an executor, so no machine-local default is invented here.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d
