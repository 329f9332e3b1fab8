"""Column selection by name pattern."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def matching_columns(columns, pattern: str) -> list[str]:
    """Names whose whole text matches ``pattern`` (case-sensitive)."""
    rx = re.compile(pattern)
    return [c for c in columns if rx.fullmatch(c)]


def drop_by_pattern(df: DataFrame, pattern: str = "F.+", among=None) -> DataFrame:
    """Drop the columns whose whole name matches ``pattern``.

    ``among`` restricts the candidates to another table's column names, as
    when a joined result should lose only one input's measures.
    """
    names = matching_columns(among if among is not None else df.columns, pattern)
    return df.drop(*names)


def drop_join_keys(df: DataFrame, keys=("obs", "part")) -> DataFrame:
    """Drop every copy of the join key columns (``drop`` removes all same-named columns)."""
    return df.drop(*keys)
