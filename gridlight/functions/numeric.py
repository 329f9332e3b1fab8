"""IEEE-754 arithmetic on Columns.

Spark's ANSI mode raises on a double divided by zero and ``try_divide``
returns NULL.  The light-population ratios must instead follow IEEE
semantics: ``x/0`` is an infinity signed like ``x`` and the zero, ``0/0``
and anything with NaN is NaN, NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ieee_divide(a: Column, b: Column) -> Column:
    """``a / b`` with IEEE semantics for doubles, built from native expressions.

    A zero divisor is replaced by 1 and the quotient multiplied by ``b ** -1``,
    which the JVM evaluates to +Infinity or -Infinity following the sign of
    zero; ``0 * inf`` then gives NaN as IEEE requires.
    """
    a = a.cast("double")
    b = b.cast("double")
    is_zero = b == F.lit(0.0)
    safe = F.when(is_zero, F.lit(1.0)).otherwise(b)
    scale = F.when(is_zero, F.pow(b, F.lit(-1.0))).otherwise(F.lit(1.0))
    return (a / safe) * scale


def is_finite(c: Column) -> Column:
    """True for a number that is not NULL, NaN or infinite."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def value_class(c: Column) -> Column:
    """'null', 'nan', 'pos_inf', 'neg_inf' or 'finite'."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("pos_inf"))
        .when(c == F.lit(float("-inf")), F.lit("neg_inf"))
        .otherwise(F.lit("finite"))
    )
