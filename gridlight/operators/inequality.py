"""Gini coefficients per group, exact and approximate, without pairwise work.

For values sorted ascending, ``sum_ij |x_i - x_j| = 2 * sum_i (2i - n - 1) x_i``,
so ``gini = sum_ij |x_i - x_j| / (2 n^2 mean) = 2 sum_i i x_i / (n sum x) - (n + 1) / n``.
Only ranks are needed, never pairs.

``gini_exact`` counts equal values first and then ranks the distinct ones.  Spark
range-partitions them on ``(group, value)``, so a group holding a third of all
rows still spreads over many tasks, and a value that fills half a group is one
row.  Each range and group reports its count, its sum and its rank-weighted sum;
a small table of those chunks gives every chunk its rank offset.

``gini_approx`` skips the sort: values fall into logarithmic bins of relative
width ``alpha`` and each bin is summed map-side.  All values of a bin get its
middle rank, which moves the coefficient by at most ``alpha / 2`` for
non-negative values; the bins per group are bounded by the value range, not
by the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _finish(per_group: DataFrame, group_cols) -> DataFrame:
    """From ``n, sx, srx`` (count, sum, rank-weighted sum) to ``n, gini``."""
    n = F.col("n").cast("double")
    gini = F.when(
        (F.col("n") > 0) & (F.col("sx") != F.lit(0.0)),
        F.lit(2.0) * F.col("srx") / (n * F.col("sx")) - (n + F.lit(1.0)) / n,
    )
    return per_group.select(*group_cols, F.col("n").cast("long").alias("n"), gini.alias("gini"))


def gini_exact(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Exact Gini of ``value`` per group; NULL values must be filtered out beforehand."""
    values = df.select(*group_cols, F.col(value).cast("double").alias("_x")).groupBy(*group_cols, "_x").agg(F.count(F.lit(1)).alias("_n"))
    ranges = values.repartitionByRange(*group_cols, "_x").withColumn("_chunk", F.spark_partition_id())
    smaller = Window.partitionBy(*group_cols, "_chunk").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
    # n equal values after b smaller ones have the mean rank b + (n + 1) / 2
    n = F.col("_n").cast("double")
    mean_rank = F.col("_before").cast("double") + (n + F.lit(1.0)) / F.lit(2.0)
    chunks = ranked.groupBy(*group_cols, "_chunk").agg(
        F.sum("_n").alias("_cnt"), F.sum(F.col("_x") * n).alias("_sx"), F.sum(F.col("_x") * n * mean_rank).alias("_own")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).cast("double")
    chunks = chunks.withColumn("_srx", F.col("_own") + offset * F.col("_sx"))
    per_group = chunks.groupBy(*group_cols).agg(
        F.sum("_cnt").alias("n"), F.sum("_sx").alias("sx"), F.sum("_srx").alias("srx")
    )
    return _finish(per_group, group_cols)


def gini_approx(df: DataFrame, group_cols: list[str], value: str, alpha: float = 0.01) -> DataFrame:
    """Gini per group within ``alpha / 2`` of the exact value for non-negative data.

    ``n`` and the sum are exact, so the result is NULL exactly when the exact
    coefficient is.
    """
    x = F.col(value).cast("double")
    log_base = math.log1p(alpha)
    mag = F.floor(F.log(F.abs(x)) / F.lit(log_base))
    # Ordered bin key: negative bins below zero below positive bins.
    key = (
        F.when(x > 0, F.struct(F.lit(1).alias("s"), mag.alias("b")))
        .when(x < 0, F.struct(F.lit(-1).alias("s"), (-mag).alias("b")))
        .otherwise(F.struct(F.lit(0).alias("s"), F.lit(0).cast("long").alias("b")))
    )
    bins = df.select(*group_cols, x.alias("_x"), key.alias("_k")).groupBy(*group_cols, "_k").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("_x").alias("_sx")
    )
    w = Window.partitionBy(*group_cols).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    mid_rank = F.col("_before").cast("double") + (F.col("_cnt").cast("double") + F.lit(1.0)) / F.lit(2.0)
    per_group = bins.groupBy(*group_cols).agg(
        F.sum("_cnt").alias("n"), F.sum("_sx").alias("sx"), F.sum(F.col("_sx") * mid_rank).alias("srx")
    )
    return _finish(per_group, group_cols)


def ranked_by_value(shares: DataFrame, group_cols: list[str], amount: str, weight: str) -> DataFrame:
    """Distinct values ``amount / weight`` per group in ascending order, with what lies below each of them.

    Returns the group, ``value``, the summed ``amount`` and ``weight`` at that
    value, and ``amount_below`` and ``weight_below``.  Ranges of (group, value) are
    summed apart and then offset by the ranges before them, so that no group
    is sorted in one task.  Weights are positive and nothing is null.
    """
    value = (F.col(amount) / F.col(weight)).alias("value")
    values = shares.select(*group_cols, value, amount, weight).groupBy(*group_cols, "value").agg(
        F.sum(amount).alias(amount), F.sum(weight).alias(weight)
    )
    ranges = values.repartitionByRange(*group_cols, "value").withColumn("_chunk", F.spark_partition_id())
    ranges = ranges.checkpoint()  # chunk numbers must not change between their two uses
    chunks = ranges.groupBy(*group_cols, "_chunk").agg(F.sum(amount).alias("_a"), F.sum(weight).alias("_w"))
    earlier = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    before = chunks.select(*group_cols, "_chunk", *[F.coalesce(F.sum(c).over(earlier), zero).alias(f"{c}0") for c in ("_a", "_w")])
    below = Window.partitionBy(*group_cols, "_chunk").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(before, [*group_cols, "_chunk"]).select(
        *group_cols, "value", amount, weight,
        (F.col("_a0") + F.coalesce(F.sum(amount).over(below), zero)).alias("amount_below"),
        (F.col("_w0") + F.coalesce(F.sum(weight).over(below), zero)).alias("weight_below"),
    )


def weighted_gini(ranked: DataFrame, group_cols: list[str], amount: str, weight: str) -> DataFrame:
    """Weighted Gini coefficient of ``amount / weight`` per group, from ``ranked_by_value``; null if the amounts sum to 0.

    With values in ascending order, the weighted differences of all pairs sum to
    ``2 * sum(amount * weight_below - weight * amount_below)``.
    """
    apart = F.sum(F.col(amount) * F.col("weight_below") - F.col(weight) * F.col("amount_below"))
    totals = ranked.groupBy(*group_cols).agg(apart.alias("_apart"), F.sum(amount).alias("_a"), F.sum(weight).alias("_w"))
    gini = F.when(F.col("_a") != F.lit(0.0), F.col("_apart") / (F.col("_a") * F.col("_w")))
    return totals.select(*group_cols, gini.alias("gini"))
