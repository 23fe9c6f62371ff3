"""Building blocks that learn statistics from a table: value frequencies,
group modes, typical values and trusted ranges.

All of them aggregate before anything is joined, so a hot group is reduced by
Spark's map-side partial aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "n_rows") -> DataFrame:
    """Frequency of each value of ``col`` per group; NULL is a value."""
    return df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(name))


def mode_from_counts(counts: DataFrame, value: str, count: str, by: Sequence[str],
                     mode_name: str = "mode", n_name: str = "n_rows") -> DataFrame:
    """Per group of a histogram, the value with the highest count; the smaller
    value wins a tie. ``n_name`` is that value's count."""
    best = F.min_by(F.col(value), F.struct((-F.col(count)).alias("c"), F.col(value).alias("v")))
    return counts.groupBy(*by).agg(best.alias(mode_name), F.max(count).alias(n_name))


def group_mode(df: DataFrame, col: str, by: Sequence[str], mode_name: str = "mode",
               n_name: str = "n_rows") -> DataFrame:
    """Most frequent non-null value of ``col`` per group, the smallest on a tie."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"))
    return mode_from_counts(counts, col, "__n", by, mode_name, n_name)


def envelope(df: DataFrame, col: str, by: Sequence[str], trusted: Column,
             low: str = "min_value", high: str = "max_value") -> DataFrame:
    """Range of ``col`` per group, learned from trusted rows only."""
    return df.where(trusted).groupBy(*by).agg(F.min(col).alias(low), F.max(col).alias(high))


def share_in_group(counts: DataFrame, by: Sequence[str], count: str = "n_rows",
                   pct: str = "pct") -> DataFrame:
    """Add each histogram row's percentage of its group's total count,
    rounded half up to two decimals from the exact fraction.

    ``counts`` is a histogram (one row per group and value), so the window
    that sums a group holds that group's distinct values, never its fact
    rows. The rounding is exact integer arithmetic.
    """
    from pyspark.sql import Window

    from carwash.functions.rules import round_half_up

    total = F.sum(count).over(Window.partitionBy(*by))
    return counts.withColumn(pct, round_half_up(F.col(count) * 100, total))
