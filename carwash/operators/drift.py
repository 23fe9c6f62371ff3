"""How differently the values of groups are distributed, and the tightest range
that holds most values: both from exact histograms, so that no group's rows have
to be sorted or held together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Without drift, chance alone exceeds the limit for about one group in a hundred.
CHANCE_LIMIT = 1.63


def _histogram(df: DataFrame, by: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Rows ``n`` for each group, measure and non-null value."""
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("long").alias("value")) for m, c in measures.items()])
    return (df.select(*by, F.explode(entries).alias("e")).select(*by, "e.*").where("value IS NOT NULL")
            .groupBy(*by, "measure", "value").agg(F.count(F.lit(1)).alias("n")))


def drift(groups: DataFrame, by: str, reference: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """For each group and measure with values on both sides: ``n_values``,
    ``distance`` (the largest difference between the shares of values up to any
    number) and ``drifted``, whether it is more than chance explains.

    A group's share changes only at its own values, so the distance is reached
    at one of them or just before it.
    """
    own = _histogram(groups, [by], measures)
    known = _histogram(reference, [], measures).withColumnRenamed("n", "m")
    every = known.unionByName(own.select("measure", "value", F.lit(0).cast("long").alias("m"))).groupBy("measure", "value").agg(
        F.sum("m").alias("m"))
    up_to = Window.partitionBy("measure").orderBy("value")
    every = every.select("measure", "value", "m", F.sum("m").over(up_to).alias("below"),
                         F.sum("m").over(Window.partitionBy("measure")).alias("all"))
    group = Window.partitionBy(by, "measure")
    own = own.withColumn("own_below", F.sum("n").over(group.orderBy("value"))).withColumn("n_values", F.sum("n").over(group))
    gap = lambda a, b: F.abs(a / F.col("n_values") - b / F.col("all"))
    both = own.join(every.where(F.col("all") > 0), ["measure", "value"])
    widest = F.max(F.greatest(gap(F.col("own_below"), F.col("below")),
                              gap(F.col("own_below") - F.col("n"), F.col("below") - F.col("m")))).alias("distance")
    limit = CHANCE_LIMIT * F.sqrt(1 / F.col("n_values") + 1 / F.col("all"))
    return both.groupBy(by, "measure", "n_values", "all").agg(widest).select(
        by, "measure", "n_values", "distance", (F.col("distance") > limit).alias("drifted"))


def _fraction(a: Column, b: Column) -> Column:
    """a / b for whole numbers from 1 to 2**31 - 1 as three parts that compare
    exactly: two such fractions differ by more than 2**-62."""
    first = F.pmod(a, b) * (1 << 31)
    second = F.pmod(first, b) * (1 << 31)
    div = lambda x: ((x - F.pmod(x, b)).cast("decimal(20,0)") / b.cast("decimal(10,0)")).cast("long")
    return F.struct(div(a).alias("q0"), div(first).alias("q1"), div(second).alias("q2"))


def tightest_ranges(df: DataFrame, by: str, value: str, share: int = 95) -> DataFrame:
    """For each group the range of positive values with the smallest quotient of
    its ends that holds ``share`` per cent of all its non-null values, the
    smallest start on a tie: ``low``, ``high``, ``n_values`` and ``n_inside``.
    Without such a range, ``low``, ``high`` and ``n_inside`` are null.

    For every start, the end is the first value by which enough rows are
    reached: the next one in a list of both, ordered by rows counted so far.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(by, F.col(value).cast("long").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(by)
    counts = counts.withColumn("upto", F.sum("n").over(group.orderBy("v"))).withColumn("all", F.sum("n").over(group))
    enough = F.ceil(F.col("all") * share / F.lit(100))
    ends = counts.where("v > 0").select(by, F.col("upto").alias("at"), F.struct("v", "upto").alias("end"), F.lit(None).cast("struct<v:bigint,before:bigint>").alias("start"))
    starts = counts.where("v > 0").select(by, (F.col("upto") - F.col("n") + enough).alias("at"), F.lit(None).cast("struct<v:bigint,upto:bigint>").alias("end"),
                                          F.struct("v", (F.col("upto") - F.col("n")).alias("before")).alias("start"))
    following = group.orderBy(F.desc("at"), F.col("end").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    ranges = starts.unionByName(ends).withColumn("end", F.last("end", ignorenulls=True).over(following)).where("start IS NOT NULL AND end IS NOT NULL")
    best = ranges.groupBy(by).agg(F.min(F.struct(_fraction(F.col("end.v"), F.col("start.v")).alias("q"), F.col("start.v").alias("low"),
                                                 F.col("end.v").alias("high"), (F.col("end.upto") - F.col("start.before")).alias("n_inside"))).alias("best"))
    totals = counts.groupBy(by).agg(F.sum("n").alias("n_values"))
    return totals.join(best, by, "left").select(by, "best.low", "best.high", "n_values", "best.n_inside")
