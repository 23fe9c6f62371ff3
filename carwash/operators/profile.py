"""Profiling operators: extremes, length ranges, value shares and fast
approximate summaries.

Grouped profiles by a lookup name aggregate the facts by id first and attach
names afterwards, so the join touches one row per id, not one per fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carwash.session import broadcast_if_small

# How each partial aggregate is combined once ids are mapped to names.
_COMBINE = {"min": F.min, "max": F.max, "count": F.sum, "sum": F.sum}
_AGG = {"min": F.min, "max": F.max, "count": F.count, "sum": F.sum}


def ranges(df: DataFrame, measures: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Global aggregates, one row: ``measures`` maps an output name to
    ``(kind, expression)`` with kind ``min``, ``max``, ``count`` or ``sum``."""
    return df.agg(*[_AGG[k](e).alias(n) for n, (k, e) in measures.items()])


def ranges_by_label(df: DataFrame, measures: Mapping[str, tuple[str, Column]], id_col: str,
                    lookup: DataFrame, lookup_key: str, label: str) -> DataFrame:
    """Aggregates grouped by a lookup name reached through ``id_col``.

    Rows whose id has no lookup row form one group with a NULL label; ids
    sharing a name form one group. Facts are reduced per id first, so the
    name join sees one row per id."""
    per_id = df.groupBy(id_col).agg(*[_AGG[k](e).alias(n) for n, (k, e) in measures.items()])
    names = (
        lookup.select(F.col(lookup_key).alias(id_col), F.col(label))
        .where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(label).alias(label))
    )
    named = per_id.join(broadcast_if_small(names), id_col, "left")
    out = named.groupBy(label).agg(*[_COMBINE[k](n).alias(n) for n, (k, _) in measures.items()])
    casts = {n: per_id.schema[n].dataType for n in measures}
    return out.select(label, *[F.col(n).cast(casts[n]).alias(n) for n in measures])


def value_share(df: DataFrame, col: str, by: Sequence[str], count: str = "num_records",
                pct: str = "pct_in_group", counted: str | None = None) -> DataFrame:
    """Count of each value (NULL included) per group and its percentage of the
    group, rounded half up to 2 decimals from the exact fraction; ordered by
    group, then count descending, then value. ``counted`` names a count
    column when ``df`` is already a histogram."""
    from carwash.operators.stats import share_in_group, value_counts

    if counted:
        counts = df.groupBy(*by, col).agg(F.sum(counted).alias(count))
    else:
        counts = value_counts(df, col, by, count)
    shared = share_in_group(counts, by, count, pct)
    return shared.select(*by, col, count, pct).orderBy(
        *[F.col(b).asc_nulls_first() for b in by], F.col(count).desc(), F.col(col).asc_nulls_first()
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column from HyperLogLog
    sketches (relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8%
    at the default), in one aggregate whose sketches merge map-side:
    ``column_name, approx_distinct`` (double). Dates are sketched as day
    numbers, other non-integer, non-string types as strings."""
    from pyspark.sql import types as T

    def key(c: str):
        t = df.schema[c].dataType
        if isinstance(t, T.DateType):
            return F.unix_date(c)
        if isinstance(t, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
            return F.col(c)
        return F.col(c).cast("string")

    row = df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(key(c), lg_config_k)).cast("double").alias(c) for c in columns
    ])
    return row.unpivot([], list(columns), "column_name", "approx_distinct")


def approx_quantiles(df: DataFrame, col: str, by: Sequence[str], probs: Mapping[str, float],
                     accuracy: int = 10_000, n_name: str = "n_values") -> DataFrame:
    """Approximate quantiles per group (each an occurring value, rank error at
    most n / accuracy) and the exact count of non-null values. Quantile
    sketches merge map-side, so hot groups stay cheap."""
    names = list(probs)
    q = F.percentile_approx(col, [probs[n] for n in names], accuracy)
    agg = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias(n_name), q.alias("__q")
    )
    return agg.select(*by, n_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_value(df: DataFrame, col: str, by: Sequence[str], name: str = "approx_typical",
                     n_name: str = "n_rows", max_items: int = 10_000) -> DataFrame:
    """A frequent-items sketch per group: the value it ranks first, and the
    exact count of non-null values."""
    agg = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias(n_name),
        F.expr(f"approx_top_k({col}, 1, {int(max_items)})").alias("__top"),
    )
    return agg.select(*by, n_name, F.col("__top")[0]["item"].cast(df.schema[col].dataType).alias(name))
