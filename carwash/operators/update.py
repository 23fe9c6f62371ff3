"""Row-preserving updates: joined conditional updates, fixed values per
category, range filters and lookup joins.

Parquet tables have no in-place UPDATE; each operator returns a new DataFrame
with the same rows, never multiplied or dropped, unless it is a filter.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carwash.session import broadcast_if_small

SOURCE_PREFIX = "__src_"


def source_col(name: str) -> Column:
    """Refer to a column of the update source inside ``update_from`` arguments."""
    return F.col(SOURCE_PREFIX + name)


def update_from(df: DataFrame, source: DataFrame, on: Sequence[str],
                assignments: Mapping[str, Column],
                where: Column | Callable[[Column], Column] | None = None) -> DataFrame:
    """Joined conditional update.

    ``source`` must be unique on ``on``. Rows of ``df`` with a matching source
    row and ``where`` true take ``assignments`` (columns that may use
    ``source_col``); every other row survives unchanged. A left join with a
    match marker keeps unmatched rows, unlike an inner join.
    """
    marker = SOURCE_PREFIX + "matched"
    src = source.select(
        *[F.col(k) for k in on],
        *[F.col(c).alias(SOURCE_PREFIX + c) for c in source.columns if c not in on],
        F.lit(True).alias(marker),
    )
    joined = df.join(src, list(on), "left")
    cond = F.col(marker).isNotNull()
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    out = [
        F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out)


def force_constant(df: DataFrame, col: str, category: Column,
                   constants: Mapping[str, object]) -> DataFrame:
    """Set ``col`` to a fixed value for the listed categories (compared in
    lower case); other rows keep their value."""
    key = F.lower(category)
    expr = F.col(col)
    for k, v in constants.items():
        expr = F.when(key == F.lit(k), F.lit(v).cast(df.schema[col].dataType)).otherwise(expr)
    return df.withColumn(col, expr)


def with_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, Sequence[str]]],
                 how: str = "left") -> DataFrame:
    """Attach name columns of lookups by their id.

    Each lookup is ``(table, key, columns)``. Lookup keys are reduced to one
    row each, so facts are never multiplied; ``how='left'`` keeps facts whose
    id has no match. Lookups are broadcast after a size check.
    """
    out = df
    for lookup, key, cols in lookups:
        dim = (
            lookup.select(key, *cols)
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.min(c).alias(c) for c in cols])
        )
        out = out.join(broadcast_if_small(dim), key, how)
    return out
