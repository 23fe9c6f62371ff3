"""Validation operators: the constraints a database enforces on write,
re-aimed as jobs that return the violations.

Every check over a fact table is one aggregate or one map-side pass, so a
check of many columns costs one scan, not one per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carwash.functions.text import byte_length, char_length
from carwash.session import broadcast_if_small


def _unpivot(row: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per column name."""
    return row.unpivot([], list(names), label, value)


def duplicate_keys(df: DataFrame, key: str, n_name: str = "n_rows") -> DataFrame:
    """Key values on two or more rows, plus one row for the NULL key if any
    row has it, each with the number of rows carrying it.

    Partial aggregation combines repeats before the shuffle, so a key held by
    a large share of rows costs no more than any other."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(n_name))
    return counts.where((F.col(n_name) > 1) | F.col(key).isNull())


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count per column, zero counts included: ``column_name,
    n_violations``. One aggregate over the table."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(row, columns, "column_name", "n_violations")


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Count strings longer than their declared width in characters (NULL
    never violates): ``column_name, n_violations``."""
    row = df.agg(*[F.count_if(char_length(c) > n).alias(c) for c, n in widths.items()])
    return _unpivot(row, list(widths), "column_name", "n_violations")


def parent_marker(parent: DataFrame, parent_key: str, marker: str) -> DataFrame:
    """The distinct non-null keys of a parent with a true marker column."""
    return (
        parent.select(F.col(parent_key).alias(marker + "_key"))
        .where(F.col(marker + "_key").isNotNull())
        .distinct()
        .withColumn(marker, F.lit(True))
    )


def orphan_flags(df: DataFrame, foreign_keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Add ``__orphan_<column>`` flags: true when the row's non-null id has no
    parent row. All parents are small and broadcast, so the flags for every
    key come from one pass over ``df`` with no shuffle."""
    out = df
    for col, (parent, parent_key) in foreign_keys.items():
        marker = f"__has_{col}"
        keys = broadcast_if_small(parent_marker(parent, parent_key, marker))
        out = out.join(keys, F.col(col) == F.col(marker + "_key"), "left").drop(marker + "_key")
        out = out.withColumn(
            f"__orphan_{col}", F.col(col).isNotNull() & F.col(marker).isNull()
        ).drop(marker)
    return out


def orphans(df: DataFrame, id_col: str, foreign_keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per (row, key column) whose non-null id is missing from its
    parent: ``id_col, fk_column, fk_value``. NULL ids are not orphans."""
    flagged = orphan_flags(df.select(id_col, *foreign_keys), foreign_keys)
    entries = F.array(
        *[
            F.when(F.col(f"__orphan_{c}"), F.struct(F.lit(c).alias("fk_column"),
                                                    F.col(c).cast("long").alias("fk_value")))
            for c in foreign_keys
        ]
    )
    return (
        flagged.select(id_col, F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select(id_col, "e.fk_column", "e.fk_value")
    )


def longer_than(df: DataFrame, col: str, n_bytes: int) -> DataFrame:
    """Values of ``col`` longer than ``n_bytes`` bytes in UTF-8, repeats kept."""
    return df.where(byte_length(col) > n_bytes).select(col)


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts of a table and its copy, side by side, from one aggregate
    over both tables' rows (each tagged with its side)."""
    sides = before.select(F.lit(1).alias("o"), F.lit(0).alias("c")).unionByName(
        after.select(F.lit(0).alias("o"), F.lit(1).alias("c"))
    )
    return sides.agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("original_count"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("clean_count"),
    )


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
