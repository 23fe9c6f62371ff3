"""Lookup-table operators: canonical names and canonical ids.

Lookups are small and fixed in size; everything here runs on them alone and
produces maps that facts join by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carwash.functions.text import fold, strip_space


def canonical_names(lookup: DataFrame, id_col: str, name_col: str, out_col: str,
                    strip: bool = False) -> DataFrame:
    """Map each id to the canonical member of its name group: names that
    compare equal ignoring case and accents (and outer white space when
    ``strip``) form a group, whose canonical id is its smallest id and whose
    spelling is that id's name. Output: ``(id_col, canonical_<id_col>,
    out_col)``, one row per id."""
    name = strip_space(F.col(name_col)) if strip else F.col(name_col)
    keyed = lookup.where(F.col(id_col).isNotNull()).select(
        F.col(id_col), F.col(name_col), fold(name).alias("__key")
    )
    canon = keyed.groupBy("__key").agg(
        F.min(id_col).alias("__cid"), F.min_by(F.col(name_col), F.col(id_col)).alias("__canon")
    )
    return (
        keyed.join(canon, "__key")
        .groupBy(id_col)
        .agg(F.min("__cid").alias(f"canonical_{id_col}"), F.min("__canon").alias(out_col))
    )


def canonical_ids(lookup: DataFrame, table_name: str, id_col: str, name_col: str) -> DataFrame:
    """Map each id to the smallest id of the same table whose name compares
    equal after removing outer white space, ignoring case and accents.
    Output: ``table_name, id, name, canonical_id``."""
    keyed = lookup.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_col).cast("long").alias("id"),
        F.col(name_col).alias("name"),
        fold(strip_space(F.col(name_col))).alias("__key"),
    )
    canon = keyed.groupBy("__key").agg(F.min("id").alias("canonical_id"))
    return keyed.join(canon, "__key").select("table_name", "id", "name", "canonical_id")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
