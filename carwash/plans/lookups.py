"""Jobs that mend the lookup tables: one id for each name, and the parents that
lines and versions have lost.

Each job takes the Spark session and the folder holding the registry's
``<table>.parquet`` files, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.operators.lookups import canonical_ids, union_all
from carwash.operators.spelling import misspelt_pairs
from carwash.operators.update import source_col, update_from
from carwash.plans.validation import NAMED_LOOKUPS
from carwash.schema import VEHICLE_COLUMNS
from carwash.session import broadcast_if_small, job_dir, pin
from carwash.sources.registry import Registry


def remaining_ids(lookup: DataFrame, table: str, id_col: str, name_col: str) -> DataFrame:
    """Each id of a lookup with the id that remains for its name, in
    ``remaining``. An id without a name keeps itself."""
    canonical = canonical_ids(lookup, table, id_col, name_col).groupBy("id").agg(F.min("canonical_id").alias("canonical"))
    return (
        lookup.select(F.col(id_col).alias("id")).distinct().join(canonical, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("canonical", "id").alias("remaining"))
    )


def consolidate_lookups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge lookup entries whose names are equal but for case, accents and
    outer white space, so that no brand or body type is counted as two.

    Returns the registry with every such id replaced by the smallest id of its
    name; ids without a lookup row stay. Under ``out_dir`` it writes the six
    merged lookups and ``lines_name`` with the brand ids that remain. Running it
    again on its own output changes nothing."""
    out_dir = out_dir or job_dir(spark, "consolidate_lookups")
    reg = Registry(spark, data_dir)
    facts, lines = reg.vehicles, reg.lines_name
    for table, id_col, name_col in NAMED_LOOKUPS:
        ids = pin(remaining_ids(reg[table], table, id_col, name_col))
        replace = {id_col: source_col("remaining")}
        facts = update_from(facts, broadcast_if_small(ids), [id_col], replace)
        kept = ids.where(F.col("remaining") == F.col(id_col)).select(id_col)
        reg[table].join(broadcast_if_small(kept), id_col, "left_semi").write.mode("overwrite").parquet(f"{out_dir}/{table}.parquet")
        if table == "brands":
            lines = update_from(lines, broadcast_if_small(ids), [id_col], replace)
    lines.write.mode("overwrite").parquet(f"{out_dir}/lines_name.parquet")
    return facts.select(*VEHICLE_COLUMNS)


def voted_parents(votes: DataFrame, lookup: DataFrame, table: str, id_col: str,
                  parents: DataFrame, parent_col: str) -> DataFrame:
    """The parent of each row of ``lookup`` that most rows vote for, the
    smallest id on a tie. ``votes`` holds counts ``n`` of id and parent pairs;
    votes for ids that ``parents`` lacks don't count."""
    known = parents.select(parent_col).distinct()
    per_pair = (
        votes.join(broadcast_if_small(known), parent_col, "left_semi")
        .groupBy(id_col, parent_col).agg(F.sum("n").alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col(parent_col).alias("parent")))
    chosen = per_pair.groupBy(id_col).agg(best.alias("best"), F.sum("n").alias("n_votes"))
    return lookup.select(id_col).join(chosen, id_col, "left").select(
        F.lit(table).alias("table_name"),
        F.col(id_col).alias("id"),
        F.col("best.parent").alias("parent_id"),
        F.coalesce("n_votes", F.lit(0)).cast("long").alias("n_votes"),
        F.coalesce(-F.col("best.n"), F.lit(0)).cast("long").alias("n_agree"),
    )


def rebuild_lookup_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand of each model line and the line of each version, as most
    registry rows have it, for lookup files that lack their parent ids. The
    share ``n_agree / n_votes`` says how far the rows agree.

    The facts are read once and counted by brand, line and version; both votes
    sum these counts."""
    reg = Registry(spark, data_dir)
    votes = pin(reg.vehicles.groupBy("brand_id", "line_id", "version_id").agg(F.count(F.lit(1)).alias("n")))
    return union_all([
        voted_parents(votes, reg.lines_name, "lines_name", "line_id", reg.brands, "brand_id"),
        voted_parents(votes, reg.versions, "versions", "version_id", reg.lines_name, "line_id"),
    ])


def misspelt_lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup names that are probably misspellings of one another, with the
    registry rows behind each, to merge what exact matching misses.

    Versions are left out: their names repeat by design. The registry is read
    once and counted by all ids together."""
    reg = Registry(spark, data_dir)
    tables = (*NAMED_LOOKUPS, ("lines_name", "line_id", "line_name"))
    names = union_all([
        reg[t].select(F.lit(t).alias("table_name"), F.col(i).alias("id"), F.col(n).alias("name")) for t, i, n in tables])
    pairs = pin(misspelt_pairs(names, "table_name", "id", "name"))
    ids = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(i).alias("id")) for t, i, _ in tables]))
    counts = reg.vehicles.select(ids.alias("e")).groupBy("e.table_name", "e.id").agg(F.count(F.lit(1)).alias("n"))
    counts = pin(counts)
    for i in (1, 2):
        own = counts.select("table_name", F.col("id").alias(f"id_{i}"), F.col("n").alias(f"n_rows_{i}"))
        pairs = pairs.join(own, ["table_name", f"id_{i}"], "left").fillna(0, [f"n_rows_{i}"])
    return pairs.select("table_name", "id_1", "id_2", "name_1", "name_2", "distance", "n_rows_1", "n_rows_2")
