"""The vehicle registry cleaning preset.

Cleaning copies the raw registry and repairs four columns: the plate is
normalised, doors are forced or imputed, displacement is reset to its group's
typical value, and model year is anchored to the registration year. The four
repairs are independent (each writes one column no other reads), so every
statistic is learned from the raw input, pinned as a small table in the
shared checkpoint folder, and then applied to the facts in one pass of
broadcast joins: no shuffle of the fact table at all.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carwash.functions.rules import class_rules
from carwash.functions.text import normalize_identifier
from carwash.operators.repair import (
    STAT_DOORS,
    STAT_ENGINE,
    STAT_YEAR,
    adjusted_ranges,
    cleaning_histogram,
    door_modes_from_counts,
    doors_invalid,
    engine_invalid,
    engine_ranges_by_id,
    envelope_from_counts,
    group_name_maps,
    impute_doors,
    repair_to_typical,
    repair_year,
    typical_from_counts,
    year_suspect,
)
from carwash.schema import VEHICLE_COLUMNS
from carwash.session import pin

# The date the registry snapshot was taken; the default "today" of the
# model-year rule, so results are reproducible.
SNAPSHOT_DATE = dt.date(2025, 6, 30)

REPAIRED = ("plate_number", "num_doors", "engine_displacement_cc", "model_year")
ACTIONS = {"num_doors": "doors_action", "engine_displacement_cc": "engine_action",
           "model_year": "year_action"}


@dataclass
class CleaningStats:
    """Everything cleaning learns from the raw registry."""

    rules: DataFrame          # one row per class id with its door and engine rules
    door_modes: DataFrame     # door_mode_levels output
    engine_ranges: DataFrame  # group range and typical value, keyed by ids
    year_envelope: DataFrame  # trusted model-year range per class, brand, line, version


def learn(facts: DataFrame, classes: DataFrame, brands: DataFrame, lines: DataFrame,
          pinned: bool = True) -> CleaningStats:
    """Learn the door modes, displacement ranges and year envelopes from
    ``facts`` in one column-pruned pass: a single tagged histogram feeds all
    three. When ``pinned`` the histogram is written to the shared folder, so
    the statistics derived from it are small aggregates of a small table and
    the facts are scanned twice in all (learn, apply)."""
    rules = class_rules(classes)
    maps = group_name_maps(classes, brands, lines)
    hist = cleaning_histogram(facts, rules, maps, classes, brands, lines)
    if pinned:
        hist = pin(hist)
    stat = F.col("stat")
    modes = door_modes_from_counts(hist.where(stat == STAT_DOORS), "value", "n")
    typical = typical_from_counts(hist.where(stat == STAT_ENGINE), maps, (classes, brands, lines))
    ranges = engine_ranges_by_id(adjusted_ranges(typical), classes, brands, lines, maps=maps)
    env = envelope_from_counts(hist.where(stat == STAT_YEAR))
    if pinned:
        modes, ranges, env = pin_together(modes, ranges, env)
    return CleaningStats(rules, modes, ranges, env)


def pin_together(*tables: DataFrame) -> tuple[DataFrame, ...]:
    """Write several small tables as one Parquet table (one job) and return
    each one read back from it. Every column of every table becomes a
    nullable column of the union, tagged by ``__part``."""
    fields: dict[str, object] = {}
    for t in tables:
        for f in t.schema.fields:
            fields.setdefault(f.name, f.dataType)
    parts = [
        t.select(F.lit(i).alias("__part"),
                 *[(F.col(n) if n in t.columns else F.lit(None).cast(dt)).alias(n) for n, dt in fields.items()])
        for i, t in enumerate(tables)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    stored = pin(union)
    return tuple(stored.where(F.col("__part") == i).select(*t.columns) for i, t in enumerate(tables))


def apply(facts: DataFrame, stats: CleaningStats, as_of=SNAPSHOT_DATE,
          audit: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply learned statistics to ``facts`` in one pass.

    Returns the 14 registry columns. With ``audit`` it also returns
    ``raw_<column>`` for each repaired column, the three ``*_action``
    columns, and ``<column>_invalid_before`` / ``_invalid_after`` flags, judged
    with the same ranges and envelopes before and after. Columns named in
    ``carry`` pass through in front.
    """
    df = facts.select(*carry, *VEHICLE_COLUMNS)
    if audit:
        df = df.select("*", *[F.col(c).alias(f"raw_{c}") for c in REPAIRED])
    df = df.withColumn("plate_number", normalize_identifier("plate_number"))
    df = impute_doors(df, stats.rules, stats.door_modes, keep=audit)
    df = repair_to_typical(df, stats.engine_ranges, keep=audit)
    df = repair_year(df, stats.year_envelope, as_of, keep=audit)
    if not audit:
        return df.select(*carry, *VEHICLE_COLUMNS)
    low, high, const = F.col("__door_low"), F.col("__door_high"), F.col("__door_const")
    checks = {
        "num_doors": lambda v: doors_invalid(v, low, high, const),
        "engine_displacement_cc": lambda v: engine_invalid(v, F.col("__min_cc"), F.col("__max_cc")),
        "model_year": lambda v: year_suspect(v, F.col("registration_date"), as_of),
    }
    flags = []
    for c, check in checks.items():
        flags.append(check(F.col(f"raw_{c}")).alias(f"{c}_invalid_before"))
        flags.append(check(F.col(c)).alias(f"{c}_invalid_after"))
    return df.select(
        *carry,
        *VEHICLE_COLUMNS,
        *[f"raw_{c}" for c in REPAIRED],
        *ACTIONS.values(),
        *flags,
    )


def clean(facts: DataFrame, classes: DataFrame, brands: DataFrame, lines: DataFrame,
          as_of=SNAPSHOT_DATE, audit: bool = False, pinned: bool = True) -> DataFrame:
    """Learn from ``facts`` and repair them: the whole cleaning in two steps."""
    return apply(facts, learn(facts, classes, brands, lines, pinned), as_of, audit)


def write_by_file(rows: DataFrame, path: str) -> DataFrame:
    """Write registry rows into the table at ``path``, one partition for each
    ``feed_file``, and return the table. Rows of the registry itself have no
    file. Only the partitions that ``rows`` has are replaced."""
    for name, kind in (("line_no", "int"), ("feed_file", "string")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_file").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
