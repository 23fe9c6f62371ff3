"""Jobs exposing the building blocks of cleaning on the registry: lookup
joins, rule filters, value counts, modes, typical values, ranges, envelopes
and the joined conditional update.

Each job takes the Spark session and the folder holding the registry's
``<table>.parquet`` files, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.functions.rules import class_rules
from carwash.operators.repair import (
    adjusted_ranges as adjusted_ranges_of,
    door_mode_levels as door_mode_levels_of,
    typical_engine,
    year_envelope,
)
from carwash.operators.stats import group_mode as group_mode_of
from carwash.operators.stats import value_counts as value_counts_of
from carwash.operators.update import source_col, update_from as update_from_of, with_lookups
from carwash.schema import VEHICLE_COLUMNS
from carwash.session import broadcast_if_small, pin
from carwash.sources.registry import Registry

LOOKUP_NAMES = (
    ("vehicle_classes", "vehicle_class_id", "vehicle_class"),
    ("brands", "brand_id", "brand_name"),
    ("lines_name", "line_id", "line_name"),
    ("versions", "version_id", "version_name"),
    ("body_types", "body_type_id", "body_type"),
    ("vehicle_statuses", "vehicle_status_id", "vehicle_status"),
    ("service_mode", "service_mode_id", "service_mode"),
    ("cities", "city_id", "city_name"),
)


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry row with the names of its eight lookups (NULL when the
    id has no match); rows are never dropped or multiplied."""
    reg = Registry(spark, data_dir)
    joined = with_lookups(
        reg.vehicles, [(reg[t], key, [name]) for t, key, name in LOOKUP_NAMES], how="left"
    )
    return joined.select(*VEHICLE_COLUMNS, *[name for _, _, name in LOOKUP_NAMES])


def door_voters(reg: Registry) -> DataFrame:
    """Registry rows whose door count lies inside their class's range
    (classes without a door range are dropped)."""
    rules = class_rules(reg.vehicle_classes).where(F.col("door_low").isNotNull())
    return (
        reg.vehicles.join(broadcast_if_small(rules.select("vehicle_class_id", "door_low", "door_high")),
                          "vehicle_class_id")
        .where(F.col("num_doors").between(F.col("door_low"), F.col("door_high")))
        .select(*VEHICLE_COLUMNS)
    )


def filter_valid_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose door count lies inside their class's inclusive
    range; motorcycles, classes without a rule and unknown classes are
    dropped."""
    return door_voters(Registry(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each door count (NULL included) per class id."""
    v = Registry(spark, data_dir).vehicles
    return value_counts_of(v, "num_doors", ["vehicle_class_id"], "n_rows")


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent valid door count per class and body type, the smaller
    value winning ties, with its number of voter rows."""
    voters = door_voters(Registry(spark, data_dir))
    return group_mode_of(voters, "num_doors", ["vehicle_class_id", "body_type_id"], "mode_doors", "n_rows")


def typical_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent displacement per (class, brand, line) name group, all
    rows voting, smallest on a tie, with its count."""
    reg = Registry(spark, data_dir)
    return typical_engine(reg.vehicles, reg.vehicle_classes, reg.brands, reg.lines_name)


def adjusted_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each displacement group's valid range, narrowed for motorcycle groups
    whose typical value is small; rule classes without groups keep one row."""
    reg = Registry(spark, data_dir)
    return adjusted_ranges_of(typical_engine(reg.vehicles, reg.vehicle_classes, reg.brands, reg.lines_name))


def trusted_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-year range per class, brand, line and version id, learned from
    rows of a known class whose model year equals the registration year."""
    reg = Registry(spark, data_dir)
    return year_envelope(reg.vehicles, reg.vehicle_classes)


def door_mode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor door mode at each of the three fallback levels."""
    reg = Registry(spark, data_dir)
    return door_mode_levels_of(reg.vehicles, class_rules(reg.vehicle_classes))


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL door counts from the class and body type mode, every other
    row unchanged: a joined conditional update that never drops or
    multiplies rows."""
    reg = Registry(spark, data_dir)
    source = pin(group_mode_of(door_voters(reg), "num_doors", ["vehicle_class_id", "body_type_id"],
                               "mode_doors", "n_rows"))
    return update_from_of(
        reg.vehicles,
        broadcast_if_small(source),
        ["vehicle_class_id", "body_type_id"],
        {"num_doors": source_col("mode_doors")},
        where=F.col("num_doors").isNull(),
    )
