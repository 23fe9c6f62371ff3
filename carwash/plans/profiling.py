"""Profiling jobs over the raw registry: extremes per class and overall,
plate lengths, displacement shares, approximate summaries and displacement
anomaly scores.

Each job takes the Spark session and the folder holding the registry's
``<table>.parquet`` files, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from carwash.functions.rules import ENGINE_RANGES, category_value
from carwash.functions.text import byte_length, normalize_identifier
from carwash.operators.drift import drift, tightest_ranges
from carwash.operators.profile import (
    approx_cardinality,
    approx_quantiles,
    approx_top_value,
    ranges,
    ranges_by_label,
    value_share as value_share_of,
)
from carwash.operators.repair import (
    ENGINE_GROUP,
    ENGINE_GROUP_IDS,
    group_name_maps,
    named_counts,
    with_canonical_names,
)
from carwash.schema import VEHICLE_COLUMNS
from carwash.session import broadcast_if_small, job_dir, pin
from carwash.sources import feed as feed_parser
from carwash.sources.registry import Registry

CC = "engine_displacement_cc"


def date_year_measures() -> dict:
    return {
        "min_reg_date": ("min", F.col("registration_date")),
        "max_reg_date": ("max", F.col("registration_date")),
        "min_year": ("min", F.col("model_year")),
        "max_year": ("max", F.col("model_year")),
    }


def plate_byte_measures() -> dict:
    return {
        "min_len": ("min", byte_length("plate_number")),
        "max_len": ("max", byte_length("plate_number")),
    }


def by_class(df: DataFrame, classes: DataFrame, measures: dict) -> DataFrame:
    """Measures per vehicle class name via a left join on the class id;
    unknown ids form one NULL group."""
    return ranges_by_label(df, measures, "vehicle_class_id", classes, "vehicle_class_id",
                           "vehicle_class")


def profile_date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global extremes of registration date and model year."""
    return ranges(Registry(spark, data_dir).vehicles, date_year_measures())


def profile_plate_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest raw plate in UTF-8 bytes."""
    return ranges(Registry(spark, data_dir).vehicles, plate_byte_measures())


def profile_engine_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw displacement extremes per vehicle class name."""
    reg = Registry(spark, data_dir)
    return by_class(reg.vehicles, reg.vehicle_classes,
                    {"min_cc": ("min", F.col(CC)), "max_cc": ("max", F.col(CC))})


def profile_doors_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door count extremes per vehicle class name; run on a cleaned registry
    it is the after-cleaning check."""
    reg = Registry(spark, data_dir)
    return by_class(reg.vehicles, reg.vehicle_classes,
                    {"min_doors": ("min", F.col("num_doors")), "max_doors": ("max", F.col("num_doors"))})


def profile_plate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte length range of normalised plates per vehicle class name."""
    reg = Registry(spark, data_dir)
    n = byte_length(normalize_identifier("plate_number"))
    return by_class(reg.vehicles, reg.vehicle_classes, {"min_len": ("min", n), "max_len": ("max", n)})


def value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each displacement value (NULL included) within
    its (class, brand, line) name group, sorted by group then count
    descending."""
    reg = Registry(spark, data_dir)
    counts = named_counts(reg.vehicles, CC, reg.vehicle_classes, reg.brands, reg.lines_name)
    return value_share_of(counts, CC, ENGINE_GROUP, counted="n")


def registry_profile_measures() -> dict:
    return {
        "n_rows": ("count", F.lit(1)),
        "min_cc": ("min", F.col(CC)),
        "max_cc": ("max", F.col(CC)),
        "min_doors": ("min", F.col("num_doors")),
        "max_doors": ("max", F.col("num_doors")),
    }


def profile_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the raw registry before cleaning.

    Writes the global date, year and plate-length ranges and the displacement
    value shares under ``out_dir`` (a fresh job folder by default), and
    returns row count, displacement and door extremes per class name."""
    out_dir = out_dir or job_dir(spark, "profile_registry")
    reg = Registry(spark, data_dir)
    ranges(reg.vehicles, {**date_year_measures(), **plate_byte_measures()}).write.mode("overwrite").parquet(
        f"{out_dir}/global_ranges"
    )
    value_share(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/value_share")
    return by_class(reg.vehicles, reg.vehicle_classes, registry_profile_measures())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values in each registry
    column (relative standard error about 0.8%), from one aggregate."""
    return approx_cardinality(Registry(spark, data_dir).vehicles, VEHICLE_COLUMNS)


def approx_displacement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of raw displacement per class
    id, with the exact count of values."""
    v = Registry(spark, data_dir).vehicles
    return approx_quantiles(v, CC, ["vehicle_class_id"], {"p01": 0.01, "p50": 0.5, "p99": 0.99})


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A frequent-items sketch's top displacement per (class, brand, line) name
    group, for quick typical-value previews. Sketches are kept per canonical
    id group (fixed-width keys, merged map-side); names are attached to the
    per-group result."""
    reg = Registry(spark, data_dir)
    lookups = (reg.vehicle_classes, reg.brands, reg.lines_name)
    maps = group_name_maps(*lookups)
    cids = [f"canonical_{k}" for k in ENGINE_GROUP_IDS]
    keyed = reg.vehicles.select(*ENGINE_GROUP_IDS, CC)
    for m, key, name, bound in zip(maps, ENGINE_GROUP_IDS, ENGINE_GROUP, lookups):
        keyed = keyed.join(broadcast_if_small(m.drop(name), bound_by=bound), key)
    top = approx_top_value(keyed, CC, cids)
    return with_canonical_names(top, cids, maps, lookups).select(*ENGINE_GROUP, "n_rows", "approx_typical")


ANOMALY_GROUP = (*ENGINE_GROUP, "version_id")


def _weighted_median(hist: DataFrame, by, value: str, weight: str, name: str) -> DataFrame:
    """Lower weighted median of ``value`` per group of a histogram. Windows
    run over the histogram (one row per distinct value), never over facts."""
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(*by, value, F.sum(weight).over(w).alias("__cum"),
                      F.sum(weight).over(Window.partitionBy(*by)).alias("__tot"))
    return cum.where(F.col("__cum") * 2 >= F.col("__tot")).groupBy(*by).agg(F.min(value).alias(name))


def displacement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each displacement is for its class, brand, line (by
    canonical name) and version id.

    From one histogram of (group, value) counts, grouped by the canonical ids
    of the names and the version: the group median and median absolute
    deviation (exact, weighted), and the value's share of the group.
    ``robust_z`` is the distance to the median in units of 1.4826 x MAD,
    floored at 5% of the median and at 1 cc so identical groups do not divide
    by zero; ``anomaly_score`` is ``robust_z x (2 - value_share)``, so at equal
    distance a rare value ranks above a common one. One row per registry row
    with a known group and a non-null displacement.
    """
    reg = Registry(spark, data_dir)
    lookups = (reg.vehicle_classes, reg.brands, reg.lines_name)
    maps = group_name_maps(*lookups)
    rows = reg.vehicles.select("vehicle_id", *ENGINE_GROUP_IDS, "version_id", CC).where(F.col(CC).isNotNull())
    for m, key, bound in zip(maps, ENGINE_GROUP_IDS, lookups):
        rows = rows.join(broadcast_if_small(m, bound_by=bound), key)
    group = [f"canonical_{k}" for k in ENGINE_GROUP_IDS] + ["version_id"]
    hist = pin(rows.groupBy(*group, CC).agg(F.count(F.lit(1)).alias("value_rows")))
    med = _weighted_median(hist, group, CC, "value_rows", "group_median")
    dev = hist.join(med, group).select(
        *group, F.abs(F.col(CC) - F.col("group_median")).alias("__dev"), "value_rows"
    )
    mad = _weighted_median(dev, group, "__dev", "value_rows", "group_mad")
    totals = hist.groupBy(*group).agg(F.sum("value_rows").alias("group_rows"))
    stats = hist.join(totals, group).join(med, group).join(mad, group)
    scale = F.greatest(F.col("group_mad") * 1.4826, F.abs(F.col("group_median")) * 0.05, F.lit(1.0))
    stats = stats.select(
        *group, CC, "group_rows", "value_rows",
        (F.col("value_rows") / F.col("group_rows")).alias("value_share"),
        "group_median", "group_mad",
        (F.abs(F.col(CC) - F.col("group_median")) / scale).alias("robust_z"),
    ).withColumn("anomaly_score", F.col("robust_z") * (F.lit(2.0) - F.col("value_share")))
    stats = pin(stats)
    return rows.join(broadcast_if_small(stats), [*group, CC]).select(
        "vehicle_id", *ANOMALY_GROUP, CC, "group_rows", "value_rows", "value_share",
        "group_median", "group_mad", "robust_z", "anomaly_score",
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files whose displacements, doors or ages are distributed unlike the
    registry's, a sign of a changed form, unit or office habit."""
    reg = Registry(spark, data_dir)
    measures = {CC: F.col(CC), "num_doors": F.col("num_doors"), "age": F.year("registration_date") - F.col("model_year")}
    found = drift(feed_parser.well_formed(reg.vehicle_feed), "feed_file", reg.vehicles, measures)
    return found.select("feed_file", "measure", "n_values", "distance", "drifted")


def learned_displacement_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's tightest range that holds 95% of its displacements, beside
    the fixed rule: to check the rules, and to cover classes without one."""
    reg = Registry(spark, data_dir)
    names = reg.vehicle_classes.select("vehicle_class_id", "vehicle_class")
    values = pin(
        reg.vehicles.select("vehicle_class_id", CC).where(F.col(CC).isNotNull()).join(broadcast_if_small(names), "vehicle_class_id")
        .select("vehicle_class", CC))
    low, high = (category_value(F.lower("vehicle_class"), ENGINE_RANGES, lambda r, i=i: r[i]).cast("int") for i in (0, 1))
    outside = values.groupBy("vehicle_class").agg(F.count_if(~F.col(CC).between(low, high)).alias("n_outside_rule"))
    return tightest_ranges(values, "vehicle_class", CC).join(outside, "vehicle_class").select(
        "vehicle_class", F.col("low").cast("int").alias("min_cc"), F.col("high").cast("int").alias("max_cc"), "n_values",
        (F.col("n_values") - F.col("n_inside")).alias("n_outside"), low.alias("rule_min_cc"), high.alias("rule_max_cc"),
        F.when(low.isNotNull(), F.col("n_outside_rule")).alias("n_outside_rule"))
