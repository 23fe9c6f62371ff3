"""Reports on a cleaning run: distributions before and after, quality impact,
breakdowns, the action audit, the values still invalid, and the split into a
published registry and a quarantine.

All of them read one audited cleaning pass, in which every row carries its
raw and cleaned values, the actions taken and validity flags judged with the
same ranges and envelopes before and after. Raw and cleaned values thus pair
row for row without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.functions.rules import round_half_up
from carwash.operators.lookups import union_all
from carwash.operators.repair import as_of_year, year_suspect
from carwash.operators.update import with_lookups
from carwash.plans import cleaning
from carwash.plans.cleaning import ACTIONS, REPAIRED, SNAPSHOT_DATE
from carwash.schema import VEHICLE_COLUMNS
from carwash.session import broadcast_if_small, job_dir, pin, writes_results
from carwash.sources.registry import Registry

CHECKED = ("num_doors", "engine_displacement_cc", "model_year")


def audited(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """One audited cleaning pass over the registry of ``data_dir``."""
    reg = Registry(spark, data_dir)
    return cleaning.clean(reg.vehicles, reg.vehicle_classes, reg.brands, reg.lines_name, as_of, audit=True)


def _pct(num, den) -> F.Column:
    """100 x num / den rounded half up to 2 decimals from the exact fraction
    (integer arithmetic); NULL when den is 0."""
    return round_half_up(F.col(num) * 100, F.col(den))


def before_after(audit: DataFrame) -> DataFrame:
    """Per checked column and value (NULL is a value): rows before and after
    cleaning. Each row contributes six (column, value, side) entries that
    partial aggregation folds map-side."""
    entries = []
    for c in CHECKED:
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").alias("value"),
                                F.lit(1).alias("b"), F.lit(0).alias("a")))
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                F.lit(0).alias("b"), F.lit(1).alias("a")))
    e = audit.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return e.groupBy("column_name", "value").agg(
        F.sum("b").cast("long").alias("n_before"), F.sum("a").cast("long").alias("n_after")
    )


def quality_impact(audit: DataFrame) -> DataFrame:
    """Per checked column: rows, invalid before, corrected (invalid before and
    valid after), invalid after, and the two percentages. Each row gives one
    (column, before, after) entry per checked column; one aggregate counts
    them all."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_invalid_before").alias("b"),
                 F.col(f"{c}_invalid_after").alias("a"))
        for c in CHECKED
    ])
    e = audit.select(F.explode(entries).alias("e")).select("e.*")
    counts = e.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("b").alias("n_invalid_before"),
        F.count_if(F.col("b") & ~F.col("a")).alias("n_corrected"),
        F.count_if("a").alias("n_invalid_after"),
    )
    return counts.select(
        "column_name",
        *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_invalid_before", "n_corrected", "n_invalid_after")],
        _pct("n_corrected", "n_invalid_before").alias("pct_corrected"),
        _pct("n_invalid_after", "n_rows").alias("pct_invalid_after"),
    )


BREAKDOWN = (
    ("brand", "brand_id", "brands", "brand_name"),
    ("class", "vehicle_class_id", "vehicle_classes", "vehicle_class"),
    ("city", "city_id", "cities", "city_name"),
)


def breakdown(df: DataFrame, reg: Registry, dimensions=BREAKDOWN) -> DataFrame:
    """Row counts per dimension label (the name as stored; NULL for unknown
    ids). Counted by id in one pass, then named: equal names merge."""
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("id"))
                        for d, c, _, _ in dimensions])
    per_id = df.select(F.explode(entries).alias("e")).select("e.*").groupBy("dimension", "id").agg(
        F.count(F.lit(1)).alias("n")
    )
    names = union_all([
        reg[t].select(F.lit(d).alias("dimension"), F.col(c).alias("id"), F.col(n).alias("label"))
        .where(F.col("id").isNotNull()).dropDuplicates(["dimension", "id"])
        for d, c, t, n in dimensions
    ])
    named = per_id.join(broadcast_if_small(names), ["dimension", "id"], "left")
    return named.groupBy("dimension", "label").agg(F.sum("n").cast("long").alias("n_rows"))


def action_summary(audit: DataFrame) -> DataFrame:
    """Rows per repaired column and action, and how many values changed
    (NULL to non-null counts as a change)."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(a).alias("action"),
                 (~F.col(c).eqNullSafe(F.col(f"raw_{c}"))).cast("int").alias("changed"))
        for c, a in ACTIONS.items()
    ])
    e = audit.select(F.explode(entries).alias("e")).select("e.*")
    return e.groupBy("column_name", "action").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("changed").cast("long").alias("n_changed")
    )


def invalid_values(audit: DataFrame) -> DataFrame:
    """One row per (row, column) still invalid after cleaning."""
    entries = F.array(*[
        F.when(F.col(f"{c}_invalid_after"),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")))
        for c in CHECKED
    ])
    return (
        audit.select("vehicle_id", F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select("vehicle_id", "e.column_name", "e.value")
    )


def changed_values(audit: DataFrame) -> DataFrame:
    """One row per (row, column) whose value the cleaning changed, with both
    values as text and the repair's action."""
    entries = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"raw_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value"),
                        (F.col(ACTIONS[c]) if c in ACTIONS else F.lit("normalized")).alias("action")))
        for c in REPAIRED
    ])
    return (
        audit.select("vehicle_id", F.explode(F.array_compact(entries)).alias("e"))
        .select("vehicle_id", "e.column_name", "e.old_value", "e.new_value", "e.action")
    )


def reasons(audit: DataFrame) -> F.Column:
    """Sorted names of the columns still invalid after cleaning."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(f"{c}_invalid_after"), F.lit(c)) for c in CHECKED
    ])))


def report_before_after(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Distribution of doors, displacement and model year before and after
    cleaning, for dashboards."""
    return before_after(audited(spark, data_dir, as_of))


def report_quality_impact(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Per repaired column: invalid before, corrected, still invalid after."""
    return quality_impact(audited(spark, data_dir, as_of))


def report_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned registry row counts by brand, by class and by city.

    Cleaning keeps every row and never changes an id, so the cleaned registry
    has exactly the raw registry's brand, class and city ids row for row; the
    counts are taken from the raw table without running the repairs."""
    reg = Registry(spark, data_dir)
    return breakdown(reg.vehicles, reg)


def repair_action_summary(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Audit of a cleaning run: rows per repaired column and action, and how
    many values actually changed."""
    return action_summary(audited(spark, data_dir, as_of))


def invalid_rows_remaining(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Each value still invalid after cleaning, with its row id and column."""
    return invalid_values(audited(spark, data_dir, as_of))


def cleaning_change_log(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Every value the cleaning changed, old and new, with the repair that
    changed it, so that corrections can be audited."""
    return changed_values(audited(spark, data_dir, as_of))


@writes_results
def quarantine_invalid_rows(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE,
                            out_dir: str | None = None) -> DataFrame:
    """Split the cleaned registry into rows fit to publish and a quarantine of
    rows still invalid, with the sorted list of invalid columns.

    The registry is cleaned once; ``published`` under ``out_dir`` gets the
    registry's own columns, ``quarantine`` the reasons as well. Returns the
    quarantine."""
    out_dir = out_dir or job_dir(spark, "quarantine_invalid_rows")
    audit = audited(spark, data_dir, as_of)
    judged = pin(audit.select(*VEHICLE_COLUMNS, reasons(audit).alias("reasons")))
    judged.where(F.size("reasons") == 0).select(*VEHICLE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/published")
    judged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


@writes_results
def publish_quality_reports(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE,
                            out_dir: str | None = None) -> DataFrame:
    """Clean the registry once, then build and write the three dashboard
    tables (``report_before_after``, ``report_quality_impact``,
    ``report_breakdown``) from the written audit, which keeps only the
    columns the three reports read. Returns the quality impact table."""
    out_dir = out_dir or job_dir(spark, "publish_quality_reports")
    reg = Registry(spark, data_dir)
    needed = [*[d[1] for d in BREAKDOWN], *CHECKED, *[f"raw_{c}" for c in CHECKED],
              *[f"{c}_invalid_{w}" for c in CHECKED for w in ("before", "after")]]
    audited(spark, data_dir, as_of).select(*needed).write.mode("overwrite").parquet(f"{out_dir}/audit")
    audit = spark.read.parquet(f"{out_dir}/audit")
    before_after(audit).write.mode("overwrite").parquet(f"{out_dir}/report_before_after")
    quality_impact(audit).write.mode("overwrite").parquet(f"{out_dir}/report_quality_impact")
    breakdown(audit, reg).write.mode("overwrite").parquet(f"{out_dir}/report_breakdown")
    return spark.read.parquet(f"{out_dir}/report_quality_impact")


@writes_results
def verify_cleaned_registry(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE,
                            out_dir: str | None = None) -> DataFrame:
    """Check a cleaned registry: per class name, rows, door extremes and
    normalised plate byte lengths. Also writes the global date and year
    ranges after cleaning and the quality impact table under ``out_dir``."""
    from carwash.functions.text import byte_length
    from carwash.plans.profiling import by_class, date_year_measures
    from carwash.operators.profile import ranges

    out_dir = out_dir or job_dir(spark, "verify_cleaned_registry")
    reg = Registry(spark, data_dir)
    needed = ["vehicle_class_id", "registration_date", "plate_number", *CHECKED,
              *[f"{c}_invalid_{w}" for c in CHECKED for w in ("before", "after")]]
    audited(spark, data_dir, as_of).select(*needed).write.mode("overwrite").parquet(f"{out_dir}/audit")
    audit = spark.read.parquet(f"{out_dir}/audit")
    ranges(audit, date_year_measures()).write.mode("overwrite").parquet(f"{out_dir}/global_ranges")
    quality_impact(audit).write.mode("overwrite").parquet(f"{out_dir}/report_quality_impact")
    plate = byte_length("plate_number")
    return by_class(audit, reg.vehicle_classes, {
        "n_rows": ("count", F.lit(1)),
        "min_doors": ("min", F.col("num_doors")),
        "max_doors": ("max", F.col("num_doors")),
        "min_plate_bytes": ("min", plate),
        "max_plate_bytes": ("max", plate),
    })


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows per registration month and class name, for the fleet
    growth dashboard: ``month`` (first day), ``vehicle_class`` (NULL for an
    unknown class id), ``n_rows``.

    Cleaning changes neither dates nor class ids, so the counts hold for the
    raw and the cleaned registry alike. Facts are counted per month and class
    id first; names are attached to that small result."""
    reg = Registry(spark, data_dir)
    per_id = reg.vehicles.groupBy(
        F.trunc("registration_date", "month").alias("month"), "vehicle_class_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    names = (reg.vehicle_classes.select("vehicle_class_id", "vehicle_class")
             .where(F.col("vehicle_class_id").isNotNull()).dropDuplicates(["vehicle_class_id"]))
    named = per_id.join(broadcast_if_small(names, bound_by=reg.vehicle_classes), "vehicle_class_id", "left")
    return named.groupBy("month", "vehicle_class").agg(F.sum("n").cast("long").alias("n_rows"))


def registration_trend_by_brand_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registrations per brand and city name with the change from the
    month before, in rows and per cent, for the dashboard's trends.

    A month without registrations is listed when the month before had some, up
    to the registry's latest month, so a fall to zero shows. Facts are counted by
    id and month first; each count then stands for its own month and as the
    earlier count of the next, which needs neither a window nor a self-join."""
    reg = Registry(spark, data_dir)
    month = F.trunc("registration_date", "month").alias("month")
    per_id = reg.vehicles.groupBy("brand_id", "city_id", month).agg(F.count(F.lit(1)).alias("n"))
    counts = pin(with_lookups(per_id, [(reg.brands, "brand_id", ["brand_name"]), (reg.cities, "city_id", ["city_name"])]))
    latest = counts.agg(F.max("month")).first()[0]
    none = F.lit(0).cast("long")
    entries = F.array(
        F.struct("month", F.col("n").alias("n"), none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("n"), F.col("n").alias("before")),
    )
    change = F.col("n_rows") - F.col("before")
    pct = round_half_up(F.abs(change) * 100, F.col("before"))
    return (
        counts.select("brand_name", "city_name", F.explode(entries).alias("e")).where(F.col("e.month") <= F.lit(latest))
        .groupBy("brand_name", "city_name", F.col("e.month").alias("month"))
        .agg(F.sum("e.n").alias("n_rows"), F.sum("e.before").alias("before"))
        .select("brand_name", "city_name", "month", "n_rows", change.alias("change"),
                F.when((change < 0) & (pct > 0), -pct).otherwise(pct).alias("pct_change"))
    )


# Age in years above which a vehicle counts as old in the fleet profile.
OLD_AGE_YEARS = 10


def fleet_age(df: DataFrame, reg: Registry, as_of=SNAPSHOT_DATE, old_age: int = OLD_AGE_YEARS) -> DataFrame:
    """Age of a (cleaned) fleet per class and city name: rows, rows with a
    credible model year, rows whose year is still suspect (such as 0 or 9999),
    mean age in years (reference year minus model year), rows older than
    ``old_age`` and their percentage. The last three leave suspect years out."""
    suspect = year_suspect(F.col("model_year"), F.col("registration_date"), as_of)
    age = F.when(~suspect, as_of_year(as_of) - F.col("model_year"))
    per_id = df.groupBy("vehicle_class_id", "city_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(age).alias("n_with_year"),
        F.count_if(suspect).alias("n_suspect_year"),
        F.sum(age).alias("__age_sum"),
        F.count_if(age > old_age).alias("n_old"),
    )
    classes = (reg.vehicle_classes.select("vehicle_class_id", "vehicle_class")
               .where(F.col("vehicle_class_id").isNotNull()).dropDuplicates(["vehicle_class_id"]))
    cities = (reg.cities.select("city_id", "city_name")
              .where(F.col("city_id").isNotNull()).dropDuplicates(["city_id"]))
    named = (per_id.join(broadcast_if_small(classes, bound_by=reg.vehicle_classes), "vehicle_class_id", "left")
             .join(broadcast_if_small(cities, bound_by=reg.cities), "city_id", "left"))
    out = named.groupBy("vehicle_class", "city_name").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_with_year").cast("long").alias("n_with_year"),
        F.sum("n_suspect_year").cast("long").alias("n_suspect_year"),
        F.sum("__age_sum").alias("__age_sum"),
        F.sum("n_old").cast("long").alias("n_old"),
    )
    return out.select(
        "vehicle_class", "city_name", "n_rows", "n_with_year", "n_suspect_year",
        round_half_up(F.col("__age_sum"), F.col("n_with_year")).alias("mean_age"),
        "n_old",
        _pct("n_old", "n_with_year").alias("pct_old"),
    )


def fleet_age_profile(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Age profile of the cleaned registry per class and city, for the fleet
    dashboard; model years are the repaired ones."""
    reg = Registry(spark, data_dir)
    cleaned = cleaning.clean(reg.vehicles, reg.vehicle_classes, reg.brands, reg.lines_name, as_of)
    return fleet_age(cleaned, reg, as_of)
