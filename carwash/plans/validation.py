"""Validation jobs over the registry: keys, nulls, widths, foreign keys,
plates, duplicates and lookup names.

Each job takes the Spark session and the folder holding the registry's
``<table>.parquet`` files, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.functions.text import normalize_identifier
from carwash.operators.linkage import probable_duplicates
from carwash.operators.lookups import canonical_ids, union_all
from carwash.operators.update import with_lookups
from carwash.operators.validate import (
    count_where,
    duplicate_keys,
    longer_than,
    null_violations,
    orphan_flags,
    orphans,
    width_violations,
)
from carwash.schema import REGISTRY, VEHICLE_COLUMNS, VEHICLES
from carwash.session import broadcast_if_small, job_dir
from carwash.sources.registry import Registry

# Lookups whose names are compared for canonical ids, with their id and name.
NAMED_LOOKUPS = (
    ("brands", "brand_id", "brand_name"),
    ("body_types", "body_type_id", "body_type"),
    ("cities", "city_id", "city_name"),
    ("vehicle_classes", "vehicle_class_id", "vehicle_class"),
    ("vehicle_statuses", "vehicle_status_id", "vehicle_status"),
    ("service_mode", "service_mode_id", "service_mode"),
)


TASK_ROWS = 1_000_000  # grouped by one task


def vehicle_foreign_keys(reg: Registry) -> dict:
    return {col: (reg[parent], pkey) for col, (parent, pkey) in VEHICLES.foreign_keys.items()}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys that are NULL or carried by more than one row, with
    ``n_rows``."""
    v = Registry(spark, data_dir).vehicles
    return duplicate_keys(v.select("vehicle_id"), "vehicle_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every registry column (all 14 are required)."""
    return null_violations(Registry(spark, data_dir).vehicles, VEHICLE_COLUMNS)


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings longer than their declared width, in characters, for every
    string column of the nine registry tables (zero counts listed)."""
    reg = Registry(spark, data_dir)
    parts = [
        width_violations(reg[name], spec.widths).select(
            F.lit(name).alias("table_name"), "column_name", "n_violations"
        )
        for name, spec in REGISTRY.items()
    ]
    return union_all(parts)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (registry row, key column) whose non-null id has no lookup row,
    for all eight keys in one pass: ``vehicle_id, fk_column, fk_value``."""
    reg = Registry(spark, data_dir)
    return orphans(reg.vehicles, "vehicle_id", vehicle_foreign_keys(reg))


def lookup_fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose brand is missing and versions whose line is missing."""
    reg = Registry(spark, data_dir)
    parts = []
    for name in ("lines_name", "versions"):
        spec = REGISTRY[name]
        fks = {c: (reg[p], k) for c, (p, k) in spec.foreign_keys.items()}
        found = orphans(reg[name], spec.key, fks)
        parts.append(
            found.select(
                F.lit(name).alias("table_name"),
                F.col(spec.key).alias("row_id"),
                "fk_column",
                "fk_value",
            )
        )
    return union_all(parts)


def orphan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key column (all eight, zeros listed): orphan rows and
    distinct orphan ids."""
    found = fk_orphans(spark, data_dir)
    per_value = found.groupBy("fk_column", "fk_value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("fk_column").agg(
        F.sum("n").alias("n_orphan_rows"), F.count(F.lit(1)).alias("n_orphan_values")
    )
    cols = spark.createDataFrame([(c,) for c in VEHICLES.foreign_keys], "fk_column string")
    return cols.join(per_col, "fk_column", "left").select(
        "fk_column",
        F.coalesce("n_orphan_rows", F.lit(0)).cast("long").alias("n_orphan_rows"),
        F.coalesce("n_orphan_values", F.lit(0)).cast("long").alias("n_orphan_values"),
    )


def filter_long_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plates longer than five UTF-8 bytes, a diagnostic taken before
    normalising; repeats kept."""
    return longer_than(Registry(spark, data_dir).vehicles, "plate_number", 5)


def table_report(df: DataFrame, table: str, key: str, widths: dict, foreign_keys: dict) -> DataFrame:
    """All checks of one table as ``table_name, check, column_name,
    n_violations, n_rows``: nulls, widths and foreign keys from one pass,
    the key check (with the row count) from one aggregate on the key; the
    two are stacked, never joined."""
    flagged = orphan_flags(df, foreign_keys) if foreign_keys else df
    measures = [F.count(F.lit(1)).alias("__rows")]
    entries = []
    for c in df.columns:
        measures.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
        entries.append(("not_null", c, f"nn_{c}"))
    for c, n in widths.items():
        measures.append(count_where(F.char_length(c) > n).alias(f"ml_{c}"))
        entries.append(("max_length", c, f"ml_{c}"))
    for c in foreign_keys:
        measures.append(F.count_if(F.col(f"__orphan_{c}")).alias(f"fk_{c}"))
        entries.append(("foreign_key", c, f"fk_{c}"))
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(chk).alias("check"), F.lit(col).alias("column_name"),
                         F.col(m).cast("long").alias("n_violations"))
                for chk, col, m in entries
            ]
        )
    )
    checks = flagged.agg(*measures).select(stacked.alias("e"), F.col("__rows"))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.agg(
        F.sum(F.when((F.col("n") > 1) | F.col(key).isNull(), F.col("n")).otherwise(0)).alias("pk"),
        F.sum("n").alias("__rows"),
    ).select(
        F.struct(F.lit("primary_key").alias("check"), F.lit(key).alias("column_name"),
                 F.coalesce(F.col("pk"), F.lit(0)).cast("long").alias("n_violations")).alias("e"),
        F.coalesce(F.col("__rows"), F.lit(0)).alias("__rows"),
    )
    return keys.unionByName(checks).select(
        F.lit(table).alias("table_name"), "e.check", "e.column_name", "e.n_violations",
        F.col("__rows").cast("long").alias("n_rows"),
    )


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report of key, null, width and foreign key violations over the
    registry tables, every applicable check listed even when zero."""
    reg = Registry(spark, data_dir)
    parts = []
    for name, spec in REGISTRY.items():
        fks = {c: (reg[p], k) for c, (p, k) in spec.foreign_keys.items()}
        parts.append(table_report(reg[name], name, spec.key, spec.widths, fks))
    return union_all(parts)


def brand_line_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose brand differs from the brand of their model line;
    rows with an unknown line are left out."""
    reg = Registry(spark, data_dir)
    lines = reg.lines_name.select("line_id", F.col("brand_id").alias("line_brand_id")).dropDuplicates(
        ["line_id"]
    )
    return (
        reg.vehicles.select("vehicle_id", "brand_id", "line_id")
        .join(broadcast_if_small(lines), "line_id")
        .where(~F.col("brand_id").eqNullSafe(F.col("line_brand_id")))
        .select("vehicle_id", "brand_id", "line_id", "line_brand_id")
    )


def plate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised plates carried by two or more distinct vehicle ids.

    Two aggregates (per plate and id, then per plate) instead of a distinct
    count, so a plate shared by many rows stays cheap. Nearly every plate and id
    is a group of its own, so rows are dealt to tasks of ``TASK_ROWS`` before they
    are grouped: a task's memory doesn't grow with the registry or its files."""
    v = Registry(spark, data_dir).vehicles
    p = normalize_identifier("plate_number").alias("plate_normalized")
    rows = v.select("vehicle_id", p).where(
        F.col("vehicle_id").isNotNull() & F.col("plate_normalized").isNotNull()
        & (F.col("plate_normalized") != "")
    )
    dealt = rows.repartition(1 + v.count() // TASK_ROWS, "plate_normalized", "vehicle_id")
    per_id = dealt.groupBy("plate_normalized", "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    per_plate = per_id.groupBy("plate_normalized").agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.sum("n").alias("n_rows")
    )
    return per_plate.where(F.col("n_vehicles") >= 2)


# Plates of the country: three letters and three digits; motorcycles have a
# letter in place of the last digit.
PLATE_PATTERN = "[A-Z]{3}[0-9]{3}"
CLASS_PLATE_PATTERNS = {"motorcycle": "[A-Z]{3}[0-9]{2}[A-Z]"}


def plate_format_violations(spark: SparkSession, data_dir: str, patterns: dict[str, str] = CLASS_PLATE_PATTERNS,
                            default: str = PLATE_PATTERN, out_dir: str | None = None) -> DataFrame:
    """Registry rows whose whole normalised plate doesn't fit the pattern of
    their class (``patterns`` by lower-case class name, else ``default``). Rows
    without a plate or of an unknown class are not checked.

    Writes ``counts`` under ``out_dir``: per class, the rows checked
    (``n_checked``) and those that don't fit (``n_violations``)."""
    out_dir = out_dir or job_dir(spark, "plate_format_violations")
    reg = Registry(spark, data_dir)
    plate, fits = F.col("plate_normalized"), F.col("plate_normalized").rlike(f"^(?:{default})$")
    for name, pattern in patterns.items():
        fits = F.when(F.lower("vehicle_class") == name, plate.rlike(f"^(?:{pattern})$")).otherwise(fits)
    rows = reg.vehicles.select("vehicle_id", "vehicle_class_id", "plate_number").where(F.col("plate_number").isNotNull())
    checked = (
        with_lookups(rows, [(reg.vehicle_classes, "vehicle_class_id", ["vehicle_class"])], how="inner")
        .withColumn("plate_normalized", normalize_identifier("plate_number")).withColumn("fits", fits)
    )
    checked.groupBy("vehicle_class").agg(
        F.count(F.lit(1)).alias("n_checked"), F.count_if(~F.col("fits")).alias("n_violations")
    ).write.mode("overwrite").parquet(f"{out_dir}/counts")
    return checked.where(~F.col("fits")).select("vehicle_id", "vehicle_class", "plate_number", "plate_normalized")


def dedupe_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct registry row over all 14 columns (NULL equals
    NULL); rows sharing an id but differing elsewhere are all kept."""
    return Registry(spark, data_dir).vehicles.dropDuplicates()


def canonical_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup id with the smallest id of its table whose name is equal
    after trimming outer white space and ignoring case and accents."""
    reg = Registry(spark, data_dir)
    return union_all([canonical_ids(reg[t], t, i, n) for t, i, n in NAMED_LOOKUPS])


def probable_duplicate_vehicles(vehicles: DataFrame) -> DataFrame:
    """Pairs of registry ids that are probably one vehicle, entered again with a
    mistyped or missing plate, date or other detail: ``id_1 < id_2`` and
    ``match_probability``."""
    details = {
        "city": F.col("city_id"), "age": F.year("registration_date") - F.col("model_year"),
        "engine": F.col("engine_displacement_cc"), "doors": F.col("num_doors"), "body": F.col("body_type_id"),
        "status": F.col("vehicle_status_id"), "service": F.col("service_mode_id"),
    }
    return probable_duplicates(vehicles, "vehicle_id", normalize_identifier("plate_number"), F.col("registration_date"),
                               F.col("version_id"), details)
