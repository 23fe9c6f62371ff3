"""Repair jobs over the registry: each repair alone, the full cleaning with
its written copy, repeated cleaning to a fixpoint, and a learned door model.

Each job takes the Spark session and the folder holding the registry's
``<table>.parquet`` files, and returns a DataFrame. Jobs that write tables
put them in a fresh folder under the shared checkpoint folder unless
``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.functions.rules import DOOR_CONSTANTS, class_rules, in_rule
from carwash.functions.text import normalize_identifier
from carwash.operators.repair import (
    adjusted_ranges,
    door_donors,
    door_mode_levels,
    engine_ranges_by_id,
    impute_doors as impute_doors_with,
    level_modes,
    repair_to_typical,
    repair_year,
    typical_engine,
    year_envelope,
)
from carwash.operators.update import force_constant as force_constant_of
from carwash.operators.validate import reconcile_counts as reconcile_counts_of
from carwash.plans import cleaning
from carwash.plans.cleaning import REPAIRED, SNAPSHOT_DATE
from carwash.schema import VEHICLE_COLUMNS
from carwash.session import broadcast_if_small, drop_pinned, job_dir, pin, pinned_tables, writes_results
from carwash.sources.registry import Registry


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Rewriting the same rows to the same path after a failure gives the same
    table, so a rerun after a stop is safe."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def normalize_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plate as stored and normalised to upper-case ASCII letters and
    digits."""
    v = Registry(spark, data_dir).vehicles
    return v.select("vehicle_id", "plate_number",
                    normalize_identifier("plate_number").alias("plate_normalized"))


def force_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door count 0 for every motorcycle (NULL included), other rows
    unchanged."""
    reg = Registry(spark, data_dir)
    names = class_rules(reg.vehicle_classes).select("vehicle_class_id", "class_key")
    joined = reg.vehicles.join(broadcast_if_small(names), "vehicle_class_id", "left")
    return force_constant_of(joined, "num_doors", F.col("class_key"), DOOR_CONSTANTS).select(
        *VEHICLE_COLUMNS
    )


def impute_doors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doors forced for motorcycles and imputed from fallback donor modes for
    cars, pickups and trucks, with ``doors_action``."""
    reg = Registry(spark, data_dir)
    rules = class_rules(reg.vehicle_classes)
    modes = pin(door_mode_levels(reg.vehicles, rules))
    return impute_doors_with(reg.vehicles, rules, modes)


def repair_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displacements outside their group's adjusted range replaced by the
    group's typical value, with ``engine_action``."""
    reg = Registry(spark, data_dir)
    c, b, l = reg.vehicle_classes, reg.brands, reg.lines_name
    ranges = pin(engine_ranges_by_id(adjusted_ranges(typical_engine(reg.vehicles, c, b, l)), c, b, l))
    return repair_to_typical(reg.vehicles, ranges)


def repair_model_year(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Suspect model years reset to the registration year where the group's
    trusted envelope allows, with ``year_action``."""
    reg = Registry(spark, data_dir)
    env = pin(year_envelope(reg.vehicles, reg.vehicle_classes))
    return repair_year(reg.vehicles, env, as_of)


@writes_results
def clean_registry(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE,
                   out_dir: str | None = None) -> DataFrame:
    """Flagship: copy the raw registry and repair plate, doors, displacement
    and model year in one pass.

    Writes the cleaned copy as ``vehicles_clean`` under ``out_dir`` (a rerun
    overwrites it with the same rows, and rows of feed files stay), leaves the raw table untouched, checks
    that both have the same row count, and returns the written copy."""
    out_dir = out_dir or job_dir(spark, "clean_registry")
    reg = Registry(spark, data_dir)
    cleaned = cleaning.clean(reg.vehicles, reg.vehicle_classes, reg.brands, reg.lines_name, as_of)
    table = cleaning.write_by_file(cleaned, f"{out_dir}/vehicles_clean")
    result = table.where("feed_file IS NULL").select(*VEHICLE_COLUMNS)
    counts = reconcile_counts_of(reg.vehicles, result).first()
    if counts["original_count"] != counts["clean_count"]:
        raise RuntimeError(f"cleaned copy has {counts['clean_count']} rows, raw {counts['original_count']}")
    return result


def reconcile_counts(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Row counts of the raw registry and of its cleaned copy."""
    cleaned = clean_registry(spark, data_dir, as_of)
    return reconcile_counts_of(Registry(spark, data_dir).vehicles, cleaned)


def table_copy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clone the registry's schema and rows into a new ``vehicles_clean``
    table, leaving the source untouched; refuses to overwrite a table."""
    out_dir = out_dir or job_dir(spark, "table_copy")
    return write_table(Registry(spark, data_dir).vehicles, f"{out_dir}/vehicles_clean", "errorifexists")


def clean_until_stable(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, max_rounds: int = 10,
                       out_dir: str | None = None) -> DataFrame:
    """Re-apply cleaning to its own output, relearning statistics each round,
    until a round changes no value or ``max_rounds`` rounds ran.

    Each round is written to the shared folder, which cuts the lineage and
    lets the next round start from stored rows; the round also records per
    row whether any repaired value changed, so reaching the fixpoint needs no
    join against the previous round. A round is deleted once the next one is
    written; with ``out_dir`` all are kept there, as ``round_1`` and so on.
    Returns the last round's rows with ``rounds``, the number of rounds applied."""
    reg, earlier = Registry(spark, data_dir), set(pinned_tables)
    current = reg.vehicles.select(*VEHICLE_COLUMNS)
    rounds = 0
    for k in range(1, max_rounds + 1):
        audited = cleaning.clean(current, reg.vehicle_classes, reg.brands, reg.lines_name, as_of, audit=True)
        changed = F.lit(False)
        for c in REPAIRED:
            changed = changed | ~F.col(c).eqNullSafe(F.col(f"raw_{c}"))
        audited = audited.select(*VEHICLE_COLUMNS, changed.alias("__changed"))
        written = write_table(audited, f"{out_dir}/round_{k}") if out_dir else pin(audited)
        used = [path for path in pinned_tables if path not in earlier]
        drop_pinned(spark, used if out_dir else used[:-1])
        rounds = k
        current = written.select(*VEHICLE_COLUMNS)
        if written.where(F.col("__changed")).limit(1).count() == 0:
            break
    return current.withColumn("rounds", F.lit(rounds).cast("int"))


# Backoff levels of the learned door model, most specific first. Unlike the
# fallback modes, every level includes the class, so a row only learns from
# its own class.
MODEL_LEVELS = (
    ("vehicle_class_id", "brand_id", "line_id", "version_id", "body_type_id"),
    ("vehicle_class_id", "brand_id", "line_id", "version_id"),
    ("vehicle_class_id", "brand_id", "line_id", "body_type_id"),
    ("vehicle_class_id", "brand_id", "line_id"),
    ("vehicle_class_id", "body_type_id"),
    ("vehicle_class_id",),
)
MODEL_KEYS = ("vehicle_class_id", "brand_id", "line_id", "version_id", "body_type_id")


def train_door_model(donors: DataFrame, levels=MODEL_LEVELS) -> DataFrame:
    """A backoff frequency model of door counts: per level and group, the most
    frequent value among training rows and the group's support, from one
    pass over the training rows.

    Output: ``level`` (0 = most specific), the five key columns (NULL outside
    the level), ``mode_doors``, ``n_rows`` and ``support``."""
    return level_modes(donors, "num_doors", list(enumerate(levels)), MODEL_KEYS, "mode_doors", "support")


def predict_doors(rows: DataFrame, model: DataFrame, min_support: int = 3,
                  levels=MODEL_LEVELS) -> DataFrame:
    """Add ``predicted_doors``: the mode of the most specific level whose group
    has at least ``min_support`` training rows, else of the most specific
    level with any."""
    out = rows
    for i, keys in enumerate(levels):
        m = model.where(F.col("level") == i).select(
            *keys, F.col("mode_doors").alias(f"__m{i}"), F.col("support").alias(f"__s{i}")
        )
        out = out.join(broadcast_if_small(m), list(keys), "left")
    strong = F.coalesce(*[F.when(F.col(f"__s{i}") >= min_support, F.col(f"__m{i}")) for i in range(len(levels))])
    weak = F.coalesce(*[F.col(f"__m{i}") for i in range(len(levels))])
    return out.select(*rows.columns, F.coalesce(strong, weak).alias("predicted_doors"))


def learned_doors_imputer(spark: SparkSession, data_dir: str, min_support: int = 3) -> DataFrame:
    """Predict door counts for invalid car, pickup and truck rows with a
    backoff frequency model trained on rows valid for their class.

    Every level of the model includes the class, so a prediction always comes
    from the row's own class and lies inside its range; a class with no
    training row at all falls back to its range's lower bound. Output:
    ``vehicle_id, predicted_doors`` for each row whose door count is NULL or
    out of range."""
    reg = Registry(spark, data_dir)
    rules = class_rules(reg.vehicle_classes)
    model = pin(train_door_model(door_donors(reg.vehicles, rules)))
    ranged = rules.where(F.col("door_low").isNotNull()).select("vehicle_class_id", "door_low", "door_high")
    targets = reg.vehicles.join(broadcast_if_small(ranged), "vehicle_class_id").where(
        ~in_rule(F.col("num_doors"), F.col("door_low"), F.col("door_high"))
    )
    predicted = predict_doors(targets.select("vehicle_id", *MODEL_KEYS, "door_low"), model, min_support)
    return predicted.select(
        "vehicle_id", F.coalesce("predicted_doors", "door_low").cast("int").alias("predicted_doors")
    )
