"""Jobs that decide which registry rows to publish: one row for each key, and
only rows for which every declared constraint holds.

Rows are chosen by aggregates with map-side combining, never by a window, so a
key carried by a large share of the registry never sits in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.operators.validate import duplicate_keys, orphan_flags, reconcile_counts
from carwash.plans import cleaning
from carwash.plans.cleaning import REPAIRED, SNAPSHOT_DATE
from carwash.plans.reporting import CHECKED
from carwash.plans.validation import vehicle_foreign_keys
from carwash.schema import PLATE_WIDTH, VEHICLE_COLUMNS, VEHICLES
from carwash.session import broadcast_if_small, job_dir, pin, writes_results
from carwash.sources.registry import Registry

KEY = VEHICLES.key
# Ids alone are small: so many take about 200 MB when they are shipped.
MAX_BROADCAST_KEYS = 8_000_000


def raw(column: str) -> str:
    """Where an audited row holds a column's value from before the cleaning."""
    return f"raw_{column}" if column in REPAIRED else column


def faults(column: str, when: str) -> list[tuple[str, Column]]:
    """What may be wrong with a column ``before`` or ``after`` cleaning."""
    value = F.col(raw(column) if when == "before" else column)
    found = [("null", value.isNull())]
    if column in VEHICLES.foreign_keys:
        found.append(("orphan", F.col(f"__orphan_{column}")))
    if column in CHECKED:
        found.append(("invalid", F.col(f"{column}_invalid_{when}")))
    return found


def judged(facts: DataFrame, reg: Registry, as_of, carry: tuple[str, ...] = ()) -> DataFrame:
    """``facts`` cleaned and audited by what the whole registry teaches, with
    orphan flags and ``n_invalid``, the columns with a fault before cleaning.
    Columns named in ``carry`` pass through."""
    stats = cleaning.learn(reg.vehicles, reg.vehicle_classes, reg.brands, reg.lines_name)
    flagged = orphan_flags(facts, vehicle_foreign_keys(reg))
    audit = cleaning.apply(flagged, stats, as_of, audit=True,
                           carry=(*carry, *[f"__orphan_{c}" for c in VEHICLES.foreign_keys]))
    n_invalid = F.lit(0)
    for column in VEHICLE_COLUMNS:
        any_fault = F.lit(False)
        for _, fault in faults(column, "before"):
            any_fault = any_fault | fault
        n_invalid = n_invalid + any_fault.cast("int")
    return audit.withColumn("n_invalid", n_invalid)


def preference() -> Column:
    """Sorts rows of one key, the one to keep first: latest registration, fewest
    faulty columns, then the smallest values in table order, nulls last. Only
    exact repeats are equal."""
    fields = [(-F.unix_date("registration_date")).alias("age"), F.col("n_invalid")]
    fields.insert(0, F.col("registration_date").isNull().alias("undated"))
    for column in VEHICLE_COLUMNS:
        value = F.col(raw(column))
        fields += [value.isNull().alias(f"no_{column}"), value.alias(column)]
    return F.struct(*fields)


def repeated_keys(reg: Registry) -> DataFrame:
    keys = reg.vehicles.select(KEY).where(F.col(KEY).isNotNull())
    return pin(duplicate_keys(keys, KEY).select(KEY))


def key_conflict_resolution(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """The distinct rows of every vehicle id that several differing rows carry,
    as stored, with ``n_invalid``, each row's number of faulty columns (null,
    orphan or invalid), and ``kept``, true for the one row to keep of each id:
    see ``preference``.

    Only ids on more than one row are looked at further, so rows with a unique
    id are neither compared nor shuffled as wholes."""
    reg = Registry(spark, data_dir)
    rows = reg.vehicles.join(broadcast_if_small(repeated_keys(reg)), KEY, "left_semi").distinct()
    ranked = pin(judged(rows, reg, as_of).select(
        *[F.col(raw(c)).alias(c) for c in VEHICLE_COLUMNS], "n_invalid", preference().alias("preference")))
    best = ranked.groupBy(KEY).agg(F.min("preference").alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return ranked.join(broadcast_if_small(pin(best)), KEY).select(
        *VEHICLE_COLUMNS, "n_invalid", (F.col("preference") == F.col("best")).alias("kept"))


@writes_results
def publish_conforming_registry(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE,
                                out_dir: str | None = None) -> DataFrame:
    """Publish the cleaned registry with every declared constraint holding:
    unique ids, no nulls, no orphan ids, no plate that is too long and no
    invalid value.

    Of the conforming rows of one id, the one that ``preference`` puts first is
    published. Under ``out_dir`` the job writes ``published`` with the
    registry's columns, and ``rejected`` with all other rows and their
    ``reasons``: ``<column>: null``, ``orphan``, ``invalid`` or ``too long``, and
    for conforming rows ``repeated`` (equal to the published row) or
    ``superseded``. It fails if the two don't add up to the raw registry.
    Returns the published table."""
    out_dir = out_dir or job_dir(spark, "publish_conforming_registry")
    reg = Registry(spark, data_dir)
    causes = [(f"{c}: {what}", fault) for c in VEHICLE_COLUMNS for what, fault in faults(c, "after")]
    causes.append(("plate_number: too long", F.char_length("plate_number") > PLATE_WIDTH))
    # Nearly all rows are fit, so a row's faults are bits of a number, which are
    # spelt out only for the rows that are rejected.
    marks = reduce(Column.__add__, [F.when(fault, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, fault) in enumerate(causes)])
    reasons = F.array_compact(F.array(*[F.when(F.col("faults").bitwiseAND(F.lit(1 << i)) != 0, F.lit(cause))
                                        for i, (cause, _) in enumerate(causes)]))
    twice = broadcast_if_small(repeated_keys(reg).select(KEY, F.lit(True).alias("twice")), MAX_BROADCAST_KEYS)
    rows = pin(judged(reg.vehicles.join(twice, KEY, "left"), reg, as_of, carry=("twice",)).select(
        *VEHICLE_COLUMNS, marks.alias("faults"), "twice",
        F.when(F.col("twice"), preference()).alias("preference"), F.monotonically_increasing_id().alias("row")))
    fit, rival = F.col("faults") == 0, F.col("twice").isNotNull()
    others = pin(rows.where(~fit | rival))
    first = pin(others.where(fit & rival).groupBy(KEY).agg(F.min(F.struct("preference", "row")).alias("first")))
    rivals = others.where(fit & rival).join(broadcast_if_small(first), KEY)
    chosen = F.col("row") == F.col("first.row")
    why = F.when(F.col("preference") == F.col("first.preference"), F.lit("repeated")).otherwise(F.lit("superseded"))

    published = rows.where(fit & ~rival).select(*VEHICLE_COLUMNS).unionByName(rivals.where(chosen).select(*VEHICLE_COLUMNS))
    rejected = others.where(~fit).select(*VEHICLE_COLUMNS, reasons.alias("reasons")).unionByName(
        rivals.where(~chosen).select(*VEHICLE_COLUMNS, F.array(why).alias("reasons")))
    tables = []
    for name, table in (("published", published), ("rejected", rejected)):
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        tables.append(spark.read.schema(table.schema).parquet(f"{out_dir}/{name}"))
    counts = reconcile_counts(reg.vehicles, tables[0].select(KEY).unionByName(tables[1].select(KEY))).first()
    if counts["original_count"] != counts["clean_count"]:
        raise RuntimeError(f"{counts['clean_count']} rows published or rejected, {counts['original_count']} in the registry")
    return tables[0]
