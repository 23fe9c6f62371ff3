"""The registry's history: past and present registrations of each vehicle as
dated intervals, so that the registry can be read as it stood on any day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carwash.plans.loading import accepted_rows
from carwash.schema import VEHICLE_COLUMNS, VEHICLES
from carwash.session import broadcast_if_small, job_dir, pin, temporary_pins
from carwash.sources.registry import Registry

PERIOD = ("vehicle_id", "registration_date")
OTHERS = [c for c in VEHICLE_COLUMNS if c not in PERIOD]
SCHEMA = VEHICLES.ddl() + ", valid_to date, part int"
PARTS = 16


def intervals(rows: DataFrame) -> DataFrame:
    """One row for each vehicle id and registration date, and ``valid_to``, the
    day before the id's next registration (null for the latest).

    Of rows that share both, the one with the smallest other values stays,
    compared in table order with nulls last. It is found by an aggregate, so that
    the window holds no more rows of an id than it has dates. Only ids on several
    rows are compared; a row with an id of its own is the latest as it stands."""
    rows = rows.where("vehicle_id IS NOT NULL").select(*VEHICLE_COLUMNS)
    several = broadcast_if_small(pin(rows.groupBy("vehicle_id").count().where("count > 1").select("vehicle_id")))
    single = rows.join(several, "vehicle_id", "left_anti").withColumn("valid_to", F.lit(None).cast("date"))
    ranked = F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in OTHERS])
    one = rows.join(several, "vehicle_id", "left_semi").groupBy(*PERIOD).agg(F.min(ranked).alias("own"))
    following = F.lead("registration_date").over(Window.partitionBy("vehicle_id").orderBy("registration_date"))
    return single.unionByName(one.select(
        *[F.col(c) if c in PERIOD else F.col(f"own.{c}.value").alias(c) for c in VEHICLE_COLUMNS],
        F.date_sub(following, 1).alias("valid_to")))


class RegistryHistory:
    """A written history, in ``parts`` by vehicle id.

    Adding rows rewrites only the parts that hold their ids, each as a whole, so
    a stop leaves every part either as it was or with the new rows; adding the
    rows again then completes the rest and changes nothing else. New files replace
    a part's old ones only when all are written, so these are read meanwhile.
    ``parts`` must stay the same for a folder; choose it so that a part is a few
    tasks' work."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = PARTS):
        self.spark, self.path, self.parts = spark, f"{folder}/history", parts

    def table(self) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException:  # nothing was added yet
            return self.spark.createDataFrame([], SCHEMA)

    def add(self, rows: DataFrame) -> None:
        """Enter registrations, in any order."""
        part = F.pmod(F.xxhash64("vehicle_id"), F.lit(self.parts)).cast("int")
        with temporary_pins(self.spark):
            rows = pin(rows.where("vehicle_id IS NOT NULL").select(*VEHICLE_COLUMNS, part.alias("part")))
            touched = [r.part for r in rows.select("part").distinct().collect()]  # at most ``parts``
            before = self.table().where(F.col("part").isin(touched))
            merged = intervals(before.unionByName(rows, allowMissingColumns=True)).withColumn("part", part)
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("part").parquet(self.path))

    def as_of(self, day) -> DataFrame:
        """The registry as it stood on ``day``: one row for each id registered by then."""
        day = F.lit(day).cast("date")
        valid = (F.col("registration_date") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
        return self.table().where(valid).select(*VEHICLE_COLUMNS)


def registry_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of the registry and of all accepted feed files, written to
    ``history`` under ``out_dir``: the 14 registry columns and ``valid_to``."""
    reg = Registry(spark, data_dir)
    history = RegistryHistory(spark, out_dir or job_dir(spark, "registry_history"))
    history.add(reg.vehicles)
    history.add(accepted_rows(reg.vehicle_feed)[0])
    return history.table().drop("part")
