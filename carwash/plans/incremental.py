"""Cleaning statistics that follow the registry load by load.

Every load (the registry's first copy, or one feed file) leaves its own share of
the histogram that cleaning learns from, as one partition of a written table. A
new version of a file overwrites its partition and nothing else; the statistics
are sums over all shares, so no row of an earlier load is read again, and the
order of loads doesn't matter. A share is small: it grows with the distinct
values of a load, not with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.functions.rules import class_rules
from carwash.operators.repair import (
    LEVEL_KEYS,
    STAT_DOORS,
    STAT_ENGINE,
    STAT_FIELDS,
    STAT_YEAR,
    cleaning_histogram,
    door_modes_from_counts,
    envelope_from_counts,
    group_name_maps,
    typical_from_counts,
)
from carwash.schema import VEHICLE_COLUMNS
from carwash.sources.registry import Registry

STAT_LOADED = -1  # marks a load, so that one without countable values still replaces its share
SHARE = "stat tinyint, " + ", ".join(f"{k} long" for k in LEVEL_KEYS) + ", value int, n long, load string"
RESULT = {
    "statistic": "string", "level": "string", "brand_id": "long", "line_id": "long", "version_id": "long",
    "body_type_id": "long", "vehicle_class_id": "long", "vehicle_class": "string", "brand_name": "string",
    "line_name": "string", "mode_doors": "int", "typical_engine": "int", "min_year": "int", "max_year": "int",
    "n_rows": "long",
}


class LoadStatistics:
    """The shares of all loads, kept as a table in ``folder``.

    Names of classes, brands and lines are merged by the lookups of ``reg``. If
    these change, shares written before keep the ids that were canonical then,
    and should be added again."""

    def __init__(self, reg: Registry, folder: str):
        self.reg, self.path = reg, f"{folder}/shares"
        self.lookups = (reg.vehicle_classes, reg.brands, reg.lines_name)
        self.maps = group_name_maps(*self.lookups)

    def add(self, rows: DataFrame) -> None:
        """Count the rows of one or more loads, told apart by ``load``, and put
        their shares in place of earlier ones of the same name. A stop before
        the end changes nothing; adding a load again changes nothing either."""
        found = cleaning_histogram(rows.select("load", *VEHICLE_COLUMNS), class_rules(self.reg.vehicle_classes),
                                   self.maps, *self.lookups, by=("load",))
        nothing = [F.lit(None).cast("long").alias(k) for k in LEVEL_KEYS]
        mark = rows.groupBy("load").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(STAT_LOADED).cast("tinyint").alias("stat"), *nothing, F.lit(None).cast("int").alias("value"), "n", "load")
        share = found.select(*STAT_FIELDS, "n", "load").unionByName(mark)
        (share.repartition("load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load").parquet(self.path))

    def shares(self) -> DataFrame:
        return self.reg.spark.read.schema(SHARE).parquet(self.path)

    def loads(self) -> DataFrame:
        """``load`` and ``n``, its rows, for every load counted so far."""
        return self.shares().where(F.col("stat") == STAT_LOADED).select("load", "n")

    def statistics(self) -> DataFrame:
        """The statistics over all loads, as ``door_mode_levels``,
        ``typical_value`` and ``trusted_envelope`` give them for all rows.
        ``statistic`` names the one a row belongs to; columns that it lacks are
        null."""
        counts = self.shares()
        tables = {
            "door_mode_levels": door_modes_from_counts(counts.where(F.col("stat") == STAT_DOORS), "value", "n"),
            "typical_value": typical_from_counts(counts.where(F.col("stat") == STAT_ENGINE), self.maps, self.lookups),
            "trusted_envelope": envelope_from_counts(counts.where(F.col("stat") == STAT_YEAR)),
        }
        out = None
        for name, table in tables.items():
            table = table.withColumn("statistic", F.lit(name))
            part = table.select(*[(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c) for c, t in RESULT.items()])
            out = part if out is None else out.unionByName(part)
        return out


def statistics_after_loads(spark: SparkSession, data_dir: str, loads: list[DataFrame], out_dir: str) -> DataFrame:
    """Statistics after ``loads`` (registry columns and ``load``) came in one
    after another; a name that comes again replaces what it had."""
    kept = LoadStatistics(Registry(spark, data_dir), out_dir)
    for rows in loads:
        kept.add(rows)
    return kept.statistics()
