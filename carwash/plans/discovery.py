"""Jobs that find the registry's rules in its data: keys, references between
tables and dependencies between columns, for files that arrive without them.

Each job takes the Spark session and the folder holding the registry's
``<table>.parquet`` files, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carwash.operators import discovery
from carwash.schema import LOOKUP_NAMES, REGISTRY, VEHICLES
from carwash.sources.registry import Registry


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which id columns refer to which lookup: nearly all their ids are found
    there, and they use at least half of the lookup's ids."""
    reg = Registry(spark, data_dir)
    children = {t: (reg[t], [c for c, kind in spec.columns if isinstance(kind, T.LongType)]) for t, spec in REGISTRY.items()}
    return discovery.references(children, {t: REGISTRY[t].key for t in LOOKUP_NAMES})


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns, alone or together, that identify a row of each table,
    ``vehicle_feed`` included."""
    reg = Registry(spark, data_dir)
    keys = [(t, ",".join(k), len(k)) for t in (*REGISTRY, "vehicle_feed") for k in discovery.candidate_keys(reg[t])]
    return spark.createDataFrame(keys, "table_name string, key_columns string, n_columns int")


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules hidden in the registry, such as a line fixing its brand, with the
    number of rows that break them, as new validations."""
    columns = [c for c in VEHICLES.column_names if c in VEHICLES.foreign_keys or isinstance(dict(VEHICLES.columns)[c], T.IntegerType)]
    rules = discovery.dependencies(Registry(spark, data_dir).vehicles, columns)
    return spark.createDataFrame(rules, "determinant string, dependent string, n_rows long, n_exceptions long")
