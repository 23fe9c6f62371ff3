"""Read the registry's Parquet tables from a folder holding ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carwash.schema import REGISTRY


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One registry table, with its declared columns in declared order."""
    df = spark.read.parquet(table_path(folder, name))
    spec = REGISTRY.get(name)
    return df.select(*spec.column_names) if spec else df


class Registry:
    """Lazy access to the registry tables of one folder, by attribute or name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self[name]
