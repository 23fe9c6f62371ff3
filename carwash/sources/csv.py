"""Typed CSV loading into registry tables.

Files are read with the declared schema (never inferred), bound by column
position with one header row skipped, in FAILFAST mode: a row with the wrong
field count or an unparsable value fails the load. The append runs as one
Spark write job, whose commit protocol publishes nothing when a task fails,
so a failed load appends no row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carwash.schema import REGISTRY, TableSpec

# The CSV dialect: comma separated, double-quoted, inner quotes doubled, an
# empty field is NULL, dates are YYYY-MM-DD, white space is kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read headered CSV at ``path`` (a file or folder) with ``spec``'s schema,
    failing on the first malformed row."""
    return spark.read.schema(spec.struct).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def define_tables(spark: SparkSession, database: str, location: str,
                  specs: Mapping[str, TableSpec] = REGISTRY) -> None:
    """Create the database and its typed Parquet tables, parents first;
    tables already present are kept."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, spec in specs.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({spec.ddl()}) USING parquet")


def load_csv(spark: SparkSession, path: str, spec: TableSpec, table: str) -> int:
    """Append the CSV at ``path`` to ``table`` by column position; returns the
    number of rows read. Fails, appending nothing, on a malformed row."""
    df = read_csv(spark, path, spec)
    df.write.insertInto(table)
    return spark.read.table(table).count()


def load_registry(spark: SparkSession, csv_paths: Mapping[str, str], database: str,
                  location: str) -> DataFrame:
    """Define the registry's nine tables and load each from its CSV, lookups
    before facts, then check keys, nulls, widths and foreign keys.

    Keys are not enforced while loading; the checks run afterwards and are
    written as the table ``load_checks``. Returns ``table_name, n_rows``, the
    rows each table holds after the load."""
    from carwash.plans.validation import table_report
    from carwash.operators.lookups import union_all

    define_tables(spark, database, location)
    for name, spec in REGISTRY.items():
        if name in csv_paths:
            read_csv(spark, csv_paths[name], spec).write.insertInto(f"`{database}`.`{name}`")
    tables = {name: spark.read.table(f"`{database}`.`{name}`") for name in REGISTRY}
    checks = union_all([
        table_report(tables[name], name, spec.key, spec.widths,
                     {c: (tables[p], k) for c, (p, k) in spec.foreign_keys.items()})
        for name, spec in REGISTRY.items()
    ])
    checks.write.mode("overwrite").saveAsTable(f"`{database}`.`load_checks`")
    counts = spark.read.table(f"`{database}`.`load_checks`").where("check = 'primary_key'")
    return counts.select("table_name", "n_rows")
