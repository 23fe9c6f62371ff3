"""Feed jobs: parse the raw registration feed, summarise its files, find key
conflicts, append accepted files to the registry exactly once, and clean the
new rows with the registry's statistics.

Each job takes the Spark session and the folder holding the registry's
``<table>.parquet`` files (``vehicle_feed`` among them), and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.plans import cleaning
from carwash.plans.cleaning import SNAPSHOT_DATE
from carwash.schema import VEHICLE_COLUMNS
from carwash.session import broadcast_if_small, job_dir, pin, writes_results
from carwash.sources import feed as feed_parser
from carwash.sources.registry import Registry


def parse_vehicle_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed registry rows of the well-formed feed lines. Malformed lines are
    written with their reason to ``quarantine`` under ``out_dir``."""
    out_dir = out_dir or job_dir(spark, "parse_vehicle_feed")
    parsed = feed_parser.parse_lines(Registry(spark, data_dir).vehicle_feed)
    table = parsed.withColumn("part", F.when(F.col("reason").isNull(), "well_formed").otherwise("malformed"))
    table.write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/parsed")
    written = spark.read.schema(table.schema).parquet(f"{out_dir}/parsed")
    written.where(F.col("part") == "malformed").select("feed_file", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    return written.where(F.col("part") == "well_formed").select(*feed_parser.PARSED_COLUMNS)


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: data lines, malformed lines, whether it would load, and
    its registration date range."""
    return feed_parser.file_summary(Registry(spark, data_dir).vehicle_feed)


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed feed lines whose vehicle id is already in the registry
    (``registry``) or on another well-formed feed line (``feed``).

    The feed is parsed once and its keys pinned, since both checks read them.
    The registry is reduced to the feed's distinct ids, map-side when they are
    within the broadcast bound. Repeats within the feed come from an id count joined
    back rather than a window, so one id on many lines never sits whole in
    one task."""
    reg = Registry(spark, data_dir)
    rows = pin(feed_parser.well_formed(reg.vehicle_feed).select("feed_file", "line_no", "vehicle_id"))
    feed_ids = rows.select("vehicle_id").distinct()
    registry_ids = reg.vehicles.select("vehicle_id").where(F.col("vehicle_id").isNotNull())
    known = registry_ids.join(broadcast_if_small(feed_ids), "vehicle_id", "left_semi").distinct()
    in_registry = rows.join(broadcast_if_small(known, bound_by=feed_ids), "vehicle_id", "left_semi").select(
        "feed_file", "line_no", "vehicle_id", F.lit("registry").alias("conflict")
    )
    repeated = rows.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    in_feed = rows.join(repeated.select("vehicle_id"), "vehicle_id", "left_semi").select(
        "feed_file", "line_no", "vehicle_id", F.lit("feed").alias("conflict")
    )
    return in_registry.unionByName(in_feed)


def accepted_rows(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines by file: the parsed rows of files whose every data
    line is well-formed, and one ``(feed_file, n_malformed, reason)`` row per
    rejected file. The lines are parsed once and the parse pinned, since
    both outputs and the per-file verdict read it."""
    parsed = pin(feed_parser.parse_lines(feed))
    per_file = parsed.groupBy("feed_file").agg(
        F.count_if(F.col("reason").isNotNull()).alias("n_malformed"),
        F.min("reason").alias("first_reason"),
    )
    rejected = per_file.where(F.col("n_malformed") > 0).select(
        "feed_file", "n_malformed",
        F.concat(F.col("n_malformed").cast("string"), F.lit(" malformed line(s), e.g. "),
                 F.col("first_reason")).alias("reason"),
    )
    rows = parsed.join(broadcast_if_small(pin(rejected.select("feed_file"))), "feed_file", "left_anti").select(
        *feed_parser.PARSED_COLUMNS
    )
    return rows, rejected


LEDGER = "n_rows long, loaded_at timestamp, feed_file string"


def loaded_files(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The ledger of files already appended under ``target_dir``, if any."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(LEDGER).parquet(f"{target_dir}/loaded_files")
    except AnalysisException:
        return None


def append_feed(feed: DataFrame, target_dir: str) -> DataFrame:
    """Append the accepted files of ``feed`` under ``target_dir``, record the
    rejected ones, and remember the loaded ones.

    Files listed in the ``loaded_files`` ledger are skipped. Rows land in
    ``registry``, partitioned by ``feed_file`` and written with dynamic
    partition overwrite; the ledger is written after them. A stop between the
    two leaves a file unlisted, and loading it again replaces its own
    partition, so a file is never held twice. Rejected files go to
    ``rejected_files`` with their reason. Returns all rows of ``registry``.
    Tables are read with their schema, so file names stay text (``0123`` is not
    ``123``) and a table without rows can be read."""
    spark = feed.sparkSession
    done = loaded_files(spark, target_dir)
    if done is not None:
        feed = feed.join(broadcast_if_small(done.select("feed_file")), "feed_file", "left_anti")
    rows, rejected = accepted_rows(feed)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_file").parquet(f"{target_dir}/registry"))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_file").parquet(f"{target_dir}/rejected_files"))
    ledger = rows.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.current_timestamp().alias("loaded_at")
    )
    (ledger.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_file").parquet(f"{target_dir}/loaded_files"))
    return spark.read.schema(rows.schema).parquet(f"{target_dir}/registry")


@writes_results
def load_vehicle_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the feed's files to the registry, each file whole or rejected
    whole; returns the registry after the load. The working table ``registry``
    under ``out_dir`` starts as a copy of the raw one, whose rows have no
    ``feed_file``; the raw files are never rewritten."""
    out_dir = out_dir or job_dir(spark, "load_vehicle_feed")
    reg = Registry(spark, data_dir)
    if loaded_files(spark, out_dir) is None:
        cleaning.write_by_file(reg.vehicles.select(*VEHICLE_COLUMNS), f"{out_dir}/registry")
    return append_feed(reg.vehicle_feed, out_dir).select(*VEHICLE_COLUMNS)


@writes_results
def clean_new_registrations(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE,
                            out_dir: str | None = None) -> DataFrame:
    """Clean newly loaded feed rows with the statistics of the registry they
    join: statistics are learned on raw registry rows and new rows together.

    The cleaned new rows are appended to ``vehicles_clean`` under ``out_dir``
    partitioned by feed file with dynamic overwrite, so a restart appends no
    row twice and rows cleaned earlier stay. Returns ``feed_file, line_no`` and the 14 cleaned columns."""
    out_dir = out_dir or job_dir(spark, "clean_new_registrations")
    reg = Registry(spark, data_dir)
    new_rows = accepted_rows(reg.vehicle_feed)[0]
    old = reg.vehicles.select(
        F.lit(None).cast("string").alias("feed_file"), F.lit(None).cast("int").alias("line_no"),
        *VEHICLE_COLUMNS,
    )
    both = old.unionByName(new_rows)
    stats = cleaning.learn(both, reg.vehicle_classes, reg.brands, reg.lines_name)
    cleaned = cleaning.apply(new_rows, stats, as_of, carry=("feed_file", "line_no"))
    table = cleaning.write_by_file(cleaned, f"{out_dir}/vehicles_clean")
    return table.where("feed_file IS NOT NULL").select(*feed_parser.PARSED_COLUMNS)


def late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: well-formed rows, the file's month (the latest
    registration month among its rows), rows registered in an earlier month,
    and the largest delay in months, to find offices that batch
    registrations late."""
    rows = feed_parser.well_formed(Registry(spark, data_dir).vehicle_feed)
    month = F.trunc("registration_date", "month")
    per_month = pin(rows.groupBy("feed_file", month.alias("month")).agg(F.count(F.lit(1)).alias("n")))
    per_file = per_month.groupBy("feed_file").agg(
        F.max("month").alias("file_month"),
        F.min("month").alias("__first"),
        F.sum("n").cast("long").alias("n_rows"),
    )
    late = per_month.join(per_file.select("feed_file", "file_month"), "feed_file").where(
        F.col("month") < F.col("file_month")
    ).groupBy("feed_file").agg(F.sum("n").cast("long").alias("n_late"))
    return per_file.join(late, "feed_file", "left").select(
        "feed_file",
        "n_rows",
        "file_month",
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        F.months_between("file_month", "__first").cast("int").alias("max_months_late"),
    )
