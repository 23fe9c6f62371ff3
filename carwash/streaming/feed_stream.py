"""Structured Streaming jobs over the registration feed.

The feed arrives as Parquet files of raw CSV lines (``feed_file, line_no,
line``) in a folder. Every job reads it with ``readStream``, parses lines with
the same expressions as the batch parser, joins static lookups and learned
statistics (stream-static joins, broadcast after a size check), and writes
through a checkpointed sink:

- row outputs go to a Parquet file sink, whose commit log makes a restart
  emit each row exactly once;
- running counts keep their state in the checkpoint and rewrite the whole
  (small) result table each micro-batch, so a replayed batch overwrites
  rather than double counts.

``run`` drives a query to the end of the available input, which is how the
jobs run as scheduled batches; with a processing-time trigger they run
continuously.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carwash.functions.rules import class_rules, in_rule
from carwash.operators.repair import year_suspect
from carwash.operators.validate import orphan_flags
from carwash.plans import cleaning
from carwash.plans.cleaning import SNAPSHOT_DATE, CleaningStats
from carwash.schema import VEHICLES
from carwash.session import broadcast_if_small, job_dir, pin, temporary_pins
from carwash.sources import feed as feed_parser
from carwash.sources.registry import Registry

FEED_SCHEMA = "feed_file string, line_no int, line string"
# A pattern, since a stream reads a folder or a pattern but no single file: it
# finds the table both as one file and as a folder of part files.
FEED_TABLE = "vehicle_feed.parque[t]"


def feed_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of raw lines."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, sink_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def quarantine_stream(lines: DataFrame) -> DataFrame:
    """Malformed data lines with their reason."""
    return feed_parser.malformed(lines)


def orphan_alert_stream(lines: DataFrame, reg: Registry) -> DataFrame:
    """One alert per (well-formed line, key column) whose id has no lookup row."""
    from carwash.operators.validate import orphans

    fks = {c: (reg[p], k) for c, (p, k) in VEHICLES.foreign_keys.items()}
    rows = feed_parser.well_formed(lines)
    keyed = rows.select(F.struct("feed_file", "line_no").alias("__line"), *fks)
    found = orphans(keyed, "__line", fks)
    return found.select("__line.feed_file", "__line.line_no", "fk_column", "fk_value")


def clean_stream(lines: DataFrame, stats: CleaningStats, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Well-formed lines cleaned with statistics learned beforehand, so a row's
    result never depends on other feed rows."""
    rows = feed_parser.well_formed(lines)
    return cleaning.apply(rows, stats, as_of, carry=feed_parser.FEED_KEYS)


def quality_flag_stream(lines: DataFrame, reg: Registry, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Per well-formed line: door-rule breach, suspect year and orphan flags."""
    rows = feed_parser.well_formed(lines)
    rules = class_rules(reg.vehicle_classes).select("vehicle_class_id", "door_low", "door_high", "door_const")
    flagged = rows.join(broadcast_if_small(rules), "vehicle_class_id", "left")
    fks = {c: (reg[p], k) for c, (p, k) in VEHICLES.foreign_keys.items()}
    flagged = orphan_flags(flagged, fks)
    doors = F.col("num_doors")
    bad_doors = (F.col("door_const").isNotNull() & F.coalesce(doors != F.col("door_const"), F.lit(True))) | (
        F.col("door_low").isNotNull() & ~in_rule(doors, F.col("door_low"), F.col("door_high"))
    )
    orphan = F.lit(False)
    for c in fks:
        orphan = orphan | F.col(f"__orphan_{c}")
    return flagged.select(
        "feed_file",
        bad_doors.alias("bad_doors"),
        year_suspect(F.col("model_year"), F.col("registration_date"), as_of).alias("suspect_year"),
        orphan.alias("orphan"),
    )


def quality_counts(flags: DataFrame) -> DataFrame:
    """Running counts per feed file."""
    return flags.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("bad_doors").alias("n_bad_doors"),
        F.count_if("suspect_year").alias("n_suspect_year"),
        F.count_if("orphan").alias("n_orphan"),
    )


def _learned_stats(spark: SparkSession, reg: Registry, stats_dir: str) -> CleaningStats:
    """Learn cleaning statistics from the registry once (one pass over it)
    and keep them under ``stats_dir``; a restarted stream reads the same
    statistics back."""
    names = ("door_modes", "engine_ranges", "year_envelope")
    try:
        tables = [spark.read.parquet(f"{stats_dir}/{n}") for n in names]
    except AnalysisException:
        learned = cleaning.learn(reg.vehicles, reg.vehicle_classes, reg.brands, reg.lines_name)
        for n in names:
            getattr(learned, n).write.mode("overwrite").parquet(f"{stats_dir}/{n}")
        tables = [spark.read.parquet(f"{stats_dir}/{n}") for n in names]
    return CleaningStats(class_rules(reg.vehicle_classes), *tables)


def run_feed_quarantine(spark: SparkSession, source_dir: str, out_dir: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route malformed feed lines to ``out_dir/quarantine`` as they arrive."""
    lines = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    run(_append(quarantine_stream(lines), f"{out_dir}/quarantine", f"{out_dir}/_checkpoint",
                "feed_quarantine"))
    return spark.read.parquet(f"{out_dir}/quarantine")


def run_orphan_alerts(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit an alert per arriving feed row and key whose id has no lookup row."""
    reg = Registry(spark, data_dir)
    lines = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    run(_append(orphan_alert_stream(lines, reg), f"{out_dir}/alerts", f"{out_dir}/_checkpoint",
                "orphan_alerts"))
    return spark.read.parquet(f"{out_dir}/alerts")


def run_clean_registrations(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                            as_of=SNAPSHOT_DATE, glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean feed rows as they arrive with statistics learned once from the
    registry, appending them to ``out_dir/vehicles_clean``."""
    reg = Registry(spark, data_dir)
    stats = _learned_stats(spark, reg, f"{out_dir}/stats")
    lines = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    run(_append(clean_stream(lines, stats, as_of), f"{out_dir}/vehicles_clean",
                f"{out_dir}/_checkpoint", "clean_registrations"))
    return spark.read.parquet(f"{out_dir}/vehicles_clean")


def run_quality_counts(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                       as_of=SNAPSHOT_DATE, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running per-file quality counts in ``out_dir/quality_counts``.

    The aggregation state lives in the checkpoint; each micro-batch rewrites
    the complete result table, so a replayed batch never double counts."""
    reg = Registry(spark, data_dir)
    lines = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    counts = quality_counts(quality_flag_stream(lines, reg, as_of))
    target = f"{out_dir}/quality_counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(write_batch)
        .queryName("quality_counts")
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    return spark.read.parquet(target)


REPORTS = "vehicle_id long, in_registry boolean, batch long"


def run_key_conflicts(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report ids that arrive on a second line or are registered already, each
    once, to ``out_dir/reports``.

    Spark keeps the number of lines of every id in the checkpoint, so lines may
    lie any number of batches apart. A micro-batch passes on only the ids it
    holds: these are looked up in the registry without shuffling it, and those
    reported by earlier batches are left out. Each batch writes a folder of its
    own, which a replay after a stop writes again."""
    ids = Registry(spark, data_dir).vehicles.select("vehicle_id")
    lines = feed_parser.well_formed(feed_stream(spark, source_dir, glob, max_files_per_trigger))
    counts = lines.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    target = f"{out_dir}/reports"

    def reports() -> DataFrame:
        try:
            return spark.read.schema(REPORTS).parquet(target)
        except AnalysisException:  # no batch has ended yet
            return spark.createDataFrame([], REPORTS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_pins(spark):
            arrived = pin(batch)
            small = broadcast_if_small(arrived.select("vehicle_id"))
            known = ids.join(small, "vehicle_id", "left_semi").distinct().withColumn("in_registry", F.lit(True))
            told = reports().where(F.col("batch") < batch_id).join(small, "vehicle_id", "left_semi").select("vehicle_id")
            found = arrived.join(known, "vehicle_id", "left").fillna(False, ["in_registry"]).where("in_registry OR n > 1")
            found.join(told, "vehicle_id", "left_anti").select("vehicle_id", "in_registry").write.mode("overwrite").parquet(
                f"{target}/batch={batch_id}")

    run(counts.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(write_batch).queryName("key_conflicts").trigger(availableNow=True).start())
    return reports().select("vehicle_id", "in_registry")


def stream_feed_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Malformed feed lines routed to a quarantine by a streaming job over the
    feed table in ``data_dir``. With the ``out_dir`` of an earlier run, this
    and the jobs below go on where it stopped."""
    return run_feed_quarantine(spark, f"{data_dir}/{FEED_TABLE}", out_dir or job_dir(spark, "stream_feed_quarantine"))


def stream_orphan_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orphan-key alerts for arriving feed rows, from a streaming job."""
    return run_orphan_alerts(spark, f"{data_dir}/{FEED_TABLE}", data_dir,
                             out_dir or job_dir(spark, "stream_orphan_alerts"))


def stream_clean_registrations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows cleaned continuously with registry statistics, from a
    streaming job."""
    return run_clean_registrations(spark, f"{data_dir}/{FEED_TABLE}", data_dir,
                                   out_dir or job_dir(spark, "stream_clean_registrations"))


def stream_quality_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-file quality counts over the feed, from a streaming job."""
    return run_quality_counts(spark, f"{data_dir}/{FEED_TABLE}", data_dir,
                              out_dir or job_dir(spark, "stream_quality_counts"))


def stream_key_conflicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vehicle ids that arrive twice or are already registered, from a
    streaming job, so that the office can be asked at once."""
    return run_key_conflicts(spark, f"{data_dir}/{FEED_TABLE}", data_dir, out_dir or job_dir(spark, "stream_key_conflicts"))
