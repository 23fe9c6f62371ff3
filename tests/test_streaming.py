"""Streaming jobs over a feed folder that fills up in steps: each run picks
up where the checkpoint left off, and no line, alert or count is emitted
twice. The feed rows are the test data's own, split into files here."""

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carwash.sources import feed as parser
from carwash.streaming import feed_stream


@pytest.fixture(scope="module")
def feed_parts(spark, sf0001):
    """The feed of the smallest data set, one Parquet file per feed file."""
    src = spark.read.parquet(os.path.join(sf0001, "vehicle_feed.parquet"))
    names = sorted(r[0] for r in src.select("feed_file").distinct().collect())
    return src, names


def add_files(src, names, folder):
    """Drop one Parquet file per feed file into ``folder``, the way files
    arrive: written elsewhere, then moved in whole."""
    for name in names:
        staging = tempfile.mkdtemp(prefix="carwash-stream-stage-")
        src.where(F.col("feed_file") == name).coalesce(1).write.mode("overwrite").parquet(staging + "/t")
        part = next(f for f in os.listdir(staging + "/t") if f.endswith(".parquet"))
        os.rename(os.path.join(staging, "t", part), os.path.join(folder, name.replace(".csv", ".parquet")))


def staged(spark, src, names, run):
    """Run ``run(source_dir, out_dir)`` on half the files, then again on all."""
    source = tempfile.mkdtemp(prefix="carwash-stream-src-")
    out = tempfile.mkdtemp(prefix="carwash-stream-out-")
    half = len(names) // 2
    add_files(src, names[:half], source)
    run(source, out)
    add_files(src, names[half:], source)
    return run(source, out)


def test_quarantine_restarts_without_repeats(spark, feed_parts):
    src, names = feed_parts
    got = staged(spark, src, names, lambda s, o: feed_stream.run_feed_quarantine(
        spark, s, o, glob="*.parquet"))
    want = parser.malformed(src)
    assert got.count() == want.count()
    assert got.select("feed_file", "line_no").distinct().count() == got.count()


def test_clean_registrations_restart_and_use_registry_statistics(spark, feed_parts, sf0001):
    src, names = feed_parts
    got = staged(spark, src, names, lambda s, o: feed_stream.run_clean_registrations(
        spark, s, sf0001, o, glob="*.parquet"))
    want = parser.well_formed(src)
    assert got.count() == want.count()
    assert got.select("feed_file", "line_no").distinct().count() == got.count()
    bad = got.where(F.col("plate_number").rlike("[^A-Z0-9]")).count()
    assert bad == 0


def test_orphan_alerts_once_each(spark, feed_parts, sf0001):
    src, names = feed_parts
    got = staged(spark, src, names, lambda s, o: feed_stream.run_orphan_alerts(
        spark, s, sf0001, o, glob="*.parquet"))
    assert got.select("feed_file", "line_no", "fk_column").distinct().count() == got.count()


def test_quality_counts_do_not_double_count(spark, feed_parts, sf0001):
    src, names = feed_parts
    got = staged(spark, src, names, lambda s, o: feed_stream.run_quality_counts(
        spark, s, sf0001, o, glob="*.parquet"))
    per_file = {r["feed_file"]: r["n_rows"] for r in got.collect()}
    want = {r["feed_file"]: r["count"] for r in parser.well_formed(src).groupBy("feed_file").count().collect()}
    assert per_file == want


@pytest.mark.parametrize("name", ["stream_feed_quarantine", "stream_orphan_alerts", "stream_quality_counts",
                                  "stream_clean_registrations"])
def test_feed_table_as_file_or_folder_and_resumed(spark, sf0001, name):
    job = getattr(feed_stream, name)
    folder, out = (tempfile.mkdtemp(prefix="carwash-stream-") for _ in range(2))
    for table in os.listdir(sf0001):
        if table != "vehicle_feed.parquet":
            os.symlink(os.path.join(sf0001, table), os.path.join(folder, table))
    spark.read.parquet(f"{sf0001}/vehicle_feed.parquet").repartition(3).write.parquet(f"{folder}/vehicle_feed.parquet")
    rows = lambda df: sorted(map(repr, df.collect()))
    first = rows(job(spark, folder, out_dir=out))
    assert first == rows(job(spark, sf0001))
    assert first == rows(job(spark, folder, out_dir=out))


def test_key_conflicts_restart_and_report_each_id_once(spark, feed_parts, sf0001):
    src, names = feed_parts
    # The last file comes again under another name, so that its ids lie far apart.
    again = src.where(F.col("feed_file") == names[-1]).withColumn("feed_file", F.lit("again.csv"))
    src = src.unionByName(again)
    got = staged(spark, src, [names[-1], *names[:-1], "again.csv"], lambda s, o: feed_stream.run_key_conflicts(
        spark, s, sf0001, o, glob="*.parquet", max_files_per_trigger=5))
    rows = parser.well_formed(src).select("vehicle_id").collect()
    lines = collections.Counter(r.vehicle_id for r in rows)
    known = {r.vehicle_id for r in spark.read.parquet(f"{sf0001}/vehicles.parquet").select("vehicle_id").collect()}
    assert sorted(tuple(r) for r in got.collect()) == sorted((v, v in known) for v, n in lines.items() if n > 1 or v in known)
