"""Key conflicts, the published registry and the change log, on rows made up and
worked out by hand, and by their laws on the odd tables."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carwash.plans import lookups, publishing, reporting, validation
from carwash.schema import LOOKUP_NAMES, REGISTRY, VEHICLE_COLUMNS
from tests.test_repairs import classes_df, vehicles

OLD, NEW = dt.date(2019, 5, 1), dt.date(2020, 5, 1)


@pytest.fixture(scope="module")
def folder(spark):
    """A registry whose lookups all hold the ids 1 to 5."""
    out = tempfile.mkdtemp(prefix="carwash-registry-")
    five = spark.range(1, 6)
    for name in LOOKUP_NAMES:
        key, *rest = REGISTRY[name].column_names
        table = classes_df(spark) if name == "vehicle_classes" else five.select(
            F.col("id").alias(key), *[(F.col("id") if c.endswith("_id") else F.concat(F.lit("name "), "id")).alias(c) for c in rest])
        table.write.parquet(f"{out}/{name}.parquet")
    vehicles(spark, [
        dict(vehicle_id=1, registration_date=NEW, model_year=2020),
        dict(vehicle_id=1, registration_date=NEW, model_year=2020),
        dict(vehicle_id=2, registration_date=OLD, model_year=2019),
        dict(vehicle_id=2, registration_date=NEW, model_year=2020, city_id=99),
        dict(vehicle_id=3, registration_date=NEW, plate_number="bbb-222"),
        dict(vehicle_id=3, registration_date=NEW, plate_number="BBB222", num_doors=None),
        dict(vehicle_id=3, registration_date=NEW, plate_number="AAA-222", num_doors=9),
        dict(vehicle_id=4, registration_date=NEW, plate_number="A" * 21),
        dict(vehicle_id=None, registration_date=NEW),
    ]).write.parquet(f"{out}/vehicles.parquet")
    return out



def test_the_latest_then_soundest_row_of_a_key_is_kept(spark, folder):
    got = {(r.vehicle_id, r.plate_number, r.city_id): (r.n_invalid, r.kept) for r in publishing.key_conflict_resolution(spark, folder).collect()}
    assert got == {
        (2, "AAA111", 1): (0, False), (2, "AAA111", 99): (1, True),
        (3, "bbb-222", 1): (0, True), (3, "BBB222", 1): (1, False), (3, "AAA-222", 1): (1, False),
    }


def test_only_conforming_rows_are_published_once(spark, folder):
    out = tempfile.mkdtemp(prefix="carwash-publish-")
    published = publishing.publish_conforming_registry(spark, folder, out_dir=out)
    assert published.columns == VEHICLE_COLUMNS
    assert sorted((r.vehicle_id, r.plate_number, r.registration_date) for r in published.collect()) == [
        (1, "AAA111", NEW), (2, "AAA111", OLD), (3, "BBB222", NEW)]
    rejected = Counter((r.vehicle_id, *r.reasons) for r in spark.read.parquet(f"{out}/rejected").collect())
    assert rejected == {(1, "repeated"): 1, (2, "city_id: orphan"): 1, (3, "superseded"): 2,
                        (4, "plate_number: too long"): 1, (None, "vehicle_id: null"): 1}


def test_reasons_are_spelt_out_only_for_rejected_rows(spark, folder, monkeypatch):
    pinned, pin = [], publishing.pin
    monkeypatch.setattr(publishing, "pin", lambda df: pinned.append(df.columns) or pin(df))
    publishing.publish_conforming_registry(spark, folder, out_dir=tempfile.mkdtemp(prefix="carwash-publish-"))
    assert pinned and not any("reasons" in columns for columns in pinned)


def test_every_changed_value_is_logged(spark, folder):
    got = {tuple(r) for r in reporting.cleaning_change_log(spark, folder).collect()}
    assert got == {
        (3, "plate_number", "bbb-222", "BBB222", "normalized"), (3, "plate_number", "AAA-222", "AAA222", "normalized"),
        (3, "num_doors", None, "4", "level_1"), (3, "num_doors", "9", "4", "level_1"),
    }


def test_laws_hold_on_odd_tables(spark, odd):
    conflicts = publishing.key_conflict_resolution(spark, odd)
    assert conflicts.distinct().count() == conflicts.count()
    for row in conflicts.groupBy("vehicle_id").agg(
            F.count_if("kept").alias("kept"), F.count("*").alias("n"), F.max("registration_date").alias("latest"),
            F.max(F.when(F.col("kept"), F.col("registration_date"))).alias("own")).collect():
        assert row.kept == 1 and row.n > 1 and row.latest == row.own
    published = publishing.publish_conforming_registry(spark, odd)
    assert published.select("vehicle_id").distinct().count() == published.count() > 0
    changes = {(r.column_name, r.action): r["count"] for r in reporting.cleaning_change_log(spark, odd)
               .where("column_name != 'plate_number'").groupBy("column_name", "action").count().collect()}
    summary = reporting.repair_action_summary(spark, odd).where("n_changed > 0").collect()
    assert changes == {(r.column_name, r.action): r.n_changed for r in summary}


def test_merged_lookups_need_no_second_merge(spark, odd):
    out = tempfile.mkdtemp(prefix="carwash-merged-")
    merged = lookups.consolidate_lookups(spark, odd, out_dir=out)
    merged.write.parquet(f"{out}/vehicles.parquet")
    again = lookups.consolidate_lookups(spark, out)
    assert merged.exceptAll(again).count() == again.exceptAll(merged).count() == 0
    for table, key, _ in validation.NAMED_LOOKUPS:
        ids = validation.canonical_lookup_ids(spark, odd).where((F.col("table_name") == table) & (F.col("id") == F.col("canonical_id")))
        assert spark.read.parquet(f"{out}/{table}.parquet").count() == ids.count()


def test_plates_are_counted_per_class(spark, folder):
    out = tempfile.mkdtemp(prefix="carwash-plates-")
    found = validation.plate_format_violations(spark, folder, out_dir=out).collect()
    assert [r.plate_normalized for r in found] == ["A" * 21]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/counts").collect()] == [("Car", 9, 1)]
