"""Reports on small fleets worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest

from carwash.plans import reporting
from carwash.plans.profiling import value_share
from carwash.plans.reporting import fleet_age, quarantine_invalid_rows
from carwash.schema import VEHICLE_COLUMNS
from carwash.sources.registry import Registry
from tests.small_registry import registry_folder


def test_fleet_age_leaves_suspect_years_out(spark, sf0001):
    day = dt.date(2010, 5, 1)
    years = [2010, 2009, None, 0, 9999]
    fleet = spark.createDataFrame([(2, 1, day, y) for y in years],
                                  "vehicle_class_id long, city_id long, registration_date date, model_year int")
    row = fleet_age(fleet, Registry(spark, sf0001), "2025-06-30").first()
    assert (row.n_rows, row.n_with_year, row.n_suspect_year, row.mean_age, row.n_old, row.pct_old) == (5, 2, 2, 15.5, 2, 100.0)
    assert fleet_age(fleet, Registry(spark, sf0001), None).first().n_with_year == 2


def test_published_and_quarantined_rows_make_up_the_registry(spark, sf0001):
    out = tempfile.mkdtemp(prefix="carwash-publish-")
    quarantined = quarantine_invalid_rows(spark, sf0001, out_dir=out)
    published = spark.read.parquet(os.path.join(out, "published"))
    assert published.columns == VEHICLE_COLUMNS and quarantined.columns == [*VEHICLE_COLUMNS, "reasons"]
    assert published.count() + quarantined.count() == Registry(spark, sf0001).vehicles.count()


@pytest.fixture(scope="module")
def small(spark):
    """Ten rows: valid ones, ones that the cleaning corrects (one of them
    repeated), and trucks whose displacement and year stay invalid."""
    wrong = dict(vehicle_id=50, num_doors=9, engine_displacement_cc=16000, model_year=2099)
    truck = dict(brand_id=2, line_id=2, version_id=2, vehicle_class_id=4, num_doors=3, engine_displacement_cc=90000, model_year=2010)
    return registry_folder(spark, [
        {}, {}, {}, dict(num_doors=None), wrong, wrong, dict(engine_displacement_cc=None), truck, truck,
        dict(vehicle_class_id=5, version_id=3, num_doors=40, engine_displacement_cc=7000)])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


IMPACT = sorted([
    ("num_doors", 10, 3, 3, 0, 100.0, 0.0),
    ("engine_displacement_cc", 10, 4, 2, 2, 50.0, 20.0),
    ("model_year", 10, 4, 2, 2, 50.0, 20.0),
], key=repr)
BEFORE_AFTER = sorted([
    ("num_doors", None, 1, 0), ("num_doors", 3, 2, 2), ("num_doors", 4, 4, 7), ("num_doors", 9, 2, 0), ("num_doors", 40, 1, 1),
    ("engine_displacement_cc", None, 1, 1), ("engine_displacement_cc", 1600, 4, 6), ("engine_displacement_cc", 7000, 1, 1),
    ("engine_displacement_cc", 16000, 2, 0), ("engine_displacement_cc", 90000, 2, 2),
    ("model_year", 2010, 2, 2), ("model_year", 2020, 6, 8), ("model_year", 2099, 2, 0),
], key=repr)


def test_quality_impact(spark, small):
    assert rows_of(reporting.report_quality_impact(spark, small)) == IMPACT


def test_distributions_before_and_after(spark, small):
    assert rows_of(reporting.report_before_after(spark, small)) == BEFORE_AFTER


def test_values_still_invalid(spark, small):
    assert rows_of(reporting.invalid_rows_remaining(spark, small)) == [
        (8, "engine_displacement_cc", 90000), (8, "model_year", 2010), (9, "engine_displacement_cc", 90000), (9, "model_year", 2010)]


def test_actions_and_changes(spark, small):
    assert rows_of(reporting.repair_action_summary(spark, small)) == sorted([
        ("num_doors", "valid", 6, 0), ("num_doors", "level_1", 3, 3), ("num_doors", "no_rule", 1, 0),
        ("engine_displacement_cc", "valid", 4, 0), ("engine_displacement_cc", "typical", 4, 2), ("engine_displacement_cc", "no_rule", 2, 0),
        ("model_year", "valid", 6, 0), ("model_year", "anchor", 2, 2), ("model_year", "no_envelope", 2, 0)], key=repr)


def test_published_reports_are_written(spark, small):
    out = tempfile.mkdtemp(prefix="carwash-reports-")
    assert rows_of(reporting.publish_quality_reports(spark, small, out_dir=out)) == IMPACT
    table = lambda name: rows_of(spark.read.parquet(f"{out}/{name}"))
    assert table("report_quality_impact") == IMPACT and table("report_before_after") == BEFORE_AFTER
    assert table("report_breakdown") == sorted([
        ("brand", "Mazda", 8), ("brand", "Kenworth", 2), ("class", "Car", 7), ("class", "Truck", 2), ("class", "Bus", 1),
        ("city", "Bogotá", 10)], key=repr)


def test_shares_are_sorted_within_their_groups(spark):
    cc = lambda value, **more: dict(engine_displacement_cc=value, **more)
    folder = registry_folder(spark, [
        cc(1600), cc(1300), cc(1300), cc(None), cc(1200), cc(900, brand_id=3), cc(5000, brand_id=2, line_id=2),
        cc(1, line_id=3), cc(1, line_id=99)])
    assert [tuple(r) for r in value_share(spark, folder).collect()] == [
        ("Car", "Kenworth", "T800", 5000, 1, 100.0),
        ("Car", "Mazda", "Allegro", 1300, 2, 33.33),
        ("Car", "Mazda", "Allegro", None, 1, 16.67),
        ("Car", "Mazda", "Allegro", 900, 1, 16.67),
        ("Car", "Mazda", "Allegro", 1200, 1, 16.67),
        ("Car", "Mazda", "Allegro", 1600, 1, 16.67),
        ("Car", "Mazda", "Demio", 1, 1, 100.0),
    ]
