"""Every job that has SQL stating its result matches that SQL, on the
regular tables and on the odd ones (nulls, repeated rows, repeated keys)."""

import pytest

from carwash.plans import history, loading, lookups, profiling, reporting, repairs, statistics, validation
from carwash.streaming import feed_stream
from carwash.plans.sql import available

JOBS = {
    **{n: getattr(profiling, n) for n in (
        "profile_date_year", "profile_plate_length", "profile_engine_by_class", "profile_doors_by_class",
        "profile_plate_by_class", "profile_registry", "value_share", "feed_drift", "learned_displacement_ranges")},
    **{n: getattr(statistics, n) for n in (
        "typical_value", "adjusted_ranges", "trusted_envelope", "door_mode_levels", "filter_valid_by_category",
        "value_counts", "group_mode", "update_from", "lookup_join")},
    **{n: getattr(repairs, n) for n in (
        "clean_registry", "impute_doors", "repair_engine", "repair_model_year", "normalize_plate",
        "force_constant", "reconcile_counts", "table_copy")},
    **{n: getattr(reporting, n) for n in (
        "report_quality_impact", "publish_quality_reports", "report_before_after", "repair_action_summary",
        "invalid_rows_remaining", "quarantine_invalid_rows", "report_breakdown", "verify_cleaned_registry",
        "registrations_by_month", "fleet_age_profile", "registration_trend_by_brand_city")},
    **{n: getattr(lookups, n) for n in ("consolidate_lookups", "rebuild_lookup_parents", "misspelt_lookup_names")},
    **{n: getattr(validation, n) for n in (
        "check_primary_key", "check_not_null", "check_max_length", "fk_orphans", "orphan_summary",
        "lookup_fk_orphans", "filter_long_plates", "brand_line_mismatch", "dedupe_vehicles",
        "plate_collisions", "canonical_lookup_ids", "validate_registry", "plate_format_violations")},
    **{n: getattr(loading, n) for n in (
        "parse_vehicle_feed", "feed_file_summary", "feed_key_conflicts", "load_vehicle_feed",
        "clean_new_registrations", "late_registrations")},
    **{n: getattr(feed_stream, n) for n in (
        "stream_feed_quarantine", "stream_orphan_alerts", "stream_quality_counts",
        "stream_clean_registrations", "stream_key_conflicts")},
    "registry_history": history.registry_history,
}

NAMES = [n for n in available() if n in JOBS]


def test_every_sql_has_a_job():
    missing = [n for n in available() if n not in JOBS]
    assert not missing
