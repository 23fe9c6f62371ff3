"""Physical plans of the jobs: no Python evaluation, no Cartesian product or
nested-loop join, no window over fact rows, and pruned fact scans."""

import re

import pytest

from carwash.plans import loading, profiling, reporting, repairs, statistics, validation

JOBS = {
    "fk_orphans": validation.fk_orphans,
    "orphan_summary": validation.orphan_summary,
    "validate_registry": validation.validate_registry,
    "plate_collisions": validation.plate_collisions,
    "brand_line_mismatch": validation.brand_line_mismatch,
    "canonical_lookup_ids": validation.canonical_lookup_ids,
    "profile_engine_by_class": profiling.profile_engine_by_class,
    "value_share": profiling.value_share,
    "approx_column_cardinality": profiling.approx_column_cardinality,
    "approx_frequent_values": profiling.approx_frequent_values,
    "displacement_anomaly_scores": profiling.displacement_anomaly_scores,
    "lookup_join": statistics.lookup_join,
    "typical_value": statistics.typical_value,
    "adjusted_ranges": statistics.adjusted_ranges,
    "door_mode_levels": statistics.door_mode_levels,
    "update_from": statistics.update_from,
    "impute_doors": repairs.impute_doors,
    "repair_engine": repairs.repair_engine,
    "repair_model_year": repairs.repair_model_year,
    "learned_doors_imputer": repairs.learned_doors_imputer,
    "report_before_after": reporting.report_before_after,
    "report_quality_impact": reporting.report_quality_impact,
    "report_breakdown": reporting.report_breakdown,
    "fleet_age_profile": reporting.fleet_age_profile,
    "feed_file_summary": loading.feed_file_summary,
    "feed_key_conflicts": loading.feed_key_conflicts,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_or_cartesian_work(spark, sf0001, name):
    plan = plan_text(JOBS[name](spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_window_reads_the_fact_table_directly(spark, sf0001, name):
    """A window may run over a histogram, never straight over fact rows."""
    plan = plan_text(JOBS[name](spark, sf0001))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow\b", line):
            below = "\n".join(lines[i + 1:i + 4])
            assert "vehicles.parquet" not in below, (name, line)


def test_profile_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(profiling.profile_doors_by_class(spark, sf0001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*vehicles\.parquet", plan)
    assert scans
    for s in scans:
        assert {c.strip().split("#")[0] for c in s.split(",")} <= {"vehicle_class_id", "num_doors"}
