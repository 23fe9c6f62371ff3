"""Validation and profiling operators on small inputs built here."""

from carwash.operators.stats import share_in_group
from carwash.operators.validate import duplicate_keys, null_violations, orphans, width_violations
from carwash.plans import validation
from tests.small_registry import registry_folder


def test_orphans_ignore_null_children_and_null_parents(spark):
    children = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "id long, parent_id long")
    parents = spark.createDataFrame([(1,), (None,)], "parent_id long")
    got = orphans(children, "id", {"parent_id": (parents, "parent_id")}).collect()
    assert [(r["id"], r["fk_column"], r["fk_value"]) for r in got] == [(11, "parent_id", 2)]


def test_duplicate_keys_report_repeats_and_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (None,), (3,)], "k long")
    got = {r["k"]: r["n_rows"] for r in duplicate_keys(df, "k").collect()}
    assert got == {None: 3, 1: 2}


def test_width_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("Ñ" * 20,), ("Ñ" * 21,), (None,)], "plate string")
    got = width_violations(df, {"plate": 20}).collect()
    assert [(r["column_name"], r["n_violations"]) for r in got] == [("plate", 1)]


def test_null_counts_list_zero_columns(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "a long, b string")
    got = {r["column_name"]: r["n_violations"] for r in null_violations(df, ["a", "b"]).collect()}
    assert got == {"a": 0, "b": 1}


def test_share_rounds_half_up_from_exact_fraction(spark):
    rows = [("g", 1, 23), ("g", 2, 137)] + [("h", 1, 1), ("h", 2, 7)]
    counts = spark.createDataFrame(rows, "g string, v long, n long")
    got = {(r["g"], r["v"]): r["pct"] for r in share_in_group(counts, ["g"], "n", "pct").collect()}
    assert got[("g", 1)] == 14.38
    assert got[("h", 1)] == 12.5
    assert got[("h", 2)] == 87.5


def test_plates_are_grouped_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(validation, "TASK_ROWS", 10)
    plates = [{"plate_number": f"AAA{i % 30:03}"} for i in range(45)] + [{"plate_number": None}, {"vehicle_id": 1, "plate_number": "aaa-000"}]
    found = validation.plate_collisions(spark, registry_folder(spark, plates))
    assert sorted(map(tuple, found.collect())) == [(f"AAA{i:03}", 2, 3 if i == 0 else 2) for i in range(15)]
    assert ", 5), REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
