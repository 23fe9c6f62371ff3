"""Hand-written repair cases: every action of the door, displacement and
model-year repairs, ties, bounds, NULLs and orphans."""

import datetime as dt

from carwash.functions.rules import class_rules
from carwash.functions.text import normalize_identifier
from carwash.operators.repair import (
    adjusted_ranges,
    door_mode_levels,
    engine_ranges_by_id,
    impute_doors,
    repair_to_typical,
    repair_year,
    typical_engine,
    year_envelope,
)
from carwash.plans import cleaning
from carwash.schema import VEHICLES, VEHICLE_COLUMNS

CLASSES = [(1, "Motorcycle"), (2, "Car"), (3, "Pickup"), (4, "Truck"), (5, "Bus")]


def classes_df(spark):
    return spark.createDataFrame(CLASSES, "vehicle_class_id long, vehicle_class string")


def vehicles(spark, rows):
    """rows: dicts with any of the registry columns; the rest get defaults."""
    defaults = dict(
        vehicle_id=None, brand_id=1, line_id=1, version_id=1, vehicle_class_id=2, body_type_id=2,
        registration_date=dt.date(2020, 1, 1), plate_number="AAA111", vehicle_status_id=1,
        service_mode_id=1, city_id=1, model_year=2020, engine_displacement_cc=1600, num_doors=4,
    )
    data = []
    for i, r in enumerate(rows):
        row = {**defaults, "vehicle_id": i + 1, **r}
        data.append(tuple(row[c] for c in VEHICLE_COLUMNS))
    return spark.createDataFrame(data, VEHICLES.struct)


def expand(cases):
    """(n, fields, expected...) -> one row per copy, keeping the expectation."""
    out = []
    for n, fields, *expected in cases:
        out.extend([(fields, *expected)] * n)
    return out


DOOR_CASES = [
    # n, (class, brand, line, version, body, doors), expected doors, action
    (1, (2, 1, 1, 1, 2, 4), 4, "valid"),
    (1, (2, 1, 1, 1, 2, 2), 2, "valid"),
    (3, (2, 1, 1, 1, 2, 9), 2, "level_1"),
    (1, (2, 1, 1, 1, 2, None), 2, "level_1"),
    (1, (2, 2, 2, 2, 2, 4), 4, "valid"),
    (1, (2, 3, 3, 3, 2, 0), 4, "level_2"),
    (3, (2, 4, 4, 4, 3, 5), 5, "valid"),
    (1, (2, 5, 5, 5, 4, 6), 5, "level_3"),
    (1, (1, 6, 6, 6, 1, 2), 0, "constant"),
    (1, (4, 7, 7, 7, 6, 1), 1, "valid"),
    (1, (4, 7, 7, 7, 6, 5), 1, "level_1"),
    (1, (3, 7, 7, 7, 6, 8), 1, "level_1"),
    (1, (3, 8, 8, 8, 5, 9), 9, "unresolved"),
    (1, (999, 1, 1, 1, 2, 9), 9, "no_rule"),
    (1, (5, 9, 9, 9, 12, 44), 44, "no_rule"),
    (1, (1, 6, 6, 6, 1, 0), 0, "valid"),
    (1, (1, 6, 6, 6, 1, None), 0, "constant"),
]


def test_door_imputation_cases(spark):
    rows = expand(DOOR_CASES)
    facts = vehicles(spark, [
        dict(vehicle_class_id=c, brand_id=b, line_id=l, version_id=v, body_type_id=bt, num_doors=d)
        for (c, b, l, v, bt, d), _, _ in rows
    ])
    rules = class_rules(classes_df(spark))
    out = impute_doors(facts, rules, door_mode_levels(facts, rules)).orderBy("vehicle_id").collect()
    assert len(out) == len(rows)
    for got, (_, doors, action) in zip(out, rows):
        assert (got["num_doors"], got["doors_action"]) == (doors, action), got


def test_unresolved_rows_can_fail_the_job(spark):
    import pytest

    from carwash.operators.repair import UnresolvedValues, require_resolved

    rows = expand(DOOR_CASES)
    facts = vehicles(spark, [
        dict(vehicle_class_id=c, brand_id=b, line_id=l, version_id=v, body_type_id=bt, num_doors=d)
        for (c, b, l, v, bt, d), _, _ in rows
    ])
    rules = class_rules(classes_df(spark))
    out = impute_doors(facts, rules, door_mode_levels(facts, rules))
    with pytest.raises(UnresolvedValues):
        require_resolved(out)
    resolved = out.where("doors_action <> 'unresolved'")
    assert require_resolved(resolved) is resolved


def test_door_levels_sum_histogram_counts(spark):
    """Level 3 counts donors of the class across body types: 5 wins with 3
    votes although no single (class, body) mode of modes would give it."""
    rows = expand(DOOR_CASES)
    facts = vehicles(spark, [
        dict(vehicle_class_id=c, brand_id=b, line_id=l, version_id=v, body_type_id=bt, num_doors=d)
        for (c, b, l, v, bt, d), _, _ in rows
    ])
    modes = door_mode_levels(facts, class_rules(classes_df(spark)))
    car = modes.where("level = 'level_3' AND vehicle_class_id = 2").collect()
    assert [(r["mode_doors"], r["n_rows"]) for r in car] == [(5, 3)]
    assert all(r["n_rows"] >= 1 for r in modes.collect())


def lookups(spark, brand_names=None):
    brands = spark.createDataFrame(
        [(i, n) for i, n in (brand_names or {1: "B1", 2: "B2", 3: "B3", 4: "B4"}).items()],
        "brand_id long, brand_name string")
    lines = spark.createDataFrame([(i, 1, f"L{i}") for i in range(1, 5)],
                                  "line_id long, brand_id long, line_name string")
    return classes_df(spark), brands, lines


ENGINE_CASES = [
    # n, (class, brand, line, cc), expected cc, action
    (2, (1, 1, 1, 150), 150, "valid"),
    (1, (1, 1, 1, 800), 800, "valid"),
    (1, (1, 1, 1, 801), 150, "typical"),
    (2, (1, 2, 2, 1000), 1000, "valid"),
    (1, (1, 2, 2, 1500), 1500, "valid"),
    (1, (1, 2, 2, 1501), 1000, "typical"),
    (2, (2, 3, 3, 2000), 2000, "valid"),
    (2, (2, 3, 3, 1600), 1600, "valid"),
    (1, (2, 3, 3, 799), 1600, "typical"),
    (2, (4, 4, 4, 300), 300, "typical"),
    (1, (4, 4, 4, 7000), 7000, "valid"),
    (1, (4, 4, 4, 20000), 300, "typical"),
    (1, (2, 999, 3, 50), 50, "no_rule"),
    (1, (2, 3, 3, None), None, "no_rule"),
    (1, (5, 1, 1, 99999), 99999, "no_rule"),
]


def engine_repair(spark, facts, brand_names=None):
    c, b, l = lookups(spark, brand_names)
    ranges = engine_ranges_by_id(adjusted_ranges(typical_engine(facts, c, b, l)), c, b, l)
    return repair_to_typical(facts, ranges)


def test_engine_repair_cases(spark):
    rows = expand(ENGINE_CASES)
    facts = vehicles(spark, [
        dict(vehicle_class_id=c, brand_id=b, line_id=l, engine_displacement_cc=cc)
        for (c, b, l, cc), _, _ in rows
    ])
    out = engine_repair(spark, facts).orderBy("vehicle_id").collect()
    for got, (_, cc, action) in zip(out, rows):
        assert (got["engine_displacement_cc"], got["engine_action"]) == (cc, action), got


def test_adjusted_ranges_keep_rule_classes_without_groups(spark):
    c, b, l = lookups(spark)
    facts = vehicles(spark, [dict(vehicle_class_id=2, brand_id=1, line_id=1, engine_displacement_cc=1600)])
    rows = {r["vehicle_class"]: r for r in adjusted_ranges(typical_engine(facts, c, b, l)).collect()}
    assert set(rows) == {"Car", "pickup", "truck", "motorcycle"}
    assert rows["pickup"]["brand_name"] is None and rows["pickup"]["typical_engine"] is None
    assert (rows["motorcycle"]["min_cc"], rows["motorcycle"]["max_cc"]) == (80, 1500)


def test_names_equal_up_to_case_and_accents_vote_together(spark):
    """Two brand ids named 'Águila' and 'AGUILA' form one voting group."""
    facts = vehicles(spark, [
        dict(vehicle_class_id=2, brand_id=1, line_id=1, engine_displacement_cc=1600),
        dict(vehicle_class_id=2, brand_id=1, line_id=1, engine_displacement_cc=1600),
        dict(vehicle_class_id=2, brand_id=2, line_id=1, engine_displacement_cc=2000),
        dict(vehicle_class_id=2, brand_id=2, line_id=1, engine_displacement_cc=50),
    ])
    c, b, l = lookups(spark, {1: "Águila", 2: "AGUILA"})
    typical = typical_engine(facts, c, b, l).collect()
    assert [(r["brand_name"], r["typical_engine"], r["n_rows"]) for r in typical] == [("Águila", 1600, 2)]
    out = engine_repair(spark, facts, {1: "Águila", 2: "AGUILA"}).orderBy("vehicle_id").collect()
    assert [r["engine_displacement_cc"] for r in out] == [1600, 1600, 2000, 1600]


YEAR_CASES = [
    # version, registered, in, out, action
    (1, 2015, 2015, 2015, "valid"),
    (1, 2024, 2024, 2024, "valid"),
    (1, 2018, 2020, 2020, "valid"),
    (1, 2018, 2021, 2018, "anchor"),
    (1, 2015, 2012, 2015, "anchor"),
    (1, 2024, 2025, 2025, "valid"),
    (1, 2024, 2026, 2024, "anchor"),
    (1, 2010, 2099, 2099, "outside_envelope"),
    (2, 2018, 1990, 1990, "no_envelope"),
    (2, 2018, None, None, "valid"),
]


def test_model_year_cases(spark):
    facts = vehicles(spark, [
        dict(version_id=v, registration_date=dt.date(reg, 6, 1), model_year=y)
        for v, reg, y, _, _ in YEAR_CASES
    ])
    env = year_envelope(facts, classes_df(spark))
    out = repair_year(facts, env, as_of=dt.date(2024, 3, 1)).orderBy("vehicle_id").collect()
    for got, (_, _, _, year, action) in zip(out, YEAR_CASES):
        assert (got["model_year"], got["year_action"]) == (year, action), got


PLATES = [("ABC123", "ABC123"), (" aBc 123 ", "ABC123"), ("XYZ-12d", "XYZ12D"), ("ÑA123", "A123"),
          ("aß1", "A1"), ("--", ""), (None, None)]


def test_plate_normalisation(spark):
    df = spark.createDataFrame([(p,) for p, _ in PLATES], "plate string")
    got = [r[0] for r in df.select(normalize_identifier("plate")).collect()]
    assert got == [q for _, q in PLATES]
    again = df.select(normalize_identifier(normalize_identifier("plate"))).collect()
    assert [r[0] for r in again] == got


def test_clean_keeps_rows_and_columns_and_is_stable_on_plates(spark):
    c, b, l = lookups(spark)
    rows = expand(ENGINE_CASES)
    facts = vehicles(spark, [
        dict(vehicle_class_id=cl, brand_id=br, line_id=li, engine_displacement_cc=cc, plate_number=" ab-1 ")
        for (cl, br, li, cc), _, _ in rows
    ])
    out = cleaning.clean(facts, c, b, l, dt.date(2025, 6, 30))
    assert out.columns == VEHICLE_COLUMNS
    assert out.count() == facts.count()
    again = cleaning.clean(out, c, b, l, dt.date(2025, 6, 30))
    assert sorted(r[0] for r in again.select("plate_number").collect()) == \
        sorted(r[0] for r in out.select("plate_number").collect())


def test_clean_of_empty_input_is_empty_with_fourteen_columns(spark):
    c, b, l = lookups(spark)
    empty = spark.createDataFrame([], VEHICLES.struct)
    out = cleaning.clean(empty, c, b, l)
    assert out.columns == VEHICLE_COLUMNS and out.count() == 0


def test_clean_ignores_partitioning(spark):
    c, b, l = lookups(spark)
    rows = expand(DOOR_CASES)
    facts = vehicles(spark, [
        dict(vehicle_class_id=cl, brand_id=br, line_id=li, version_id=v, body_type_id=bt, num_doors=d)
        for (cl, br, li, v, bt, d), _, _ in rows
    ])
    one = cleaning.clean(facts.coalesce(1), c, b, l).orderBy("vehicle_id").collect()
    many = cleaning.clean(facts.repartition(7, "num_doors"), c, b, l).orderBy("vehicle_id").collect()
    assert one == many


def test_clean_plan_has_no_python_udf_or_cartesian_product(spark):
    c, b, l = lookups(spark)
    facts = vehicles(spark, [dict()])
    plan = cleaning.clean(facts, c, b, l)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_clean_registry_rerun_writes_the_same_rows(spark, sf0001):
    import tempfile

    from carwash.plans.repairs import clean_registry
    from carwash.sources.registry import Registry

    out = tempfile.mkdtemp(prefix="carwash-clean-")
    first = sorted(map(repr, clean_registry(spark, sf0001, out_dir=out).collect()))
    second = clean_registry(spark, sf0001, out_dir=out)
    assert sorted(map(repr, second.collect())) == first
    assert second.count() == Registry(spark, sf0001).vehicles.count()
