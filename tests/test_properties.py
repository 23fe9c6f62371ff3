"""Properties of cleaning on generated registries: rows and untouched
columns survive, values already valid are kept, plates are stable, and the
result does not depend on partitioning. Generated rows include NULLs,
orphan ids, repeated rows and repeated keys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carwash.functions.rules import DOOR_RANGES, ENGINE_RANGES
from carwash.plans import cleaning
from carwash.schema import VEHICLES, VEHICLE_COLUMNS

CLASSES = [(1, "Motorcycle"), (2, "Car"), (3, "Pickup"), (4, "Truck"), (5, "Bus")]
AS_OF = dt.date(2025, 6, 30)

row = st.fixed_dictionaries({
    "vehicle_id": st.one_of(st.none(), st.integers(1, 30)),
    "brand_id": st.integers(1, 4),
    "line_id": st.integers(1, 4),
    "version_id": st.integers(1, 3),
    "vehicle_class_id": st.sampled_from([1, 2, 3, 4, 5, 999]),
    "body_type_id": st.integers(1, 3),
    "registration_date": st.dates(dt.date(2005, 1, 1), dt.date(2024, 12, 31)),
    "plate_number": st.one_of(st.none(), st.text("aB1-. Ñß", max_size=8)),
    "vehicle_status_id": st.just(1),
    "service_mode_id": st.just(1),
    "city_id": st.integers(1, 3),
    "model_year": st.one_of(st.none(), st.integers(1990, 2030), st.just(9999)),
    "engine_displacement_cc": st.one_of(st.none(), st.sampled_from([50, 150, 800, 1600, 2800, 7000, 20000])),
    "num_doors": st.one_of(st.none(), st.integers(-1, 9)),
})
registries = st.lists(row, min_size=1, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra)
)


def frames(spark, rows):
    facts = spark.createDataFrame([tuple(r[c] for c in VEHICLE_COLUMNS) for r in rows], VEHICLES.struct)
    classes = spark.createDataFrame(CLASSES, "vehicle_class_id long, vehicle_class string")
    brands = spark.createDataFrame([(i, f"Brand {i}") for i in range(1, 4)], "brand_id long, brand_name string")
    lines = spark.createDataFrame([(i, 1, f"Line {i}") for i in range(1, 4)],
                                  "line_id long, brand_id long, line_name string")
    return facts, classes, brands, lines


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=registries)
def test_cleaning_keeps_rows_and_valid_values(spark, rows):
    facts, classes, brands, lines = frames(spark, rows)
    out = cleaning.clean(facts, classes, brands, lines, AS_OF, audit=True, pinned=False).collect()
    assert len(out) == len(rows)
    names = dict(CLASSES)
    untouched = [c for c in VEHICLE_COLUMNS if c not in cleaning.REPAIRED]
    assert sorted(repr(tuple(r[c] for c in untouched)) for r in out) == \
        sorted(repr(tuple(r[c] for c in untouched)) for r in rows)
    for r in out:
        key = names.get(r["vehicle_class_id"], "").lower()
        doors = r["raw_num_doors"]
        lo_hi = DOOR_RANGES.get(key)
        if lo_hi and doors is not None and lo_hi[0] <= doors <= lo_hi[1]:
            assert r["num_doors"] == doors and r["doors_action"] == "valid"
        if r["engine_action"] == "valid":
            assert r["engine_displacement_cc"] == r["raw_engine_displacement_cc"]
            lo, hi = ENGINE_RANGES[key]
            assert lo <= r["engine_displacement_cc"] <= hi
        if r["year_action"] != "anchor":
            assert r["model_year"] == r["raw_model_year"]
        plate = r["plate_number"]
        assert plate is None or plate == "" or (plate.isascii() and plate.isalnum() and plate == plate.upper())


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=registries)
def test_cleaning_ignores_partitioning_and_is_stable_on_plates(spark, rows):
    facts, classes, brands, lines = frames(spark, rows)
    one = cleaning.clean(facts.coalesce(1), classes, brands, lines, AS_OF, pinned=False)
    many = cleaning.clean(facts.repartition(5), classes, brands, lines, AS_OF, pinned=False)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
    again = cleaning.clean(one, classes, brands, lines, AS_OF, pinned=False)
    assert sorted(r[0] or "" for r in again.select("plate_number").collect()) == \
        sorted(r[0] or "" for r in one.select("plate_number").collect())
