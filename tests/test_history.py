"""The written history of registrations, on a few rows made up for the tests."""

import datetime as dt

from carwash.plans.history import RegistryHistory, intervals
from carwash.schema import VEHICLES
from tests.small_registry import vehicles

DAY = dt.date


def rows(spark, *entries):
    return spark.createDataFrame(vehicles([{"vehicle_id": i, "registration_date": d, "city_id": c} for i, d, c in entries]), VEHICLES.struct)


def test_late_and_repeated_rows_join_a_written_history(spark, tmp_path):
    history = RegistryHistory(spark, str(tmp_path), parts=2)
    history.add(rows(spark, (1, DAY(2020, 1, 1), 2), (2, DAY(2020, 1, 1), 1), (3, DAY(2021, 1, 1), 1), (None, DAY(2021, 1, 1), 1)))
    for _ in range(2):
        history.add(rows(spark, (1, DAY(2022, 1, 1), 1), (1, DAY(2020, 1, 1), 1), (4, DAY(2022, 1, 1), 1)))
    found = [(r.vehicle_id, r.registration_date.year, r.city_id, r.valid_to) for r in history.table().collect()]
    assert sorted(found, key=str) == [
        (1, 2020, 1, DAY(2021, 12, 31)), (1, 2022, 1, None), (2, 2020, 1, None), (3, 2021, 1, None), (4, 2022, 1, None)]
    assert sorted(r.vehicle_id for r in history.as_of("2021-06-01").collect()) == [1, 2, 3]


def test_only_rows_of_repeated_ids_are_exchanged(spark):
    single = intervals(rows(spark, (1, DAY(2020, 1, 1), 1), (1, DAY(2021, 1, 1), 1), (2, DAY(2020, 1, 1), 1))).where("vehicle_id = 2")
    plan = single._jdf.queryExecution().optimizedPlan().toString()
    assert [r.valid_to for r in single.collect()] == [None]
    assert "LeftAnti" in plan and "LeftSemi" in plan
