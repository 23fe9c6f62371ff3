"""Statistics kept per load equal those learned from all rows at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from carwash.plans import statistics
from carwash.plans.incremental import RESULT, LoadStatistics, statistics_after_loads
from carwash.schema import VEHICLE_COLUMNS
from carwash.sources.registry import Registry
from tests.small_registry import registry_folder, vehicles


def learned(spark, folder):
    """The three jobs over the registry of ``folder``, in the columns of the kept statistics."""
    rows = []
    for name in ("door_mode_levels", "typical_value", "trusted_envelope"):
        for r in getattr(statistics, name)(spark, folder).collect():
            own = {**r.asDict(), "statistic": name}
            rows.append(tuple(own.get(c) for c in RESULT))
    return sorted(rows, key=repr)


def kept(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_loads_of_the_sample_registry(spark, sf0001):
    facts = Registry(spark, sf0001).vehicles
    parts = facts.withColumn("load", F.concat(F.lit("0"), (F.coalesce("vehicle_id", F.lit(0)) % 3).cast("string")))
    wrong = parts.withColumn("num_doors", F.col("engine_displacement_cc")).where("load <> '00'")
    out = tempfile.mkdtemp(prefix="carwash-loads-")
    assert kept(statistics_after_loads(spark, sf0001, [parts.where("load = '00'"), wrong, parts], out)) == learned(spark, sf0001)


@pytest.fixture(scope="module")
def rows():
    first = [dict(num_doors=n) for n in (4, 4, 2)] + [dict(engine_displacement_cc=None, model_year=2019)]
    second = [dict(num_doors=2), dict(num_doors=2), dict(num_doors=9, engine_displacement_cc=900, brand_id=3)]
    return first, second


def test_replacing_repeating_and_emptying_a_load(spark, rows):
    first, second = rows
    both, one = registry_folder(spark, first + second), registry_folder(spark, first)
    columns = Registry(spark, both).vehicles.schema
    load = lambda name, own: spark.createDataFrame(vehicles(own), columns).select(F.lit(name).alias("load"), *VEHICLE_COLUMNS)
    loads = LoadStatistics(Registry(spark, both), tempfile.mkdtemp(prefix="carwash-loads-"))
    loads.add(load("b", second))
    loads.add(load("a", first))
    assert kept(loads.statistics()) == learned(spark, both)
    loads.add(load("b", second))  # again
    assert kept(loads.statistics()) == learned(spark, both)
    nothing = dict(num_doors=None, engine_displacement_cc=None, model_year=None)
    loads.add(load("b", [nothing]))  # a version without any value to count
    assert kept(loads.statistics()) == learned(spark, one)
    assert kept(loads.loads()) == [("a", 4), ("b", 1)]
