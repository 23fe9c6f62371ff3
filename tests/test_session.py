"""Session helpers: size-checked broadcasts fall back to a shuffle join above
their bound, pinned tables keep rows and cut lineage, and written tables go
under the shared folder."""

import os

from carwash.plans import publishing, repairs, reporting
from carwash.session import bounded_size, broadcast_if_small, job_dir, pin, pinned_tables, shared_dir


def join_plan(spark, small, max_rows, bound_by=None):
    big = spark.range(1000).withColumnRenamed("id", "k")
    side = broadcast_if_small(small, max_rows=max_rows, bound_by=bound_by)
    return big.join(side, "k")._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(5).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in join_plan(spark, small, max_rows=10)
        assert "BroadcastHashJoin" not in join_plan(spark, small, max_rows=3)
        bound = spark.range(50)
        assert "BroadcastHashJoin" not in join_plan(spark, small, max_rows=10, bound_by=bound)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_pin_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS g").groupBy("g").count()
    pinned = pin(df)
    assert sorted(map(tuple, pinned.collect())) == sorted(map(tuple, df.collect()))
    plan = pinned._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    assert pinned.inputFiles() and all(f.startswith(("file:", "/")) for f in pinned.inputFiles())


def test_job_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_few_rows_with_long_values_are_not_broadcast(spark):
    texts = spark.createDataFrame([(1, "x" * 5000), (2, None)], "k long, text string")
    lists = spark.createDataFrame([(1, list(range(1000))), (2, None)], "k long, numbers array<int>")
    for df in texts, lists:
        rows, size = bounded_size(df, 10)
        assert rows == 2 and 3000 < size < 6000
        hinted = lambda limit: broadcast_if_small(df, max_bytes=limit)._jdf.queryExecution().logical().toString()
        assert "broadcast" in hinted(6000) and "broadcast" not in hinted(3000)
    assert bounded_size(texts.limit(0), 10) == (0, 0)


def test_finished_jobs_leave_no_pinned_tables(spark, sf0001):
    before, folder = list(pinned_tables), f"{shared_dir(spark)}/carwash/pinned"
    stored = set(os.listdir(folder)) if os.path.exists(folder) else set()
    for job in repairs.clean_registry, reporting.quarantine_invalid_rows, publishing.publish_conforming_registry:
        assert job(spark, sf0001).count() > 0
        assert pinned_tables == before
    last = repairs.clean_until_stable(spark, sf0001)
    kept = [path for path in pinned_tables if path not in before]
    assert len(kept) == 1 and all(kept[0] in file for file in last.inputFiles())
    assert set(os.listdir(folder)) - stored == {os.path.basename(kept[0])}
