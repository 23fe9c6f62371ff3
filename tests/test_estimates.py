"""Approximate summaries against exact brute force, the learned door model
against the fallback modes on held-out rows, repeated cleaning to a
fixpoint, and anomaly scores."""

from pyspark.sql import functions as F

from carwash.functions.rules import class_rules, in_rule
from carwash.operators.repair import door_donors, door_mode_levels, impute_doors
from carwash.plans import profiling, repairs
from carwash.plans.repairs import predict_doors, train_door_model
from carwash.schema import VEHICLE_COLUMNS
from carwash.sources.registry import Registry


def test_cardinality_within_five_percent(spark, sf001):
    v = Registry(spark, sf001).vehicles
    exact = v.agg(*[F.count_distinct(c).alias(c) for c in VEHICLE_COLUMNS]).first().asDict()
    for r in profiling.approx_column_cardinality(spark, sf001).collect():
        want = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - want) <= 0.05 * max(want, 1), r


def test_quantiles_rank_within_one_percent(spark, sf001):
    v = Registry(spark, sf001).vehicles.where(F.col("engine_displacement_cc").isNotNull())
    for r in profiling.approx_displacement_quantiles(spark, sf001).collect():
        values = sorted(x[0] for x in v.where(F.col("vehicle_class_id") == r["vehicle_class_id"])
                        .select("engine_displacement_cc").collect())
        n = len(values)
        assert n == r["n_values"]
        for q, name in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            target = q * n
            lo = values.index(r[name])
            hi = n - 1 - values[::-1].index(r[name])
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n, (name, r)


def test_frequent_value_close_to_top_count(spark, sf001):
    reg = Registry(spark, sf001)
    from carwash.operators.repair import ENGINE_GROUP, ENGINE_GROUP_IDS, with_group_names

    named = with_group_names(reg.vehicles.select(*ENGINE_GROUP_IDS, "engine_displacement_cc"),
                             reg.vehicle_classes, reg.brands, reg.lines_name)
    counts = {
        (r["vehicle_class"], r["brand_name"], r["line_name"], r["engine_displacement_cc"]): r["count"]
        for r in named.where(F.col("engine_displacement_cc").isNotNull())
        .groupBy(*ENGINE_GROUP, "engine_displacement_cc").count().collect()
    }
    top = {}
    for (c, b, l, _), n in counts.items():
        top[(c, b, l)] = max(top.get((c, b, l), 0), n)
    for r in profiling.approx_frequent_values(spark, sf001).collect():
        g = (r["vehicle_class"], r["brand_name"], r["line_name"])
        assert counts.get((*g, r["approx_typical"]), 0) >= top[g] - 0.01 * r["n_rows"], r


def test_learned_model_matches_fallback_modes_on_held_out_rows(spark, sf001):
    reg = Registry(spark, sf001)
    rules = class_rules(reg.vehicle_classes)
    v = reg.vehicles
    held = F.coalesce(F.col("vehicle_id") % 5 == 0, F.lit(False))
    donors = door_donors(v, rules)
    test_rows = donors.where(held).select(*VEHICLE_COLUMNS)
    train_facts = v.where(~held)

    model = train_door_model(door_donors(train_facts, rules))
    predicted = predict_doors(test_rows, model).select(
        (F.col("predicted_doors") == F.col("num_doors")).cast("int").alias("hit"))
    model_acc = predicted.agg(F.avg("hit")).first()[0]

    modes = door_mode_levels(train_facts, rules)
    blanked = test_rows.withColumn("truth", F.col("num_doors")).withColumn("num_doors", F.lit(None).cast("int"))
    fallback = impute_doors(blanked, rules, modes).select(
        (F.col("num_doors") == F.col("truth")).cast("int").alias("hit"))
    fallback_acc = fallback.agg(F.avg("hit")).first()[0]
    assert model_acc >= fallback_acc - 0.01, (model_acc, fallback_acc)


def test_learned_imputer_predicts_inside_the_rule(spark, sf001):
    reg = Registry(spark, sf001)
    rules = class_rules(reg.vehicle_classes).where(F.col("door_low").isNotNull())
    out = repairs.learned_doors_imputer(spark, sf001)
    targets = reg.vehicles.join(rules, "vehicle_class_id").where(
        ~in_rule(F.col("num_doors"), F.col("door_low"), F.col("door_high")))
    assert out.count() == targets.count()
    joined = out.join(reg.vehicles.select("vehicle_id", "vehicle_class_id").dropDuplicates(["vehicle_id"]),
                      "vehicle_id").join(rules, "vehicle_class_id")
    assert joined.where(~F.col("predicted_doors").between(F.col("door_low"), F.col("door_high"))).count() == 0


def test_clean_until_stable_reaches_a_fixpoint(spark, sf0001):
    out = repairs.clean_until_stable(spark, sf0001)
    rounds = out.select("rounds").distinct().collect()
    assert len(rounds) == 1 and 1 <= rounds[0][0] <= 10
    assert out.count() == Registry(spark, sf0001).vehicles.count()
    if rounds[0][0] < 10:
        reg = Registry(spark, sf0001)
        from carwash.plans import cleaning

        again = cleaning.clean(out.select(*VEHICLE_COLUMNS), reg.vehicle_classes, reg.brands, reg.lines_name)
        assert again.exceptAll(out.select(*VEHICLE_COLUMNS)).count() == 0


def test_anomaly_scores_put_majority_values_at_zero_and_outliers_high(spark, sf001):
    scores = profiling.displacement_anomaly_scores(spark, sf001)
    majority = scores.where(F.col("value_share") > 0.5)
    assert majority.count() > 0
    assert majority.agg(F.max("robust_z")).first()[0] == 0
    outliers = scores.where((F.col("engine_displacement_cc") == 99999) & (F.col("group_rows") >= 5)
                            & (F.col("value_share") < 0.5))
    assert outliers.count() > 0
    assert outliers.agg(F.min("anomaly_score")).first()[0] > 3
    reg_rows = Registry(spark, sf001).vehicles.where(F.col("engine_displacement_cc").isNotNull())
    assert scores.count() <= reg_rows.count()
