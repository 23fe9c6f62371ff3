"""Hard negatives against the scores of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from carwash.llm import hard_negatives as module
from carwash.llm.hard_negatives import Block, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows):
    """All anchors, positives and negatives by sorting every score."""
    use = {}
    for key, vector, label in rows:
        if key is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        use[key] = min(use.get(key, own), own)
    out = []
    for a, (label, vector) in use.items():
        if a % 100:
            continue
        score = {k: sum(x * y for x, y in zip(vector, v)) for k, (_, v) in use.items()}
        best = lambda keys: sorted(keys, key=lambda k: (-score[k], k))
        for p in best(k for k in use if k != a and use[k][0] == label)[:5]:
            inside = [k for k in use if use[k][0] != label and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out += [(a, p, r, k, score[p], score[k]) for r, k in enumerate(best(inside)[:10], 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_equal_to_all_scores(spark, monkeypatch):
    monkeypatch.setattr(module, "ROW_BLOCK", 150)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 3)
    chance = np.random.default_rng(1)
    rows = [(i, [round(float(x), 1) for x in chance.normal(0.05, 0.3, 20)], int(chance.integers(0, 4))) for i in range(700)]
    rows += [(100, rows[3][1], 2), rows[200], rows[5], (None, [1.0] * 20, 1), (800, None, 1), (900, [0.1] * 20, None),
             (1000, [float("nan")] * 20, 1), (1100, [None, 0.5], 1), (1200, [float("inf")], 1), (1300, [0.9, -0.7], 1),
             (1400, [], 2), (1500, [0.5] * 20, 77), (1601, [0.0] * 20, 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = brute(rows)
    assert len({r[0] for r in expected}) >= 7
    assert found(hard_negatives(df.withColumn("score", F.lit("not read")))) == expected
    assert hard_negatives(df.limit(0)).count() == 0


def test_scan_drops_rows_early_and_keeps_ties():
    columns = np.zeros((64, 1000), np.int64)
    columns[5] = np.arange(1000) // 10
    anchor = np.zeros(64, np.int64)
    anchor[5] = 3
    everything = np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]])
    rows, scores = Block(columns).search(anchor, np.arange(1000), everything, 5)
    assert list(rows) == list(range(990, 1000)) and set(scores) == {297}
    rows, scores = Block(columns).search(anchor, np.arange(1000), np.array([[30, 60], [90, 92]]), 5)
    assert set(scores) == {60, 90}


def test_equal_to_all_scores_on_a_sample_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    assert found(hard_negatives(table)) == brute(rows)
