"""Keys, references and dependencies against brute force on tables made up for
the tests."""

import collections
import random
from itertools import combinations

import pytest

from carwash.operators import discovery
from carwash.operators.discovery import candidate_keys, dependencies, references


def table(spark, seed, n, sizes):
    """Columns of whole numbers with so many values each, and some nulls."""
    chance = random.Random(seed)
    rows = [tuple(None if chance.random() < 0.02 else chance.randrange(s) for s in sizes) for _ in range(n)]
    rows += rows[:5]
    names = [f"c{i}" for i in range(len(sizes))]
    return spark.createDataFrame(rows, ", ".join(f"{c} int" for c in names)), names, rows


def brute_keys(names, rows):
    rows, keys = set(rows), []
    for size in (1, 2, 3):
        for s in combinations(range(len(names)), size):
            if not any(set(k) <= set(s) for k in keys) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                keys.append(s)
    return [tuple(names[i] for i in k) for k in keys]


@pytest.mark.parametrize("trial", [20_000, 50])
def test_keys_equal_brute_force(spark, monkeypatch, trial):
    monkeypatch.setattr(discovery, "TRIAL_ROWS", trial)
    for seed, sizes in enumerate([(400, 30, 30, 5, 300), (5000, 40, 3, 60, 20)]):
        df, names, rows = table(spark, seed, 300, sizes)
        expected = brute_keys(names, rows)
        assert expected and candidate_keys(df) == expected


def test_keys_of_odd_tables(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 1, "a"), (None, 1, "A"), (1, 1, "a")], "x int, y int, z string")
    assert candidate_keys(df) == [("x", "y"), ("y", "z")]
    assert candidate_keys(df.limit(1)) == candidate_keys(df.limit(0)) == []


def test_only_keys_are_compared_over_all_rows(spark, monkeypatch):
    """Rows that agree lie far apart, so the first rows refute nothing."""
    chance = random.Random(8)
    rows = [(i % 1000, i // 1000, *[chance.randrange(3) for _ in range(3)]) for i in range(4000)]
    df, whole, repeated = spark.createDataFrame(rows, "a int, e int, x int, y int, z int"), set(), discovery._repeated

    def watched(df, sets):
        sets = list(sets)
        if sets and df.count() == len(rows):
            whole.update(sets)
        return repeated(df, sets)

    monkeypatch.setattr(discovery, "TRIAL_ROWS", 50)
    monkeypatch.setattr(discovery, "_repeated", watched)
    assert candidate_keys(df, most=2) == [("a", "e")]
    assert whole == {("a", "e")}


def brute_rules(names, rows):
    holds = {}
    for size in (1, 2):
        for d in combinations(range(len(names)), size):
            for a in set(range(len(names))) - set(d):
                groups = collections.defaultdict(collections.Counter)
                for r in rows:
                    groups[tuple(r[i] for i in d)][r[a]] += 1
                groups = [g for g in groups.values() if sum(g.values()) >= 10]
                n = sum(sum(g.values()) for g in groups)
                bad = n - sum(max(g.values()) for g in groups)
                if n and 2 * n >= len(rows) and 20 * bad <= n and not any(((x,), a) in holds for x in d if size == 2):
                    holds[d, a] = (n, bad)
    return sorted((",".join(names[i] for i in d), names[a], *v) for (d, a), v in holds.items())


def test_dependencies_equal_brute_force(spark):
    chance = random.Random(4)
    rows = []
    for _ in range(3000):
        a, b, c = chance.randrange(40), chance.randrange(6), chance.randrange(4)
        wrong = chance.random() < 0.03
        rows.append((a, a % 7 if not wrong else None, b, c, (b * c) % 5, chance.choice([1] * 30 + [2]), chance.randrange(1000)))
    names = ["a", "a7", "b", "c", "bc", "same", "many"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    expected = brute_rules(names, rows)
    assert {("a", "a7"), ("b,c", "bc")} <= {r[:2] for r in expected}
    assert sorted(dependencies(df, names)) == expected
    assert dependencies(df.limit(0), names) == []


def test_pairs_that_some_rows_refute_are_not_counted_over_all(spark, monkeypatch):
    chance, asked, rules = random.Random(9), [], discovery._rules
    rows = [(a := chance.randrange(5), b := chance.randrange(5), (a * b + a) % 7, chance.randrange(90), chance.randrange(80)) for _ in range(8000)]
    monkeypatch.setattr(discovery, "_rules", lambda counts, sets, wanted: asked.append(set(wanted)) or rules(counts, sets, wanted))
    found = dependencies(spark.createDataFrame(rows, "a int, b int, ab int, c int, d int"), ["a", "b", "ab", "c", "d"])
    assert sorted(found) == brute_rules(["a", "b", "ab", "c", "d"], rows)
    assert ((0, 1), 2) in asked[-1] and not {((0, 1), 3), ((0, 1), 4)} & asked[-1]


def test_references_count_missing_and_used_ids(spark):
    child = spark.createDataFrame([(i % 4, 1000 + i, None) for i in range(200)] + [(77, 1, None), (None, 2, None)], "p long, q long, r long")
    parent = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 4, 5)] + [(None,), (0,)], "id long")
    other = spark.createDataFrame([(i,) for i in range(9)], "id long")
    found = references({"c": (child, ["p", "q", "r"]), "a": (parent, ["id"]), "o": (other, ["id"]), "e": (parent.limit(0), ["id"])},
                       {"a": "id", "o": "id", "e": "id"})
    assert sorted(tuple(r) for r in found.collect()) == [("a", "id", "o", 7, 0, 6, 9), ("c", "p", "a", 201, 1, 4, 6)]
