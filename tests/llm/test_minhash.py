"""Near duplicates by MinHash signatures against the similarity of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carwash.llm import minhash_duplicates
from carwash.llm.minhash_duplicates import COORDINATES, connect, links, minhash_groups, minhash_near_duplicates

from .conftest import ODD, words


def shingles(text):
    own = (text or "").lower().split()
    return {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()


def brute_groups(docs):
    """(id, set size, smallest id reachable) by comparing all pairs."""
    sets = [shingles(t) for _, t in docs]
    near = np.array([[bool(a) and 100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    for _ in range(12):
        near = near | (near.astype(int) @ near.astype(int) > 0)
    ids = [[docs[j][0] for j in np.flatnonzero(row) if docs[j][0] is not None] for row in near]
    return sorted(((d[0], len(s), min(i, default=None) if s else d[0]) for d, s, i in zip(docs, sets, ids)), key=str)


def near_copies(seed, texts, copies, n):
    """Made-up texts, each with copies that move away from it word by word."""
    chance = random.Random(seed)
    out = []
    for i in range(texts):
        own = words(1000 * i, n).split()
        for copy in range(copies):
            out.append((100 + 100 * i + copy, " ".join(own)))
            own[chance.randrange(n)] = f"other{copy}"
    return out


def found(df):
    return sorted([(r.doc_id, r.n_shingles, r.component_id) for r in df.collect()], key=str)


def test_groups_equal_brute_force(documents):
    docs = ODD + near_copies(1, 25, 6, 60) + [
        (50, "Three Short words"), (51, "three short WORDS"), (52, "three short"), (53, words(0, 40).upper()), (54, words(0, 40)),
        (55, words(0, 40) + " " + words(0, 40)),
    ]
    assert found(minhash_groups(documents(docs).select("doc_id", "text"))) == brute_groups(docs)


@pytest.mark.parametrize("limit", [16, 60])
def test_lists_beyond_a_block_lose_no_link(documents, monkeypatch, limit):
    monkeypatch.setattr(minhash_duplicates, "LIST_BLOCK", limit)
    monkeypatch.setattr(minhash_duplicates, "SET_BLOCK", limit * 50)
    docs = near_copies(2, 2, 90, 80)
    chance = random.Random(5)
    for i in range(60):  # copies of one text at every distance
        own = words(0, 80).split()
        for at in chance.sample(range(80), chance.randrange(1, 12)):
            own[at] = f"new{i}"
        docs.append((5000 + i, " ".join(own)))
    assert found(minhash_groups(documents(docs).select("doc_id", "text"))) == brute_groups(docs)


def test_seekers_meet_every_block(spark):
    chance = np.random.default_rng(3)
    briefs = chance.integers(0, 256, (40, COORDINATES)).astype(np.uint8)
    briefs = np.concatenate([briefs, briefs])  # each member has one partner
    rows = spark.createDataFrame([(1, i, bytearray(b.tobytes())) for i, b in enumerate(briefs)], "list long, node long, brief binary")
    got = links(rows.withColumn("weight", F.lit(1)).withColumn("total", F.lit(80)), 7).collect()
    assert {frozenset((r.a, r.b)) for r in got} == {frozenset((i, i + 40)) for i in range(40)}


def test_connected_members_are_skipped():
    same = np.zeros((5, COORDINATES), np.uint8)
    assert set(connect(same, None, np.arange(5), 5)) == {0}
    assert list(connect(same, None, np.arange(5), 0)) == [0, 1, 2, 3, 4]


def test_columns_of_the_caller_stay(documents):
    docs = documents([words(0, 9), words(0, 9), None]).withColumnRenamed("lang", "kept").withColumn("row", F.lit(1))
    out = minhash_groups(docs)
    assert out.columns == ["doc_id", "kept", "source", "n_chars", "row", "n_shingles", "component_id", "kept_"]
    assert sorted((r.doc_id, r.component_id, r.kept_) for r in out.collect()) == [(0, 0, True), (1, 0, False), (2, 2, True)]
    assert minhash_groups(docs.limit(0)).count() == 0


def test_job_equals_brute_force_on_a_sample_table(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    out = minhash_near_duplicates(spark, sf0001)
    assert out.where("kept <> (doc_id = component_id)").count() == 0
    assert found(out) == brute_groups(docs)
