"""Decontamination, near duplicates and repeated passages against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carwash.llm.components import components
from carwash.llm.contamination import benchmark_matches, clean_of_benchmark, fingerprints
from carwash.llm.frames import bitmap
from carwash.llm.near_duplicates import Forest, near_duplicate_groups, near_links, simhash, without_near_duplicates
from carwash.llm.repeated_passages import first_windows, reused_keys, without_repeated_passages

from .conftest import ODD, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_matches(docs, items):
    """(id, words, hit words, items) by looking at every window."""
    known = {}
    for item, text in items:
        own = WORD.findall((text or "").lower())
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            known.setdefault(tuple(own[i:i + size]), set()).add(str(item))
    out = []
    for key, text in docs:
        own, hit, found = WORD.findall((text or "").lower()), set(), set()
        for size in {len(w) for w in known}:
            for i in range(len(own) - size + 1):
                if window := known.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= window
        out.append((key, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_benchmark_matches_equal_brute_force(spark, documents):
    items = [(1, words(100, 25)), (2, words(110, 12)), (3, "Short item, here"), (4, "x"), (5, None), (30, words(100, 25))]
    docs = ODD + [
        (10, words(0, 50) + " " + words(100, 10).upper() + " tail"),  # exactly one window
        (11, words(100, 9)),  # one word too few
        (12, words(90, 60)),
        (13, "a short ITEM here; short-item here! x"),
        (14, "same " * 40),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(documents(docs).select("doc_id", "text"), benchmark).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found], key=str) == brute_matches(docs, items)


def test_a_phrase_of_many_items_is_not_joined(spark, documents):
    phrase = words(0, 7)
    items = spark.createDataFrame([(i, f"{words(100 + 20 * i, 8)} {phrase} {words(110 + 20 * i, 8)}") for i in range(60)],
                                  "item_id long, text string")
    prints = lambda column, filters: fingerprints(column, filters, None if filters is None else [])[1]
    own = prints(pa.array([r.text for r in items.collect()]), None).flatten()
    filters = []
    for hashes in (own.field("gram"), own.field("windows").flatten()):
        table = spark.createDataFrame([(h,) for h in hashes.to_pylist() if h], "h long")
        filters.append(bitmap(table, "h", 20))
    texts = [f"{words(5000 + 20 * i, 9)} {phrase} {words(6000 + 20 * i, 9)}" for i in range(40)]
    assert len(prints(pa.array(texts), tuple(filters)).flatten()) == 0
    found = benchmark_matches(documents(texts + [words(100, 8) + " " + phrase]).select("doc_id", "text"), items)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.where("n_hit > 0").collect()} == {40: (15, ["0"])}


def test_contaminated_documents_go_and_columns_stay(spark, documents):
    docs = documents([(1, words(0, 40)), (2, words(500, 40)), (2, words(500, 40)), (3, None)])
    benchmark = spark.createDataFrame([(1, words(5, 12))], "item_id long, text string")
    kept = clean_of_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert clean_of_benchmark(docs, benchmark.limit(0)).count() == 4
    assert clean_of_benchmark(docs.limit(0), benchmark).count() == 0


def brute_groups(docs):
    prints = np.array([simhash(t) for _, t in docs], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    for _ in docs:
        near = near | (near.astype(int) @ near.astype(int) > 0)
    ids = [[docs[j][0] for j in np.flatnonzero(row) if docs[j][0] is not None] for row in near]
    return sorted(((docs[i][0], min(own, default=None)) for i, own in enumerate(ids)), key=str)


def test_near_duplicate_groups_equal_brute_force(documents):
    chance = random.Random(4)
    docs = list(ODD)
    for i in range(20):
        own = words(1000 * i, 300).split()
        for copy in range(4):
            docs.append((100 + 10 * i + copy, " ".join(own)))
            own[chance.randrange(300)] = f"other{copy}"
    found = near_duplicate_groups(documents(docs).select("doc_id", "text"))
    assert sorted([(r.doc_id, r.component_id) for r in found.collect()], key=str) == brute_groups(docs)


def test_one_row_of_each_group_stays(documents):
    docs = documents([(1, words(0, 50)), (1, words(0, 50)), (2, words(0, 50)), (3, words(900, 50)), (None, "lone text")])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(len(r.text) for r in kept.collect()) == sorted(map(len, [words(0, 50), words(900, 50), "lone text"]))
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_trees_lose_no_close_pair():
    random_ = np.random.default_rng(2)
    x = random_.integers(0, 1 << 63, 3000).astype(np.uint64)
    flips = np.zeros(3000, np.uint64)
    for _ in range(4):
        flips |= np.uint64(1) << random_.integers(0, 64, 3000).astype(np.uint64)
    x = np.unique(np.concatenate((x, x ^ flips)))
    forest = Forest(x[::4], 40 * len(x))
    assert forest.leaves > 30
    leaves, members = forest.route(x)
    linked = set()
    for leaf in range(forest.leaves):
        a, b = near_links(np.unique(members[leaves == leaf]))
        linked |= {frozenset(map(int, pair)) for pair in zip(a, b)}
    close = {frozenset((int(a), int(b))) for i, a in enumerate(x)
             for b in x[i + 1:][np.bitwise_count(x[i + 1:] ^ a) <= 4]}
    assert close and linked == close


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 60)]
    links = spark.createDataFrame(path + star + star, "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}}


def brute_passages(docs):
    first, out = {}, []
    split = [((key is None, key or 0), key, (text or "").split()) for key, text in docs]
    for place, _, own in split:
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            first[window] = min(first.get(window, (place, i)), (place, i))
    for place, key, own in split:
        gone = {j for i in range(len(own) - 19) if first[tuple(own[i:i + 20])] < (place, i) for j in range(i, i + 20)}
        out.append((key, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shift", [0, 1, 5, 12])
def test_passage_removal_equals_brute_force(documents, shift):
    docs = ODD + [
        (10, words(0, shift) + " " + words(5000, 20) + " a b c"),
        (11, "x " * 3 + words(5000, 20) + " " + words(5000, 20)),  # twice in one text
        (12, words(5001, 19)),  # a word too few
        (13, "again " * 45),
        (14, words(7000, 60)), (14, words(7000, 60)), (15, words(7000, 60)),
    ]
    found = without_repeated_passages(documents(docs).select("doc_id", "text"))
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()], key=str) == brute_passages(docs)


def test_texts_that_share_a_key_have_lists_of_their_own(spark, documents):
    shared = words(9000, 30)
    docs = [(0, f"{words(100 * i, 25)} {shared if i % 2 else words(100 * i, 25)}") for i in range(40)]
    docs += [(0, docs[1][1])] * 3 + [(0, shared), (3, shared), (3, "x " + shared), (3, shared + " y"), (None, shared), (-1, words(100, 25))]
    rows = documents(docs).select("doc_id", "text")
    found = without_repeated_passages(rows)
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()], key=str) == brute_passages(docs)
    placed = rows.where("doc_id = 0").select(F.col("doc_id").alias("place"), F.lit(0).cast("long").alias("lone"), "text",
                                             F.xxhash64("text").alias("content"))
    bits = spark.sparkContext.broadcast(np.full(1 << 17, 255, np.uint8))  # every window may repeat
    lists = first_windows(placed, reused_keys(placed), bits)
    assert lists.agg(F.max(F.size("firsts"))).first()[0] <= 55


def test_rows_without_a_key_are_documents_of_their_own(documents):
    docs = documents([(None, words(0, 30))] * 4 + [(None, words(100, 30)), ((1 << 63) - 1, words(100, 30))])
    found = without_repeated_passages(docs.select("doc_id", "text")).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in found) == [(False, 0), (True, 0)] + [(True, 30)] * 4


def test_first_windows_are_found_without_sorting_all_of_them(spark, documents):
    placed = documents([(i, words(0, 40)) for i in range(3)]).select(
        F.col("doc_id").alias("place"), F.lit(0).cast("long").alias("lone"), "text", F.lit(0).cast("long").alias("content"))
    bits = spark.sparkContext.broadcast(np.full(1 << 17, 255, np.uint8))  # every window may repeat
    lists = first_windows(placed, reused_keys(placed), bits)
    assert "SortAggregate" not in lists._jdf.queryExecution().executedPlan().toString()
    assert [(r.place, len(r.firsts)) for r in lists.collect()] == [(0, 21)]
