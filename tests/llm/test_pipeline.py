"""The whole preparation of a corpus, on small made-up documents."""

import random

import corpus_pipeline
from carwash.session import pinned_tables

from .conftest import ODD

SYLLABLES = ["ba", "ne", "lo", "ti", "mu", "ra", "so", "ke", "vi", "du"]


def prose(seed: int, n: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES, k=chance.choice([2, 3]))) for _ in range(n)) + "."


def run(spark, folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, documents, tmp_path):
    clean = {i: prose(i) for i in range(100, 400)}
    copies = {i: prose(1) for i in range(10, 16)}
    leaked = {i: prose(i, 30) + " " + prose(2, 20) for i in range(20, 25)}
    junk = {i: prose(i).upper().replace(" ", "!! ") for i in range(30, 35)}
    docs = documents([*clean.items(), *copies.items(), *leaked.items(), *junk.items(), *ODD])
    before = set(pinned_tables)
    out = run(spark, tmp_path, docs, [(1, prose(2, 20)), (2, None)])
    rows = out.collect()
    assert out.columns[:len(docs.columns)] == docs.columns
    kept = [r.doc_id for r in rows]
    assert len(kept) == len(set(kept)) and not set(kept) & {*leaked, *junk, 1, 2, 3, 4, 5, None}
    assert len(set(kept) & set(copies)) <= 1 and len(set(kept) & set(clean)) > 0.8 * len(clean)
    assert all(r.text == {**clean, **copies, **dict(ODD)}[r.doc_id] for r in rows)
    assert set(pinned_tables) == before


def test_an_empty_corpus_stays_empty(spark, documents, tmp_path):
    assert run(spark, tmp_path, documents(ODD).limit(0), []).count() == 0
