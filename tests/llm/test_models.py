"""Language, toxicity and language-model scores, and tool calls."""

import collections
import json
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from carwash.llm import tool_calls, toxicity
from carwash.llm.language import DICTIONARY_BYTES, identify, language_identification, learn_dictionaries
from carwash.llm.tool_calls import link_tool_calls, problems
from carwash.llm.toxicity import learn_toxicity, score_toxicity, toxicity_scores

from .conftest import ODD

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark):
    known = spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang", "text")
    found = language_identification(spark, DATA).where("held_out").join(known, "doc_id").where("text IS NOT NULL")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark, documents):
    learned = learn_dictionaries(documents(["the cat and the dog", "der Hund und die Katze"] * 3))
    rows = identify(documents(ODD).select("doc_id", "text"), learned).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3, 4}
    assert {r.lang_pred for r in identify(documents(["text"]).select("text"), {}).collect()} == {"und"}


def test_every_chosen_text_is_in_the_dictionary(spark):
    texts = [(f"name{i} " * (3 if i % 5 else 900), "en") for i in range(1000, 1350)]
    learned = learn_dictionaries(spark.createDataFrame(texts, "text string, lang string"))["en"]
    assert all(f"name{i}".encode() in learned for i in range(1000, 1350)) and len(learned) <= DICTIONARY_BYTES
    learned = learn_dictionaries(spark.createDataFrame([(t * 300, lang) for t, lang in texts], "text string, lang string"))["en"]
    assert all(f"name{i}".encode() in learned for i in range(1000, 1350)) and len(learned) <= DICTIONARY_BYTES


def test_toxicity_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{DATA}/labels.parquet")
    rows = toxicity_scores(spark, DATA).join(labels, "doc_id").collect()
    hits = collections.Counter((r.toxic, r.predicted) for r in rows)
    assert hits[1, 1] > 5 * hits[1, 0] and hits[0, 1] < 0.05 * hits[0, 0]


def test_gapped_insults_are_found(spark):
    chance = random.Random(8)
    syllables = ["ba", "ne", "lo", "ti", "mu", "ra", "so"]
    text = lambda *more: " ".join(["".join(chance.choices(syllables, k=3)) for _ in range(30)] + list(more))
    # "grumpfel" is an insult made up for this test.
    rows = [(text(), 0) for _ in range(60)] + [(text("grumpfel"), 1) for _ in range(30)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    machine = learn_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    cases = [text("grumpfel"), text("GRUM.PFEL"), text("grumpxfel!"), text("xgrumpfelei"), text(), text()]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(cases)), "i int, text string"), machine).collect()
    assert [r.score >= 0.5 for r in sorted(scored)] == [True] * 4 + [False] * 2


def test_long_texts_do_not_fill_the_driver(spark, monkeypatch):
    # "grumpfel" is an insult made up for this test.
    rows = [(i, f"good{i} " * 20 + ("grumpfel" if i % 2 else ""), i % 2) for i in range(200)]
    rows += [(0, "other text under a chosen key " * 90, 0), (1000, "long " * 9000, 0), (1001, None, 1)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = []
    monkeypatch.setattr(toxicity, "LEARN_BYTES", 8000)
    monkeypatch.setattr(toxicity, "train", lambda *texts: learned.extend(texts))
    learn_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic").distinct())
    by_words = {" ".join(dict.fromkeys(text.split(" "))): len(text) for _, text, _ in rows if text}
    for own in learned:
        assert 4000 < sum(by_words[" ".join(t.split(" "))] for t in own) <= 8000


def test_toxicity_of_odd_texts(spark, documents):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    nothing = learn_toxicity(empty, empty)
    rows = score_toxicity(documents(ODD).select("doc_id", "text"), nothing).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score < 0.5 for r in rows)


SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}}}


def test_tool_calls_are_linked_and_ordered(spark):
    # Calls and results made up for this test.
    use = lambda name: json.dumps({"q": {"$result": name}})
    calls = [(1, "c", 1, "find", use("b")), (1, "b", 2, "find", use("a")), (1, "a", 3, "find", '{"n": 2, "q": "é"}'),
             (1, "a", 9, "find", "{}"), (1, "loop", 4, "find", use("loop")), (1, "lost", 5, "find", use("nowhere")),
             (2, "a", 1, "find", '{"n": 0}'), (2, "b", 1, "other", "{}"), (2, "c", 1, "find", "not json"),
             (2, "d", 1, "find", '{"q": "x"}'), (None, "a", 1, "find", '{"q": "x"}')]
    results = [(1, i, 10, "done") for i in ("a", "b", "c", "loop", "lost", "alone")] + [(1, "a", 11, "later")]
    rows = link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string"),
                           spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
                           {"find": SCHEMA}).collect()
    assert {(r.conv_id, r.call_id): (r.step, r.status) for r in rows} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (2, "ok"), (1, "loop"): (None, "blocked"),
        (1, "lost"): (None, "blocked"), (1, "alone"): (None, "no_call"), (2, "a"): (0, "invalid"), (2, "b"): (0, "invalid"),
        (2, "c"): (0, "invalid"), (2, "d"): (0, "no_result"), (None, "a"): (None, "no_id"),
    }
    first = next(r.json for r in rows if (r.conv_id, r.call_id) == (1, "a"))
    assert first == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"done"}'


def test_schema_problems():
    assert problems({"q": "x", "n": 1}, SCHEMA) == []
    assert problems({"n": 0, "m": 1}, SCHEMA) == ["arguments.q: missing", "arguments.m: not known", "arguments.n: below 1"]
    assert problems({"q": True, "n": True}, SCHEMA) == ["arguments.n: not of type integer", "arguments.q: not of type string"]


def test_large_conversations_have_the_same_steps(spark, monkeypatch):
    # Calls made up for this test.
    chance, calls = random.Random(3), []
    for conversation in range(16):
        for i in range(6):
            needs = chance.sample(range(max(1, i)), min(i, chance.randrange(3))) + ([chance.randrange(7)] if i == 5 else [])
            calls.append((conversation, f"c{i}", i, "find", json.dumps({"q": [{"$result": f"c{n}"} for n in needs]})))
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    steps = lambda: sorted((r.conv_id, r.call_id, r.step) for r in link_tool_calls(calls, results, {}).collect())
    grouped = steps()
    assert {step for _, _, step in grouped} >= {None, 0, 1, 2}
    monkeypatch.setattr(tool_calls, "GROUP_LINKS", 12)  # about half of these conversations are larger
    assert steps() == grouped
