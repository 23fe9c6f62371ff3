"""Columns that share a name with a result, and tool-call arguments that are
legal JSON but unusual."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from carwash.llm.contamination import benchmark_matches
from carwash.llm.language import Classifier, identify
from carwash.llm.mixing import mix_sources
from carwash.llm.near_duplicates import LEAF, Forest, leaf_links, near_duplicate_groups, near_links
from carwash.llm.quality import measure
from carwash.llm.repeated_passages import without_repeated_passages
from carwash.llm.tool_calls import describe, link_tool_calls
from carwash.llm.toxicity import Machine, score_toxicity

from .conftest import words


def results(docs):
    """Each operator's result on ``docs``, with the names of its result columns."""
    benchmark = docs.sparkSession.createDataFrame([(1, words(0, 12))], "item_id long, text string")
    return {
        "near duplicates": (near_duplicate_groups(docs), ["fingerprint", "component_id"]),
        "language": (identify(docs, {"en": b"one two three", "de": b"eins zwei drei"}), ["lang_pred", "score", "sure"]),
        "toxicity": (score_toxicity(docs, Machine()), ["score"]),
        "benchmark": (benchmark_matches(docs, benchmark), ["n_words", "n_hit", "items"]),
        "passages": (without_repeated_passages(docs), ["n_words", "n_removed", "kept_text"]),
        "mix": (mix_sources(docs, F.length("text"), ["source"], lambda path, size: 1.0), ["epoch"]),
    }


@pytest.mark.parametrize("name", ["near duplicates", "language", "toxicity", "benchmark", "passages", "mix"])
def test_columns_of_the_caller_stay(documents, name):
    docs = documents([words(0, 30), words(0, 30), "other text"])
    plain, added = results(docs)[name]
    clashing = docs.withColumns({c: F.lit("own") for c in added}).withColumn("row", F.lit("own"))
    out, _ = results(clashing)[name]
    assert all(f"{c}_" in out.columns for c in added) and len(set(out.columns)) == len(out.columns)
    found = out.collect()
    assert {r[c] for r in found for c in (*added, "row")} == {"own"}
    assert sorted(repr((r.doc_id, *[r[f"{c}_"] for c in added])) for r in found) == \
        sorted(repr((r.doc_id, *[r[c] for c in added])) for r in plain.collect())


def test_counts_do_not_replace_columns(documents):
    row = measure(documents(["two words"]).withColumn("n_words", F.lit("own"))).first()
    assert (row.n_words, row.n_words_) == (2, "own")


@pytest.mark.parametrize("text", ["5½", "² Ⅷ", "123 !", "", None])
def test_numbers_have_no_language(text):
    assert Classifier({"en": b"one two", "de": b"eins zwei"})(text) == ("und", 0.0, False)


SCHEMAS = {"t": {"type": "object", "properties": {
    "n": {"type": "integer"}, "low": {"minimum": 3}, "either": {"type": ["string", "null"]}, "text": {"type": "string"}}}}


@pytest.mark.parametrize("arguments, errors", [
    ('{"n":1e999}', ["arguments: number too large"]),
    ('{"low":"a"}', []),
    ('{"low":2}', ["arguments.low: below 3"]),
    ('{"either":null}', []),
    ('{"either":4}', ["arguments.either: not of type string or null"]),
    ('{"text":"\\ud83d"}', []),
    ('{"n":NaN}', ["arguments: not JSON"]),
    ("[" * 100_000, ["arguments: not JSON"]),
])
def test_unusual_arguments_spoil_no_other_call(arguments, errors):
    needs, found, text = describe("1", "t", arguments, None, SCHEMAS)
    assert (needs, found) == ([], errors)
    text.encode()
    assert json.loads(text)["arguments"] == (arguments if "JSON" in str(errors) or "large" in str(errors) else json.loads(arguments))


def test_unusual_calls_in_a_table(spark):
    calls = spark.createDataFrame([("c", "1", 1, "t", '{"n":1e999}'), ("c", "2", 2, "t", '{"text":"\\ud83d"}'), ("c", "3", 3, "t", '{"n":1}')],
                                  "conv_id string, call_id string, turn int, tool string, arguments string")
    replies = spark.createDataFrame([("c", str(i), 9, "done") for i in (1, 2, 3)], "conv_id string, call_id string, turn int, content string")
    assert {r.call_id: r.status for r in link_tool_calls(calls, replies, SCHEMAS).collect()} == {"1": "invalid", "2": "ok", "3": "ok"}


def test_large_leaves_are_split_without_losing_links():
    random_ = np.random.default_rng(4)
    x = random_.integers(0, 1 << 63, 3 * LEAF).astype(np.uint64)
    x = np.unique(np.concatenate((x, x[:500] ^ np.uint64(0b1011))))
    pairs = [{frozenset(map(int, p)) for p in zip(*found)} for found in (near_links(x), leaf_links(x))]
    assert len(pairs[0]) >= 500 and pairs[0] == pairs[1]


def test_routing_costs_the_same_for_any_corpus():
    random_ = np.random.default_rng(5)
    sample = random_.integers(0, 1 << 63, 1 << 15).astype(np.uint64)
    copies = []
    for total in (3_000_000, 300_000_000):
        forest = Forest(sample, total, leaf=max(LEAF, total // 1024))
        copies.append(len(forest.route(sample[:5000])[0]) / 5000)
    assert copies[1] < 1.2 * copies[0]
