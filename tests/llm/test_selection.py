"""Quality rules, source mixing and sharding on small made-up documents."""

import collections
import re
import zlib

from pyspark.sql import functions as F

from carwash.llm.mixing import balanced_documents, budgets, mix_sources
from carwash.llm.quality import BASE_FAILED, RULES, good_documents, judge, measure, vote
from carwash.llm.sharding import find_borders, shard_by_bytes, sharded_documents

from .conftest import ODD, words


def brute_counts(text):
    text = text or ""
    own, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
    repeated = {j for i in range(len(own) - 4) if windows[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_equal_brute_force(documents):
    texts = [t for _, t in ODD] + ["a b c d e a b c d e f", "x x x x x x", "é ü\n\né ü\né ü \n#$", "line\nline\n\tother\x0bline", "   "]
    rows = measure(documents(texts)).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(r.text), r.text


def test_junk_goes_and_prose_stays(documents):
    prose = [f"Here {words(9 * i, 30).replace('w', 'word')} ends." for i in range(60)]
    prose = [re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], p) for p in prose]
    junk = [p.upper().replace(" ", "!! ") for p in prose[:4]] + [p.replace(" ", " | ") for p in prose[:3]]
    docs = documents(prose + junk + [None, "", "too short"])
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(prose)
    assert good_documents(docs.limit(0)).count() == 0
    odd = judge(measure(documents(ODD))).where(f"quality IS NULL OR ({BASE_FAILED}) IS NULL")
    assert odd.count() == 0


def test_no_rule_votes_against_a_script(documents):
    texts = ["यह एक सरल वाक्य है जिसमें कोई गलती नहीं है और इसे पढ़ना आसान है",  # vowel signs are marks, not letters
             "これは普通の日本語の文章です。単語の間に空白はありません。", "นี่คือประโยคภาษาไทยธรรมดาที่ไม่มีช่องว่างระหว่างคำ",
             "Ein ganz gewöhnlicher Satz ohne jeden Fehler."]
    for r in vote(measure(documents(texts))).collect():
        assert all(r[f"vote_{name}"] >= 0 for name in RULES), r.text
    long = vote(measure(documents(["x" * 400]))).first()
    assert long.vote_word_length == -1


def test_budgets_ask_siblings_first():
    sizes = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    out = budgets(sizes, 400, lambda path, tokens: 1.0, max_epochs=2)
    assert out == {("a", "x"): 20, ("a", "y"): 180, ("b", "z"): 200}
    out = budgets({("a", "x"): 10, ("b", "z"): 1000}, 400, lambda path, tokens: 1.0, max_epochs=2)
    assert out == {("a", "x"): 20, ("b", "z"): 380}
    assert budgets({}, 10, lambda path, tokens: 1.0) == {}


def test_mix_meets_its_budgets(spark):
    docs = spark.range(9000).select("id", F.when(F.col("id") % 9 == 0, "small").when(F.col("id") % 9 > 1, "large").alias("source"),
                                    F.lit("kept").alias("epoch_name"))
    mixed = mix_sources(docs, F.lit(3), ["source"], lambda path, tokens: 1.0, share=0.5, max_epochs=3)
    by = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert all(abs(n - 1500) <= 1 for n in by.values()) and set(by) == {None, "small", "large"}
    epochs = mixed.groupBy("id", "epoch").count()
    assert epochs.agg(F.max("count")).first()[0] == 1
    assert mixed.where("source = 'small' AND epoch = 0").count() == 1000
    again = mix_sources(docs, F.lit(3), ["source"], lambda path, tokens: 1.0, share=0.5, max_epochs=3)
    assert mixed.exceptAll(again).isEmpty()


def test_balancing_bears_odd_rows(documents):
    docs = documents(ODD)
    kept = balanced_documents(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()
    assert balanced_documents(docs.limit(0)).count() == 0


def check_shards(rows, n, shards=8):
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == n and set(slots) <= set(range(shards))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_shards_are_even_and_keep_equal_texts_together(documents):
    docs = documents([words(i // 2, 20 + i % 7) for i in range(4000)])
    rows = sharded_documents(docs).collect()
    check_shards(rows, 4000)
    sizes = collections.Counter()
    homes = collections.defaultdict(set)
    for r in rows:
        sizes[r.shard] += len(r.text) + 1
        homes[zlib.crc32(r.text.encode())].add(r.shard)
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
    assert all(len(own) == 1 for own in homes.values())


def test_a_text_heavier_than_a_shard_is_split(documents):
    docs = documents(["the same text"] * 600 + [words(i, 2) for i in range(900)])
    rows = sharded_documents(docs).collect()
    check_shards(rows, 1500)
    sizes = collections.Counter()
    for r in rows:
        sizes[r.shard] += len(r.text) + 1
    assert max(sizes.values()) <= 1.05 * min(sizes.values())


def test_sharding_bears_odd_rows(documents, spark):
    docs = documents(ODD).withColumn("shard", F.lit("old"))
    check_shards(sharded_documents(docs).collect(), len(ODD))
    assert sharded_documents(docs.limit(0)).count() == 0
    many = spark.range(5000).withColumn("bytes", F.lit(1))
    check_shards(shard_by_bytes(many, F.lit(1), F.xxhash64("id"), shards=100).collect(), 5000, 100)
    assert find_borders(spark.createDataFrame([], "hash long, row long, bytes long")) == []
