"""Keep documents by weak supervision: rules vote, and the probability that a
document is good follows from how far each rule can be trusted.

A rule votes good (1) or bad (-1) or abstains (0). Nobody labels documents: the
accuracies of the rules are estimated by expectation-maximisation from how the
rules agree over all documents. A document's posterior probability replaces the
demand that it pass every rule. All of it is column expressions and aggregates;
the estimate works on the counts of vote patterns, of which there are at most
``3 ** len(RULES)`` whatever the number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.frames import free_name
from carwash.session import pin

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Scripts written without spaces between words, whose runs say nothing of the
#: length of words: Thai and Lao, Myanmar, Khmer, Japanese kana, Chinese characters.
UNSPACED = "\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u9FFF"
REPEAT_WINDOW = 5
ROUNDS = 12
#: What is believed before any vote is seen: the share of bad documents, and how
#: often a rule votes bad and good on bad and on good documents. The belief keeps
#: the weight of this share of all documents in every estimate, so that good and
#: bad cannot change places.
BAD_SHARE = 0.1
BELIEF = 0.02
BELIEVED = {"bad": {-1: 0.3, 0: 0.6, 1: 0.1}, "good": {-1: 0.02, 0: 0.48, 1: 0.5}}

#: name: (bad if, good if), over the counts of ``measure``; neither: abstains.
RULES = {
    "symbols": ("n_symbols > 0.03 * n_chars", "false"),
    "marks": ("n_marks > 0.1 * n_words", "false"),
    "capitals": ("n_capitals > 0.4 * n_letters", "false"),
    "repeated_lines": ("n_lines >= 5 AND n_dup_lines > 0.3 * n_lines", "false"),
    "few_distinct_words": ("n_words >= 50 AND n_distinct < 0.15 * n_words", "false"),
    "word_length": ("word_chars < 2 * n_words OR word_chars - n_unspaced > 15 * n_words",
                    "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    "letters": ("n_letters < 0.6 * word_chars", "n_letters > 0.93 * word_chars"),
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated(grams: Column) -> Column:
    """Words covered by windows that occur at least twice: equal windows are
    neighbours once sorted, and each covers what lies before the next one."""
    size = F.size(grams)
    ordered = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        same = lambda x, at: F.get(pairs, at).getField("g") == x.g
        found = F.transform(pairs, lambda x, at: F.when(
            F.coalesce(same(x, at - 1), F.lit(False)) | F.coalesce(same(x, at + 1), F.lit(False)), x.i
        ))
        return F.sort_array(F.array_compact(found))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda s, i: F.struct((i + REPEAT_WINDOW).cast("int").alias("end"),
                                  (s.words + i + REPEAT_WINDOW - F.greatest(s.end, i)).cast("int").alias("words")),
            lambda s: s.words,
        )

    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return F.when(F.size(F.array_distinct(grams)) == size, F.lit(0)).otherwise(
        once(ordered, lambda pairs: once(starts(pairs), covered))
    )


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the counts that the rules read, all long. A null text
    counts like an empty one. A column of the documents with the name of a count
    is kept with an underscore."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    hashes = F.transform("words_", lambda w: F.xxhash64(w))
    grams = F.when(F.size("hashes_") >= REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes_") - REPEAT_WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes_", i + j) for j in range(REPEAT_WINDOW)]),
    )).otherwise(F.array().cast("array<long>"))
    counts = {
        "n_words": F.size("words_"),
        "n_distinct": F.size(F.array_distinct("hashes_")),
        "n_chars": F.length(body),
        "word_chars": F.length(_without(body, " \t\n\x0b\x0c\r")),
        "n_symbols": F.length(body) - F.length(_without(body, SYMBOLS)),
        "n_marks": F.length(body) - F.length(_without(body, "!|")),
        "n_letters": F.length(F.regexp_replace(body, "[^\\p{L}\\p{M}]+", "")),
        "n_unspaced": F.length(F.regexp_replace(body, f"[^{UNSPACED}]+", "")),
        "n_capitals": F.length(F.regexp_replace(body, "[^\\p{Lu}]+", "")),
        "n_lines": F.size("lines_"),
        "n_dup_lines": F.size("lines_") - F.size(F.array_distinct("lines_")),
        "n_repeat_words": _repeated(F.col("grams_")),
    }
    for name in [c for c in documents.columns if c.lower() in counts]:
        documents = documents.withColumnRenamed(name, free_name(documents, name))
    return (
        documents.withColumns({"words_": words, "lines_": lines}).withColumn("hashes_", hashes)
        .withColumn("grams_", grams).withColumns({k: v.cast("long") for k, v in counts.items()})
        .drop("words_", "lines_", "hashes_", "grams_")
    )


def vote(measured: DataFrame) -> DataFrame:
    """``measured`` with a column ``vote_<rule>`` for each rule."""
    return measured.withColumns({
        f"vote_{name}": F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END")
        for name, (bad, good) in RULES.items()
    })


Shares = dict[str, dict[str, dict[int, float]]]  # class -> rule -> vote -> how often it is cast


def learn_votes(votes: DataFrame) -> tuple[float, Shares]:
    """The share of bad documents, and how often each rule votes what on bad and
    on good ones, from the votes alone. Without documents, what was believed."""
    names = [f"vote_{name}" for name in RULES]
    patterns = [(dict(zip(RULES, r[:-1])), r[-1]) for r in votes.groupBy(*names).agg(F.count("*")).collect()]
    total = sum(n for _, n in patterns)
    held = BELIEF * total
    bad_share, shares = BAD_SHARE, {kind: {name: believed for name in RULES} for kind, believed in BELIEVED.items()}
    for _ in range(ROUNDS if total else 0):
        weights = []
        for pattern, n in patterns:
            bad, good = bad_share, 1 - bad_share
            for name, v in pattern.items():
                bad, good = bad * shares["bad"][name][v], good * shares["good"][name][v]
            weights.append((pattern, {"bad": n * bad / (bad + good), "good": n * good / (bad + good)}))
        sums = {kind: sum(w[kind] for _, w in weights) for kind in BELIEVED}
        bad_share = (sums["bad"] + BAD_SHARE * held) / (total + held)
        shares = {
            kind: {
                name: {v: (sum(w[kind] for p, w in weights if p[name] == v) + share * held) / (sums[kind] + held)
                       for v, share in believed.items()}
                for name in RULES
            }
            for kind, believed in BELIEVED.items()
        }
    return bad_share, shares


def _posterior(bad_share: float, shares: Shares) -> Column:
    """Probability that a document is good, by its votes."""
    odds = F.lit(math.log((1 - bad_share) / bad_share))
    for name in RULES:
        weight = {v: math.log(shares["good"][name][v] / shares["bad"][name][v]) for v in (-1, 0, 1)}
        vote = F.col(f"vote_{name}")
        odds += F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return 1 / (1 + F.exp(-odds))


def judge(measured: DataFrame) -> DataFrame:
    """``measured``, written once, with ``quality``, the posterior probability."""
    votes = pin(vote(measured))
    return votes.withColumn("quality", _posterior(*learn_votes(votes))).drop(*[f"vote_{name}" for name in RULES])


BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def good_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without those that are short, repetitive or likely bad."""
    columns = [F.col(f"row.{c}").alias(c) for c in documents.columns]
    rows = documents.select(F.struct(*documents.columns).alias("row"), "text")
    return judge(measure(rows).drop("text")).where(f"NOT ({BASE_FAILED}) AND quality >= 0.5").select(*columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether it is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    failed = F.expr(BASE_FAILED)
    return judge(measure(documents).drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )
