"""Token alignment against loops over the tokens of the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carwash.llm import token_alignment as module
from carwash.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, aligned_tokens, token_alignment
from carwash.llm.tokenizers import ByteTokens

from .conftest import words

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]

#: Made-up texts with everything a tokenizer may trip over.
TEXTS = [
    None, "", " ", "  \t\n two  spaces \n", "plain words, and 12345 numbers", "naïve café — 東京 🙂 é", "½ ﬁ Ⅷ ½", "▁x ▁",
    "<|endoftext|> <s> </s> <unk> <0x41>", "x\x00y\x7f", "don't we'll I'M", "a" * 5000, words(0, 3000), "same text", "same text", "　wide",
]


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=PATHS[1])


def letters():
    """Bytes that a byte-level vocabulary writes as letters."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def brute(texts, libraries):
    first, second = libraries
    to_byte, links, groups = letters(), [], []
    for text in texts:
        spans = [[], []]
        if text:
            a = [(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else
                  second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                for own, tokens in zip(spans, (a, b)):
                    at = 0
                    for i, piece in tokens:
                        own.append((i, at, at + len(piece)))
                        at += len(piece)
        a, b = spans
        links.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) * len(b) < 10**6 else None)
        if links[-1] is None:  # too many to try all: walk along both
            links[-1], i, j = [], 0, 0
            while i < len(a) and j < len(b):
                links[-1].append((a[i][0], b[j][0]))
                end = min(a[i][2], b[j][2])
                i, j = i + (a[i][2] == end), j + (b[j][2] == end)
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups.append([[[x[0] for x in own if low < x[2] <= high] for own in (a, b)] for low, high in zip([0, *cuts], cuts)])
    counts = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(linked),
         sum(counts[p] == most[p[1]] for p in linked), sum(counts[p] for p in linked),
         ";".join("|".join(",".join(map(str, side)) for side in g) for g in own))
        for own, linked in zip(groups, links)
    ]


@pytest.mark.parametrize("chunk_bytes", [1 << 22, 40])
def test_equal_to_loops_over_tokens(spark, monkeypatch, libraries, chunk_bytes):
    monkeypatch.setattr(module, "CHUNK_BYTES", chunk_bytes)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").withColumn("n_a", F.lit("kept")).repartition(3)
    out = aligned_tokens(df, *PATHS)
    assert out.columns == ["id", "n_a", "n_a_", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = {r[0]: tuple(r[2:]) for r in out.collect()}
    expected = dict(enumerate(brute(TEXTS, libraries)))
    assert got == expected
    assert expected[4][0] > 0 and expected[7][0] == 0


def test_no_rows_and_no_tokens(spark):
    empty = spark.createDataFrame([(1, None)], "id long, text string")
    assert [tuple(r) for r in aligned_tokens(empty, *PATHS).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert aligned_tokens(empty.limit(0), *PATHS).count() == 0


def test_long_runs_equal_the_vocabulary_own_library(libraries):
    own = ByteTokens(PATHS[0])
    for text in [" " * 5000, "\n" * 5000 + "x", "é" * 5000, "1!" * 5000, "ab\t" * 3000]:
        assert own.encode([text]) == [libraries[0].encode(" " + text, add_special_tokens=False).ids]


def test_job_on_a_sample_table(spark, sf0001, libraries):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = {r.doc_id: (*e[:-1], hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "")
                for r, e in zip(rows, brute([r.text for r in rows], libraries))}
    assert {r[0]: tuple(r[1:]) for r in token_alignment(spark, sf0001).collect()} == expected
