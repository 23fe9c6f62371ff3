"""Alignment of two tokenizers over the same texts, to carry weights, labels or
probabilities from one vocabulary to the other.

Both tokenizers cut a text's bytes. Where both cut, a group ends; a token of one
is linked to the tokens of the other whose bytes it shares. How often an id pair
is linked in the whole corpus tells the usual partner of an id from chance.

Work is done on Arrow columns, a chunk of texts at a time. Token lists are
flattened and their lengths summed up, which gives every token's end within the
chunk; since both tokenizers cover the same bytes, these ends tell document and
place at once. A full outer join of the two token tables on the ends yields one
row for each link, and rows with a token on both sides end a group.

Each chunk counts its own pairs, and Spark adds them up. The totals of a
chunk's pairs then come back to the chunk, so that neither the corpus's pairs
nor its links have to fit anywhere as a whole. Between the two passes a text is
kept as its second token ids and the lengths of its first tokens, from which the
rest follows.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from carwash.llm.frames import beside
from carwash.llm.tokenizers import byte_tokens, piece_tokens
from carwash.llm.words import text_bytes
from carwash.session import pin

CHUNK_BYTES = 2 << 20
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
CHUNK = [StructField("chunk", LongType()), StructField("cuts", BinaryType()), StructField("ids", BinaryType()),
         StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(LongType()))]
_PAIR = 1 << 32  # a pair of ids is first * _PAIR + second


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _packed(values: np.ndarray) -> bytes:
    """Small numbers in as few bytes as they need; the first byte is their width."""
    small = _smallest(values)
    return bytes([small.itemsize]) + zstandard.ZstdCompressor(level=1).compress(small.tobytes())


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed lists, and how many each list has."""
    unpack = zstandard.ZstdDecompressor().decompress
    lists = [np.frombuffer(unpack(p[1:]), f"u{p[0]}") for p in column.to_pylist()]
    return np.concatenate(lists).astype(np.int64), np.array([len(x) for x in lists])


def _joined(pieces: pa.Array, ids: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of the tokens ``ids`` in a row, and the start of each and the end."""
    found = pieces.take(ids)
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(found).to_numpy(), dtype=np.int64)))
    content = found.buffers()[2]
    return content.to_pybytes()[:offsets[-1]] if content else b"", offsets


def _tokens(lists: list[list[int]], pieces: pa.Array) -> tuple[pa.ListArray, bytes, np.ndarray]:
    """Token ids, their joined bytes and where the bytes of each text end."""
    ids = pa.array(lists, pa.list_(pa.int32()))
    joined, offsets = _joined(pieces, ids.flatten())
    return ids, joined, offsets[ids.offsets.to_numpy()]


def links(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> pa.Table:
    """One row for each link in order: ``end``, ``a``, ``b`` and ``both``, whether
    a group ends there. ``a`` and ``b`` are ids, with the ends of their bytes."""
    table = pa.table({"end": a_ends, "a": a}).join(
        pa.table({"end": b_ends, "b": b}), "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(table["a"].is_valid(), table["b"].is_valid())
    filled = [pc.fill_null_backward(table[name].combine_chunks()) for name in ("a", "b")]
    return pa.table({"end": table["end"], "a": filled[0], "b": filled[1], "both": both})


def _pairs(table: pa.Table) -> np.ndarray:
    return table["a"].to_numpy() * _PAIR + table["b"].to_numpy()


def tokenized(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``row``, ``chunk``, the packed tokens of each text, and, with the first
    row of a chunk, how often the chunk links each id pair."""

    def scan(batches) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokens(byte_path), piece_tokens(piece_path)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            offsets = text_bytes(batch.column(1))[1]
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
                part = batch.slice(at, min(to, batch.num_rows) - at)
                yield encode(part, chunk, first, second)
                at, chunk = at + part.num_rows, chunk + 1

    def encode(part, chunk, first, second) -> pa.RecordBatch:
        own = [t or "" for t in part.column(1).to_pylist()]
        a, a_bytes, a_ends = _tokens(first.encode(own), first.pieces)
        b, b_bytes, b_ends = _tokens(second.encode(own), second.pieces)
        same = np.array([
            bool(t) and a_bytes[i:j] == b_bytes[k:m] == b" " + t.encode()
            for t, i, j, k, m in zip(own, a_ends, a_ends[1:], b_ends, b_ends[1:])], bool)
        a, b = (pc.if_else(pa.array(same), x, pa.array([[]] * len(own), x.type)) for x in (a, b))
        lengths = [pc.binary_length(t.pieces.take(x.flatten())).to_numpy().astype(np.int64) for t, x in ((first, a), (second, b))]
        table = links(a.flatten().to_numpy().astype(np.int64), np.cumsum(lengths[0]),
                      b.flatten().to_numpy().astype(np.int64), np.cumsum(lengths[1]))
        counts = pa.table({"pair": _pairs(table)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        cuts = np.split(lengths[0], np.cumsum(pc.list_value_length(a).to_numpy())[:-1])
        ids = np.split(b.flatten().to_numpy(), np.cumsum(pc.list_value_length(b).to_numpy())[:-1])
        once = lambda name: pa.array([counts[name].to_pylist()] + [None] * (len(own) - 1), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([chunk] * len(own), pa.int64()), pa.array([_packed(x) for x in cuts], pa.binary()),
             pa.array([_packed(x) for x in ids], pa.binary()), once("pair"), once("count_all")],
            names=["row", "chunk", "cuts", "ids", "pairs", "times"])

    return texts.mapInArrow(scan, StructType([texts.schema["row"], *CHUNK]))


def pair_totals(chunks: DataFrame) -> DataFrame:
    """``of_chunk``, ``pair``, ``total`` and ``best`` for the id pairs of each chunk:
    the pair's links in the corpus, and 1 if no pair of its second id has more."""
    own = chunks.where("pairs IS NOT NULL").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("own")) \
        .select("chunk", F.col("own.pairs").alias("pair"), F.col("own.times").alias("times"))
    totals = own.groupBy("pair").agg(F.sum("times").alias("total"))
    second = F.col("pair") % _PAIR
    most = totals.groupBy(second.alias("second")).agg(F.max("total").alias("most"))
    totals = totals.withColumn("second", second).join(most, "second").select(
        "pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    return own.select(F.col("chunk").alias("of_chunk"), "pair").join(totals, "pair")


@functools.cache
def _numerals(n: int) -> pa.Array:
    """Every id as a decimal with each way to end it: nothing, or one of ``,|;``."""
    return pa.array([f"{i}{end}" for end in ("", ",", "|", ";") for i in range(n)], pa.large_string())


def _groups(a, b, a_group, b_group, a_last, b_last, numerals: pa.Array) -> tuple[np.ndarray, bytes]:
    """``a1,a2|b1;a3|b2`` for the groups of all texts, as offsets and bytes.
    ``b_last`` are the positions after the last second token of each text."""
    n = len(numerals) // 4
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    of_a, of_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    a_at = np.arange(len(a)) + (np.cumsum(of_b) - of_b)[a_group]
    b_at = np.arange(len(b)) + np.cumsum(of_a)[b_group]
    end = np.ones(len(a) + len(b), np.int64)
    end[a_at[np.cumsum(of_a) - 1]] = 2
    end[b_at[np.cumsum(of_b) - 1]] = 3
    end[b_at[b_last[np.diff(b_last, prepend=0) > 0] - 1]] = 0
    ids = np.empty(len(a) + len(b), np.int64)
    ids[a_at], ids[b_at] = a, b
    text = numerals.take(pa.array(end * n + ids))
    offsets = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
    return offsets[np.concatenate(([0], a_last + b_last))], text.buffers()[2].to_pybytes() if len(text) else b""


def aligned_tokens(documents: DataFrame, byte_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """For every row of ``documents``: its other columns and

    - ``n_a``, ``n_b``: tokens of the byte-level (a) and of the piece tokenizer (b)
    - ``n_groups``, ``n_links``: groups between common cuts, and linked tokens
    - ``n_best``: links whose id pair is the most frequent of its b id, ties included
    - ``count_sum``: how often the corpus links the id pairs, over all links
    - ``groups``: the ids, such as ``a1,a2|b1;a3|b2,b3``

    A null or empty text, and one that a tokenizer doesn't give back byte by
    byte (such as one with characters that it normalises), has no tokens, zeros
    and empty ``groups``. Repeated rows each count. A result column whose name
    the documents use gets an underscore.
    """
    others = [c for c in documents.columns if c != text]
    texts = documents.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    chunks = pin(tokenized(texts, byte_path, piece_path))

    def align(rows: pa.Table, totals: pa.Table) -> pa.Table:
        first, second = byte_tokens(byte_path), piece_tokens(piece_path)
        b, n_b = _unpacked(rows["ids"])
        lengths, n_a = _unpacked(rows["cuts"])
        a_last, b_last = np.cumsum(n_a), np.cumsum(n_b)
        content, b_starts = _joined(second.pieces, pa.array(b))
        a_starts = np.concatenate(([0], np.cumsum(lengths)))
        tokens = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(a_starts), pa.py_buffer(content)])
        a = pc.index_in(tokens.cast(pa.binary()), value_set=first.pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        a_ends, b_ends, ends = a_starts[1:], b_starts[1:], a_starts[a_last]  # the last: of the texts
        table = links(a, a_ends, b, b_ends)
        owner = np.searchsorted(ends, table["end"].to_numpy())
        shared = table["end"].filter(table["both"]).to_numpy()
        per_text = lambda at, weights=None: np.bincount(at, weights, len(n_a)).astype(np.int64)
        counted = pa.table({"pair": _pairs(table), "owner": owner}).join(
            totals.select(["pair", "total", "best"]), "pair", use_threads=False)
        sums = counted.group_by("owner", use_threads=False).aggregate([("total", "sum"), ("best", "sum")])
        total, best = np.zeros((2, len(n_a)), np.int64)
        total[sums["owner"].to_numpy()], best[sums["owner"].to_numpy()] = sums["total_sum"].to_numpy(), sums["best_sum"].to_numpy()
        starts, content = _groups(a, b, np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends), a_last, b_last,
                                  _numerals(max(len(first.pieces), len(second.pieces))))
        groups = pa.Array.from_buffers(pa.large_string(), len(n_a), [None, pa.py_buffer(starts), pa.py_buffer(content)])
        numbers = [n_a, n_b, per_text(np.searchsorted(ends, shared)), per_text(owner), best, total]
        return pa.table([rows["row"], *[pa.array(x.astype(np.int64)) for x in numbers], groups.cast(pa.string())],
                        names=["row", *RESULTS, "groups"])

    schema = StructType([chunks.schema["row"], *[StructField(n, LongType()) for n in RESULTS], StructField("groups", StringType())])
    found = chunks.select("chunk", "row", "cuts", "ids").groupBy("chunk").cogroup(
        pair_totals(chunks).groupBy("of_chunk")).applyInArrow(align, schema)
    return found.select(*beside("row", others, [*RESULTS, "groups"]))


def token_alignment(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Every document with the figures of its alignment and a digest of its
    groups. ``vocabularies`` is the folder of both files, TOKENIZER_DIR by default."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned_tokens(documents, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)) \
        .select("doc_id", *RESULTS, digest)
