"""Remove passages that an earlier document, or the same one, already holds.

A window of ``WINDOW`` words repeats if the same words start earlier: in a
document with a smaller key, or further up in the same document. Every word in
a repeating window goes.

Grams of ``GRAM`` words are hashed only at the positions of a difference cover
modulo ``PERIOD``: wherever two equal windows lie, at some offset both have such
an anchor. So a window without an anchor that occurs twice is unique. Only the
other windows are exchanged: aggregated by their words, each finds its first
place, and a document keeps what is covered by no window but first ones.

Anchors that occur twice are sent to all tasks as a Bloom filter of at most
``2**FILTER_BITS`` bits (128 MB). Beyond some hundred million of them it passes
more and more unique windows, which are then exchanged for nothing; the result
is the same. Aggregates combine within a task before rows move, so a
passage held by a third of all documents costs a row for each task. Windows are
told apart by 128 bits of hash.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from carwash.llm.frames import beside, bitmap, derive, filter_bits, in_bitmap
from carwash.llm.words import SPACED, Words, mix, slices, text_bytes, windows
from carwash.session import broadcast_if_small, pin

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is one of two members
GRAM = WINDOW - PERIOD + 1
FILTER_BITS = 30
LAST = (1 << 63) - 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SECOND = np.uint64(0xA0761D6478BD642F)


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams at cover positions of their text."""
    at = windows(words, GRAM)
    at = at[_IN_COVER[(at - np.repeat(words.first, words.counts)[at]) % PERIOD]]
    return at, words.grams(GRAM)[at]


def _within(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a span."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def _candidates(words: Words, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows that may occur elsewhere."""
    at, hashes = _anchors(words)
    at = at[in_bitmap(bits, hashes)]
    n = len(words.hashes)
    near = _within(np.maximum(at - PERIOD + 1, 0), at + 1, n)
    starts = windows(words, WINDOW)
    starts = starts[near[starts]]
    return starts, words.grams(WINDOW)[starts] if len(starts) else words.hashes[:0]


def repeated_anchors(documents: DataFrame) -> DataFrame:
    """Hashes of the anchors that occur more than once in column ``text``."""

    def scan(batches):
        for batch in batches:
            parts = [_anchors(words)[1] for _, _, words in slices(batch.column(0), SPACED)]
            if parts:
                anchors, times = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(np.minimum(times, 2).astype(np.int32))],
                    names=["anchor", "times"],
                )

    return (
        documents.select("text").mapInArrow(scan, "anchor long, times int")
        .groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    )


def candidate_windows(documents: DataFrame, keys: list[str], bits) -> DataFrame:
    """``hash``, ``other`` and ``start`` of all windows of ``text`` that may
    repeat, each with the ``keys`` (longs) of its row."""

    def scan(batches):
        for batch in batches:
            own = [batch.column(i).to_numpy() for i in range(len(keys))]
            for first, _, words in slices(batch.column(len(keys)), SPACED):
                starts, hashes = _candidates(words, bits.value)
                text = np.searchsorted(words.first, starts, side="right") - 1
                other = Words(mix(words.hashes ^ _SECOND), words.first, words.counts).grams(WINDOW)[starts] \
                    if len(starts) else hashes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(other.view(np.int64)),
                     pa.array((starts - words.first[text]).astype(np.int32)), *[pa.array(k[first + text]) for k in own]],
                    names=["hash", "other", "start", *keys],
                )

    schema = ", ".join(["hash long", "other long", "start int", *[f"{k} long" for k in keys]])
    return documents.select(*keys, "text").mapInArrow(scan, schema)


def reused_keys(documents: DataFrame) -> DataFrame:
    """``place`` and ``lone`` of the keys that differing texts share."""
    content = documents.where("lone = 0").select("place", "lone", F.xxhash64("text").alias("content"))
    return content.groupBy("place", "lone").agg(F.min("content").alias("a"), F.max("content").alias("b")) \
        .where("a != b").select("place", "lone")


def first_windows(documents: DataFrame, reused: DataFrame, bits) -> DataFrame:
    """``place``, ``lone``, ``content`` and the hashes of the windows that no
    document before this one holds, over all windows that may repeat.
    ``documents``: ``place`` and ``lone`` (longs that order them), ``content``
    and ``text``.

    Texts that share a key have a list each, told apart by ``content``, so a key
    on any number of rows makes no long list. Their windows are looked up one by
    one among the first ones, and only those that start earliest are listed."""
    # Two plain minima, which need no sort, find the first document: ``lone`` is 0
    # unless ``place`` is ``LAST``, the greatest there is.
    first = candidate_windows(documents, ["place", "lone"], bits).groupBy("hash", "other").agg(
        F.min("place").alias("place"), F.min("lone").alias("least")).select(
        "hash", "other", "place", F.when(F.col("place") == LAST, F.col("least")).otherwise(0).alias("lone"))
    lists = lambda found: found.groupBy("place", "lone", "content").agg(F.collect_list("hash").alias("firsts"))
    if reused.isEmpty():
        return lists(first.select("place", "lone", F.lit(0).cast("long").alias("content"), "hash"))
    first = pin(first)
    keys = broadcast_if_small(reused)
    single = first.join(keys, ["place", "lone"], "left_anti").select("place", "lone", F.lit(0).cast("long").alias("content"), "hash")
    texts = documents.join(keys, ["place", "lone"], "left_semi").dropDuplicates(["place", "lone", "content"])
    window = ["hash", "other", "place", "lone"]
    shared = pin(candidate_windows(texts, ["place", "lone", "content"], bits).join(
        first.join(keys, ["place", "lone"], "left_semi"), window))
    earliest = shared.groupBy(*window).agg(F.min("start").alias("start"))
    found = shared.join(earliest, [*window, "start"]).select("place", "lone", "content", "hash")
    return lists(single.union(found))


def _keep(texts: pa.Array, firsts: pa.Array, bits: np.ndarray) -> list[pa.Array]:
    """Number of words and of removed words, and the kept words joined by spaces."""
    data, offsets = text_bytes(texts)
    known = firsts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = firsts.value_parent_indices().to_numpy()
    salted = lambda hashes, rows: mix(hashes.view(np.uint64)) + mix(rows.astype(np.uint64))
    known = salted(known, owner)
    n_words, n_removed, kept = [], [], []
    for first, end, words in slices(texts, SPACED):
        starts, hashes = _candidates(words, bits)
        text = np.searchsorted(words.first, starts, side="right") - 1
        own = known[np.searchsorted(owner, first):np.searchsorted(owner, end)]
        marks = salted(hashes, text + first)
        new = np.flatnonzero(np.isin(marks, own))
        new = new[np.unique(marks[new], return_index=True)[1]]  # the first of equal windows in a text
        again = np.delete(starts, new)
        gone = _within(again, again + WINDOW, len(words.hashes))
        ends = words.first + words.counts
        total = np.concatenate(([0], np.cumsum(gone)))
        removed = total[ends] - total[words.first]
        n_words.append(words.counts)
        n_removed.append(removed)
        for i in range(end - first):
            own = data[offsets[first + i]:offsets[first + i + 1]].tobytes().split()
            if removed[i]:
                own = compress(own, ~gone[words.first[i]:ends[i]])
            kept.append(b" ".join(own))
    numbers = [pa.array(np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)) for x in (n_words, n_removed)]
    return [*numbers, pa.array(kept, pa.binary()).cast(pa.string())]


def without_repeated_passages(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``documents``: its other columns, ``n_words``,
    ``n_removed`` and ``kept_text``, the remaining words joined by one space.

    A null or empty text, or one below ``WINDOW`` words, loses nothing. Rows
    that share a key count as one document: a window at the same start in both
    is not earlier in either. Rows with a null key come after all others, each
    as a document of its own; they are written once, so that their order holds.
    A result column whose name the documents use gets an underscore.
    """
    placed = documents.select(F.struct(*[c for c in documents.columns if c != text]).alias("row"),
                              F.col(key).cast("long").alias("place"), F.col(text).alias("text"))
    keyless = pin(placed.where("place IS NULL").withColumn("lone", F.monotonically_increasing_id() + 1))
    placed = placed.where("place IS NOT NULL").withColumn("lone", F.lit(0).cast("long")).unionByName(
        keyless.withColumn("place", F.lit(LAST)))
    context = documents.sparkSession.sparkContext
    anchors = pin(repeated_anchors(placed))
    bits = context.broadcast(bitmap(anchors, "anchor", filter_bits(anchors.count(), FILTER_BITS)))
    reused, content = pin(reused_keys(placed)), F.lit(0).cast("long")
    if not reused.isEmpty():
        placed = placed.join(broadcast_if_small(reused.withColumn("shared", F.lit(True))), ["place", "lone"], "left")
        content = F.when(F.col("shared"), F.xxhash64("text")).otherwise(content)
    placed = placed.withColumn("content", content)
    firsts = pin(first_windows(placed, reused, bits))
    joined = placed.join(firsts, ["place", "lone", "content"], "left").select(
        "row", F.struct("text", F.coalesce("firsts", F.array().cast("array<long>")).alias("firsts")).alias("both")
    )
    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()),
              StructField("kept_text", StringType())]
    return derive(joined, "both", fields, lambda both: _keep(both.field(0), both.field(1), bits.value)) \
        .select(*beside("row", [c for c in documents.columns if c != text], [f.name for f in fields]))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, those removed as repeated, and a digest of
    the text that remains."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
