"""Find documents that contain passages of benchmark items.

Both sides are winnowed: of each run of ``WINDOW - GRAM + 1`` hashes of
``GRAM`` words the smallest is a fingerprint, so a document and an item that
share ``WINDOW`` consecutive words share a fingerprint inside them. Each
fingerprint carries the words around it and the hashes of the windows that hold
it. Documents and items are joined on the fingerprint and such a window, and
every match is extended to both sides; it counts if it reaches ``WINDOW`` words.
So a phrase of a few words that many items have, and most documents, joins
nothing. An item with fewer words is a single fingerprint and counts as a whole.

Bloom filters over the items' fingerprints and windows keep what cannot match
from leaving its task. Items that share a passage share one
fingerprint row with the list of their ids, and a document's matches are
aggregated by document, so a passage held by a third of all documents adds only
one row to each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from carwash.llm.frames import beside, bitmap, derive, filter_bits, in_bitmap, numbered
from carwash.llm.words import ALPHANUMERIC, Words, mix, slices, windows
from carwash.session import broadcast_if_small, pin

WINDOW = 10
GRAM = 5
SIDE = WINDOW - GRAM
FILTER_BITS = 30
BROADCAST_ROWS = 200_000  # item windows of about 250 bytes each; more are joined by a shuffle

_MATCH = StructType([
    StructField("gram", LongType()),
    StructField("at", IntegerType()),
    StructField("length", IntegerType()),
    StructField("around", ArrayType(LongType())),
    StructField("windows", ArrayType(LongType())),
])
FIELDS = [StructField("n_words", LongType()), StructField("prints", ArrayType(_MATCH))]


def _winnowed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest grams of all windows."""
    grams = words.grams(GRAM)
    starts = windows(words, WINDOW)
    if not len(starts):
        return starts, grams[:0]
    smallest = grams[starts]
    for i in range(1, SIDE + 1):
        smallest = np.minimum(smallest, grams[starts + i])
    chosen = np.zeros(len(grams), bool)
    for i in range(SIDE + 1):
        chosen[starts[grams[starts + i] == smallest] + i] = True
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _whole(words: Words, length: int) -> np.ndarray:
    """Hashes of ``length`` words, apart from those of other lengths."""
    return mix(words.grams(length) + np.uint64(length))


def _around(words: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the words from ``SIDE`` before a gram to ``SIDE`` after it, 0 beyond the text."""
    places = at[:, None] + np.arange(-SIDE, GRAM + SIDE)
    text = np.searchsorted(words.first, at, side="right") - 1
    first, end = words.first[text], words.first[text] + words.counts[text]
    outside = (places < first[:, None]) | (places >= end[:, None])
    out = words.hashes[np.clip(places, 0, len(words.hashes) - 1)]
    out[outside] = 0
    return out


def _holding(words: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the windows that hold the gram at each position, 0 beyond the text."""
    starts = at[:, None] - np.arange(SIDE + 1)
    text = np.searchsorted(words.first, at, side="right") - 1
    first, end = words.first[text], words.first[text] + words.counts[text]
    out = words.grams(WINDOW)[np.maximum(starts, 0)]
    out[(starts < first[:, None]) | (starts + WINDOW > end[:, None])] = 0
    return out


def fingerprints(column: pa.Array, filters: tuple[np.ndarray, np.ndarray] | None, lengths: list[int] | None) -> list[pa.Array]:
    """Number of words and fingerprints of each text. ``filters``: of the
    fingerprints and windows to look for; ``lengths``: of short items to look
    for. Both are None if the texts are the items themselves."""
    n_words, owners, grams, ats, sizes, arounds, holding = [], [], [], [], [], [], []

    def add(first: int, words: Words, at: np.ndarray, hashes: np.ndarray, size: int) -> None:
        if filters is not None:
            hit = in_bitmap(filters[0], hashes)
            at, hashes = at[hit], hashes[hit]
        if not len(at):
            return
        if size == GRAM:
            near = _holding(words, at)
        else:
            near = np.zeros((len(at), SIDE + 1), np.uint64)
            near[:, 0] = hashes
        if filters is not None:
            near[~in_bitmap(filters[1], near.ravel()).reshape(near.shape)] = 0
        hit = near.any(axis=1)
        at, hashes = at[hit], hashes[hit]
        holding.append(near[hit])
        text = np.searchsorted(words.first, at, side="right") - 1
        owners.append(text + first)
        grams.append(hashes)
        ats.append(at - words.first[text])
        sizes.append(np.full(len(at), size))
        around = _around(words, at)
        arounds.append(around if size == GRAM else np.zeros_like(around))

    for first, _, words in slices(column, ALPHANUMERIC):
        n_words.append(words.counts)
        at, hashes = _winnowed(words)
        add(first, words, at, hashes, GRAM)
        for size in range(1, WINDOW) if lengths is None else lengths:
            at = windows(words, size)
            if lengths is None:
                at = at[np.isin(at, words.first[words.counts == size])]
                at = at[np.repeat(words.counts, words.counts)[at] == size]
            if len(at):
                add(first, words, at, _whole(words, size)[at], -size)

    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    owner = join(owners, np.int64)
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(len(column) + 1))

    def lists(parts: list[np.ndarray], width: int) -> pa.ListArray:
        rows = (np.concatenate(parts) if parts else np.zeros((0, width), np.uint64))[order].view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(owner) + 1) * width, pa.int32()), pa.array(rows.reshape(-1)))

    found = pa.StructArray.from_arrays(
        [pa.array(join(grams, np.uint64)[order].view(np.int64)), pa.array(join(ats, np.int32)[order]),
         pa.array(join(sizes, np.int32)[order]), lists(arounds, WINDOW + SIDE), lists(holding, SIDE + 1)],
        fields=[pa.field("gram", pa.int64()), pa.field("at", pa.int32()), pa.field("length", pa.int32()),
                pa.field("around", pa.list_(pa.int64())), pa.field("windows", pa.list_(pa.int64()))],
    )
    return [pa.array(join(n_words, np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)]


def _same_until(pairs: F.Column, size: int) -> F.Column:
    """How many of the first ``size`` comparisons hold before one fails."""
    failed = F.array_position(pairs, F.lit(False))
    return F.when(failed == 0, F.lit(size)).otherwise(failed - 1)


def _by_window(prints: DataFrame) -> DataFrame:
    """A row for each different window that holds a fingerprint."""
    return prints.withColumn("window", F.explode(F.array_distinct(F.array_remove("windows", 0)))).drop("windows")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every row of ``documents``: its other columns, ``n_words``, ``n_hit``
    (words inside a shared window) and ``items`` (ids, as strings in order, of
    the items with such windows).

    A null or empty text has no words and no hits. An item without an id marks
    words but is not listed; an item without words matches nothing. Repeated
    rows each get their own result. A result column whose name the documents use
    gets an underscore.
    """
    items = pin(
        derive(benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")),
               "text", FIELDS, lambda column: fingerprints(column, None, None))
        .select("item", F.explode("prints").alias("p")).select("item", "p.*").transform(_by_window)
        .groupBy("gram", "length", "window", "around").agg(F.collect_set("item").alias("items"))
    )
    spark = documents.sparkSession
    lengths = [-r.length for r in items.where("length < 0").select("length").distinct().collect()]
    bits = filter_bits(items.count(), FILTER_BITS)
    filters = spark.sparkContext.broadcast((bitmap(items, "gram", bits), bitmap(items, "window", bits)))

    columns = [c for c in documents.columns if c != text]
    renamed = documents.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    scanned, number = numbered(derive(renamed, "text", FIELDS, lambda column: fingerprints(column, filters.value, lengths)))

    hits = scanned.select(number, F.explode("prints").alias("p")).select(number, "p.*").transform(_by_window)
    known = items.withColumnRenamed("around", "item_around")
    same = F.zip_with("around", "item_around", lambda a, b: (a == b) & (a != 0))
    before = _same_until(F.reverse(F.slice(same, 1, SIDE)), SIDE)
    after = _same_until(F.slice(same, SIDE + GRAM + 1, SIDE), SIDE)
    spans = (
        hits.join(broadcast_if_small(known, BROADCAST_ROWS), ["gram", "length", "window"])
        .withColumn("before", F.when(F.col("length") < 0, F.lit(0)).otherwise(before))
        .withColumn("after", F.when(F.col("length") < 0, F.lit(0)).otherwise(after))
        .where(F.expr(f"length < 0 OR before + length + after >= {WINDOW}"))
        .select(number, "items", F.expr("at - before").cast("int").alias("start"),
                F.expr("at + abs(length) + after").cast("int").alias("end"))
    )
    # The union of a document's spans: each span adds what lies beyond all earlier ones.
    union = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("reached"), F.lit(0).alias("words")),
        lambda s, x: F.struct(
            F.greatest(s.reached, x.end).alias("reached"),
            (s.words + F.greatest(F.lit(0), x.end - F.greatest(s.reached, x.start))).alias("words"),
        ),
        lambda s: s.words.cast("long"),
    )
    found = spans.groupBy(number).agg(
        union.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return scanned.select(number, "row", "n_words").join(found, number, "left").select(
        "row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).select(*beside("row", columns, ["n_words", "n_hit", "items"]))


def clean_of_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    rows, number = numbered(documents)
    hit = benchmark_matches(rows.select(number, "text"), benchmark).where("n_hit > 0").select(number)
    return rows.join(broadcast_if_small(pin(hit)), number, "left_anti").select(*documents.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, those inside benchmark passages, and a
    digest of the items found in it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
