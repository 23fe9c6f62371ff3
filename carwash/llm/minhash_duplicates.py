"""Near-duplicate documents by MinHash signatures and an inverted join of their
coordinates.

A document's set holds its distinct ``SHINGLE``-word shingles. Of each of
``COORDINATES`` hash functions the signature keeps the smallest value, so two
signatures agree in a coordinate with the probability of the sets' similarity.
Every set is posted under its coordinate-value pairs, and sets that meet under
``MATCHES`` of them are candidates; a pair of similarity 0.8 has fewer matches
with a probability of 3e-7.

- Prefix: a set with r values that others share can only reach ``MATCHES``
  with a partner that it meets under its r - ``MATCHES`` + 1 rarest ones, so
  the frequent values are never listed for it.
- Skip: within a list, sets that are already connected aren't compared again.

Candidates form clusters. Inside a cluster the full sets decide, again skipping
what is connected, and components of the confirmed links are the groups. Equal
sets are folded first, and no list of pairs is ever written: only links that
connect what was found.

Lists and clusters have no bound, so they are dealt into blocks of bounded size
(see ``links``): first each block is connected by itself, then only the members
that still lie outside the main component of their list meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from carwash.llm.components import components
from carwash.llm.frames import beside, bitmap, derive, filter_bits, in_bitmap
from carwash.llm.words import SPACED_FOLDED, Words, mix, slices, windows
from carwash.session import pin

SHINGLE = 4
SIMILARITY = 80  # per cent
COORDINATES = 64
MATCHES = 34
LIST_BLOCK = 4096  # signatures compared in one block
SET_BLOCK = 1 << 20  # shingles compared in one block
FILTER_BITS = 30

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_SALTS = (np.uint64(0x632BE59BD9B4E019), np.uint64(0xA0761D6478BD642F))


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, one after another, and their
    number for each. A text of fewer words has one shingle, all of it."""
    at = windows(words, SHINGLE)
    text, found = [words.texts()[at]], [words.grams(SHINGLE)[at]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            text.append(short)
            found.append(words.grams(size)[words.first[short]])
    text, found = np.concatenate(text), np.concatenate(found)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.bincount(text[new], minlength=len(words.counts))


def _per_text(reduce: Callable, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``reduce`` over the values of each text; 0 for a text without any."""
    out = np.zeros(len(counts), np.uint64)
    filled = counts > 0
    if filled.any():
        out[filled] = reduce(values, (np.cumsum(counts) - counts)[filled])
    return out


def _set_names(found: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Two numbers that name a text's set."""
    return [_per_text(np.add.reduceat, mix(found ^ salt), counts) for salt in _SALTS]


def _sketch(column: pa.Array) -> list[pa.Array]:
    """Set size, the set's two names, its signature, and one byte of each coordinate."""
    parts = []
    for _, _, words in slices(column, SPACED_FOLDED):
        found, counts = _shingles(words)
        least = np.stack([_per_text(np.minimum.reduceat, found * f, counts) for f in _FACTORS], axis=1)
        parts.append((counts.astype(np.int64), *_set_names(found, counts), (least >> np.uint64(32)).astype(np.uint32)))
    if not parts:
        parts = [(np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2, np.zeros((0, COORDINATES), np.uint32))]
    size, a, b, signature = (np.concatenate(p) for p in zip(*parts))
    offsets = np.arange(len(size) + 1, dtype=np.int32) * COORDINATES
    brief = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
    return [pa.array(size), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
            pa.ListArray.from_arrays(offsets, pa.array(signature.view(np.int32).ravel())), brief]


SKETCH = [StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()),
          StructField("signature", ArrayType(IntegerType())), StructField("brief", BinaryType())]


def _alike(sets: list[np.ndarray], one: int, others: np.ndarray) -> np.ndarray:
    """Which of the sets ``others`` are similar enough to the set ``one``."""
    own, sizes = sets[one], np.array([len(sets[j]) for j in others])
    all_ = np.concatenate([sets[j] for j in others])
    at = np.minimum(np.searchsorted(own, all_), len(own) - 1)
    shared = np.add.reduceat((own[at] == all_).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= SIMILARITY * (len(own) + sizes - shared)


def connect(briefs: np.ndarray, sets: list[np.ndarray] | None, label: np.ndarray, seekers: int) -> np.ndarray:
    """Labels after the first ``seekers`` members have met all members behind
    them, skipping those with an equal label. Members match if their briefs
    agree often enough and, if ``sets`` are given, these are similar."""
    label = label.copy()
    for i in range(min(seekers, len(label) - 1)):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        if len(others):
            others = others[np.count_nonzero(briefs[others] == briefs[i], axis=1) >= MATCHES]
        if len(others) and sets is not None:
            others = others[_alike(sets, i, others)]
        if len(others):
            label[np.isin(label, label[others])] = label[i]
    return label


def _columns(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray] | None]:
    briefs = np.frombuffer(b"".join(rows["brief"]), np.uint8).reshape(-1, COORDINATES)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]] if "shingles" in rows else None
    return rows["node"].to_numpy(), briefs, sets


def _within(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect what matches within each block of a task's lists."""
    rows = rows.sort_values(["list", "block", "node"], ignore_index=True)
    nodes, briefs, sets = _columns(rows)
    lists, blocks = rows["list"].to_numpy(), rows["block"].to_numpy()
    edges = np.flatnonzero((lists[1:] != lists[:-1]) | (blocks[1:] != blocks[:-1])) + 1
    root = np.arange(len(nodes))
    for start, end in zip([0, *edges], [*edges, len(nodes)]):
        if end - start > 1:
            own = sets[start:end] if sets is not None else None
            root[start:end] = start + connect(briefs[start:end], own, np.arange(end - start), end - start)
    linked = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})


def _across(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the seekers and the members of one block of a list."""
    rows = rows.sort_values(["seeks", "node"], ascending=[False, True], ignore_index=True)
    nodes, briefs, sets = _columns(rows)
    _, first, label = np.unique(rows["root"].to_numpy(), return_index=True, return_inverse=True)
    found = connect(briefs, sets, label, int(rows["seeks"].sum()))
    moved = np.flatnonzero(found != label)
    return pd.DataFrame({"a": nodes[moved], "b": nodes[first[found[moved]]]})


def links(members: DataFrame, limit: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all matching members of each list.

    ``members``: ``list``, ``node``, ``brief``, perhaps ``shingles``, and
    ``weight`` and ``total``, the weights of this member and of its whole list.
    Lists above ``limit`` are dealt into blocks. After the blocks have been
    connected by themselves, only members outside a list's main component
    (``seekers``) meet its other blocks, in cells of two blocks each.
    """
    members = members.withColumn("blocks", F.ceil(F.col("total") / limit)).withColumn(
        "block", F.pmod(F.xxhash64("node", "list"), "blocks"))
    weight = members.agg(F.sum("weight")).first()[0] or 0
    cell = F.pmod(F.xxhash64("list", "block"), F.lit(8 * weight // limit + 1))
    first = pin(members.withColumn("cell", cell).groupBy("cell").applyInPandas(_within, "a long, b long").distinct())
    large = members.where("blocks > 1")
    if large.isEmpty():
        return first
    large = large.join(components(first), "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = large.groupBy("list", "root").agg(F.count("*").alias("n")).groupBy("list").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"))
    seekers = large.join(main, "list").where("root <> main").drop("main")
    groups = pin(seekers.groupBy("list").agg(F.ceil(F.sum("weight") / limit).alias("groups")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group")
    met = large.join(groups, "list").select("*", every, F.lit(False).alias("seeks"))
    seek = seekers.join(groups, "list").select(
        "*", F.pmod(F.xxhash64("node"), "groups").alias("group"), F.lit(True).alias("seeks")
    ).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    second = met.unionByName(seek).groupBy("list", "block", "group").applyInPandas(_across, "a long, b long")
    return pin(first.union(second.distinct()))


def _postings(sets: DataFrame) -> DataFrame:
    """Sets under the coordinate-value pairs that decide, with each list's size."""
    at = F.shiftleft(F.col("pos").cast("long"), 32).bitwiseOR(F.col("col").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    posted = sets.select("node", F.posexplode("signature")).select("node", at.alias("list"))
    shared = posted.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    own = F.sort_array(F.collect_list(F.struct("n", "list")))
    rare = posted.join(shared, "list").groupBy("node").agg(own.alias("own")).where(F.size("own") >= MATCHES)
    rare = rare.select("node", F.explode(F.slice("own", 1, F.size("own") - MATCHES + 1)).alias("own"))
    return rare.select("node", "own.list", F.col("own.n").alias("total"))


def _full_sets(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """``clusters`` with the full set of each node as ``shingles``: a second pass
    over the texts gives them for the sets that have candidates."""
    bits = texts.sparkSession.sparkContext.broadcast(
        bitmap(clusters, "set_a", filter_bits(clusters.count(), FILTER_BITS)))

    def scan(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in slices(batch.column(0), SPACED_FOLDED):
                found, counts = _shingles(words)
                a, b = _set_names(found, counts)
                ends = np.cumsum(counts)
                for i in np.array_split(wanted := np.flatnonzero((counts > 0) & in_bitmap(bits.value, a)),
                                        1 + len(wanted) // 1000):
                    own = [found[ends[j] - counts[j]:ends[j]].tobytes() for j in i]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a[i].view(np.int64)), pa.array(b[i].view(np.int64)), pa.array(own, pa.binary())],
                        names=["set_a", "set_b", "shingles"])

    sets = texts.mapInArrow(scan, "set_a long, set_b long, shingles binary")
    return clusters.join(sets.dropDuplicates(["set_a", "set_b"]), ["set_a", "set_b"])


def similar_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` for the sets that lie in a group with others."""
    briefs = sets.select("node", "brief")
    postings = pin(_postings(sets))
    near = links(postings.join(briefs, "node").withColumn("weight", F.lit(1)), LIST_BLOCK)
    clusters = components(near).withColumnRenamed("root", "list")
    clusters = pin(clusters.join(sets.select("node", "set_a", "set_b", "brief", F.col("n_shingles").alias("weight")), "node"))
    totals = clusters.groupBy("list").agg(F.sum("weight").alias("total"))
    members = pin(_full_sets(texts, clusters).join(totals, "list").drop("set_a", "set_b"))
    return components(links(members, SET_BLOCK))


def minhash_groups(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``documents``: its other columns, ``n_shingles``,
    ``component_id`` (the smallest ``key`` reachable over links) and ``kept``
    (whether that is the row's own key).

    Null texts and texts without words have no shingles and are linked with
    nothing. Repeated rows and keys each get their row, all copies of a kept
    key being kept. A null key never names a group that has another key, and
    its row is kept only if the group has none. A result column whose name the
    documents use gets an underscore.
    """
    others = [c for c in documents.columns if c != text]
    texts = documents.select(F.struct(*others).alias("row"), F.col(key).alias("own"), F.col(text).alias("text"))
    rows = pin(derive(texts, "text", SKETCH, _sketch))
    sets = pin(
        rows.where("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min("own").alias("least"), F.any_value("n_shingles").alias("n_shingles"),
             F.any_value("signature").alias("signature"), F.any_value("brief").alias("brief"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    groups = sets.select("node", "set_a", "set_b", "least").join(similar_sets(texts.select("text"), sets), "node", "left")
    groups = pin(groups.withColumn("root", F.coalesce("root", "node")))
    named = groups.groupBy("root").agg(F.min("least").alias("named"))
    named = groups.join(named, "root").select("set_a", "set_b", "named")
    found = rows.drop("signature", "brief").join(named, ["set_a", "set_b"], "left")
    found = found.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("named")).otherwise(F.col("own")))
    found = found.withColumn("kept", F.col("own").eqNullSafe(F.col("component_id")))
    return found.select(*beside("row", others, ["n_shingles", "component_id", "kept"]))


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set, the first document of its
    group, and whether it is that one."""
    return minhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
