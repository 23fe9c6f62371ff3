"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Equal fingerprints are folded first. Two fingerprints within ``MAX_BITS``
differing bits differ in at most ``MAX_BITS // 3`` bits on one of three parts
of their 64 bits, so each part has a tree of its own that searches a smaller
radius. A node of a tree splits by the Hamming distance of that part to a
vantage point; by the triangle inequality only fingerprints whose distance lies
within the radius of the boundary have to be in both branches. Every leaf then
compares its fingerprints in full and returns links that connect what it found
near each other, not all pairs. Components of the links are the groups.

The trees are fitted on a sample of at most ``SAMPLE`` fingerprints; all
fingerprints go through them, and the result does not depend on the sample.
These trees stay shallow: of more than two million fingerprints, leaves hold
more than ``LEAF``, and the task that has a leaf splits it further by trees of
its own. So the cost of routing a fingerprint doesn't grow with the corpus.
A dense cluster cannot fill a leaf without bound, since its fingerprints are
distinct and few differ from each other in so few bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from carwash.llm.components import components
from carwash.llm.frames import beside, derive, numbered
from carwash.session import broadcast_if_small, pin

SHINGLE = 4
MAX_BITS = 4
SAMPLE = 1 << 15
LEAF = 2048
FIRST_LEAVES = 1024  # of each tree at most, so that the sample decides every split by enough fingerprints
PARTS = (0x00000000001FFFFF, 0x000007FFFFE00000, 0xFFFFF80000000000)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLOCK = 1 << 16


def simhash(text: str | None) -> int:
    """64-bit SimHash of the lower-cased text's ``SHINGLE``-word shingles; a bit
    is set if it is set in over half of their XXH64 hashes. No words: 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[min(SHINGLE, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    total, n = np.zeros(64, np.int64), len(ends)
    for at in range(0, n, _BLOCK):
        hashes = np.array(
            [digest(joined[s:e], 42) for s, e in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(total * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(column: pa.Array) -> list[pa.Array]:
    found = np.fromiter((simhash(t.as_py()) for t in column), np.uint64, len(column))
    return [pa.array(found.view(np.int64))]


@dataclass
class Node:
    """A split by distance to ``vantage`` on the bits of ``part``: up to
    ``near`` on one side, beyond on the other. A leaf has only its number."""

    leaf: int = -1
    vantage: np.uint64 = np.uint64(0)
    near: int = 0
    inner: Node | None = None
    outer: Node | None = None


def _distance(x: np.ndarray, vantage: np.uint64, part: np.uint64) -> np.ndarray:
    return np.bitwise_count((x ^ vantage) & part)


class Forest:
    """One vantage-point tree for each part of the fingerprint, whose leaves are
    to hold about ``leaf`` of ``total`` fingerprints."""

    def __init__(self, sample: np.ndarray, total: int, radius: int = MAX_BITS // len(PARTS), leaf: int = LEAF):
        self.radius, self.leaves, self.leaf = radius, 0, leaf
        self.scale = total / max(1, len(sample))
        self.random = np.random.default_rng(7)
        self.trees = [(np.uint64(part), self._grow(sample, np.uint64(part))) for part in PARTS]

    def _grow(self, x: np.ndarray, part: np.uint64) -> Node:
        if len(x) * self.scale > self.leaf and len(x) > 8:
            vantage = x[self.random.integers(len(x))]
            counts = np.bincount(_distance(x, vantage, part), minlength=66).cumsum()
            inner = np.append(counts[self.radius:], [len(x)] * self.radius).astype(float)
            outer = len(x) - counts
            near = int(np.argmin(inner ** 2 + outer ** 2 + 1e18 * ((inner >= len(x)) | (outer <= 0))))
            if inner[near] < len(x) and outer[near] > 0:
                d = _distance(x, vantage, part)
                return Node(-1, vantage, near, self._grow(x[d <= near + self.radius], part),
                            self._grow(x[d > near], part))
        self.leaves += 1
        return Node(self.leaves - 1)

    def route(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves and fingerprints, one for each leaf that a fingerprint belongs to."""
        leaves, members = [], []
        for part, root in self.trees:
            todo = [(root, x)]
            while todo:
                node, own = todo.pop()
                if node.leaf >= 0:
                    leaves.append(np.full(len(own), node.leaf))
                    members.append(own)
                elif len(own):
                    d = _distance(own, node.vantage, part)
                    todo += [(node.inner, own[d <= node.near + self.radius]), (node.outer, own[d > node.near])]
        return np.concatenate(leaves), np.concatenate(members)


def near_links(x: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all distinct fingerprints within ``max_bits`` of each other.

    Sorted by distance to one point, a fingerprint is compared only with those
    whose distance to it is at most ``max_bits`` larger."""
    far = np.bitwise_count(x)
    order = np.argsort(far, kind="stable")
    x, far = x[order], far[order]
    group = np.arange(len(x))
    at = 0
    while at < len(x):
        end = int(np.searchsorted(far, far[at] + max_bits, side="right"))
        to = min(len(x), at + max(1, (1 << 20) // max(1, end - at)))
        end = int(np.searchsorted(far, far[to - 1] + max_bits, side="right"))
        near = np.bitwise_count(x[at:to, None] ^ x[None, at:end]) <= max_bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            groups = group[at:end][near[i]]
            least = groups.min()
            if (groups != least).any():
                group[np.isin(group, groups)] = least
        at = to
    linked = group != np.arange(len(x))
    return x[linked], x[group[linked]]


def leaf_links(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``near_links`` of a leaf. One well above ``LEAF`` is first split by trees
    fitted on all it holds."""
    if len(x) <= 2 * LEAF:
        return near_links(x)
    leaves, members = Forest(x, len(x)).route(x)
    order = np.argsort(leaves, kind="stable")
    parts = np.split(members[order], np.flatnonzero(np.diff(leaves[order])) + 1)
    found = [near_links(np.unique(part)) for part in parts]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``group`` for the distinct fingerprints of ``prints``
    that lie near another one; all others are groups of their own."""
    total = prints.count()
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()]
    forest = Forest(np.array(sample, np.int64).view(np.uint64), total, leaf=max(LEAF, total // FIRST_LEAVES))
    forest = prints.sparkSession.sparkContext.broadcast(forest)

    def route(batches):
        for batch in batches:
            leaves, members = forest.value.route(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.int64()), pa.array(members.view(np.int64))],
                                             names=["leaf", "fingerprint"])

    def link(leaf: pd.DataFrame) -> pd.DataFrame:
        a, b = leaf_links(leaf["fingerprint"].to_numpy().view(np.uint64))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = pin(
        prints.select("fingerprint").mapInArrow(route, "leaf long, fingerprint long")
        .groupBy("leaf").applyInPandas(link, "a long, b long")
    )
    return components(links).select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``documents``: its other columns, ``fingerprint`` (long)
    and ``component_id``, the smallest ``key`` reachable over links.

    Null and empty texts have fingerprint 0. Repeated rows and keys each get
    their row. A null key never names a component that has another key. A result
    column whose name the documents use gets an underscore.
    """
    others = [c for c in documents.columns if c != text]
    held = documents.select(F.struct(*others).alias("row"), F.col(key).alias("own"), F.col(text).alias("text"))
    rows = pin(derive(held, "text", [StructField("fingerprint", LongType())], fingerprints))
    prints = pin(rows.groupBy("fingerprint").agg(F.min("own").alias("least")))
    groups = pin(fingerprint_groups(prints.select("fingerprint")))
    grouped = prints.join(groups, "fingerprint")
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "group").select("fingerprint", "component_id")
    alone = prints.join(groups, "fingerprint", "left_anti").select("fingerprint", F.col("least").alias("component_id"))
    return rows.join(named.union(alone), "fingerprint").select(*beside("row", others, ["fingerprint", "component_id"]))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates."""
    rows, number = numbered(documents)
    groups = near_duplicate_groups(rows.select(number, "text"), key=number)
    dropped = pin(groups.where(F.col(number) != F.col("component_id")).select(number))
    return rows.join(broadcast_if_small(dropped), number, "left_anti").select(*documents.columns)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
