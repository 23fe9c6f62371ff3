"""Hard negatives for training embeddings, by a vertical scan of the dimensions.

For an anchor, the best rows of its label are its positives; its hard negatives
are the rows of other labels that score highest within a window below each
positive. Scores are inner products.

Rows lie in blocks of columns, one for each dimension. An anchor reads them in
descending order of its own magnitudes, a few at a time, and adds up partial
scores. What the unread dimensions can still add lies between sums of the
block's least and greatest contributions. A bitmap holds the rows that may still
be wanted: it loses those whose bounds fall outside every window, or behind
enough others. The rows that remain after the last dimension have exact scores.

Anchors and rows both grow with the input, so both are dealt into blocks, and
each task searches one block of rows for one block of anchors. Only the best few
rows of a block go on to the next step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carwash.session import pin

ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
LOW, HIGH = 30, 90  # a negative's score in per cent of the positive's
ROW_BLOCK = 8192
ANCHOR_BLOCK = 8192
STEP = 8  # dimensions read between two looks at the bounds


def scaled_rows(embeddings: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers) of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    return rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).alias("label"), scaled.alias("vector"))
                       .alias("own")).groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*")


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """One row for each dimension; missing components count as 0."""
    out = np.zeros((len(vectors), dimensions), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return np.ascontiguousarray(out.T)


def _nth_best(values: np.ndarray, n: int) -> int:
    """The ``n``-th greatest value, or the least possible if there are fewer."""
    return int(np.partition(values, len(values) - n)[-n]) if len(values) >= n else np.iinfo(np.int64).min


class Block:
    """Columns of the rows of one block, with the extremes of each."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.least, self.greatest = columns.min(axis=1), columns.max(axis=1)

    def search(self, anchor: np.ndarray, rows: np.ndarray, windows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all of ``rows`` that can be among the best ``n``,
        ties included, of any window (lowest and highest score allowed)."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        low = np.minimum(weights * self.least[order], weights * self.greatest[order])
        high = np.maximum(weights * self.least[order], weights * self.greatest[order])
        low = np.append(np.cumsum(low[::-1])[::-1], 0)
        high = np.append(np.cumsum(high[::-1])[::-1], 0)
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            scores += weights[at:at + STEP] @ self.columns[read[:, None], rows]
            done = min(at + STEP, len(order))
            if done < len(order) and low[done] == high[done] == 0:
                continue
            least, most = scores + low[done], scores + high[done]
            wanted = np.zeros(len(rows), bool)
            for floor, ceiling in windows:
                sure = least[(least >= floor) & (most <= ceiling)]
                wanted |= (most >= max(floor, _nth_best(sure, n))) & (least <= ceiling)
            if not wanted.all():
                rows, scores = rows[wanted], scores[wanted]
            if not len(rows):
                break
        return rows, scores


def _cells(rows: DataFrame, anchors: DataFrame):
    """Rows and anchors dealt into cells of one block each."""
    n_rows = -(-rows.count() // ROW_BLOCK) or 1
    n_anchors = -(-anchors.count() // ANCHOR_BLOCK) or 1
    to = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(n_rows)).cast("int")).withColumn(
        "anchor_block", to(n_anchors))
    anchors = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(n_anchors)).cast("int")).withColumn(
        "row_block", to(n_rows))
    return anchors.groupBy("row_block", "anchor_block").cogroup(rows.groupBy("row_block", "anchor_block"))


def _open(anchors: pd.DataFrame, rows: pd.DataFrame):
    size = max((len(v) for part in (anchors, rows) for v in part["vector"]), default=0)
    return _matrix(anchors["vector"], size).T, Block(_matrix(rows["vector"], size)), rows["id"].to_numpy(), rows["label"].to_numpy()


def _best(found: DataFrame, by: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by score and id, numbered from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def positives(rows: DataFrame, anchors: DataFrame, n: int = POSITIVES) -> DataFrame:
    """``anchor``, ``other`` and ``score``: each anchor's best other rows of its label."""

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            vectors, block, ids, labels = _open(anchors, rows)
            any_score = np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]])
            for anchor, label, vector in zip(anchors["id"], anchors["label"], vectors):
                at, scores = block.search(vector, np.flatnonzero((labels == label) & (ids != anchor)), any_score, n)
                first = _first(ids[at], scores, n)
                out.append(pd.DataFrame({"anchor": anchor, "other": ids[at][first], "score": scores[first]}))
        return pd.concat(out) if out else pd.DataFrame({"anchor": [], "other": [], "score": []})

    found = _cells(rows, anchors).applyInPandas(search, "anchor long, other long, score long")
    return _best(found, ["anchor"], n).select("anchor", "other", "score")


def negatives(rows: DataFrame, anchors: DataFrame, n: int = NEGATIVES) -> DataFrame:
    """``anchor``, ``positive``, ``positive_score``, ``other``, ``score`` and
    ``rank``: the best rows of other labels in the window of each positive.
    ``anchors`` carry theirs as an array of structs, ``positives``."""

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            vectors, block, ids, labels = _open(anchors, rows)
            for anchor, label, vector, own in zip(anchors["id"], anchors["label"], vectors, anchors["positives"]):
                score = np.array([p["score"] for p in own], np.int64)
                windows = np.stack((-(-LOW * score // 100), HIGH * score // 100), axis=1)
                at, scores = block.search(vector, np.flatnonzero(labels != label), windows, n)
                for positive, (floor, ceiling) in zip(own, windows):
                    inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
                    first = inside[_first(ids[at][inside], scores[inside], n)]
                    out.append(pd.DataFrame({"anchor": anchor, "positive": positive["other"], "positive_score": positive["score"],
                                             "other": ids[at][first], "score": scores[first]}))
        names = ["anchor", "positive", "positive_score", "other", "score"]
        return pd.concat(out) if out else pd.DataFrame({name: [] for name in names})

    found = _cells(rows, anchors).applyInPandas(
        search, "anchor long, positive long, positive_score long, other long, score long")
    return _best(found, ["anchor", "positive"], n)


def hard_negatives(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score`` for the anchors, the rows whose
    ``key`` is divisible by ``ANCHOR_EVERY``.

    Rows with a null key, label or vector or with a component that is null or
    not finite take no part. Of rows that share a key, one takes part: the least
    by label and vector. Shorter vectors are filled up with zeros. Ties go to
    the smaller key. An anchor without positives, or a positive without rows in
    its window (such as one of negative score), gives no row. Other columns are
    ignored.
    """
    rows = pin(scaled_rows(embeddings, key, vector, label))
    anchors = rows.where(F.col("id") % ANCHOR_EVERY == 0)
    own = positives(rows, anchors).groupBy("anchor").agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    found = negatives(rows, pin(anchors.join(own, anchors.id == own.anchor).drop("anchor")))
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
