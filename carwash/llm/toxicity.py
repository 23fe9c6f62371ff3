"""Score texts for toxicity by a support vector machine on a subsequence kernel.

Two words are alike by the four-letter subsequences they share, each weighed
down by the gaps in it, so an insult with letters put in, left apart or
followed by an ending stays close to the insult. The machine sees words through
their similarity to landmark words (Nyström features). Sentences are labelled
only as part of a text, so each toxic text is represented by the word that
speaks most for it, and clean texts by their words, the most misleading first.

Trained, the machine is one weight for each subsequence, so a text is scored by
table look-ups over its bytes; its most suspicious word decides. The machine is
fitted on about ``LEARN_TEXTS`` texts of each label, or fewer if they are long:
no text is added once ``LEARN_BYTES`` are reached. Every text is scored whole.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from carwash.llm.frames import derive
from carwash.llm.words import SPACED, text_bytes

LEARN_TEXTS = 3000
LEARN_BYTES = 16 << 20  # of the texts of one label
LANDMARKS = 128
REACH = 6  # bytes from the first to the last letter of a subsequence
DECAY = 0.6  # for each byte of that distance
ROUNDS = 4
HARD_WORDS = 1500
COST = 10.0
FALSE_ALARM = 4.0  # a clean text called toxic weighs as much as so many that are missed
_STEPS = 1 << 20
_SLICE = 1 << 19

_SHAPES = [(0, *inner, last) for last in range(3, REACH + 1) for inner in combinations(range(1, last), 2)]
#: a-z without case are 1 to 26, bytes beyond ASCII 27 to 31, all others match nothing.
_CODES = np.array(
    [b % 32 if chr(b).isalpha() else 0 for b in range(128)] + [27 + b % 5 for b in range(128, 256)], np.int32
)


class Units:
    """The words of some texts as one run of letter codes. Neighbouring words
    of a single letter are one unit, so spelling an insult out doesn't hide it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = SPACED[data] != 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[heads] = inside[heads]
        starts = np.flatnonzero(opens)
        lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
        joined = np.zeros(len(starts), bool)
        joined[1:] = (lengths[1:] == 1) & (lengths[:-1] == 1) & (starts[1:] - starts[:-1] == 2)
        joined[np.isin(starts, heads)] = False
        self.data, self.starts = data, starts[~joined]
        self.texts = np.searchsorted(offsets, self.starts, side="right") - 1
        self.codes = _CODES[data]
        self.units = np.cumsum(np.bincount(self.starts, minlength=len(data))) if len(data) else data
        letters = np.add.reduceat(self.codes > 0, self.starts, dtype=np.int64) if len(self.starts) else self.starts
        #: A longer word has more subsequences; its similarities are scaled down.
        self.scale = (1 / np.sqrt(np.maximum(letters - 3, 1))).astype(np.float32)

    def subsequences(self):
        """For each shape: places where it starts, the subsequences, their weight."""
        n = len(self.codes)
        for shape in _SHAPES:
            last = shape[-1]
            if n <= last:
                continue
            parts = [self.codes[i:n - last + i] for i in shape]
            found = ((parts[0] << 5 | parts[1]) << 5 | parts[2]) << 5 | parts[3]
            whole = (self.units[:n - last] == self.units[last:]) & (parts[0] > 0) & (parts[1] > 0) \
                & (parts[2] > 0) & (parts[3] > 0)
            at = np.flatnonzero(whole)
            yield at, found[at], np.float32(DECAY ** (last - 3))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """For each unit, the scaled sum of the weights of its subsequences."""
        total = np.zeros(len(self.data), np.float32)
        for at, found, weight in self.subsequences():
            total[at] += weight * weights[found]
        return np.add.reduceat(total, self.starts) * self.scale if len(self.starts) else total[:0]

    def word(self, i: int) -> bytes:
        end = self.starts[i + 1] if i + 1 < len(self.starts) else len(self.data)
        return self.data[self.starts[i]:end].tobytes().strip()


def _units(words: list[bytes]) -> Units:
    ends = np.cumsum([len(w) for w in words])
    return Units(np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], ends)).astype(np.int64))


def _features(words: list[bytes]) -> list[dict[int, float]]:
    """Each word's subsequences with their weights."""
    units = _units(words)
    out: list[dict[int, float]] = [{} for _ in words]
    for at, found, weight in units.subsequences():
        own = units.units[at] - 1
        for text, key, scale in zip(units.texts[own].tolist(), found.tolist(), units.scale[own].tolist()):
            out[text][key] = out[text].get(key, 0.0) + float(weight) * scale
    return out


class Machine:
    """Weights of subsequences, and how a text's largest sum becomes a probability."""

    def __init__(self):
        self.weights = np.zeros(1 << 20, np.float32)
        self.slope, self.middle = 1.0, 1.0

    def probability(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (best - self.middle), -50, 50)))


def _fit(words: list[bytes], labels: np.ndarray, times: np.ndarray, landmarks: list[bytes]) -> np.ndarray:
    """Weights of the support vector machine (squared hinge loss) on Nyström
    features. A word counts ``times`` as often; both labels weigh the same."""
    marks = _features(landmarks)
    keys = {key: i for i, key in enumerate(sorted({k for m in marks for k in m}))}
    basis = np.zeros((len(keys), len(marks)))
    for j, mark in enumerate(marks):
        norm = np.sqrt(sum(v * v for v in mark.values())) or 1.0
        for key, value in mark.items():
            basis[keys[key], j] = value / norm
    values, vectors = np.linalg.eigh(basis.T @ basis)
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    similar = np.zeros((len(words), len(marks)))
    for i, own in enumerate(_features(words)):
        shared = [(keys[k], v) for k, v in own.items() if k in keys]
        if shared:
            at, weight = zip(*shared)
            similar[i] = np.array(weight) @ basis[list(at)]
    x = similar @ root
    signs = np.where(labels, 1.0, -1.0)
    cost = COST * times * np.where(labels, times[~labels].sum() / max(1, times[labels].sum()), 1.0)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = signs * (x @ w - 0.5) < 0.5
        own = x[active] * cost[active, None]
        new = np.linalg.solve(np.eye(len(w)) + own.T @ x[active], own.T @ (signs[active] * 0.5 + 0.5))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(1 << 20, np.float32)
    weights[list(keys)] = basis @ (root @ w)
    return weights


def _telling(toxic: Units, clean: Units, n_toxic: int, n_clean: int) -> np.ndarray:
    """How strongly each run of four letters speaks for a toxic text."""
    counts = []
    for units in (toxic, clean):
        at, found, _ = next(units.subsequences(), (np.zeros(0, int), np.zeros(0, int), 0))
        pairs = np.unique(units.texts[units.units[at] - 1].astype(np.int64) << 20 | found)
        counts.append(np.bincount(pairs & ((1 << 20) - 1), minlength=1 << 20) + 0.5)
    t, c = counts
    return (np.log(t / (n_toxic + 1)) - np.log(c / (n_clean + 1))) / np.sqrt(1 / t + 1 / c)


def _witnesses(units: Units, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its largest score and the unit that has it (-1: no unit)."""
    best, which = np.full(n, -np.inf), np.full(n, -1)
    order = np.lexsort((scores, units.texts))
    last = np.flatnonzero(np.diff(units.texts[order], append=n))
    best[units.texts[order][last]] = scores[order][last]
    which[units.texts[order][last]] = order[last]
    return best, which


def train(toxic: list[str], clean: list[str]) -> Machine:
    """Fit a machine on texts of both labels; without one of them, it finds nothing toxic."""
    machine = Machine()
    if not toxic or not clean:
        return machine
    bad, good = (_units([t.encode() + b"\n" for t in texts]) for texts in (toxic, clean))
    telling = _telling(bad, good, len(toxic), len(clean))
    peak = np.zeros(len(bad.data), np.float32)
    at, found, _ = next(bad.subsequences())
    peak[at] = telling[found]
    scores = np.maximum.reduceat(peak, bad.starts)
    random = np.random.default_rng(3)
    hard = set(random.choice(len(good.starts), min(HARD_WORDS, len(good.starts)), replace=False).tolist())
    for _ in range(ROUNDS):
        _, which = _witnesses(bad, scores, len(toxic))
        found_words = [bad.word(i) for i in which if i >= 0]
        names, times = np.unique(np.array(found_words, dtype=object), return_counts=True)
        landmarks = [names[i] for i in np.argsort(-times, kind="stable")[:LANDMARKS]]
        positive = list(names)
        negative = sorted({good.word(i) for i in hard} - set(positive))
        words = positive + negative
        machine.weights = _fit(words, np.arange(len(words)) < len(positive),
                               np.concatenate((times, np.ones(len(negative)))), landmarks)
        scores, misled = bad.scores(machine.weights), good.scores(machine.weights)
        hard |= set(np.argsort(-misled)[:HARD_WORDS].tolist())
    tops = [_witnesses(units, s, n)[0] for units, s, n in ((bad, scores, len(toxic)), (good, misled, len(clean)))]
    tops = [np.sort(np.where(np.isfinite(t), t, 0.0)) for t in tops]
    # The border that errs least, in the middle of the gap around it.
    borders = np.unique(np.concatenate(tops))
    missed, misled = (np.searchsorted(t, borders, side="right") / len(t) for t in tops)
    wrong = missed + FALSE_ALARM * (1 - misled)
    least = int(np.argmin(wrong))
    machine.middle = float(borders[least:least + 2].mean())
    machine.slope = 4.0 / max(1e-3, float(np.median(tops[0]) - machine.middle))
    return machine


def _score(column: pa.Array, machine: Machine) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    out, at = np.zeros(len(column)), 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE, side="right")) - 1)
        to = min(to, len(column))
        units = Units(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        best, _ = _witnesses(units, units.scores(machine.weights), to - at)
        out[at:to] = np.where(np.isfinite(best), machine.probability(np.where(np.isfinite(best), best, 0)), 0.0)
        at = to
    return [pa.array(out)]


def learn_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id") -> Machine:
    """A machine from ``text`` and the ``toxic`` (0 or 1) that ``labels`` has for
    its key, where both are set. Of each label about ``LEARN_TEXTS`` texts are
    used, those with the smallest hashes, and of these as many as keep within
    ``LEARN_BYTES``, so that they fit on the driver; a longer text is passed over.
    Copies count once. Labels are joined to hashes, and only the chosen texts are
    fetched, so no text is shuffled."""
    size = F.octet_length("text").alias("size")
    hashes = texts.where("text IS NOT NULL").select(key, F.xxhash64("text").alias("hash"), size).where(f"size <= {LEARN_BYTES}")
    labelled = hashes.join(labels.where("toxic IN (0, 1)").select(key, "toxic"), key)
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    below = F.when(F.col("toxic") == 1, int(_STEPS * LEARN_TEXTS / counts.get(1, 1)) + 1) \
        .otherwise(int(_STEPS * LEARN_TEXTS / counts.get(0, 1)) + 1)
    place = F.pmod("hash", F.lit(_STEPS))
    few = labelled.where(place < below).groupBy("toxic", "hash").agg(F.min(key).alias(key), F.min("size").alias("size"))
    filled = F.sum("size").over(Window.partitionBy("toxic").orderBy(place, "hash"))
    few = few.withColumn("filled", filled).where(f"filled <= {LEARN_BYTES}").select("toxic", "hash", key)
    words = F.array_join(F.array_distinct(F.split("text", "\\s+")), " ")
    chosen = texts.select(key, "text").join(F.broadcast(few), key).where(F.xxhash64("text") == F.col("hash")) \
        .select("toxic", words.alias("words")).distinct().collect()
    return train(*[sorted(r.words for r in chosen if r.toxic == label) for label in (1, 0)])


def score_toxicity(texts: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """``texts`` with ``score``, the probability of being toxic, in place of the
    text. A null text, or one without words, scores 0."""
    shared = texts.sparkSession.sparkContext.broadcast(machine)
    return derive(texts, text, [StructField("score", DoubleType())], lambda column: _score(column, shared.value))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    machine = learn_toxicity(documents.where("NOT held_out"), labels)
    return score_toxicity(documents, machine).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
