"""Put documents into shards of near-equal size by a histogram sort.

Documents are ordered by the hash of their text, so equal texts are neighbours.
The borders of the shards are found before anything moves: each round counts
the exact bytes below evenly spaced candidate borders, keeps for every target
the interval that holds it, and probes that more finely, until a border lies
within ``TOLERANCE`` of its target. If the copies of one text alone outweigh
the tolerance, the search goes on among them by row number. Then the documents
are exchanged once, straight to their place. Everything is DataFrame
expressions; a round sends ``PROBES`` sums for each border to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.frames import free_name, numbered
from carwash.session import pin

SHARDS = 8
PROBES = 256
TOLERANCE = 0.01  # of the bytes of a shard
PART_BYTES = 256 << 20
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


@dataclass
class Border:
    """The search for the key below which ``target`` bytes lie.

    ``below`` bytes lie under ``low``; the key sought is in [low, high] of the
    current level: first the text hash, then, inside one text, the row number."""

    target: float
    below: int = 0
    low: int = LOWEST
    high: int = HIGHEST
    text: int | None = None
    found: tuple[int, int] | None = None

    def interval(self) -> tuple:
        return self.text, self.low, self.high


def _bucket(value: Column, low: int, high: int) -> Column:
    """Number of the even part of [low, high] that holds ``value``."""
    width = max(1, -(-(high - low + 1) // PROBES))
    offset = value.cast("decimal(20,0)") - F.lit(str(low)).cast("decimal(20,0)")
    return F.floor(offset / F.lit(str(width)).cast("decimal(20,0)")).cast("int")


def _histogram(keys: DataFrame, intervals: list[tuple]) -> dict[tuple, list]:
    """For each interval, in order: bytes, smallest and largest key of its parts."""
    which, part, key = F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (text, low, high) in enumerate(intervals):
        value = F.col("hash") if text is None else F.col("row")
        inside = value.between(low, high)
        if text is not None:
            inside &= F.col("hash") == text
        which = F.when(inside, i).otherwise(which)
        part = F.when(inside, _bucket(value, low, high)).otherwise(part)
        key = F.when(inside, value).otherwise(key)
    rows = (
        keys.select(which.alias("interval"), part.alias("part"), key.alias("key"), "bytes").where("interval IS NOT NULL")
        .groupBy("interval", "part").agg(F.sum("bytes"), F.min("key"), F.max("key")).collect()
    )
    return {interval: sorted(tuple(r)[1:] for r in rows if r[0] == i) for i, interval in enumerate(intervals)}


def _refine(border: Border, parts: list, slack: float) -> None:
    """Settle on a key near enough to the target, or narrow the interval."""
    under = border.below
    for _, size, low, high in parts:
        if under + size > border.target:
            break
        under += size
    near, key = min((abs(border.target - under), low), (abs(under + size - border.target), high + 1))
    alone = low == high  # one text, or one row
    if near <= slack or alone and border.text is not None:
        border.found = (key, LOWEST) if border.text is None else (border.text, key)
    elif alone:
        border.text, border.low, border.high, border.below = low, LOWEST, HIGHEST, under
    else:
        border.low, border.high, border.below = low, high, under


def find_borders(keys: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The (hash, row) from which each shard but the first one begins.
    ``keys``: ``hash``, ``row`` and ``bytes`` (all long)."""
    total = keys.agg(F.sum("bytes")).first()[0]
    if not total:
        return []
    slack = tolerance * total / shards / 2
    borders = [Border(total * i / shards) for i in range(1, shards)]
    while todo := [b for b in borders if b.found is None]:
        counted = _histogram(keys, list(dict.fromkeys(b.interval() for b in todo)))
        for border in todo:
            _refine(border, counted[border.interval()], slack)
    return sorted(b.found for b in borders)


def _shard(borders: list[tuple[int, int]], first: int = 0) -> Column:
    """Shard of a row by halving the list of borders."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    text, row = borders[middle]
    below = (F.col("hash") < text) | ((F.col("hash") == text) & (F.col("row") < row))
    return F.when(below, _shard(borders[:middle], first)).otherwise(_shard(borders[middle + 1:], first + middle + 1))


def shard_by_bytes(documents: DataFrame, size: Column, text_hash: Column, shards: int = SHARDS) -> DataFrame:
    """``documents`` with ``shard`` and ``slot``, the place in the shard from 0.

    ``size`` is a row's weight (above 0), and rows with the same ``text_hash``
    stay together unless they alone outweigh the tolerance. Every row gets a
    place: repeated rows, null keys and null texts as well. Each partition of
    the result belongs to one shard; there are no empty slots.
    """
    held = free_name(documents, "document")
    rows, number = numbered(documents.select(F.struct(*documents.columns).alias(held), text_hash.alias("hash"),
                                             size.cast("long").alias("bytes")))
    rows = rows.withColumnRenamed(number, "row")
    keys = rows.select("hash", "row", "bytes")
    borders = find_borders(keys, shards)
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    parts = 1 + int(total // (shards * PART_BYTES))
    placed = (_shard(borders) * parts + F.pmod(F.xxhash64("row"), F.lit(parts))).cast("int")
    counts = {r[0]: r[1] for r in keys.groupBy(placed).count().collect()}
    before = [sum(counts.get(shard * parts + i, 0) for i in range(part))
              for shard in range(shards) for part in range(parts)]
    return (
        rows.withColumn("part", placed)
        .repartitionById(shards * parts, F.col("part")).sortWithinPartitions("hash", "row")
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .select(f"{held}.*", F.floor(F.col("part") / parts).cast("int").alias("shard"),
                (F.get(F.array(*map(F.lit, before)), F.col("part")) + F.col("place")).cast("long").alias("slot"))
    )


def sharded_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with their shard and slot."""
    named = documents.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    return shard_by_bytes(named, F.octet_length(text) + 1, F.xxhash64(text))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, checksum, shard and slot; the texts stay where they are."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return shard_by_bytes(documents, F.col("size"), F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
