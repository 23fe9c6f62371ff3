"""Helpers to attach row numbers, derived columns and bitmaps to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carwash.session import pin

BITMAP_WORD = 32768  # bits in one bitmap of Spark's bitmap functions
_SHIFTS = (0, 17, 34)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def beside(row: str, columns: Sequence[str], results: Sequence[str]) -> list[Column]:
    """The caller's ``columns``, kept in the struct ``row``, and the result
    columns beside them. A result whose name is taken gets underscores."""
    taken = {c.lower() for c in columns}
    out = [F.col(f"{row}.`{c}`") for c in columns]
    for name in results:
        free = name
        while free.lower() in taken:
            free += "_"
        taken.add(free.lower())
        out.append(F.col(name).alias(free))
    return out


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written once with a number that tells every row from all others,
    repeated rows and null keys included, and the name of that column."""
    row = free_name(df, "row_number_id")
    return pin(df.withColumn(row, F.monotonically_increasing_id())), row


def derive(df: DataFrame, text: str, fields: Sequence[StructField],
           compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the column ``text`` replaced by ``fields``, which ``compute``
    makes from one Arrow batch of texts at a time. A field whose name is taken
    gets underscores."""
    kept = [c for c in df.columns if c != text]
    fields = [StructField(free_name(df.drop(text), f.name), f.dataType) for f in fields]
    names = kept + [f.name for f in fields]

    def run(batches):
        for batch in batches:
            new = compute(batch.column(batch.schema.get_field_index(text)))
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(old + new, names=names)

    return df.mapInArrow(run, StructType([df.schema[c] for c in kept] + list(fields)))


def filter_bits(values: int, most: int) -> int:
    """Binary logarithm of the bits for a filter of so many values: at least
    ten bits for each, but ``2**most`` in all."""
    return min(most, max(20, (10 * values).bit_length()))


def bitmap(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A Bloom filter of ``2**bits`` bits (at most ``2**30``) over hashes; three
    parts of a hash each set a bit. Its size is fixed: more values make it pass
    more, never larger."""
    parts = F.explode(F.array(*[F.shiftrightunsigned(column, shift) for shift in _SHIFTS]))
    at = F.col("at").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    rows = (
        df.select(parts.alias("at")).groupBy(F.bitmap_bucket_number(at).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        .collect()
    )
    out = np.zeros((1 << bits) // 8, np.uint8)
    size = BITMAP_WORD // 8
    for row in rows:
        out[(row.part - 1) * size:row.part * size] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among the values of the filter."""
    found = np.ones(len(hashes), bool)
    for shift in _SHIFTS:
        at = (hashes >> np.uint64(shift)) & np.uint64(len(bits) * 8 - 1)
        found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
    return found
