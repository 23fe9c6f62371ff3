"""Session-level helpers: where jobs keep the tables they write, and how small
tables are pinned and broadcast.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder must be reachable by every executor
(HDFS, object storage or a shared mount). Only a local-mode session that has no
such folder gets a fresh temporary one, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest number of rows, and of bytes in them, a table may have to be shipped to
# every executor. Lookups and learned statistics are far below both; anything
# larger is joined by a shuffle, with adaptive execution splitting skewed
# partitions.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="carwash-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/carwash/{job}/{uuid.uuid4().hex}"


pinned_tables: list[str] = []  # folders that ``pin`` has written in this process


def drop_pinned(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``pin`` has written in this process."""
    for path in paths:
        if path in pinned_tables:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            pinned_tables.remove(path)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the tables pinned inside when the block ends: for jobs that have
    written their results by then."""
    before = set(pinned_tables)
    try:
        yield
    finally:
        drop_pinned(spark, [path for path in pinned_tables if path not in before])


def writes_results(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job whose result is read from tables it has written by the time it
    returns, so that the tables it pinned on the way are deleted."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_pins(spark):
            return job(spark, *args, **kwargs)

    return run


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the
    written table, cutting its lineage.

    Used for learned statistics: they are computed once (one job, unlike an
    unpersisted RDD checkpoint, which computes its input twice), survive the
    loss of an executor, and later joins read the small written copy instead
    of recomputing it from the fact table."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/carwash/pinned/{uuid.uuid4().hex}"
    pinned_tables.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as there are cores, for costly
    work per row on a table that lies in fewer parts. Larger tables, which have
    enough parts, are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: 8 for each plain value, the
    length of texts, and the length as JSON of arrays, maps and structs."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(value), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
    return size


_measured: dict[tuple, tuple[int, int]] = {}


def bounded_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """Rows of ``df`` and their bytes, looking at ``max_rows + 1`` rows at most.
    For a plan over files the result is kept per logical plan and file list, so
    a lookup read by several operators of one job is measured once."""
    files = tuple(sorted(df.inputFiles()))
    key = (df.semanticHash(), files, max_rows)
    if files and key in _measured:
        return _measured[key]
    sizes = df.select(row_bytes(df).alias("size")).limit(max_rows + 1)
    found = sizes.agg(F.count("size").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    if files:
        _measured[key] = found["n"], found["size"]
    return found["n"], found["size"]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       bound_by: DataFrame | None = None, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows and
    ``max_bytes`` bytes.

    At most ``max_rows + 1`` rows are measured, so the check stays cheap on a
    pinned statistics table or a lookup. ``bound_by`` names a table whose size
    bounds ``df``'s (a map derived from a lookup has at most the lookup's rows),
    to measure the source instead. A larger table is returned as it is and
    joined by a shuffle, with adaptive execution splitting skewed partitions.
    """
    rows, size = bounded_size(bound_by if bound_by is not None else df, max_rows)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
