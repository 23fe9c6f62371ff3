"""Prepare raw documents for training: keep the good ones, one of each group of
near duplicates, none with benchmark passages, balanced over their sources, in
shards of equal size.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``,
with the same columns; the last adds the shard and the place in it.
"""

from pyspark.sql import DataFrame, SparkSession

from carwash.llm.contamination import clean_of_benchmark
from carwash.llm.mixing import balanced_documents
from carwash.llm.near_duplicates import without_near_duplicates
from carwash.llm.quality import good_documents
from carwash.llm.sharding import sharded_documents
from carwash.session import drop_pinned, job_dir, pinned_tables

_done: list[str] = []  # intermediate tables of the stage before


def stage(work):
    """Each stage starts from the written result of the one before, so it first
    deletes the tables that the latter needed on its way."""

    def start(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        drop_pinned(spark, _done)
        before = set(pinned_tables)
        out = work(spark, docs, data_dir)
        _done[:] = [path for path in pinned_tables if path not in before]
        return out

    return start


@stage
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs)


@stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


@stage
def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return clean_of_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


@stage
def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return balanced_documents(docs)


@stage
def put_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharded_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", balance_sources),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out_dir = job_dir(spark, "corpus_pipeline")
    for number, (_, work) in enumerate(STAGES):
        work(spark, docs, data_dir).write.parquet(f"{out_dir}/{number}")
        docs = spark.read.parquet(f"{out_dir}/{number}")
    drop_pinned(spark, _done)
    return docs
