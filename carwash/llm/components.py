"""Connected components of a graph given as links, by alternating star steps.

Each step gives every node the smallest neighbour it can see, so links fold
into stars in a number of steps that grows with the logarithm of the longest
path. Links stay in written tables; only a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carwash.session import pin


def _large_star(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on its smallest one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``a``, ``b`` (longs); the root
    is the smallest node of the component and is listed with itself."""
    links = pin(_small_star(links).distinct())
    seen = _checksum(links)
    while True:
        links = pin(_small_star(_large_star(links).distinct()).distinct())
        now = _checksum(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
