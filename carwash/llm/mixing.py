"""Mix documents from many sources to target weights, by token budgets.

Weights are given level by level (domain, then language, then source). A budget
of tokens runs down the tree in proportion to them. A leaf can give at most
``max_epochs`` times its tokens; what it lacks is first asked of its siblings,
in proportion to their weights, and only what they cannot give is passed on to
the siblings of their parent. The tree has one node for each combination of
levels, so budgets are worked out on its few sums.

A leaf spends its budget on a prefix of its documents in random order, starting
anew in another order for each further epoch. No leaf is sorted as a whole:
documents fall into many buckets of random order, whole buckets before the cut
are taken by their sums, and only the bucket that holds the cut is looked at
row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.llm.frames import beside, free_name, numbered
from carwash.session import broadcast_if_small, pin

LEVELS = ["domain", "lang", "source"]
BUCKET_ROWS = 2000
MAX_EPOCHS = 4
SEED = 17
BALANCED_SHARE = 0.9
Weigh = Callable[[tuple, int], float]


def budgets(sizes: dict[tuple, int], total: float, weigh: Weigh, max_epochs: int = MAX_EPOCHS) -> dict[tuple, float]:
    """Tokens to take from each leaf. ``sizes``: tokens by path; ``weigh``: the
    weight of a node among its siblings, by its path and its tokens."""
    depth = max(map(len, sizes), default=0)
    tokens: dict[tuple, int] = {}
    children: dict[tuple, set] = {}
    for path, size in sizes.items():
        for i in range(depth + 1):
            tokens[path[:i]] = tokens.get(path[:i], 0) + size
            if i:
                children.setdefault(path[:i - 1], set()).add(path[:i])
    out: dict[tuple, float] = {}

    def spend(node: tuple, budget: float) -> None:
        if len(node) == depth:
            out[node] = budget
            return
        open_ = {child: max(0.0, weigh(child, tokens[child])) for child in sorted(children[node], key=str)}
        while open_:
            share = budget / (sum(open_.values()) or 1.0)
            full = [c for c, w in open_.items() if w * share >= max_epochs * tokens[c]]
            if not full:
                break
            for child in full:
                spend(child, max_epochs * tokens[child])
                budget -= max_epochs * tokens[child]
                del open_[child]
        for child, weight in open_.items():
            spend(child, weight * share)

    if sizes:
        spend((), min(total, max_epochs * tokens[()]))
    return out


def mix_sources(documents: DataFrame, tokens: Column, levels: list[str], weigh: Weigh, share: float = 1.0,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Rows of ``documents`` chosen to the target weights, with ``epoch`` (from 0).

    ``tokens`` is a row's size, ``levels`` the columns of the tree from the top;
    null is a value like any other. ``share``: tokens wanted, as a share of those
    there are. The last document of a prefix is taken if half of it fits, so a
    leaf misses its budget by at most half a document. Rows without tokens come along where the budget allows; repeated rows are rows of
    their own. A leaf with a budget above its tokens repeats documents. If the
    documents have a column ``epoch``, the new one is ``epoch_``.
    """
    held = free_name(documents, "document")
    rows, number = numbered(documents.select(
        F.struct(*documents.columns).alias(held), F.struct(*levels).alias("leaf"), tokens.cast("long").alias("tokens")
    ))
    leaves = [(r.leaf, r.tokens or 0, r.rows) for r in
              rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).collect()]
    sizes = {tuple(leaf): size for leaf, size, _ in leaves}
    plan = budgets(sizes, share * sum(sizes.values()), weigh, max_epochs)
    spark = documents.sparkSession
    epochs = []
    for leaf, size, count in leaves:
        left, epoch = plan[tuple(leaf)], 0
        while left > 0 and epoch < max_epochs:
            epochs.append((leaf, epoch, float(min(left, size)), left >= size, 1 + count // BUCKET_ROWS))
            left, epoch = left - size, epoch + 1
    if not epochs:
        return rows.select(held, F.lit(0).alias("epoch")).limit(0).select(*beside(held, documents.columns, ["epoch"]))
    wanted = spark.createDataFrame(epochs, rows.select(
        "leaf", F.lit(0).alias("epoch"), F.lit(0.0).alias("budget"), F.lit(True).alias("whole"), F.lit(0).alias("buckets")
    ).schema)

    # One row for each document and epoch, without the document.
    own = rows.select(F.col("leaf").alias("own_leaf"), number, "tokens")
    drawn = own.join(broadcast_if_small(wanted), F.col("own_leaf").eqNullSafe(F.col("leaf"))).withColumn(
        "order", F.xxhash64(F.lit(seed), "epoch", number)
    ).withColumn("bucket", F.pmod("order", F.col("buckets"))).drop("own_leaf")
    cut = drawn.where("NOT whole")
    sums = pin(cut.groupBy("leaf", "epoch", "budget", "bucket").agg(F.sum("tokens").alias("size")))
    running = (
        "coalesce(sum({0}) OVER (PARTITION BY leaf, epoch{1} ORDER BY {2} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    starts = sums.withColumn("before", F.expr(running.format("size", "", "bucket"))).where("before < budget")
    placed = cut.join(broadcast_if_small(starts.select("leaf", "epoch", "bucket", "size", "before")),
                      ["leaf", "epoch", "bucket"])
    inside = placed.where("before + size <= budget").select(number, "epoch")
    border = (
        placed.where("before + size > budget")
        .withColumn("spent", F.expr("before + " + running.format("tokens", ", bucket", f"order, {number}")))
        .where("spent + tokens / 2 <= budget").select(number, "epoch")
    )
    chosen = drawn.where("whole").select(number, "epoch").union(inside).union(border)
    return rows.select(number, held).join(chosen, number).select(*beside(held, documents.columns, ["epoch"]))


#: Documents up to so many characters are of this domain.
DOMAINS = {"notes": 1000, "articles": 10_000}


def with_domain(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``domain``, by the length of the text: notes, articles or books."""
    length, domain = F.coalesce(F.length(text), F.lit(0)), F.lit("books")
    for name, most in reversed(DOMAINS.items()):
        domain = F.when(length <= most, name).otherwise(domain)
    return documents.withColumn("domain", domain)


def tempered(path: tuple, tokens: int) -> float:
    """Square-root weights: small languages and sources count for more than
    their share; domains keep their share."""
    return tokens if len(path) == 1 else tokens ** 0.5


def count_tokens(text: str = "text") -> Column:
    """Words of a text and one for its end."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    return F.size(words) + 1


def balanced_documents(documents: DataFrame) -> DataFrame:
    """Most of ``documents``, each once: large languages and sources give way to
    small ones."""
    columns = [F.col(f"row.{c}").alias(c) for c in documents.columns]
    named = with_domain(documents.select(F.struct(*documents.columns).alias("row"), "text", "lang", "source"))
    named = named.withColumn("n_tokens", count_tokens()).drop("text")
    return mix_sources(named, F.col("n_tokens"), LEVELS, tempered, BALANCED_SHARE, max_epochs=1).select(*columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix with their place in the tree, tokens and epoch."""
    documents = with_domain(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "source", "text"))
    sized = documents.withColumn("n_tokens", count_tokens().cast("long")).drop("text")
    return mix_sources(sized, F.col("n_tokens"), LEVELS, tempered)
