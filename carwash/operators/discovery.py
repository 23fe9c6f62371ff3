"""Rules found in the data alone: which columns identify a row, which refer to
another table, and which determine others.

All three look at many columns or sets of columns in the same pass: each row
gives one entry for every set, and partial aggregation folds the entries before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carwash.operators.lookups import union_all
from carwash.session import broadcast_if_small, pin, spread

# ------------------------------------------------------------------ references

MAX_MISSING = 1  # per cent of a referring column's rows whose id the parent may lack
MIN_USED = 50  # per cent of the parent's ids that have to occur


def references(children: dict[str, tuple[DataFrame, Sequence[str]]], parents: dict[str, Column | str]) -> DataFrame:
    """Columns whose ids are found in a parent table.

    ``children`` maps table names to tables and their id columns, ``parents``
    names of some of these tables to their key. Ids are looked up in one map
    from id to parents; those found nowhere are only counted, so what is
    shuffled is bounded by the parents' ids. Output: ``child_table``,
    ``child_column``, ``parent_table``, ``n_rows``, ``n_missing``, ``n_used`` and
    ``n_parent``.
    """
    ids = pin(union_all([
        children[t][0].select(F.lit(t).alias("parent_table"), F.col(key).cast("long").alias("id"))
        .where("id IS NOT NULL").distinct() for t, key in parents.items()]))
    known = broadcast_if_small(ids.select("id").distinct().withColumn("known", F.lit(True)), bound_by=ids)
    counts = pin(union_all([
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("child_column"), F.col(c).cast("long").alias("id")) for c in columns]))
                  .alias("e")).select("e.*").where("id IS NOT NULL").join(known, "id", "left")
        .groupBy("child_column", F.when(F.col("known"), F.col("id")).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("child_table", F.lit(t))
        for t, (df, columns) in children.items() if columns]))
    by = ["child_table", "child_column"]
    used = counts.join(broadcast_if_small(ids), "id").groupBy(*by, "parent_table").agg(
        F.sum("n").alias("n_found"), F.count(F.lit(1)).alias("n_used"))
    return (
        used.join(counts.groupBy(*by).agg(F.sum("n").alias("n_rows")), by)
        .join(ids.groupBy("parent_table").agg(F.count(F.lit(1)).alias("n_parent")), "parent_table")
        .where("child_table <> parent_table").withColumn("n_missing", F.col("n_rows") - F.col("n_found"))
        .where((100 * F.col("n_missing") <= MAX_MISSING * F.col("n_rows")) & (100 * F.col("n_used") >= MIN_USED * F.col("n_parent")))
        .select(*by, "parent_table", "n_rows", "n_missing", "n_used", "n_parent")
    )


# ------------------------------------------------------------------------ keys

MAX_KEY_COLUMNS = 3
TRIAL_ROWS = 20_000
GROWTH = 16  # how many times more rows the sets that pass a trial are tried on next
SETS_AT_ONCE = 40  # more would be too much code for one stage


def _repeated(df: DataFrame, sets: Iterable[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Those of ``sets`` in which two rows of ``df`` agree."""
    sets, found = list(sets), set()
    # A hash skips nulls, so their places are part of it: one bit for each column.
    bit = {c: 1 << i for i, c in enumerate(df.columns)}
    nulls = reduce(Column.__add__, [F.col(c).isNull().cast("long") * b for c, b in bit.items()])
    own = lambda s: F.col("nulls").bitwiseAND(F.lit(sum(bit[c] for c in s)))
    entry = lambda i, s: F.struct(F.lit(i).alias("i"), *[F.xxhash64(F.lit(salt), own(s), *s).alias(f"h{salt}") for salt in (1, 2)])
    df = df.withColumn("nulls", nulls)
    for at in range(0, len(sets), SETS_AT_ONCE):
        entries = F.array(*[entry(i, s) for i, s in enumerate(sets[at:at + SETS_AT_ONCE])])
        rows = df.select(F.explode(entries).alias("e")).groupBy("e.i", "e.h1", "e.h2").count().where("count > 1").select("i").distinct()
        found |= {sets[at + r.i] for r in rows.collect()}
    return found


def _repeated_anywhere(rows: DataFrame, n: int, sets: Iterable[tuple[str, ...]], distinct: dict[str, int]) -> set[tuple[str, ...]]:
    """Those of ``sets`` in which two of the ``n`` rows agree.

    Rows that agree in a set agree in its column with the most values, so all
    rows of a few values of that column show what as many rows taken anywhere
    would not. Sets that pass are tried on ever more values, and last on all."""
    sets, found, part = set(sets), set(), n // TRIAL_ROWS
    while sets - found and part > 1:
        telling = sorted({max(s, key=distinct.get) for s in sets - found})
        chosen = reduce(Column.__or__, [F.pmod(F.xxhash64(c), F.lit(part)) == 0 for c in telling])
        found |= _repeated(spread(pin(rows.where(chosen))), sorted(sets - found))
        part //= GROWTH
    return found | _repeated(spread(rows), sorted(sets - found))


def candidate_keys(df: DataFrame, most: int = MAX_KEY_COLUMNS) -> list[tuple[str, ...]]:
    """All minimal sets of at most ``most`` columns in which no two different
    rows of ``df`` agree; null equals null.

    Sets are searched level by level, leaving out those with a key inside. Two
    rows that agree refute a key wherever they are found, so sets are first
    tried on ``TRIAL_ROWS`` rows, then on ever more, up to all. For a set with an
    almost unique column all are the rows that share a value of it, since others
    can't agree. A table of fewer than two different rows has no keys.
    """
    rows = pin(df.distinct())
    n = rows.count()
    if n < 2:
        return []
    trial, unique = spread(rows), set()
    if n > TRIAL_ROWS:
        trial = spread(pin(rows.limit(TRIAL_ROWS)))
        distinct = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        unique = {c for c in df.columns if distinct[c] > n / 2}
        parts = [rows.limit(0)]
        for c in sorted(unique):
            twice = rows.groupBy(F.col(c).alias("twice")).count().where("count > 1").select("twice")
            parts.append(rows.join(broadcast_if_small(pin(twice)), F.col(c).eqNullSafe(F.col("twice"))).drop("twice"))
        sharing = pin(reduce(DataFrame.unionByName, parts).distinct())
        n_sharing = sharing.count()
    keys: list[tuple[str, ...]] = []
    for size in range(1, most + 1):
        open_ = [s for s in combinations(df.columns, size) if not any(set(k) <= set(s) for k in keys)]
        left = set(open_) - _repeated(trial, open_)
        if n > TRIAL_ROWS:
            left -= _repeated_anywhere(sharing, n_sharing, [s for s in left if unique & set(s)], distinct)
            left -= _repeated_anywhere(rows, n, [s for s in left if not unique & set(s)], distinct)
        keys += [s for s in open_ if s in left]
    return keys


# ---------------------------------------------------------------- dependencies

MIN_GROUP = 10  # rows of a determinant value that count as evidence
MIN_SUPPORT = 50  # per cent of all rows that have such a value
MAX_EXCEPTIONS = 5  # per cent of these that may break the rule
TRIALS = ((0, 0), (1, 3), (4, 7))  # sixteenths of the different rows, looked at one after another before all are


def _set_counts(folded: DataFrame, sets: Sequence[tuple[int, ...]]) -> DataFrame:
    """Rows ``n`` for every set's combinations of values: ``at`` is the set's
    index, ``v0`` to ``v2`` are the values (null beyond the set). ``folded`` has
    the values ``v`` of all columns and the number ``n`` of rows with them."""
    members = F.array(*[F.struct(*[F.lit(s[i] if i < len(s) else -1).alias(f"m{i}") for i in range(3)]) for s in sets])
    entries = folded.select("v", "n", F.posexplode(members).alias("at", "m"))
    value = lambda i: F.when(F.col(f"m.m{i}") >= 0, F.get("v", F.col(f"m.m{i}"))).alias(f"v{i}")
    return entries.groupBy("at", value(0), value(1), value(2)).agg(F.sum("n").alias("n"))


def _rules(counts: DataFrame, sets: Sequence[tuple[int, ...]], wanted: set) -> list[tuple[tuple[int, ...], int, int, int]]:
    """For each wanted (determinant, dependent) whose columns are one of
    ``sets``: both, the rows that count, and the exceptions among them."""
    ways = [(i, p, s[:p] + s[p + 1:], s[p]) for i, s in enumerate(sets) for p in range(len(s)) if (s[:p] + s[p + 1:], s[p]) in wanted]
    if not ways:
        return []
    places = [F.array(*[F.lit(p) for j, p, *_ in ways if j == i]).cast("array<int>") for i in range(len(sets))]
    p = F.col("p")
    found = (
        counts.select("*", F.explode(F.get(F.array(*places), F.col("at"))).alias("p"))
        .groupBy("at", "p", F.when(p == 0, F.col("v1")).otherwise(F.col("v0")).alias("x"),
                 F.when(p == 2, F.col("v1")).otherwise(F.col("v2")).alias("y"))
        .agg(F.sum("n").alias("rows"), F.max("n").alias("most")).where(F.col("rows") >= MIN_GROUP)
        .groupBy("at", "p").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("most")).alias("exceptions")).collect())
    measured = {(r["at"], r.p): (r.rows, r.exceptions) for r in found}
    return [(d, a, *measured.get((i, p), (0, 0))) for i, p, d, a in ways]


def dependencies(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str, int, int]]:
    """Rules by which one or two whole-number columns determine another:
    determinant (names joined by a comma), dependent, the rows that count and
    the exceptions among them.

    Only determinant values on ``MIN_GROUP`` rows or more count. A rule holds if
    these are ``MIN_SUPPORT`` per cent of all rows or more, and at most
    ``MAX_EXCEPTIONS`` per cent of them are exceptions. Null is a value. Pairs
    are left out where one of their columns is enough; and those whose values
    have too few rows are known from the first level's counts, so that no counts
    with a third column are taken for them.

    Equal rows are counted once for all sets. All rows have at least as many
    exceptions as separate parts of them together, so most pairs are refuted by
    some of the rows, and only the others are counted over all.
    """
    names = [f"c{i}" for i in range(len(columns))]
    folded = pin(df.select(*[F.col(c).cast("long").alias(n) for c, n in zip(columns, names)]).groupBy(*names)
                 .agg(F.count(F.lit(1)).alias("n")).select(F.array(*names).alias("v"), "n"))
    folded = spread(folded)
    total = folded.agg(F.sum("n").alias("n")).first().n or 0
    holds = lambda rows, exceptions: rows > 0 and 100 * rows >= MIN_SUPPORT * total and 100 * exceptions <= MAX_EXCEPTIONS * rows
    index = range(len(columns))
    pairs = list(combinations(index, 2))
    counts = pin(_set_counts(folded, pairs))
    rules = [r for r in _rules(counts, pairs, {((x,), y) for x in index for y in index if x != y}) if holds(*r[2:])]
    enough = {pairs[r["at"]]: r.n for r in counts.where(F.col("n") >= MIN_GROUP).groupBy("at").agg(F.sum("n").alias("n")).collect()
              if 100 * r.n >= MIN_SUPPORT * total}
    simple = {(d[0], a) for d, a, *_ in rules}
    wanted = {(d, a) for d in enough for a in index if a not in d and not any((x, a) in simple for x in d)}
    triples = lambda: sorted({tuple(sorted((*d, a))) for d, a in wanted})
    known = dict.fromkeys(wanted, 0)
    for first, last in TRIALS:
        if wanted:
            some = folded.where(F.pmod(F.xxhash64("v"), F.lit(16)).between(first, last))
            for d, a, _, exceptions in _rules(_set_counts(some, triples()), triples(), wanted):
                known[d, a] += exceptions
            wanted = {(d, a) for d, a in wanted if 100 * known[d, a] <= MAX_EXCEPTIONS * enough[d]}
    if wanted:
        rules += [r for r in _rules(_set_counts(folded, triples()), triples(), wanted) if holds(*r[2:])]
    return [(",".join(columns[i] for i in d), columns[a], rows, exceptions) for d, a, rows, exceptions in rules]
