"""Repairs: door imputation with fallback modes, displacement repair to a
group's typical value, and model-year anchoring to a trusted date.

Each statistical repair has a *learn* half, which aggregates the facts into a
small statistics table, and an *apply* half, which joins that table back to
the facts and rewrites one column. Every apply keeps all rows, adds an
``<column>_action`` audit column, and leaves other columns untouched. With
``keep=True`` the joined statistics stay on the rows as ``__`` columns, for
reports that judge validity before and after.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carwash.functions.rules import (
    ENGINE_NARROWING,
    ENGINE_RANGES,
    FUTURE_SLACK,
    YEAR_TOLERANCE,
    in_rule,
)
from carwash.operators.lookups import canonical_names, union_all
from carwash.operators.stats import envelope, mode_from_counts
from carwash.session import broadcast_if_small

# Fallback groupings for door imputation, tried in turn. The class is not part
# of the first key, so a row may borrow from another class sharing its
# brand, line, version and body type.
DOOR_LEVELS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("level_1", ("brand_id", "line_id", "version_id", "body_type_id")),
    ("level_2", ("vehicle_class_id", "body_type_id")),
    ("level_3", ("vehicle_class_id",)),
)
LEVEL_KEYS = ("brand_id", "line_id", "version_id", "body_type_id", "vehicle_class_id")
# Displacement groups: class, brand and line, compared by name.
ENGINE_GROUP = ("vehicle_class", "brand_name", "line_name")
ENGINE_GROUP_IDS = ("vehicle_class_id", "brand_id", "line_id")
# Model-year envelopes: class, brand, line and version, by id.
YEAR_GROUP_IDS = ("vehicle_class_id", "brand_id", "line_id", "version_id")


def _finish(joined: DataFrame, original: Sequence[str], replace: dict[str, Column],
            extra: dict[str, Column], keep: bool) -> DataFrame:
    cols = [replace[c].alias(c) if c in replace else F.col(c) for c in original]
    cols += [v.alias(k) for k, v in extra.items()]
    if keep:
        cols += [F.col(c) for c in joined.columns if c.startswith("__") and c not in original]
    return joined.select(*cols)


# --------------------------------------------------------------------- doors

def door_donors(facts: DataFrame, rules: DataFrame, col: str = "num_doors") -> DataFrame:
    """Rows of a class with a door range whose value lies inside it."""
    ranges = rules.select("vehicle_class_id", "door_low", "door_high").where(
        F.col("door_low").isNotNull()
    )
    return facts.join(broadcast_if_small(ranges, bound_by=rules), "vehicle_class_id").where(
        F.col(col).between(F.col("door_low"), F.col("door_high"))
    )


def door_mode_levels(facts: DataFrame, rules: DataFrame, col: str = "num_doors",
                     levels=DOOR_LEVELS) -> DataFrame:
    """The donor mode of ``col`` at each fallback level.

    One histogram over all five keys and the value is built from the donors;
    each level **sums** its counts (never a mode of modes), then picks the most
    frequent value, the smaller on a tie. Output: ``level``, the five key
    columns (NULL where not in the level's key), ``mode_doors`` and
    ``n_rows``, the donor rows carrying that value.
    """
    donors = door_donors(facts.select(*LEVEL_KEYS, col), rules, col)
    return level_modes(donors, col, levels, LEVEL_KEYS, "mode_doors")


def level_modes(rows: DataFrame, col: str, levels, all_keys: Sequence[str], mode_name: str,
                support: str | None = None) -> DataFrame:
    """Per level and group, the mode of ``col`` (smaller on a tie) and its
    count ``n_rows`` (and the group's row count as ``support`` when named).

    One pass: each row gives one entry per level, carrying that level's keys
    (NULL elsewhere); one aggregate with map-side combining counts all
    levels' (group, value) pairs at once."""
    entries = F.array(*[
        F.struct(F.lit(level).alias("level"),
                 *[(F.col(k) if k in keys else F.lit(None)).cast("long").alias(k) for k in all_keys],
                 F.col(col).alias(col))
        for level, keys in levels
    ])
    counts = (
        rows.select(F.explode(entries).alias("e")).select("e.*")
        .groupBy("level", *all_keys, col).agg(F.count(F.lit(1)).alias("__n"))
    )
    by = ["level", *all_keys]
    best = F.min_by(F.col(col), F.struct((-F.col("__n")).alias("c"), F.col(col).alias("v")))
    aggs = [best.alias(mode_name), F.max("__n").alias("n_rows")]
    if support:
        aggs.append(F.sum("__n").alias(support))
    return counts.groupBy(*by).agg(*aggs).select(
        *by, F.col(mode_name).cast("int").alias(mode_name), "n_rows", *([support] if support else [])
    )


def door_modes_from_counts(hist: DataFrame, value: str, count: str, levels=DOOR_LEVELS) -> DataFrame:
    """Per-level donor modes from a donor histogram over the five level keys
    (the ``door_mode_levels`` output). Each level sums the histogram."""
    parts = []
    for level, keys in levels:
        counts = hist.groupBy(*keys, value).agg(F.sum(count).alias("__n"))
        modes = mode_from_counts(counts, value, "__n", keys, "mode_doors", "n_rows")
        parts.append(
            modes.select(
                F.lit(level).alias("level"),
                *[(F.col(k) if k in keys else F.lit(None).cast("long")).alias(k) for k in LEVEL_KEYS],
                F.col("mode_doors").cast("int").alias("mode_doors"),
                "n_rows",
            )
        )
    return union_all(parts)


# Fields of the one-pass cleaning histogram: which statistic a count feeds
# (STAT_DOORS, STAT_ENGINE, STAT_YEAR), the id keys it is grouped by (NULL
# where unused) and the counted value. Displacement entries carry the
# canonical ids of their class, brand and line names in the id columns.
STAT_FIELDS = ("stat", *LEVEL_KEYS, "value")
STAT_DOORS, STAT_ENGINE, STAT_YEAR = 0, 1, 2


def cleaning_histogram(facts: DataFrame, rules: DataFrame, maps, classes: DataFrame,
                       brands: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts for every statistic cleaning learns, from one pass over the
    facts.

    Each row contributes up to three tagged entries: door donors (the class
    has a door range and the value is inside it; keyed by the five level
    keys), displacements (known class, brand and line and a non-null value;
    keyed by the canonical ids of the names) and trusted model years (known
    class and model year equal to the registration year; keyed by class,
    brand, line and version). All keys are integers, so one hash aggregate
    with map-side combining reduces them to ``STAT_FIELDS`` plus ``n``: the
    fact table is read once for all three statistics. Columns named in ``by``
    keep counts apart, such as those of different files."""
    c, b, l = maps
    known = rules.select(
        "vehicle_class_id", "door_low", "door_high", F.lit(True).alias("__known_class")
    )
    f = (
        facts.select(*by, *LEVEL_KEYS, "num_doors", "engine_displacement_cc", "model_year", "registration_date")
        .join(broadcast_if_small(known, bound_by=classes), "vehicle_class_id", "left")
        .join(broadcast_if_small(c.drop("vehicle_class"), bound_by=classes), "vehicle_class_id", "left")
        .join(broadcast_if_small(b.drop("brand_name"), bound_by=brands), "brand_id", "left")
        .join(broadcast_if_small(l.drop("line_name"), bound_by=lines), "line_id", "left")
    )

    def entry(stat: int, keys: dict, value) -> Column:
        fields = {k: keys.get(k, F.lit(None)).cast("long").alias(k) for k in LEVEL_KEYS}
        return F.struct(F.lit(stat).cast("tinyint").alias("stat"), *fields.values(),
                        value.cast("int").alias("value"))

    canon = {k: F.col(f"canonical_{k}") for k in ENGINE_GROUP_IDS}
    doors = F.when(
        F.col("num_doors").between(F.col("door_low"), F.col("door_high")),
        entry(STAT_DOORS, {k: F.col(k) for k in LEVEL_KEYS}, F.col("num_doors")),
    )
    engine = F.when(
        canon["vehicle_class_id"].isNotNull() & canon["brand_id"].isNotNull()
        & canon["line_id"].isNotNull() & F.col("engine_displacement_cc").isNotNull(),
        entry(STAT_ENGINE, canon, F.col("engine_displacement_cc")),
    )
    year = F.when(
        F.col("__known_class") & (F.col("model_year") == F.year("registration_date")),
        entry(STAT_YEAR, {k: F.col(k) for k in YEAR_GROUP_IDS}, F.col("model_year")),
    )
    return (
        f.select(*by, F.explode(F.array(doors, engine, year)).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*by, "e.*")
        .groupBy(*by, *STAT_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def typical_from_counts(counts: DataFrame, maps, bounds, value: str = "value",
                        count: str = "n") -> DataFrame:
    """``typical_engine`` from displacement counts keyed by canonical ids."""
    per_value = counts.groupBy(*ENGINE_GROUP_IDS, value).agg(F.sum(count).alias("__n"))
    modes = mode_from_counts(per_value, value, "__n", ENGINE_GROUP_IDS, "typical_engine", "n_rows")
    cids = [f"canonical_{k}" for k in ENGINE_GROUP_IDS]
    renamed = modes.select(*[F.col(k).alias(c) for k, c in zip(ENGINE_GROUP_IDS, cids)],
                           "typical_engine", "n_rows")
    return with_canonical_names(renamed, cids, maps, bounds).select(
        *ENGINE_GROUP, F.col("typical_engine").cast("int").alias("typical_engine"), "n_rows"
    )


def envelope_from_counts(counts: DataFrame, value: str = "value") -> DataFrame:
    """``year_envelope`` from a histogram of trusted model years."""
    return counts.groupBy(*YEAR_GROUP_IDS).agg(
        F.min(value).cast("int").alias("min_year"), F.max(value).cast("int").alias("max_year")
    )


def impute_doors(facts: DataFrame, rules: DataFrame, modes: DataFrame, col: str = "num_doors",
                 action: str = "doors_action", levels=DOOR_LEVELS, keep: bool = False) -> DataFrame:
    """Force fixed-door classes to their constant and replace null or
    out-of-range values with the first existing donor mode.

    Actions: ``constant`` (or ``valid`` if already equal) for fixed classes;
    ``valid`` inside the class range; ``level_1``..``level_3`` for the level
    that supplied the value; ``unresolved`` when no level has a donor (the
    value is kept; pass the result to ``require_resolved`` to fail instead);
    ``no_rule`` for classes without a rule and unknown ids.
    """
    original = facts.columns
    r = rules.select(
        "vehicle_class_id",
        F.col("door_low").alias("__door_low"),
        F.col("door_high").alias("__door_high"),
        F.col("door_const").alias("__door_const"),
    )
    j = facts.join(broadcast_if_small(r, bound_by=rules), "vehicle_class_id", "left")
    for i, (level, keys) in enumerate(levels, 1):
        m = modes.where(F.col("level") == level).select(*keys, F.col("mode_doors").alias(f"__mode_{i}"))
        j = j.join(broadcast_if_small(m, bound_by=modes), list(keys), "left")
    v = F.col(col)
    const, low, high = F.col("__door_const"), F.col("__door_low"), F.col("__door_high")
    mode_cols = [F.col(f"__mode_{i}") for i in range(1, len(levels) + 1)]
    fill = F.coalesce(*mode_cols)
    level_name = None
    for (level, _), m in zip(levels, mode_cols):
        level_name = F.when(m.isNotNull(), F.lit(level)) if level_name is None else level_name.when(
            m.isNotNull(), F.lit(level)
        )
    ranged = low.isNotNull()
    valid = in_rule(v, low, high)
    new = (
        F.when(const.isNotNull(), const)
        .when(ranged & ~valid, F.coalesce(fill, v))
        .otherwise(v)
    )
    act = (
        F.when(const.isNotNull(), F.when(v == const, F.lit("valid")).otherwise(F.lit("constant")))
        .when(ranged & valid, F.lit("valid"))
        .when(ranged, F.coalesce(level_name, F.lit("unresolved")))
        .otherwise(F.lit("no_rule"))
    )
    return _finish(j, original, {col: new}, {action: act}, keep)


class UnresolvedValues(ValueError):
    """Raised when a repair left values it could not resolve and the caller
    asked for that to fail the job."""


def require_resolved(df: DataFrame, action: str = "doors_action", label: str = "unresolved") -> DataFrame:
    """Fail when any row carries ``label`` in ``action`` (a repair found no
    donor at any level); otherwise return ``df`` unchanged. Runs one bounded
    action that stops at the first such row."""
    if df.where(F.col(action) == label).limit(1).count():
        raise UnresolvedValues(f"rows with {action} = {label!r} remain")
    return df


def doors_invalid(value: Column, low: Column, high: Column, const: Column) -> Column:
    """True when a door count breaks its class rule: a fixed class with another
    value (or NULL), or a ranged class with NULL or a value outside."""
    fixed_bad = const.isNotNull() & F.coalesce(value != const, F.lit(True))
    ranged_bad = low.isNotNull() & ~in_rule(value, low, high)
    return fixed_bad | ranged_bad


# -------------------------------------------------------------- displacement

def group_name_maps(classes: DataFrame, brands: DataFrame, lines: DataFrame):
    """Id-to-canonical-name maps for the class, brand and line lookups; names
    equal ignoring case and accents share the spelling of the smallest id."""
    return (
        canonical_names(classes, "vehicle_class_id", "vehicle_class", "vehicle_class"),
        canonical_names(brands, "brand_id", "brand_name", "brand_name"),
        canonical_names(lines, "line_id", "line_name", "line_name"),
    )


def with_group_names(facts: DataFrame, classes: DataFrame, brands: DataFrame,
                     lines: DataFrame, how: str = "inner", maps=None) -> DataFrame:
    """Attach canonical class, brand and line names; ``inner`` leaves out rows
    with an unmatched id. Each map has at most its lookup's rows, so the
    lookup's checked size bounds the broadcast."""
    c, b, l = maps or group_name_maps(classes, brands, lines)
    return (
        facts.join(broadcast_if_small(c, bound_by=classes), "vehicle_class_id", how)
        .join(broadcast_if_small(b, bound_by=brands), "brand_id", how)
        .join(broadcast_if_small(l, bound_by=lines), "line_id", how)
    )


def named_counts(facts: DataFrame, value: str, classes: DataFrame, brands: DataFrame,
                 lines: DataFrame, extra: Sequence[str] = (), maps=None) -> DataFrame:
    """Row counts per (class, brand, line) name group, ``extra`` keys and
    value (NULL is a value): ``vehicle_class, brand_name, line_name, *extra,
    value, n``. Rows with an unknown class, brand or line id are left out.

    Facts are grouped by the canonical ids of their names (fixed-width keys,
    combined map-side); names are attached to the small result."""
    c, b, l = maps or group_name_maps(classes, brands, lines)
    cids = [f"canonical_{k}" for k in ENGINE_GROUP_IDS]
    keyed = (
        facts.select(*ENGINE_GROUP_IDS, *extra, value)
        .join(broadcast_if_small(c.drop("vehicle_class"), bound_by=classes), "vehicle_class_id")
        .join(broadcast_if_small(b.drop("brand_name"), bound_by=brands), "brand_id")
        .join(broadcast_if_small(l.drop("line_name"), bound_by=lines), "line_id")
    )
    counts = keyed.groupBy(*cids, *extra, value).agg(F.count(F.lit(1)).alias("n"))
    return with_canonical_names(counts, cids, (c, b, l), (classes, brands, lines)).select(
        *ENGINE_GROUP, *extra, value, "n"
    )


def with_canonical_names(df: DataFrame, cids: Sequence[str], maps, bounds) -> DataFrame:
    """Attach the class, brand and line spelling for canonical id columns."""
    out = df
    for m, cid, name, bound in zip(maps, cids, ENGINE_GROUP, bounds):
        names = m.where(F.col(cid.replace("canonical_", "")) == F.col(cid)).select(cid, name)
        out = out.join(broadcast_if_small(names, bound_by=bound), cid)
    return out


def typical_engine(facts: DataFrame, classes: DataFrame, brands: DataFrame, lines: DataFrame,
                   col: str = "engine_displacement_cc", maps=None) -> DataFrame:
    """Most frequent non-null displacement per (class, brand, line) name group,
    all rows voting, the smallest on a tie: ``vehicle_class, brand_name,
    line_name, typical_engine, n_rows``."""
    counts = named_counts(facts.where(F.col(col).isNotNull()), col, classes, brands, lines, maps=maps)
    out = mode_from_counts(counts, col, "n", ENGINE_GROUP, "typical_engine", "n_rows")
    return out.select(*ENGINE_GROUP, F.col("typical_engine").cast("int").alias("typical_engine"), "n_rows")


def adjusted_ranges(typical: DataFrame, ranges: dict = ENGINE_RANGES,
                    narrowing: dict = ENGINE_NARROWING) -> DataFrame:
    """Each group's valid range: its class range, or the narrowing range when
    the group's typical value lies inside it.

    Class names match the rules ignoring case. A rule class without any group
    keeps one row with its lower-case name and NULL group columns. Output:
    ``vehicle_class, brand_name, line_name, min_cc, max_cc, typical_engine``.
    """
    spark = typical.sparkSession
    rows = [
        (k, lo, hi, *(narrowing.get(k) or (None, None))) for k, (lo, hi) in ranges.items()
    ]
    rules = spark.createDataFrame(
        rows, "__category string, __low int, __high int, __nlow int, __nhigh int"
    )
    j = rules.join(typical, F.lower(typical["vehicle_class"]) == rules["__category"], "left")
    t = F.col("typical_engine")
    narrowed = F.col("__nlow").isNotNull() & F.coalesce(
        t.between(F.col("__nlow"), F.col("__nhigh")), F.lit(False)
    )
    return j.select(
        F.coalesce(F.col("vehicle_class"), F.col("__category")).alias("vehicle_class"),
        F.col("brand_name"),
        F.col("line_name"),
        F.when(narrowed, F.col("__nlow")).otherwise(F.col("__low")).cast("int").alias("min_cc"),
        F.when(narrowed, F.col("__nhigh")).otherwise(F.col("__high")).cast("int").alias("max_cc"),
        t.cast("int").alias("typical_engine"),
    )


def engine_ranges_by_id(adjusted: DataFrame, classes: DataFrame, brands: DataFrame,
                        lines: DataFrame, maps=None) -> DataFrame:
    """Expand name-keyed group ranges to every id combination carrying those
    names: ``vehicle_class_id, brand_id, line_id, min_cc, max_cc,
    typical_engine``. Small: one row per group and id alias."""
    c, b, l = maps or group_name_maps(classes, brands, lines)
    groups = adjusted.where(F.col("brand_name").isNotNull())
    return (
        groups.join(c, "vehicle_class")
        .join(b, "brand_name")
        .join(l, "line_name")
        .select(*ENGINE_GROUP_IDS, "min_cc", "max_cc", "typical_engine")
    )


def repair_to_typical(facts: DataFrame, ranges: DataFrame, col: str = "engine_displacement_cc",
                      action: str = "engine_action", keep: bool = False) -> DataFrame:
    """Replace a non-null value outside its group's range with the group's
    typical value (``typical``, even if that value is itself out of range).
    Values inside stay (``valid``); NULLs and rows without a group range stay
    (``no_rule``)."""
    original = facts.columns
    r = ranges.select(
        *ENGINE_GROUP_IDS,
        F.col("min_cc").alias("__min_cc"),
        F.col("max_cc").alias("__max_cc"),
        F.col("typical_engine").alias("__typical_engine"),
    )
    j = facts.join(broadcast_if_small(r, bound_by=ranges), list(ENGINE_GROUP_IDS), "left")
    v = F.col(col)
    ruled = F.col("__min_cc").isNotNull() & v.isNotNull()
    outside = ruled & ~v.between(F.col("__min_cc"), F.col("__max_cc"))
    new = F.when(outside, F.col("__typical_engine")).otherwise(v)
    act = F.when(~ruled, F.lit("no_rule")).when(outside, F.lit("typical")).otherwise(F.lit("valid"))
    return _finish(j, original, {col: new}, {action: act}, keep)


def engine_invalid(value: Column, low: Column, high: Column) -> Column:
    """True when a non-null value lies outside a known group range."""
    return low.isNotNull() & value.isNotNull() & ~value.between(low, high)


# ---------------------------------------------------------------- model year

def year_envelope(facts: DataFrame, classes: DataFrame, col: str = "model_year",
                  date_col: str = "registration_date") -> DataFrame:
    """Model-year range per class, brand, line and version id, learned only
    from rows of a known class whose model year equals the registration year:
    ``vehicle_class_id, brand_id, line_id, version_id, min_year, max_year``."""
    known = classes.select("vehicle_class_id").where(F.col("vehicle_class_id").isNotNull()).distinct()
    rows = facts.select(*YEAR_GROUP_IDS, col, date_col).join(
        broadcast_if_small(known, bound_by=classes), "vehicle_class_id", "left_semi"
    )
    return envelope(rows, col, YEAR_GROUP_IDS, F.col(col) == F.year(date_col), "min_year", "max_year")


def as_of_year(as_of) -> Column:
    if as_of is None:
        return F.year(F.current_date())
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of.year)


def year_suspect(value: Column, date: Column, as_of=None, tolerance: int = YEAR_TOLERANCE,
                 future_slack: int = FUTURE_SLACK) -> Column:
    """A non-null model year further than ``tolerance`` from the registration
    year, or later than the ``as_of`` year plus ``future_slack``."""
    ry = F.year(date)
    return F.coalesce(
        value.isNotNull()
        & ((F.abs(value - ry) > tolerance) | (value > as_of_year(as_of) + future_slack)),
        F.lit(False),
    )


def repair_year(facts: DataFrame, env: DataFrame, as_of=None, col: str = "model_year",
                date_col: str = "registration_date", tolerance: int = YEAR_TOLERANCE,
                future_slack: int = FUTURE_SLACK, action: str = "year_action",
                keep: bool = False) -> DataFrame:
    """Reset a suspect model year to the registration year when the group's
    trusted envelope contains that year (``anchor``); otherwise keep it
    (``outside_envelope``, or ``no_envelope`` without trusted rows). Rows that
    are not suspect are ``valid``. ``as_of`` None means today."""
    original = facts.columns
    e = env.select(
        *YEAR_GROUP_IDS, F.col("min_year").alias("__min_year"), F.col("max_year").alias("__max_year")
    )
    j = facts.join(broadcast_if_small(e, bound_by=env), list(YEAR_GROUP_IDS), "left")
    v = F.col(col)
    ry = F.year(F.col(date_col))
    suspect = year_suspect(v, F.col(date_col), as_of, tolerance, future_slack)
    has = F.col("__min_year").isNotNull()
    inside = F.coalesce(ry.between(F.col("__min_year"), F.col("__max_year")), F.lit(False))
    new = F.when(suspect & has & inside, ry).otherwise(v)
    act = (
        F.when(~suspect, F.lit("valid"))
        .when(~has, F.lit("no_envelope"))
        .when(inside, F.lit("anchor"))
        .otherwise(F.lit("outside_envelope"))
    )
    return _finish(j, original, {col: new}, {action: act}, keep)
