"""Category rules as data, and the expressions and tables built from them.

A rule maps a category name (compared in lower case) to an inclusive range or
to a fixed value. Rules are turned into ``CASE`` expressions, which stay inside
generated code, or into a small rules table for joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid door counts per vehicle class, inclusive.
DOOR_RANGES = {"car": (2, 5), "pickup": (2, 5), "truck": (1, 4)}
# Classes whose door count is fixed.
DOOR_CONSTANTS = {"motorcycle": 0}
# Valid engine displacement in cc per vehicle class, inclusive.
ENGINE_RANGES = {
    "car": (800, 3000),
    "pickup": (2000, 5000),
    "truck": (4000, 15000),
    "motorcycle": (80, 1500),
}
# A group of this class whose typical displacement lies in this range uses the
# range instead of the class range.
ENGINE_NARROWING = {"motorcycle": (80, 800)}
# A model year further than this from the registration year is suspect.
YEAR_TOLERANCE = 2
# A model year later than the current year plus this is suspect.
FUTURE_SLACK = 1


def category_value(category: Column, mapping: dict, pick=lambda v: v) -> Column:
    """``CASE category WHEN k THEN pick(v) ... END``; NULL for other categories."""
    expr = None
    for key, value in mapping.items():
        cond = category == F.lit(key)
        expr = F.when(cond, F.lit(pick(value))) if expr is None else expr.when(cond, F.lit(pick(value)))
    return expr if expr is not None else F.lit(None)


def in_rule(value: Column, low: Column, high: Column) -> Column:
    """True when ``value`` lies in ``[low, high]``; NULL value or bounds give false."""
    return F.coalesce(value.between(low, high), F.lit(False))


def class_rules(classes: DataFrame, id_col: str = "vehicle_class_id",
                name_col: str = "vehicle_class") -> DataFrame:
    """One row per class id with every rule that applies to it.

    Columns: the id, ``class_key`` (lower-cased name), ``door_low``,
    ``door_high``, ``door_const``, ``engine_low``, ``engine_high``,
    ``narrow_low`` and ``narrow_high``. Classes without a rule get NULLs.
    Repeated ids are reduced to one row so a join never multiplies facts.
    """
    key = F.lower(F.col(name_col))
    return (
        classes.select(F.col(id_col), key.alias("class_key"))
        .where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min("class_key").alias("class_key"))
        .select(
            id_col,
            "class_key",
            category_value(F.col("class_key"), DOOR_RANGES, lambda r: r[0]).cast("int").alias("door_low"),
            category_value(F.col("class_key"), DOOR_RANGES, lambda r: r[1]).cast("int").alias("door_high"),
            category_value(F.col("class_key"), DOOR_CONSTANTS).cast("int").alias("door_const"),
            category_value(F.col("class_key"), ENGINE_RANGES, lambda r: r[0]).cast("int").alias("engine_low"),
            category_value(F.col("class_key"), ENGINE_RANGES, lambda r: r[1]).cast("int").alias("engine_high"),
            category_value(F.col("class_key"), ENGINE_NARROWING, lambda r: r[0]).cast("int").alias("narrow_low"),
            category_value(F.col("class_key"), ENGINE_NARROWING, lambda r: r[1]).cast("int").alias("narrow_high"),
        )
    )


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for integers a and b > 0: a - pmod(a, b) is an
    exact multiple of b, so the decimal quotient is exact."""
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def round_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half up to ``scale`` decimals from the
    exact fraction (integer arithmetic), as a double; NULL when the
    denominator is not positive."""
    n, d = numerator.cast("long"), denominator.cast("long")
    unit = 10 ** scale
    q = floor_div(n * (2 * unit) + d, d * 2)
    return F.when(d > 0, q.cast("long").cast("double") / float(unit))
