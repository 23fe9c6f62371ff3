"""The raw registration feed: CSV lines still to be loaded, one row per line
with ``feed_file``, ``line_no`` and ``line``.

Parsing is pure column expressions (regular expressions and safe casts), so
it runs map-side inside generated code, for batch and streaming alike. Line 1
of each file is its header. A line is well-formed when, after dropping one
trailing carriage return, it splits into exactly 14 fields on commas outside
double quotes, every quoted field is closed (inner quotes doubled), integer
fields are an optional minus and ASCII digits that fit the column type, the
date is a valid ``YYYY-MM-DD``, and vehicle id and date are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carwash.schema import VEHICLES, VEHICLE_COLUMNS

# One CSV field: a quoted field with doubled inner quotes, or an unquoted one.
# Possessive repeats keep the match linear and off the stack for any length.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
N_FIELDS = len(VEHICLE_COLUMNS)
WELL_FORMED = rf"^(?:{FIELD})(?:,(?:{FIELD})){{{N_FIELDS - 1}}}\z"
# What lies between two quotes; the commas left without it separate fields.
QUOTED = r'"[^"]*+"'
INTEGER = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
REQUIRED = ("vehicle_id", "registration_date")

FEED_KEYS = ("feed_file", "line_no")
PARSED_COLUMNS = [*FEED_KEYS, *VEHICLE_COLUMNS]


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a bound variable.

    Every later reference reads the variable instead of repeating the
    expression, which keeps the parse one compact expression: the optimizer
    may push a filter on its result below other operators without copying
    the tokenisation dozens of times."""
    return F.transform(F.array(value), body)[0]


def _unquote(raw: Column) -> Column:
    body = F.regexp_replace(F.regexp_replace(raw, r'^"|"\z', ""), '""', '"')
    return F.when(raw.startswith('"'), body).when(raw == "", F.lit(None)).otherwise(raw)


def _record(text: Column, values: Column) -> Column:
    """The parse result of one line: ``reason`` (NULL when well-formed) and
    the 14 typed fields (NULL when malformed)."""
    typed, checks = [], []
    for i, (name, dtype) in enumerate(VEHICLES.columns):
        s = values[i]
        if name in REQUIRED:
            checks.append((s.isNull() | (s == ""), f"missing_{name}"))
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            v = s.try_cast(dtype)
            checks.append((s.isNotNull() & (~s.rlike(INTEGER) | v.isNull()), f"bad_integer:{name}"))
        elif isinstance(dtype, T.DateType):
            v = F.try_to_date(s, "yyyy-MM-dd")
            checks.append((s.isNotNull() & (~s.rlike(ISO_DATE) | v.isNull()), "bad_date"))
        else:
            v = s
        typed.append((name, v))
    quotes = F.length(text) - F.length(F.regexp_replace(text, '"', ""))

    def by_count(n: Column) -> Column:
        reason = (
            F.when(quotes % 2 == 1, F.lit("unbalanced_quote"))
            .when(n != N_FIELDS, F.concat(F.lit("field_count:"), n.cast("string")))
            .when(~text.rlike(WELL_FORMED), F.lit("bad_quoting"))
        )
        for cond, label in checks:
            reason = reason.when(cond, F.lit(label))
        return reason

    outside = F.regexp_replace(text, QUOTED, "")
    reason = let(F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1, by_count)
    return let(reason, lambda r: F.struct(
        r.alias("reason"), *[F.when(r.isNull(), v).alias(name) for name, v in typed]
    ))


def parse_text(line: Column) -> Column:
    """Parse one raw line into a struct of ``reason`` and the typed fields."""
    def on_text(text: Column) -> Column:
        raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({FIELD})"), 1)
        return let(F.transform(raw, _unquote), lambda values: _record(text, values))

    return let(F.regexp_replace(line, r"\r\z", ""), on_text)


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse every data line (``line_no > 1``).

    Returns ``feed_file, line_no, line``, the 14 typed registry columns (NULL
    when malformed) and ``reason``: NULL for a well-formed line, otherwise the
    first failed check (``unbalanced_quote``, ``field_count:<n>``,
    ``bad_quoting``, ``missing_<column>``, ``bad_integer:<column>``,
    ``bad_date``)."""
    parsed = feed.where(F.col("line_no") > 1).select(
        *FEED_KEYS, "line", parse_text(F.col("line")).alias("__p")
    )
    return parsed.select(
        *FEED_KEYS, "line", *[F.col(f"__p.{c}").alias(c) for c in VEHICLE_COLUMNS], F.col("__p.reason").alias("reason")
    )


def well_formed(feed: DataFrame) -> DataFrame:
    """Typed registry rows of the well-formed data lines, with
    ``feed_file, line_no`` in front."""
    return parse_lines(feed).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def malformed(feed: DataFrame) -> DataFrame:
    """The quarantine: ``feed_file, line_no, line, reason`` of malformed data lines."""
    return parse_lines(feed).where(F.col("reason").isNotNull()).select(*FEED_KEYS, "line", "reason")


def file_summary(feed: DataFrame) -> DataFrame:
    """Per feed file: data lines, malformed lines, whether the whole file would
    load, and the registration date range of its well-formed lines."""
    parsed = feed.select(
        "feed_file", F.when(F.col("line_no") > 1, parse_text(F.col("line"))).alias("p")
    )
    malformed_lines = F.count_if(F.col("p.reason").isNotNull())
    return parsed.groupBy("feed_file").agg(
        F.count("p").alias("n_data_lines"),
        malformed_lines.alias("n_malformed"),
        (malformed_lines == 0).alias("accepted"),
        F.min("p.registration_date").alias("min_reg_date"),
        F.max("p.registration_date").alias("max_reg_date"),
    )
