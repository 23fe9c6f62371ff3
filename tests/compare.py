"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import datetime as dt
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, duck_cols):
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols], (
        spark_df.columns, duck_cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
