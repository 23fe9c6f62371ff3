"""Round trip of the feed parser: typed rows written as CSV lines (quoting
fields that hold commas, quotes or outer spaces, doubling inner quotes,
leaving NULLs empty) parse back to the same values. The rows are generated
here and are not real registrations."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carwash.schema import VEHICLE_COLUMNS
from carwash.sources import feed

HEADER = ",".join(VEHICLE_COLUMNS)

ids = st.integers(-(2 ** 40), 2 ** 40)
ints = st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1))
plates = st.one_of(st.none(), st.text(alphabet='AB1 ,"Ñ.-', min_size=1, max_size=10))
row = st.tuples(
    ids, st.one_of(st.none(), ids), st.one_of(st.none(), ids), st.one_of(st.none(), ids),
    st.one_of(st.none(), ids), st.one_of(st.none(), ids),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)),
    plates,
    st.one_of(st.none(), ids), st.one_of(st.none(), ids), st.one_of(st.none(), ids),
    ints, ints, ints,
)


def csv_field(value) -> str:
    if value is None:
        return ""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    if any(ch in text for ch in ',"') or text != text.strip() or text == "":
        return '"' + text.replace('"', '""') + '"'
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30))
def test_written_rows_parse_back_unchanged(spark, rows):
    lines = [("f.csv", 1, HEADER)] + [
        ("f.csv", i + 2, ",".join(csv_field(v) for v in r)) for i, r in enumerate(rows)
    ]
    df = spark.createDataFrame(lines, "feed_file string, line_no int, line string")
    got = feed.parse_lines(df).orderBy("line_no").collect()
    assert [g["reason"] for g in got] == [None] * len(rows)
    assert [tuple(g[c] for c in VEHICLE_COLUMNS) for g in got] == [tuple(r) for r in rows]
