"""Feed parsing, loading whole files exactly once, and typed CSV loads.

All feed lines and CSV rows here are made up for the tests."""

import datetime as dt
import os
import tempfile
import time

import pytest

from carwash.plans import loading
from carwash.plans.loading import append_feed
from carwash.plans.repairs import clean_registry
from carwash.schema import VEHICLES
from carwash.sources import feed
from carwash.sources.csv import define_tables, load_csv

HEADER = ",".join(VEHICLES.column_names)
GOOD = "1,2,3,4,5,6,2025-01-02,AB123,1,1,1,2024,1500,4"

LINES = [
    # line, expected reason (None = well-formed)
    (GOOD, None),
    ('1,2,3,4,5,6,2025-01-02,"A,""B",1,1,1,2024,1500,4', None),
    ("1,2,3,4,5,6,2025-01-02, AB ,1,1,1,,1500,4\r", None),
    ("1,2,3,4,5,6,2025-01-02,AB,1,1,1,2024,1500", "field_count:13"),
    ("1,2,3,4,5,6,2025-01-02,AB,1,1,1,2024,1500,4,x", "field_count:15"),
    ("1,2,3,4,5,6,2025-02-30,AB,1,1,1,2024,1500,4", "bad_date"),
    ("1,2,3,4,5,6,02/01/2025,AB,1,1,1,2024,1500,4", "bad_date"),
    ('1,2,3,4,5,6,2025-01-02,"AB,1,1,1,2024,1500,4', "unbalanced_quote"),
    (",2,3,4,5,6,2025-01-02,AB,1,1,1,2024,1500,4", "missing_vehicle_id"),
    ("1,2,3,4,5,6,,AB,1,1,1,2024,1500,4", "missing_registration_date"),
    ("1,2,3,4,5,6,2025-01-02,AB,1,1,1,MMXX,1500,4", "bad_integer:model_year"),
    ("1,2,3,4,5,6,2025-01-02,AB,1,1,1,99999999999,1500,4", "bad_integer:model_year"),
    ("1,2,3,4,5,6,2025-01-02,AB,1,1,1, 2024,1500,4", "bad_integer:model_year"),
    ("1,2,3,4,5,6,2025-01-02,AB,1,1,1,2024\r,1500,4", "bad_integer:model_year"),
    ("1,2,3,4,5,6,2025-01-02,AB,1,1,1,2024,1500,4\r\r", "bad_integer:num_doors"),
    ('1,2,3,4,5,6,2025-01-02,"' + 25_000 * 'x""' + '",1,1,1,2024,1500,4', None),
    (40_000 * ",", "field_count:40001"),
]


def feed_df(spark, files):
    rows = []
    for name, lines in files.items():
        rows.append((name, 1, HEADER))
        rows.extend((name, i + 2, line) for i, line in enumerate(lines))
    return spark.createDataFrame(rows, "feed_file string, line_no int, line string")


def test_parse_reasons(spark):
    df = feed_df(spark, {"f.csv": [line for line, _ in LINES]})
    got = feed.parse_lines(df).orderBy("line_no").collect()
    assert [r["reason"] for r in got] == [reason for _, reason in LINES]
    quoted = got[1]
    assert quoted["plate_number"] == 'A,"B'
    spaced = got[2]
    assert spaced["plate_number"] == " AB " and spaced["model_year"] is None
    assert got[0]["registration_date"] == dt.date(2025, 1, 2) and got[0]["vehicle_id"] == 1


def test_file_summary_accepts_only_clean_files(spark):
    df = feed_df(spark, {"a.csv": [GOOD, GOOD], "b.csv": [GOOD, LINES[3][0]], "c.csv": []})
    got = {r["feed_file"]: r for r in feed.file_summary(df).collect()}
    assert (got["a.csv"]["n_data_lines"], got["a.csv"]["accepted"]) == (2, True)
    assert (got["b.csv"]["n_malformed"], got["b.csv"]["accepted"]) == (1, False)
    assert (got["c.csv"]["n_data_lines"], got["c.csv"]["accepted"], got["c.csv"]["min_reg_date"]) == (0, True, None)


def test_append_feed_loads_whole_files_once(spark):
    target = tempfile.mkdtemp(prefix="carwash-feed-")
    df = feed_df(spark, {"a.csv": [GOOD, GOOD], "b.csv": [GOOD, LINES[3][0]]})
    first = append_feed(df, target).count()
    again = append_feed(df, target)
    assert first == 2 and again.count() == 2
    assert [r[0] for r in again.select("feed_file").distinct().collect()] == ["a.csv"]
    rejected = spark.read.parquet(f"{target}/rejected_files").collect()
    assert [r["feed_file"] for r in rejected] == ["b.csv"]
    ledger = spark.read.parquet(f"{target}/loaded_files").collect()
    assert [(r["feed_file"], r["n_rows"]) for r in ledger] == [("a.csv", 2)]
    more = feed_df(spark, {"a.csv": [GOOD, GOOD], "c.csv": [GOOD]})
    after = append_feed(more, target)
    got = {r["feed_file"]: r["count"] for r in after.groupBy("feed_file").count().collect()}
    assert got == {"a.csv": 2, "c.csv": 1}


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_load_keeps_strings_and_fails_whole_on_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="carwash-csv-")
    db = "carwash_csv_test"
    define_tables(spark, db, os.path.join(folder, "warehouse"), {"vehicles": VEHICLES})
    good = write_text(os.path.join(folder, "good.csv"),
                      HEADER + "\n" + '7,1,1,1,2,2,2020-05-01," Ñú ""x"", y ",1,1,1,2020,1600,4\n'
                      + "8,1,1,1,2,2,2020-05-01,,1,1,1,2020,1600,\n")
    load_csv(spark, good, VEHICLES, f"{db}.vehicles")
    rows = {r["vehicle_id"]: r for r in spark.read.table(f"{db}.vehicles").collect()}
    assert rows[7]["plate_number"] == ' Ñú "x", y '
    assert rows[8]["plate_number"] is None and rows[8]["num_doors"] is None
    short = write_text(os.path.join(folder, "short.csv"), HEADER + "\n" + "9,1,1,1,2,2,2020-05-01,A,1,1,1,2020,1600\n")
    with pytest.raises(Exception):
        load_csv(spark, short, VEHICLES, f"{db}.vehicles")
    text = write_text(os.path.join(folder, "text.csv"), HEADER + "\n" + "x,1,1,1,2,2,2020-05-01,A,1,1,1,2020,1600,4\n")
    with pytest.raises(Exception):
        load_csv(spark, text, VEHICLES, f"{db}.vehicles")
    assert spark.read.table(f"{db}.vehicles").count() == 2


def test_cleaning_new_rows_twice_appends_each_row_once(spark, sf0001):
    from carwash.plans.loading import clean_new_registrations

    out = tempfile.mkdtemp(prefix="carwash-new-")
    first = clean_new_registrations(spark, sf0001, out_dir=out)
    n = first.count()
    again = clean_new_registrations(spark, sf0001, out_dir=out)
    assert n > 0 and again.count() == n
    assert again.select("feed_file", "line_no").distinct().count() == n


def test_long_junk_lines_take_linear_time(spark):
    df = feed_df(spark, {"f.csv": [40_000 * ","] * 20}).coalesce(1)
    feed.parse_lines(df).count()
    start = time.perf_counter()
    assert feed.malformed(df).count() == 20
    assert time.perf_counter() - start < 10


def test_file_names_stay_text(spark):
    target = tempfile.mkdtemp(prefix="carwash-feed-")
    append_feed(feed_df(spark, {"0123": [GOOD]}), target)
    append_feed(feed_df(spark, {"0123": [GOOD], "00123": [GOOD, GOOD]}), target)
    table = append_feed(feed_df(spark, {"a.csv": [GOOD]}), target)
    counts = {r["feed_file"]: r["count"] for r in table.groupBy("feed_file").count().collect()}
    assert counts == {"0123": 1, "00123": 2, "a.csv": 1}


@pytest.mark.parametrize("lines", [[], ["junk"]])
def test_a_feed_without_acceptable_rows_loads_nothing(spark, sf0001, lines):
    folder = tempfile.mkdtemp(prefix="carwash-registry-")
    for name in os.listdir(sf0001):
        if name != "vehicle_feed.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    feed_df(spark, {"only.csv": lines}).write.parquet(f"{folder}/vehicle_feed.parquet")
    n = spark.read.parquet(f"{sf0001}/vehicles.parquet").count()
    assert loading.load_vehicle_feed(spark, folder).count() == n
    assert loading.parse_vehicle_feed(spark, folder).count() == 0
    assert loading.clean_new_registrations(spark, folder).count() == 0


def test_old_and_new_cleaned_rows_share_a_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="carwash-clean-")
    old = clean_registry(spark, sf0001, out_dir=out).count()
    new = loading.clean_new_registrations(spark, sf0001, out_dir=out).count()
    assert new > 0 and spark.read.parquet(f"{out}/vehicles_clean").count() == old + new
    assert clean_registry(spark, sf0001, out_dir=out).count() == old
    assert spark.read.parquet(f"{out}/vehicles_clean").count() == old + new
