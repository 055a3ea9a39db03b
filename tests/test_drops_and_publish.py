"""Delivered CSV files, CSV round trips and the checked publish."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tiffin.operators.checks import TEST_COLUMNS
from tiffin.plans import publish
from tiffin.settings import CSV_HEADER, RAW_TEXT_COLUMNS
from tiffin.sources import csvfiles

T0 = dt.datetime(2026, 7, 2, 9, 0)
STD = ",".join(CSV_HEADER)

# Made-up delivered files covering byte-order marks, CRLF, quoting and broken lines.
FILES = [
    (1, "a.csv", "﻿" + STD + "\r\nO1,2026-06-01,C1,Old Mill ,\"Rice, Spice & Co\",₹10,27\r\nO2,,C2,x,\"The \"\"Good\"\" Fork\",,\r\n"),
    (2, "b.csv", "Customer,Order ID,Order Date,Area,Restaurant Name,Amount,Delivery Time,Coupon\nC3,O3,01/06/2026,\tArea,Name,5,6,X1\nC4,O4,short\n"),
    (5, "e.csv", "ORDER ID,order date,Customer,Area,Restaurant  Name,Amount,Delivery Time\nO7,2026-06-03,C7,A,B,1,2\n"),
    (3, "c.csv", STD + "\nO5,2026-06-02,C5,A,B,1,2\nO6,2026-06-02,C6,A,\"cut off"),
    (4, "d.csv", STD),
]


@pytest.fixture(scope="module")
def drops(spark):
    rows = [(i, n, T0, c) for i, n, c in FILES]
    return spark.createDataFrame(rows, "drop_id long, file_name string, received_at timestamp_ntz, content string")


def _python_lines(content):
    text = content[1:] if content.startswith("﻿") else content
    parts = [p[:-1] if p.endswith("\r") else p for p in text.split("\n")]
    if parts and parts[-1] == "":
        parts = parts[:-1]
    header = next(csv.reader([parts[0]]))
    out = {}
    for i, line in enumerate(parts[1:], start=1):
        if line.count('"') % 2:
            continue
        fields = next(csv.reader([line]))
        if len(fields) != len(header):
            continue
        mapped = ["raw_" + h.lower().replace(" ", "_") for h in header]
        out[i] = tuple(
            (fields[mapped.index(c)] or None) if c in mapped else None for c in RAW_TEXT_COLUMNS
        )
    return out


def test_csv_round_trip_keeps_spaces_nulls_and_unicode(spark, scratch_dir):
    # Made-up raw text values with outer spaces, tabs, no-break spaces and quotes.
    rows = [
        ("a ", " b", "\tc", "d ", 'Say "hi", ok', None, ""),
        (None, "é", "ß", "naïve", "x,y", "₹1,234", "  "),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS))
    path = f"{scratch_dir}/round_trip"
    csvfiles.write_text_csv(df, path)
    back = csvfiles.read_text_csv(spark, path, list(RAW_TEXT_COLUMNS))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_files_have_a_limited_number_of_rows(spark, scratch_dir):
    rows = spark.range(0, 10, 1, 1).select(*(F.col("id").cast("string").alias(c) for c in RAW_TEXT_COLUMNS))
    path = f"{scratch_dir}/small_files"
    csvfiles.write_text_csv(rows, path, rows_per_file=4)
    back = csvfiles.read_text_csv(spark, path, list(RAW_TEXT_COLUMNS), multiline=True)
    assert len(back.inputFiles()) == 3
    assert as_bag(back.collect()) == as_bag(rows.collect())


def _clean(spark, area_b="B"):
    # A made-up two-order clean model.
    return spark.createDataFrame(
        [("O1", dt.date(2026, 1, 1), "A"), ("O2", dt.date(2026, 1, 2), area_b)],
        "order_id string, order_date date, area string",
    )


def test_publish_writes_only_when_tests_pass(spark, scratch_dir):
    target = f"{scratch_dir}/published"
    ok = publish.publish_checked(_clean(spark), 2, target)
    assert ok.published and ok.tests == {c: 0 for c in TEST_COLUMNS}
    again = publish.publish_checked(_clean(spark, 'C'), 2, target)  # replaces the model
    assert again.published and as_bag(spark.read.parquet(target).collect()) == as_bag(_clean(spark, 'C').collect())
    before = sorted(os.listdir(target)), len(os.listdir(scratch_dir))
    bad = publish.publish_checked(_clean(spark), 3, target)
    assert not bad.published and bad.tests["test_unexpected_areas"] == -1
    assert (sorted(os.listdir(target)), len(os.listdir(scratch_dir))) == before
    assert not publish.publish_checked(_clean(spark), 3, target, stored=True).published
    with pytest.raises(publish.PublishRefused):
        bad.raise_if_refused()
    assert bad.summary(spark).first().published is False


def test_month_publish_replaces_only_written_months(spark, scratch_dir):
    target = f"{scratch_dir}/by_month"
    # Made-up clean orders in two months and one undated.
    first = spark.createDataFrame([("O1", "2026-01"), ("O2", "2026-02"), ("O3", None)], "order_id string, order_month string")
    publish.write_by_month(first, target)
    second = spark.createDataFrame([("O4", "2026-02")], "order_id string, order_month string")
    publish.write_by_month(second, target)
    got = {r.order_month: r.rows for r in publish.rows_per_partition(spark, target).collect()}
    assert got == {"2026-01": 1, "2026-02": 1, None: 1}


def test_csv_round_trip_with_line_breaks_when_asked(spark, scratch_dir):
    # Made-up values holding line breaks.
    rows = [("a\nb", "x"), ("c", "d\r\ne")]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    path = f"{scratch_dir}/round_trip_lines"
    csvfiles.write_text_csv(df, path)
    back = csvfiles.read_text_csv(spark, path, ["c1", "c2"], multiline=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
