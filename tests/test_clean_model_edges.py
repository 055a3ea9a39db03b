"""Boundary rules of the clean order model on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tiffin.operators.history import with_next_date
from tiffin.settings import RAW_LOAD_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_LOAD_COLUMNS[:-1]) + ", loaded_at timestamp_ntz"
T0 = dt.datetime(2026, 7, 1, 2, 0)

# Made-up raw order rows covering the parsing, dedup and labelling boundaries.
EDGE_ROWS = [
    ("A1", "2026-01-01", "C1", "Zone A", "Nina's Diner", "₹100", "45"),
    ("A1", "2026-01-01", "C1", "Zone A", "Nina's Diner", "₹100", "45"),
    ("A2", "31/01/2026", "C1", "zone a ", "ninas diner ", "200.00", "46 min"),
    ("A3", "Mar 03 2026", "C1", "ZONE A", "NINAS DINER", None, None),
    (None, "2026-03-10", "C1", "Zone A", "Harbor Grill", "50", "20"),
    ("A4", "2026-05-31", "C2", "Zone B", "Harbor Grill", "300", "30"),
    ("A5", "01/06/2026", "C2", "Zone B", "Nina's Diner - Central", "150", "60"),
    ("A6", "2026-06-01", "C2", "Zone B", "Harbor Grill", "1,200", "30"),
    ("A7", "2026-02-02", "C3", "Zone B", "Harbor Grill", "80", "12"),
    ("A8", "02/02/2026", "C3", "Zone B", "Harbor Grill", "90", "12"),
    ("A9", "31/02/2026", "C3", "Zone B", "Harbor Grill", "70", "50"),
    ("B1", "2026-04-01", "C4", "Zone B", None, "60", "20"),
    ("B2", " 2026-04-01", None, "Zone C", "Harbor Grill", "60", "27.5"),
    ("B3", "3/4/26", None, "Zone C", "Harbor Grill", "60", "44.5 min"),
]

ALIASES = [
    ("nina's diner", "Nina's Diner"),
    ("ninas diner", "Nina's Diner"),
    ("nina's diner - central", "Nina's Diner"),
]

EXPECTED = {
    # order_id: (order_date, amount, minutes, is_late, label, restaurant)
    "A1": (dt.date(2026, 1, 1), 100.0, 45, 0, 1, "Nina's Diner"),
    "A2": (dt.date(2026, 1, 31), 200.0, 46, 1, 0, "Nina's Diner"),
    "A3": (dt.date(2026, 3, 3), None, None, 0, 0, "Nina's Diner"),
    "A4": (dt.date(2026, 5, 31), 300.0, 30, 0, 1, "Harbor Grill"),
    "A5": (dt.date(2026, 6, 1), 150.0, 60, 1, None, "Nina's Diner"),
    "A6": (dt.date(2026, 6, 1), None, 30, 0, None, "Harbor Grill"),
    "A7": (dt.date(2026, 2, 2), 80.0, 12, 0, 1, "Harbor Grill"),
    "A8": (dt.date(2026, 2, 2), 90.0, 12, 0, 0, "Harbor Grill"),
    "A9": (None, 70.0, 50, 1, 0, "Harbor Grill"),
    "B2": (dt.date(2026, 4, 1), 60.0, 28, 0, 0, "Harbor Grill"),
    "B3": (None, 60.0, 45, 0, 0, "Harbor Grill"),
}


@pytest.fixture(scope="module")
def edge_raw(spark):
    rows = [r + ("f1.csv", T0 + dt.timedelta(minutes=i)) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _brute_next(rows):
    """Next date per row by sorting each entity's rows in Python."""
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r[0], []).append(r)
    out = {}
    for items in by_entity.values():
        items.sort(key=lambda r: (r[1] is None, r[1] or dt.date.min, r[2], r[3]))
        for i, r in enumerate(items):
            out[r[3]] = items[i + 1][1] if i + 1 < len(items) else None
    return out


def test_next_date_equals_a_full_sort_per_entity(spark):
    rnd = random.Random(11)
    customers = ["GUEST", "C1", "C2", None, ""]
    dates = [dt.date(2026, 1, d) for d in (1, 2, 2, 5, 30)] + [None]
    rows = [
        (rnd.choice(customers), rnd.choice(dates), f"O{rnd.randint(1, 40)}", i)
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "customer string, d date, id string, seq int")
    got = {
        r.seq: r.next_date
        for r in with_next_date(df, ["customer"], "d", "id", tiebreak=["seq"]).collect()
    }
    assert got == _brute_next(rows)


def test_parse_fields_keep_tabs_and_reject_two_digit_years(spark):
    from tiffin.functions.parsing import parse_amount, parse_date, parse_minutes

    df = spark.createDataFrame(
        [("\t2026-01-05", "12d", "27.5"), ("3/4/26", "₹1,234", "1e1 min"), ("jan 5 2026", " 340 ", "x")],
        "d string, a string, m string",
    )
    got = df.select(parse_date("d"), parse_amount("a"), parse_minutes("m")).collect()
    assert [tuple(r) for r in got] == [
        (None, None, 28),
        (None, None, 10),
        (dt.date(2026, 1, 5), 340.0, None),
    ]


def test_next_date_with_one_customer_holding_a_third_of_all_rows(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            # The hot customer: a third of all rows, most of them on one day.
            day = dt.date(2026, 1, 10) if rnd.random() < 0.8 else dt.date(2026, 1, rnd.randint(1, 28))
            rows.append(("HOT", day, f"O{rnd.randint(1, 500)}", i))
        else:
            rows.append((f"C{rnd.randint(1, 300)}", rnd.choice([dt.date(2026, 1, rnd.randint(1, 28)), None]), f"O{i}", i))
    df = spark.createDataFrame(rows, "customer string, d date, id string, seq int")
    out = with_next_date(df, ["customer"], "d", "id", tiebreak=["seq"])
    got = {r.seq: r.next_date for r in out.collect()}
    assert got == _brute_next(rows)
    per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < len(rows)
