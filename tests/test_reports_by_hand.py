"""Reports over a few hand-written loads with results worked out by hand. All orders are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import as_bag
from tiffin.jobs import orders as J

LOADS = [
    # id, date, customer, area, restaurant, amount, minutes
    ("O1", "2026-01-05", "C1", "north", "Cafe A", "₹100", "50"),
    ("O1", "2026-01-05", "C1", "north", "Cafe A", "₹999", "50"),  # loaded again later: ignored
    ("O2", "20/01/2026", "C1", "NORTH ", "cafe a ", "200.00", "40 min"),
    ("O3", "Feb 10 2026", "C2", "South", "Dosa B", "1000", None),
    ("O4", "2026-02-11", "C2", None, "Dosa B", None, "46"),
    ("O5", "2026-06-15", "C3", "South", "Dosa B", "50", "45"),  # too new for a label
    (None, "2026-01-06", "C4", "North", "Cafe A", "10", "10"),
    ("O6", "2026-02-12", "C5", "north", None, "10", "10"),
]


@pytest.fixture(scope="module")
def base(spark, scratch_dir):
    folder = f"{scratch_dir}/hand"
    rows = [(*r, "f.csv", dt.datetime(2026, 7, 1, 0, i)) for i, r in enumerate(LOADS)]
    kind = ", ".join(f"raw_{c} string" for c in "order_id order_date customer area restaurant_name amount delivery_time".split())
    spark.createDataFrame(rows, f"{kind}, source_file string, loaded_at timestamp").write.parquet(f"{folder}/order_loads.parquet")
    spark.createDataFrame([("cafe a", "CAFE A")], "alias_key string, golden_name string").write.parquet(f"{folder}/name_aliases.parquet")
    return folder


EXPECTED = {
    "reorder_rate_by_month": [("2026-01", 50.0), ("2026-02", 50.0)],
    "reorder_rate_by_lateness": [("Late (over 45 min)", 2, 50.0), ("On time", 2, 50.0)],
    "lateness_by_area": [(None, 46.0, 100.0), ("NORTH", 45.0, 50.0), ("SOUTH", 45.0, 0.0)],
    "most_late_areas": [("NORTH", 1), (None, 1), ("SOUTH", 0)],
    "top_restaurants": [("Dosa B", 3, 1050.0), ("CAFE A", 2, 300.0)],
    "revenue_by_golden_name": [("CAFE A", 4, 1309.0), ("Dosa B", 3, 1050.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, base, name):
    assert as_bag(getattr(J, name)(spark, base).collect()) == as_bag(EXPECTED[name])


def test_ids_that_differ_by_a_space_are_two_orders(spark, scratch_dir):
    folder = f"{scratch_dir}/tied"
    rows = [(i, d, "C1", "N", "R", "1", "1", "f", dt.datetime(2026, 7, 1)) for i, d in (("X", "2026-01-01"), ("X ", "2026-01-01"), ("Y", "2026-01-20"))]
    kind = ", ".join(f"raw_{c} string" for c in "order_id order_date customer area restaurant_name amount delivery_time".split())
    spark.createDataFrame(rows, f"{kind}, source_file string, loaded_at timestamp").write.parquet(f"{folder}/order_loads.parquet")
    spark.createDataFrame([], "alias_key string, golden_name string").write.parquet(f"{folder}/name_aliases.parquet")
    got = sorted(str(r.next_order_date) for r in J.next_order_per_customer(spark, folder).collect())
    assert got == ["2026-01-01", "2026-01-20", "None"]
