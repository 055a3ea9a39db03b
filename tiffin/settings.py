"""Defaults shared by the order model, its reports and its jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Raw order columns as stored, in CSV header order.
RAW_TEXT_COLUMNS = (
    "raw_order_id",
    "raw_order_date",
    "raw_customer",
    "raw_area",
    "raw_restaurant_name",
    "raw_amount",
    "raw_delivery_time",
)
RAW_LOAD_COLUMNS = RAW_TEXT_COLUMNS + ("source_file", "loaded_at")

# CSV header names of the seven raw columns, in the standard order.
CSV_HEADER = (
    "Order ID",
    "Order Date",
    "Customer",
    "Area",
    "Restaurant Name",
    "Amount",
    "Delivery Time",
)

# Labels of the two delivery groups in the lateness reports.
LATE_LABEL = "Late (over 45 min)"
ON_TIME_LABEL = "On time"


@dataclass(frozen=True)
class ModelConfig:
    """Business rules of the clean order model.

    cutoff: orders dated after it are too recent to label (NULL label).
    horizon_days: a next order at most this many days later is a reorder.
    late_over_minutes: deliveries strictly slower than this are late.
    currency_sign / minutes_unit: text removed before numbers are read.
    """

    cutoff: _dt.date = _dt.date(2026, 5, 31)
    horizon_days: int = 30
    late_over_minutes: int = 45
    currency_sign: str = "₹"
    minutes_unit: str = "min"
    date_formats: tuple[str, ...] = field(
        default=("yyyy-M-d", "d/M/yyyy", "MMM d yyyy")
    )


DEFAULT_CONFIG = ModelConfig()
