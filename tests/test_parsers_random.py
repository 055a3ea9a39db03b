"""Parsers against an independent Python reading of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import random
import re

from tiffin.functions.parsing import parse_amount, parse_date, parse_minutes

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t)
    parts = None
    if m:
        parts = (int(m[1]), int(m[2]), int(m[3]))
    elif m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t):
        parts = (int(m[3]), int(m[2]), int(m[1]))
    elif m := re.fullmatch(r"([A-Za-z]{3}) (\d{1,2}) (\d{4})", t):
        names = [n.lower() for n in MONTHS]
        if m[1].lower() in names:
            parts = (int(m[3]), names.index(m[1].lower()) + 1, int(m[2]))
    if parts is None:
        return None
    try:
        return dt.date(*parts)
    except ValueError:
        return None


def _py_number(t):
    if t is None or not re.fullmatch(r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *", t):
        return None
    return float(t)


def _py_minutes(text):
    if text is None:
        return None
    x = _py_number(text.replace("min", "").strip(" "))
    if x is None:
        return None
    r = int(abs(x) + 0.5) * (1 if x >= 0 else -1)
    return r if abs(r) <= 2**31 - 1 else None


def _random_dates(rnd, n):
    out = []
    for _ in range(n):
        y, mo, d = rnd.choice([2024, 2025, 2026, 1999, 0, 12026, 26]), rnd.randint(0, 13), rnd.randint(0, 32)
        form = rnd.randrange(6)
        if form == 0:
            s = f"{y:04d}-{mo:0{rnd.choice([1, 2])}d}-{d:0{rnd.choice([1, 2])}d}"
        elif form == 1:
            s = f"{d:0{rnd.choice([1, 2])}d}/{mo:0{rnd.choice([1, 2])}d}/{y}"
        elif form == 2:
            name = rnd.choice(MONTHS + ["Sept", "jan", "DEC", "Foo"])
            s = f"{name} {d:02d} {y}"
        elif form == 3:
            s = rnd.choice(["yesterday", "", "2025/11/03", "3/4/26", "\t2026-01-05", "2026-01-05T10:00"])
        else:
            s = f"{y}-{mo}-{d}"
        out.append(rnd.choice(["", " ", "  "]) + s + rnd.choice(["", " "]))
    return out


def _random_numbers(rnd, n):
    pieces = ["340", "340.00", "₹340", "1,234", "12d", "NaN", "1e2", "27.5", "-27.5", "28.49", ".5", "5.", "", " 7 ", "0x10", "+3"]
    return [rnd.choice(pieces) + rnd.choice(["", " min", "min", "₹"]) for _ in range(n)]


def test_parsers_agree_with_python_on_generated_text(spark):
    rnd = random.Random(2026)
    dates = _random_dates(rnd, 1500) + [None]
    nums = _random_numbers(rnd, 1500) + [None]
    rows = list(zip(dates, nums))
    df = spark.createDataFrame(rows, "d string, a string")
    got = df.select(
        "d", "a", parse_date("d").alias("pd"), parse_amount("a").alias("pa"), parse_minutes("a").alias("pm")
    ).collect()
    for r in got:
        assert r.pd == _py_date(r.d), r.d
        want_amount = _py_number(r.a.replace("₹", "")) if r.a is not None else None
        assert r.pa == want_amount, r.a
        assert r.pm == _py_minutes(r.a), r.a
