"""Read the raw text forms of dates, money, minutes and areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.settings import DEFAULT_CONFIG

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent, optional outer spaces. Rejects '1,234', '12d', 'NaN'.
PLAIN_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"

_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove outer space characters only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    The value is scaled first so the half is judged on the double itself
    (``1.005`` rounds to ``1.0`` at two places), as most SQL engines do.
    """
    x = _col(c)
    if digits == 0:
        return F.round(x)
    scale = float(10**digits)
    return F.round(x * F.lit(scale)) / F.lit(scale)


# English month abbreviations in calendar order.
_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Fast readers for the common formats: the text's shape, and how to rewrite
# it as year-month-day text, which Spark's date cast reads (and validates
# against the calendar) without pattern parsing.
_FAST_FORMATS = {
    "yyyy-M-d": (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", None),
    "d/M/yyyy": (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1"),
    "MMM d yyyy": (r"^([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{4})$", "month-name"),
}


def _fast_date(t: Column, shape: str, rewrite: str | None) -> Column:
    if rewrite is None:
        ymd = t
    elif rewrite == "month-name":
        names = F.array(*[F.lit(n) for n in _MONTHS])
        month = F.array_position(names, F.lower(F.substring(t, 1, 3)))
        ymd = F.concat(
            F.regexp_replace(t, shape, "$3-"), month.cast("string"), F.regexp_replace(t, shape, "-$2")
        )
    else:
        ymd = F.regexp_replace(t, shape, rewrite)
    d = ymd.try_cast("date")
    # Year 0000 is not a calendar year; the cast would accept it.
    return F.when(t.rlike(shape) & (F.year(d) >= 1), d)


def parse_date(
    c: Column | str, formats: Sequence[str] = DEFAULT_CONFIG.date_formats
) -> Column:
    """First format that reads the space-trimmed text as a date, else NULL.

    Default formats: year-month-day, day/month/year, 'Jan 05 2026' (month
    names in any case). Four-digit years and one- or two-digit days and
    months; impossible dates such as 31/02/2026 give NULL. The default
    formats are read by shape and arithmetic, which is several times faster
    than pattern parsing; any other format falls back to ``try_to_date``.
    """
    t = strip_spaces(c)
    tries = []
    for fmt in formats:
        fast = _FAST_FORMATS.get(fmt)
        tries.append(_fast_date(t, *fast) if fast else F.try_to_date(t, fmt))
    return F.coalesce(*tries)


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain number, else NULL."""
    x = _col(c)
    return F.when(x.rlike(PLAIN_NUMBER), x.try_cast("double"))


def parse_amount(c: Column | str, sign: str = DEFAULT_CONFIG.currency_sign) -> Column:
    """Money text without every currency sign, as a double; NULL if unreadable."""
    return parse_number(F.replace(_col(c), F.lit(sign), F.lit("")))


def parse_minutes(c: Column | str, unit: str = DEFAULT_CONFIG.minutes_unit) -> Column:
    """Duration text without the unit, trimmed, rounded half away to an integer."""
    x = parse_number(strip_spaces(F.replace(_col(c), F.lit(unit), F.lit(""))))
    r = F.round(x)
    return F.when(F.abs(r) <= F.lit(_INT_MAX), r.cast("int"))


def normalize_area(c: Column | str) -> Column:
    """Collapse case and padding variants of an area: trim spaces, upper-case."""
    return F.upper(strip_spaces(c))


def flag_over(c: Column | str, threshold: int = DEFAULT_CONFIG.late_over_minutes) -> Column:
    """1 when strictly above the threshold, else 0 (unknown counts as 0)."""
    return F.when(_col(c) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def format_month(c: Column | str) -> Column:
    """Date to 'yyyy-MM' text; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")
