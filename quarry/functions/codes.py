"""Parsing and validating raw coded values: e-mail, country, tier, money, dates, service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

# Account tiers, lowest first.
TIERS = ["bronze", "silver", "gold"]
# Service levels of the carrier, slowest first.
SERVICES = ["economy", "standard", "express"]
# Accepted spellings of a calendar day in raw files.
DAY_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
]


def clean_email(col: Column) -> Column:
    """Lower case; null unless exactly one '@' with text on both sides and no white space."""
    e = F.lower(strip_ws(col))
    return F.when(e.rlike(r"^[^@\s]+@[^@\s]+$"), e)


def clean_country(col: Column) -> Column:
    """Two-letter upper-case code, else null."""
    c = F.upper(strip_ws(col))
    return F.when(c.rlike(r"^[A-Z]{2}$"), c)


def clean_tier(col: Column) -> Column:
    t = F.lower(strip_ws(col))
    return F.when(t.isin(*TIERS), t)


def clean_service(col: Column) -> Column:
    """Trimmed lower case, null unless a known service level."""
    s = F.lower(strip_ws(col))
    return F.when(s.isin(*SERVICES), s)


def trim_lower(col: Column) -> Column:
    return F.lower(strip_ws(col))


def trim_upper(col: Column) -> Column:
    return F.upper(strip_ws(col))


def parse_day(col: Column) -> Column:
    """A date written as YYYY-MM-DD, DD/MM/YYYY or YYYY/MM/DD; null if none fits or the
    day does not exist."""
    s = strip_ws(col)
    out = F.lit(None).cast("date")
    for pattern, fmt in reversed(DAY_FORMATS):
        out = F.when(s.rlike(pattern), F.try_to_date(s, fmt)).otherwise(out)
    return out


def parse_amount(col: Column, precision: int = 12, scale: int = 2) -> Column:
    """A non-negative amount written as text, e.g. ``2500``, ``2,500.00`` or ``EUR 2500``.

    Trims, drops a leading currency code EUR (any case) and its following spaces and
    thousands commas, then requires a plain decimal number. Values that do not fit
    decimal(precision, scale) become null.
    """
    s = F.regexp_replace(strip_ws(col), r"^(?i)EUR\s*", "")
    s = F.regexp_replace(s, ",", "")
    return F.when(s.rlike(r"^[0-9]+(\.[0-9]+)?$"), s.try_cast(f"decimal({precision},{scale})"))
