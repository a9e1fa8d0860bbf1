"""Scalar column expressions.

Everything here is a plain `pyspark.sql.functions` composition, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# A delivered timestamp: exactly 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A delivered money value: optional '-', digits, an optional point and at most two digits.
MONEY_TEXT = r"^-?\d+(\.\d{0,2})?\z"
# A number as a lenient reader accepts it once surrounding spaces are trimmed:
# optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def decimal_lit(value, precision: int = 38, scale: int = 2) -> Column:
    """A decimal literal of an exact type, so comparisons never go through doubles."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp (timestamp_ntz holding UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def utc_day(instant: Column | str) -> Column:
    """UTC calendar date of a zoned timestamp, independent of the session time zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def month_key(dt: Column | str) -> Column:
    """Month as year * 100 + month, e.g. 202606."""
    c = F.col(dt) if isinstance(dt, str) else dt
    return (F.year(c) * 100 + F.month(c)).cast("int")


def blank_or_null(name: str, dtype: DataType) -> Column:
    """True when the column is NULL or, for text, exactly ''. White space is not blank."""
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def in_domain(name: str, values: list[str]) -> Column:
    """Exact membership; NULL counts as outside the domain (never NULL itself)."""
    return F.coalesce(F.col(name).isin(values), F.lit(False))


def text_amount_out_of_range(c: Column, max_amount) -> Column:
    """Fails a text amount that is missing, not a finite number, or above max_amount in
    absolute value. The written value is compared exactly as a decimal, never rounded to
    the money scale, so '10000.004' is out of range. 'inf' and 'NaN' always fail."""
    t = F.trim(c)
    is_number = F.coalesce(t.rlike(NUMBER_TEXT), F.lit(False))
    value = t.try_cast("decimal(38,18)")
    limit = decimal_lit(max_amount, 38, 18)
    # Digits beyond the 18th place are lost in the cast; behind the limit itself they decide.
    cut = F.regexp_extract(t, r"^([+-]?\d*\.\d{18})\d*[1-9]\d*\z", 1).try_cast("decimal(38,18)")
    too_big = value.isNull() | (F.abs(value) > limit) | F.coalesce(F.abs(cut) >= limit, F.lit(False))
    return ~is_number | too_big


def parse_timestamp_text(c: Column) -> tuple[Column, Column]:
    """Parses 'YYYY-MM-DD HH:MM:SS'. Returns (value, bad): NULL or '' give (NULL, False);
    any other text that is not a valid calendar time gives (NULL, True)."""
    blank = c.isNull() | (c == F.lit(""))
    ok = F.coalesce(c.rlike(TIMESTAMP_TEXT), F.lit(False))

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).try_cast("int")

    # Built from the fields, so the session time zone plays no part; second 60 is invalid.
    value = F.when(
        ok & (part(18, 2) < 60),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
        ),
    )
    return F.when(~blank, value), ~blank & value.isNull()


def parse_money_text(c: Column) -> tuple[Column, Column]:
    """Parses a plain decimal(18,2) text with no spaces, exponent or grouping.
    Returns (value, bad) as parse_timestamp_text does."""
    blank = c.isNull() | (c == F.lit(""))
    ok = F.coalesce(c.rlike(MONEY_TEXT), F.lit(False))
    value = F.when(ok, c.try_cast("decimal(18,2)"))
    return F.when(~blank, value), ~blank & value.isNull()
