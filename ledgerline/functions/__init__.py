"""Column expressions shared by the ledger jobs; all are built-in Spark functions."""

from ledgerline.functions.columns import (
    blank_or_null,
    day_of,
    decimal_lit,
    in_domain,
    month_key,
    parse_money_text,
    parse_timestamp_text,
    text_amount_out_of_range,
    utc_day,
)

__all__ = [
    "blank_or_null",
    "day_of",
    "decimal_lit",
    "in_domain",
    "month_key",
    "parse_money_text",
    "parse_timestamp_text",
    "text_amount_out_of_range",
    "utc_day",
]
