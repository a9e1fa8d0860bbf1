"""Column names, schemas and category domains of the seller ledger."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
# Sums of money over all history: wide enough that no realistic ledger overflows.
TOTAL = DecimalType(38, 2)

# The nine business columns, in file order.
EVENT_COLUMNS = [
    "event_id",
    "event_ts",
    "seller_id",
    "event_type",
    "currency",
    "amount",
    "signed_amount",
    "direction",
    "source_system",
]

# Columns after event_ts that break ties between deliveries of one event, in priority order.
TIE_BREAK_COLUMNS = [
    "seller_id",
    "event_type",
    "currency",
    "amount",
    "signed_amount",
    "direction",
    "source_system",
]

REQUIRED_COLUMNS = ["event_id", "event_ts", "seller_id"]

# Accepted category values (exact, case-sensitive).
EVENT_TYPES = ["order", "payout", "refund", "fee"]
DIRECTIONS = ["in", "out"]
# Direction of money for each event type: orders bring money in, the rest take it out.
TYPE_DIRECTION = {"order": "in", "payout": "out", "refund": "out", "fee": "out"}

DEFAULT_MAX_AMOUNT = "10000"
DEFAULT_ERROR_RATE_THRESHOLD = 0.02

LOADED_AT = "_loaded_at"
EVENT_DATE = "event_date"

EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("seller_id", StringType()),
        StructField("event_type", StringType()),
        StructField("currency", StringType()),
        StructField("amount", MONEY),
        StructField("signed_amount", MONEY),
        StructField("direction", StringType()),
        StructField("source_system", StringType()),
    ]
)

EVENTS_TEXT = StructType([StructField(c, StringType()) for c in EVENT_COLUMNS])

RAW_EVENTS = StructType(EVENTS.fields + [StructField(LOADED_AT, TimestampType())])
