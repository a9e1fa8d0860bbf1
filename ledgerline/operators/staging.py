"""Staging: drop rows without usable keys, then keep the earliest delivery of each event.

Deduplication is a grouped `min` over a struct whose fields are the ordering keys in
priority order. Unlike a window, it aggregates partially on the map side, so a hot id
(for example millions of blank '' ids) collapses to one row per map task before the
shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import DIRECTIONS, EVENT_COLUMNS, TIE_BREAK_COLUMNS, TYPE_DIRECTION


def valid_key_filter(events: DataFrame) -> DataFrame:
    """Rows whose seller_id is neither NULL nor exactly '', and whose event_id and
    event_ts are not NULL. A blank '' event_id survives and nothing is trimmed."""
    return events.where(
        F.col("seller_id").isNotNull()
        & (F.col("seller_id") != F.lit(""))
        & F.col("event_id").isNotNull()
        & F.col("event_ts").isNotNull()
    )


def earliest_key() -> Column:
    """What deliveries of one event are compared by; the smallest is the earliest."""
    # NULL event_ts sorts after every time; the remaining fields sort NULLs first,
    # which is how Spark orders NULL struct fields.
    return F.struct(
        F.col("event_ts").isNull().alias("_ts_missing"),
        *[F.col(c) for c in ["event_ts", *TIE_BREAK_COLUMNS]],
    )


def dedup_earliest(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per `key` value (NULL keys form one group): the row with the smallest
    event_ts (NULL last), ties broken by the remaining business columns, NULLs first.
    The result does not depend on the order or repetition of input rows."""
    kept = events.groupBy(key).agg(F.min(earliest_key()).alias("_kept"))
    return kept.select(
        *[F.col(key) if c == key else F.col(f"_kept.{c}").alias(c) for c in EVENT_COLUMNS]
    )


def staged_events(raw: DataFrame) -> DataFrame:
    """The cleaned ledger: valid_key_filter, then earliest-wins dedup across all days,
    projected to the nine business columns (_loaded_at is dropped)."""
    return dedup_earliest(valid_key_filter(raw).select(*EVENT_COLUMNS))


def day_slice(events: DataFrame, ds) -> DataFrame:
    """Rows whose event_ts falls on calendar day `ds`; NULL times belong to no day."""
    from ledgerline.functions import day_of

    return events.where(day_of("event_ts") == F.lit(ds))


def chronological_order(events: DataFrame) -> DataFrame:
    """The events with `position`, their 1-based place when sorted by event_ts, then
    seller_id (NULLs first), then the remaining columns. Numbered without a
    single-partition window."""
    from ledgerline.operators.numbering import numbered

    order = [F.col(c).asc_nulls_first() for c in ["event_ts", "seller_id", "event_id",
                                                    *EVENT_COLUMNS[3:]]]
    return numbered(events.select(*EVENT_COLUMNS), order, "position")


def sign_amounts(events: DataFrame) -> DataFrame:
    """Derives direction and signed_amount from event_type and amount. Types match
    exactly; an unknown or NULL type gives NULL for both. amount is copied unchanged."""
    direction = F.lit(None).cast("string")
    for event_type, way in reversed(list(TYPE_DIRECTION.items())):
        direction = F.when(F.col("event_type") == F.lit(event_type), F.lit(way)).otherwise(
            direction
        )
    signed = (
        F.when(direction == F.lit(DIRECTIONS[0]), F.col("amount"))
        .when(direction == F.lit(DIRECTIONS[1]), -F.col("amount"))
        .cast("decimal(18,2)")
    )
    return events.withColumn("direction", direction).withColumn("signed_amount", signed).select(
        *EVENT_COLUMNS
    )


VALID_KEY_FILTER_SQL = """
SELECT * FROM ledger_raw
WHERE seller_id IS NOT NULL AND seller_id <> '' AND event_id IS NOT NULL AND event_ts IS NOT NULL
"""

STAGED_EVENTS_SQL = """
WITH kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts, seller_id NULLS FIRST, event_type NULLS FIRST, currency NULLS FIRST,
             amount NULLS FIRST, signed_amount NULLS FIRST, direction NULLS FIRST,
             source_system NULLS FIRST) AS rn
  FROM ledger_raw
  WHERE seller_id IS NOT NULL AND seller_id <> '' AND event_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_id, event_ts, seller_id, event_type, currency, amount, signed_amount, direction,
       source_system
FROM kept WHERE rn = 1
"""

DEDUP_EARLIEST_SQL = """
WITH kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts NULLS LAST, seller_id NULLS FIRST, event_type NULLS FIRST,
             currency NULLS FIRST, amount NULLS FIRST, signed_amount NULLS FIRST,
             direction NULLS FIRST, source_system NULLS FIRST) AS rn
  FROM ledger_upload
)
SELECT event_id, event_ts, seller_id, event_type, currency, amount, signed_amount, direction,
       source_system
FROM kept WHERE rn = 1
"""

SIGN_AMOUNTS_SQL = """
SELECT event_id, event_ts, seller_id, event_type, currency, amount,
       CAST(CASE WHEN event_type = 'order' THEN amount
                 WHEN event_type IN ('payout', 'refund', 'fee') THEN -amount END
            AS DECIMAL(18,2)) AS signed_amount,
       CASE WHEN event_type = 'order' THEN 'in'
            WHEN event_type IN ('payout', 'refund', 'fee') THEN 'out' END AS direction,
       source_system
FROM ledger_upload
"""

STREAM_STAGED_EVENTS_SQL = STAGED_EVENTS_SQL.replace(
    "FROM ledger_raw",
    "FROM (SELECT event_id, event_ts, seller_id, event_type, currency, amount, signed_amount,"
    " direction, source_system FROM ledger_raw UNION ALL SELECT * FROM ledger_upload)",
)
