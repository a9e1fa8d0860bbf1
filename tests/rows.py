"""Hand-written ledger rows for the tests. Everything in them is invented."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal
from typing import NamedTuple

from ledgerline.schema import EVENTS, EVENTS_TEXT, RAW_EVENTS

LOADED = datetime(2026, 7, 1, 2, tzinfo=timezone.utc)


class Event(NamedTuple):
    """A ten-dollar sale on the first of June, unless told otherwise."""

    event_id: str | None = "sale-1"
    event_ts: datetime | None = datetime(2026, 6, 1, 9, 15)
    seller_id: str | None = "K7"
    event_type: str | None = "order"
    currency: str | None = "USD"
    amount: Decimal | None = Decimal("10.00")
    signed_amount: Decimal | None = Decimal("10.00")
    direction: str | None = "in"
    source_system: str | None = "till"


def typed(spark, events):
    return spark.createDataFrame(events, EVENTS)


def as_text(spark, events):
    """The events as a delivered file spells them."""
    spelled = [[None if value is None else str(value) for value in event] for event in events]
    return spark.createDataFrame(spelled, EVENTS_TEXT)


def raw(spark, events, loaded_at=LOADED):
    return spark.createDataFrame([[*event, loaded_at] for event in events], RAW_EVENTS)
