"""Groups of double bookings, and the forecast of negative balances."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import balances, bookings, forecast
from ledgerline.sources.storage import read_table
from tests.rows import Event, typed


def groups(spark, events, **options):
    found = bookings.double_bookings(typed(spark, events), **options).collect()
    return sorted((r.event_ids, r.events, r.excess) for r in found)


def at(text):
    return datetime.fromisoformat(f"2026-06-{text}")


def test_a_chain_of_retries_is_one_group_however_long(spark):
    # Every 15 minutes over three days, then one second too late.
    start = at("01 22:00:00")
    chain = [Event(f"r{i:03}", start + timedelta(minutes=15 * i)) for i in range(250)]
    late = Event("z", chain[-1].event_ts + timedelta(minutes=15, seconds=1))
    assert groups(spark, [late, *reversed(chain)]) == [([e.event_id for e in chain], 250, Decimal("2490.00"))]


def test_only_alike_events_join(spark):
    events = [Event("a", at("01 23:59:59")), Event("b", at("02 00:14:59")), Event("c", at("02 00:30:00")),
              Event("A", at("05 10:00:00"), seller_id=None, amount=None, signed_amount=None),
              Event("", at("05 10:00:00"), seller_id=None, amount=None, signed_amount=None),
              Event("d", at("05 10:00:00"), currency="EUR"), Event("e", at("05 10:00:00"), source_system="web"),
              Event("f", at("06 23:50:00")), Event("g", at("06 23:55:00")), Event("h", at("08 00:00:00"))]
    assert groups(spark, events) == [(["", "A"], 2, None), (["a", "b"], 2, Decimal("10.00")), (["f", "g"], 2, Decimal("10.00"))]
    assert groups(spark, events, gap_seconds=0) == [(["", "A"], 2, None)]
    assert groups(spark, []) == []


def test_a_hot_set_of_alike_events_is_shared_among_tasks(spark):
    hot = spark.range(20_000).select(
        F.concat(F.lit("e"), "id").alias("event_id"),
        F.expr("timestamp_ntz '2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 20 * id)").alias("event_ts"),
        *[F.lit(v).alias(c) for c, v in [("seller_id", "hot"), ("event_type", "fee"), ("currency", "USD")]],
        F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("amount"),
        F.lit(Decimal("-1.00")).cast("decimal(18,2)").alias("signed_amount"),
        F.lit("out").alias("direction"), F.lit("till").alias("source_system"))
    assert bookings.double_bookings(hot).count() == 0
    plan = bookings.double_bookings(hot)._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.splitlines() if "Window" in line and "day" not in line and "open" not in line]
    assert not wide


@pytest.fixture(scope="module")
def daily(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.1"), "ledger_raw")
    return balances.daily_balance(raw)


def test_the_forecast_beats_the_plain_share(spark, daily):
    for as_of in (date(2026, 5, 31), date(2026, 5, 15)):
        got = forecast.negative_balance_forecast(daily, as_of).toPandas()
        happened = got.went_negative.astype(float)
        assert got.risk.between(0, 1).all() and got.seller_id.is_unique and happened.sum() >= 10
        assert ((got.risk - happened) ** 2).mean() < happened.mean() * (1 - happened.mean())


def test_later_rows_change_no_risk(spark, daily):
    as_of = date(2026, 5, 31)
    other = daily.withColumn("running_balance", F.when(
        F.col("dt") > F.lit(as_of), F.lit(Decimal("-1.00")).cast("decimal(38,2)")).otherwise(F.col("running_balance")))
    a, b = (forecast.negative_balance_forecast(d, as_of).toPandas().sort_values("seller_id") for d in (daily, other))
    assert a.risk.tolist() == pytest.approx(b.risk.tolist(), abs=1e-9)
    assert b.went_negative.sum() > a.went_negative.sum()


def test_a_forecast_without_examples(spark):
    sales = typed(spark, [Event("a"), Event("b", seller_id="K8", signed_amount=Decimal("-5.00"))])
    got = forecast.negative_balance_forecast(balances.balances_from_staged(sales), date(2026, 6, 2)).collect()
    assert [(r.seller_id, r.balance, r.risk, r.went_negative) for r in got] == [("K7", Decimal("10.00"), 0.5, False)]
    assert forecast.negative_balance_forecast(balances.balances_from_staged(sales), date(2026, 5, 1)).count() == 0
