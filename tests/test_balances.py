"""Daily balances on a hand-checkable ledger, and the laws every balance table obeys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import balances, staging, statements
from tests.rows import Event, typed

D = Decimal


def hand_ledger(spark):
    def ev(i, ts, seller, etype, signed):
        direction = "in" if signed > 0 else "out"
        return Event(event_id=i, event_ts=ts, seller_id=seller, event_type=etype,
                   amount=abs(signed), signed_amount=signed, direction=direction)

    return typed(spark, [
        ev("e1", dt.datetime(2026, 6, 1, 10, 0, 0), "S100", "order", D("100.00")),
        ev("e2", dt.datetime(2026, 6, 1, 23, 59, 59), "S100", "fee", D("-2.50")),
        ev("e2", dt.datetime(2026, 6, 2, 0, 0, 5), "S100", "fee", D("-2.50")),
        ev("e3", dt.datetime(2026, 6, 3, 0, 0, 0), "S100", "payout", D("-150.00")),
        ev("e4", dt.datetime(2026, 6, 30, 9, 0, 0), "", "order", D("40.00")),
        ev("e4", dt.datetime(2026, 6, 30, 9, 0, 1), "S101", "order", D("40.00")),
        ev("e5", dt.datetime(2026, 7, 1, 12, 0, 0), "S101", "refund", D("-15.25")),
    ])


def test_hand_checkable_balances(spark):
    got = {(r["dt"], r["seller_id"]): (r["inflow"], r["outflow"], r["net_change"],
                                        r["running_balance"])
           for r in balances.daily_balance(hand_ledger(spark)).collect()}
    assert got == {
        (dt.date(2026, 6, 1), "S100"): (D("100.00"), D("2.50"), D("97.50"), D("97.50")),
        (dt.date(2026, 6, 3), "S100"): (D("0.00"), D("150.00"), D("-150.00"), D("-52.50")),
        (dt.date(2026, 6, 30), "S101"): (D("40.00"), D("0.00"), D("40.00"), D("40.00")),
        (dt.date(2026, 7, 1), "S101"): (D("0.00"), D("15.25"), D("-15.25"), D("24.75")),
    }


def test_output_types(spark):
    out = balances.daily_balance(hand_ledger(spark))
    assert dict(out.dtypes) == {
        "dt": "date", "seller_id": "string", "inflow": "decimal(38,2)",
        "outflow": "decimal(38,2)", "net_change": "decimal(38,2)",
        "running_balance": "decimal(38,2)",
    }


def test_repeats_and_order_change_nothing(spark):
    ledger = hand_ledger(spark)
    shuffled = ledger.unionByName(ledger).orderBy(F.rand(7)).repartition(5)
    a = sorted(balances.daily_balance(ledger).collect())
    b = sorted(balances.daily_balance(shuffled).collect())
    assert a == b


def test_latest_balance_is_total_net(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/ledger_raw.parquet")
    mart = balances.daily_balance(raw)
    check = statements.seller_total_check(mart).where(~F.col("matches"))
    assert check.count() == 0
    assert mart.where((F.col("inflow") < 0) | (F.col("outflow") < 0)).count() == 0


def test_earliest_copy_wins_across_days_and_blank_ids_collapse(spark):
    rows = [
        Event(event_id="x", event_ts=dt.datetime(2026, 6, 5, 0, 0, 0), seller_id="S1"),
        Event(event_id="x", event_ts=dt.datetime(2026, 6, 4, 0, 0, 0), seller_id="S2"),
        Event(event_id="", event_ts=dt.datetime(2026, 6, 4, 0, 0, 0), seller_id="S3"),
        Event(event_id="", event_ts=dt.datetime(2026, 6, 4, 0, 0, 0), seller_id="S2"),
        Event(event_id="y", seller_id=None),
        Event(event_id="z", event_ts=None),
    ]
    kept = {r["event_id"]: r["seller_id"] for r in staging.staged_events(typed(spark, rows)).collect()}
    assert kept == {"x": "S2", "": "S2"}


def test_one_sided_day_has_zero_not_null(spark):
    rows = [Event(signed_amount=D("-3.00"), direction="out"), Event(event_id="e2", signed_amount=None)]
    r = balances.daily_flows(typed(spark, rows)).collect()[0]
    assert (r["inflow"], r["outflow"], r["net_change"]) == (D("0.00"), D("3.00"), D("-3.00"))


def test_running_balance_over_snapshot_orders_ties(spark):
    snap = spark.createDataFrame(
        [(dt.date(2026, 6, 1), "S1", D("1.00"), D("0.00"), D("5.00"), None),
         (dt.date(2026, 6, 1), "S1", D("1.00"), D("0.00"), D("2.00"), None),
         (dt.date(2026, 6, 2), "S1", None, None, None, None)],
        "dt date, seller_id string, inflow decimal(18,2), outflow decimal(18,2), "
        "net_change decimal(18,2), running_balance decimal(18,2)")
    out = [(r["net_change"], r["running_balance"]) for r in
           balances.running_balance(snap).orderBy("dt", "running_balance").collect()]
    assert out == [(D("2.00"), D("7.00") - D("5.00")), (D("5.00"), D("7.00")), (None, D("7.00"))]


def test_platform_total_balance_equals_sum_of_latest_balances(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/ledger_raw.parquet")
    mart = balances.daily_balance(raw)
    totals = {r["dt"]: r["total_balance"] for r in statements.platform_daily_totals(mart).collect()}
    rows = mart.collect()
    for day in list(totals)[::17]:
        latest = {}
        for r in rows:
            if r["dt"] <= day and (r["seller_id"] not in latest or r["dt"] > latest[r["seller_id"]][0]):
                latest[r["seller_id"]] = (r["dt"], r["running_balance"])
        assert totals[day] == sum(v for _, v in latest.values())
