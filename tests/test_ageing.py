"""Statements, the bridge from raw to the mart, and ageing, on hand-computed rows and by
their laws on a dirty ledger."""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.operators import ageing, balances, staging
from ledgerline.plans import runs
from tests.rows import Event, typed


def sale(name, day, money, month=6):
    return Event(name, datetime(2026, month, day, 12), signed_amount=D(money))


def test_statement_lines(spark):
    rows = typed(spark, [sale("a", 30, "5", 5), sale("c", 1, "7"), sale("b", 1, "-2"), sale("d", 9, "1"),
                         sale("e", 9, "1")._replace(signed_amount=None)])
    got = ageing.seller_statement(staging.staged_events(rows), balances.daily_balance(rows)).orderBy("month", "line_no")
    assert [(r.month, r.line_no, r.event_id, r.opening_balance, r.balance_after) for r in got.collect()] == [
        (202605, 1, "a", D(0), D(5)), (202606, 1, "b", D(5), D(3)), (202606, 2, "c", D(5), D(10)),
        (202606, 3, "d", D(5), D(11)), (202606, 4, "e", D(5), D(11))]


def test_bridge_classes(spark):
    rows = typed(spark, [sale("a", 1, "5"), sale("a", 1, "5"), sale("a", 2, "5"), sale("", 2, "1"),
                         sale("b", 2, "9")._replace(seller_id=""), Event("c", None)])
    got = {r.dt: tuple(r)[1:] for r in ageing.raw_to_mart_bridge(rows).collect()}
    assert got == {date(2026, 6, 1): (2, D(10), 0, D(0), 1, D(5), 1, D(5)),
                   date(2026, 6, 2): (3, D(15), 1, D(9), 1, D(5), 1, D(1)),
                   None: (1, D(10), 1, D(10), 0, D(0), 0, D(0))}


def test_oldest_money_is_spent_first(spark):
    rows = typed(spark, [sale("a", 1, "10", 3), sale("b", 1, "10", 5), sale("c", 29, "3"), sale("d", 2, "-12", 4),
                         sale("x", 1, "-1")._replace(seller_id="poor")])
    got = ageing.balance_ageing(balances.daily_balance(rows), date(2026, 6, 30)).collect()
    assert [tuple(r) for r in got] == [("K7", D(11), D(3), D(8), D(0), D(0), date(2026, 5, 1))]


def test_laws_on_a_dirty_ledger(spark, data_dir):
    base = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{base}/ledger_raw.parquet")
    mart = balances.daily_balance(raw).persist()
    lines = runs.seller_statement(spark, base).withColumn("dt", F.to_date("event_ts"))
    assert lines.count() == staging.staged_events(raw).count()
    last = lines.groupBy("seller_id", "dt").agg(F.max_by("balance_after", "line_no").alias("end"))
    assert last.join(mart, ["seller_id", "dt"]).where("end = running_balance").count() == mart.count()
    bridge = runs.raw_to_mart_bridge(spark, base)
    nets = mart.groupBy("dt").agg(F.sum("net_change").alias("net"))
    assert bridge.join(nets, "dt", "left").where("coalesce(net, 0) <> staged_net").count() == 0
    assert bridge.agg(F.sum("raw_rows")).first()[0] == raw.count()
    aged = runs.balance_ageing(spark, base)
    assert aged.count() > 0
    assert aged.where("open_0_30 + open_31_60 + open_61_90 + open_over_90 <> balance").count() == 0
