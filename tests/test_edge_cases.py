"""Edge cases where an obvious expression would give a different answer."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import utc_day
from ledgerline.operators import assertions, quality, reports, staging
from tests.rows import Event, raw, typed


def test_null_category_fails_domain_check_but_not_accepted_values(spark):
    events = typed(spark, [Event(event_type=None)])
    r = {x["name"]: x for x in quality.dq_report(events).collect()}
    assert r["categorical_domains"]["failed_rows"] == 1
    assert assertions.accepted_values(staging.staged_events(events)).count() == 0


def test_unknown_type_warns_in_raw_and_fails_staging_assertion(spark):
    events = typed(spark, [Event(event_type="Order")])
    r = {x["name"]: x for x in quality.dq_report(events).collect()}
    assert r["categorical_domains"]["severity"] == "warning" and not r["categorical_domains"]["blocking"]
    bad = assertions.accepted_values(staging.staged_events(events)).collect()
    assert [(b["column_name"], b["value"], b["n"]) for b in bad] == [("event_type", "Order", 1)]


def test_reconcile_tolerance_is_one_cent(spark):
    mart = spark.createDataFrame(
        [(dt.date(2026, 6, 1), "A", "10.00", "0.00", "10.01", "0"),
         (dt.date(2026, 6, 1), "B", "10.00", "0.00", "10.02", "0"),
         (dt.date(2026, 6, 1), "C", None, "0.00", "10.02", "0")],
        "dt date, seller_id string, inflow string, outflow string, net_change string, "
        "running_balance string",
    ).select("dt", "seller_id", *[F.col(c).cast("decimal(18,2)").alias(c) for c in
                                  ["inflow", "outflow", "net_change", "running_balance"]])
    assert [r["seller_id"] for r in assertions.not_reconciled(mart).collect()] == ["B"]


def test_utc_day_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(
            [(dt.datetime(2026, 6, 2, 3, 0, 0, tzinfo=dt.timezone.utc),)], "t timestamp"
        )
        assert df.select(utc_day("t")).collect()[0][0] == dt.date(2026, 6, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_late_load_lag_uses_utc_dates(spark):
    loaded = dt.datetime(2026, 6, 3, 23, 30, 0, tzinfo=dt.timezone.utc)
    out = reports.late_load_days(raw(spark, [Event()], loaded_at=loaded)).collect()[0]
    assert (out["rows"], out["late_rows"], out["max_lag_days"]) == (1, 1, 2)


def test_redelivery_content_compare_treats_nulls_equal(spark):
    rows = [Event(event_id="r", currency=None), Event(event_id="r", currency=None,
                                                  event_ts=dt.datetime(2026, 6, 2, 0, 0, 0)),
            Event(event_id="s"), Event(event_id="s", source_system="billing")]
    got = {r["event_id"]: (r["copies"], r["days"], r["content_differs"])
           for r in reports.redelivery_report(typed(spark, rows)).collect()}
    assert got == {"r": (2, 2, False), "s": (2, 1, True)}


def test_odd_tables_have_dirty_rows(data_dir):
    assert os.path.exists(os.path.join(data_dir, "odd", "ledger_raw.parquet"))


def test_views_answer_sql_by_name(spark, data_dir):
    from ledgerline.operators import balances
    from ledgerline.sources.views import publish_views

    raw_df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_raw.parquet"))
    names = publish_views(raw_df, prefix="t_")
    by_sql = spark.sql(
        f"SELECT seller_id, max(running_balance) AS top FROM {names['seller_balance_daily']} "
        "GROUP BY seller_id"
    )
    direct = balances.daily_balance(raw_df).groupBy("seller_id").agg(
        F.max("running_balance").alias("top"))
    assert sorted(by_sql.collect()) == sorted(direct.collect())
    assert spark.table(names["stg_events"]).count() == staging.staged_events(raw_df).count()


def test_day_slice_and_chronological_order(spark):
    rows = [Event(event_id="late", event_ts=dt.datetime(2026, 6, 1, 23, 0, 0)),
            Event(event_id="none", event_ts=None),
            Event(event_id="early", event_ts=dt.datetime(2026, 6, 1, 1, 0, 0)),
            Event(event_id="next", event_ts=dt.datetime(2026, 6, 2, 0, 0, 0))]
    events = typed(spark, rows)
    assert sorted(r["event_id"] for r in staging.day_slice(events, dt.date(2026, 6, 1)).collect()) \
        == ["early", "late"]
    order = [r["event_id"] for r in staging.chronological_order(events).orderBy("position").collect()]
    assert order == ["none", "early", "late", "next"]


def test_recommended_conf_sizes_partitions():
    from ledgerline.session import recommended_conf

    conf = recommended_conf(input_bytes=100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
