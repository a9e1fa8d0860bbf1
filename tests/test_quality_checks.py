"""The five checks, the gate and the exports, against counts worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import quality
from tests.rows import Event, as_text, typed

MORNING, NEXT_DAY = datetime(2026, 6, 1, 7), datetime(2026, 6, 2, 7)

# One delivery with most kinds of fault, some of them together in a row.
DELIVERY = [
    Event("p-1", seller_id="K1"),
    Event("p-2", seller_id="K2", event_type="payout", direction="out"),
    Event("p-3", event_ts=None, amount=Decimal("10000.00")),   # required field
    Event("p-4", amount=Decimal("10000.01")),                  # amount
    Event("p-4", event_ts=NEXT_DAY),                           # shares its id with the last
    Event("p-4", seller_id=None, event_type="gift"),           # id, required field, domain
    Event(None, direction="sideways"),                         # required field, domain
    Event(None, amount=None),                                  # id, with the last; required; amount
    Event("p-5", amount=Decimal("-10000.01"), direction=None),  # amount, domain
    Event("P-5", seller_id=" "),                               # another id; a space is a seller
]
FAILED = {"required_fields_not_null": 4, "unique_event_id": 5, "amount_within_range": 3, "categorical_domains": 3}


def checks(df, **options):
    return {r["name"]: r for r in quality.dq_report(df, **options).collect()}


@pytest.mark.parametrize("form", [typed, as_text])
def test_counts_of_a_faulty_delivery(spark, form):
    got = checks(form(spark, DELIVERY))
    assert {name: got[name]["failed_rows"] for name in FAILED} == FAILED
    rate = got["error_row_rate"]
    assert rate["total_rows"] == 10 and rate["rate"] == pytest.approx((4 + 5 + 3) / 10)
    assert {n for n, r in got.items() if r["severity"] == "warning"} == {"categorical_domains"}
    assert all(r["blocking"] and not r["passed"] for r in got.values())


@pytest.mark.parametrize("events,blocks", [([], False), (DELIVERY[:2], False), (DELIVERY[:3], True),
                                           ([Event(event_type="gift")], False)])
def test_only_errors_stop_a_run(spark, events, blocks):
    report = quality.dq_report(typed(spark, events))
    if blocks:
        with pytest.raises(quality.DQCheckFailed, match="required_fields_not_null: 1 failing rows"):
            quality.enforce(report)
    else:
        assert [r["total_rows"] for r in quality.enforce(report)] == [len(events)] * 5


def test_a_rate_at_the_threshold_passes(spark):
    events = [Event(f"p-{i}", seller_id="K" if i else "") for i in range(4)]
    assert checks(typed(spark, events), threshold=0.25)["error_row_rate"]["passed"]
    assert not checks(typed(spark, events), threshold=0.24)["error_row_rate"]["passed"]


def test_verdict_and_export_tell_the_same(spark):
    report = quality.dq_report(typed(spark, DELIVERY))
    verdict = quality.gate_verdict(report).first()
    assert (verdict.total_rows, verdict.blocking, verdict.warnings) == (10, True, 1)
    assert verdict.failed_checks == quality.CHECK_NAMES
    record = quality.report_export(report).first()
    assert record.has_blocking_failures
    assert [(c.name, c.failed_rows) for c in record.checks][:4] == list(FAILED.items())
    assert record.checks[4].details == "error rate 120.00%"


def test_the_summary_has_a_line_for_each_check(spark):
    rows = quality.collected(quality.dq_report(typed(spark, DELIVERY[:3])))
    verdict, *lines = quality.verdict_text(rows).splitlines()
    assert verdict == "3 rows, blocked"
    assert [line.split(":")[0] for line in lines] == quality.CHECK_NAMES
    assert [line.split(", ")[1] for line in lines] == [
        "OK" if r["passed"] else f"FAIL ({r['severity']})" for r in rows]
    assert {r["passed"] for r in rows} == {True, False}


def test_a_printed_report_is_returned_too(spark, capsys):
    report = quality.dq_report(typed(spark, DELIVERY))
    assert sorted(quality.printed(report).collect()) == sorted(report.collect())
    assert len(capsys.readouterr().out.splitlines()) == 6


@pytest.mark.parametrize("amount,fails", [
    ("9999.999", False), ("+7", False), ("  3.10  ", False), ("2E2", False), ("10000", False),
    ("10000.0000000000000000000", False), ("9999.9999999999999999999", False),
    ("10000.0000000000000000001", True), ("-10000.0000000000000000001", True), ("10000.001", True),
    ("8.25\n", True), ("8,25", True), ("ten", True), ("Infinity", True), ("nan", True), ("", True), (None, True),
])
def test_text_amounts_are_compared_as_written(spark, amount, fails):
    df = as_text(spark, [Event()]).withColumn("amount", F.lit(amount).cast("string"))
    assert checks(df)["amount_within_range"]["failed_rows"] == int(fails)


def test_text_times_count_as_missing_only_when_blank(spark):
    df = as_text(spark, [Event("a"), Event("b")]).withColumn(
        "event_ts", F.when(F.col("event_id") == "a", "").otherwise("yesterday"))
    assert checks(df)["required_fields_not_null"]["failed_rows"] == 1


def per_day(df, name, value="failed_rows"):
    return {r["dt"]: r[value] for r in df.collect() if r["name"] == name}


def test_days_are_checked_apart(spark):
    events = [Event("a", MORNING), Event("a", MORNING), Event("a", NEXT_DAY), Event("a", None)]
    got = quality.metrics_by_day(typed(spark, events))
    assert per_day(got, "unique_event_id") == {date(2026, 6, 1): 2, date(2026, 6, 2): 0, None: 0}
    assert per_day(got, "required_fields_not_null")[None] == 1


def test_text_times_without_a_day_share_one(spark):
    df = as_text(spark, [Event("a"), Event("b")]).withColumn("event_ts", F.when(
        F.col("event_id") == "a", F.col("event_ts")).otherwise("yesterday"))
    assert per_day(quality.metrics_by_day(df), "error_row_rate", "total_rows") == {date(2026, 6, 1): 1, None: 1}


@pytest.mark.parametrize("events,rows", [([], 0), ([Event("a", None)], 5)])
def test_metrics_are_stored_with_their_types(spark, scratch, events, rows):
    metrics = quality.metrics_by_day(typed(spark, events))
    quality.store_metrics(metrics, f"{scratch}/metrics")
    back = quality.read_metrics(spark, f"{scratch}/metrics")
    assert back.dtypes == metrics.dtypes and back.count() == rows
    assert quality.read_metrics(spark, f"{scratch}/nothing").count() == 0
