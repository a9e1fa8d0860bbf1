"""Regression tests on physical plans: shuffles, pushed filters, partial aggregation, and
no Python evaluation anywhere."""

import os
import re

import pytest

from ledgerline.plans import runs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_balance_plan_shuffles_three_times_after_partial_aggregation(spark, base):
    p = plan(runs.daily_balance(spark, base))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 3
    assert "partial_min" in p and "partial_sum" in p
    assert "IsNotNull(seller_id)" in p and "IsNotNull(event_ts)" in p


def test_quality_report_scans_once_and_shuffles_once(spark, base):
    p = plan(runs.dq_report(spark, base))
    assert len(re.findall(r"Scan parquet|FileScan parquet", p)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1


def test_projection_is_pruned_at_the_scan(spark, base):
    p = plan(runs.daily_flows_raw(spark, base))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "source_system" not in schema and "currency" not in schema


@pytest.mark.parametrize("name", ["raw_day_scan", "raw_gate_day"])
def test_day_queries_push_the_day_into_the_scan_of_the_given_table(spark, base, name):
    p = plan(getattr(runs, name)(spark, base))
    pushed = p.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(event_ts,2026-06-15" in pushed
    assert "LessThan(event_ts,2026-06-16" in pushed
    assert "ledger_raw.parquet" in p


@pytest.mark.parametrize("name", [
    "daily_balance", "staged_events", "dq_report", "dq_text_report", "redelivery_report",
    "reload_plan", "snapshot_vs_recompute", "seller_recent_features", "approx_amount_quantiles",
    "approx_active_sellers_daily", "key_constraints", "amount_outliers_learned",
])
def test_no_python_evaluation(spark, base, name):
    p = plan(getattr(runs, name)(spark, base))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p
