"""Fault injection invariants, and the approximate statistics within their error bounds."""

import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import faults, quality, sketches, staging, outliers
from ledgerline.schema import EVENT_COLUMNS
from tests.rows import Event, typed


@pytest.fixture(scope="module")
def upload(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_upload.parquet"))


def test_inject_faults_adds_exactly_k_rows_deterministically(spark, upload):
    n = upload.count()
    out = faults.inject_faults(upload, 0.05)
    k = max(1, math.floor(n * 0.05))
    extra = out.where(F.col("injected_kind").isNotNull())
    assert out.count() == n + k and extra.count() == k
    again = faults.inject_faults(upload, 0.05).where(F.col("injected_kind").isNotNull())
    assert sorted(map(repr, extra.collect())) == sorted(map(repr, again.collect()))
    kinds = {r["injected_kind"] for r in extra.collect()}
    assert kinds <= set(faults.KINDS)
    new_ids = extra.where(F.col("injected_kind") != "duplicate").select("event_id")
    assert new_ids.join(upload, "event_id", "left_semi").count() == 0
    assert faults.inject_faults(upload, 0).count() == n


def test_injected_faults_are_found_by_the_checks(spark, upload):
    clean = staging.dedup_earliest(upload.select(*EVENT_COLUMNS)).where(
        F.col("seller_id").isNotNull() & (F.col("seller_id") != "")
    )
    dirty = faults.inject_faults(clean, 0.1).drop("injected_kind")
    before = {r["name"]: r["failed_rows"] for r in quality.dq_report(clean).collect()}
    after = {r["name"]: r["failed_rows"] for r in quality.dq_report(dirty).collect()}
    assert after["required_fields_not_null"] >= before["required_fields_not_null"]
    assert after["amount_within_range"] > before["amount_within_range"] or \
        after["unique_event_id"] > before["unique_event_id"]


def test_sketches_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(f"{base}/ledger_raw.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger_raw AS SELECT * FROM '{base}/ledger_raw.parquet'")
    con.execute("CREATE VIEW st AS " + staging.STAGED_EVENTS_SQL)
    exact = dict(con.execute(
        "SELECT CAST(event_ts AS DATE), count(DISTINCT seller_id) FROM st GROUP BY 1").fetchall())
    for r in sketches.active_sellers_daily(staging.staged_events(raw)).collect():
        e = exact[r["dt"]]
        assert r["approx_sellers"] == e if e < 100 else abs(r["approx_sellers"] - e) <= 0.05 * e
    ids, rows = con.execute("SELECT count(DISTINCT event_id), count(*) FROM ledger_raw").fetchall()[0]
    d = sketches.distinct_ids(raw).collect()[0]
    assert d["rows"] == rows and abs(d["approx_ids"] - ids) <= 0.02 * ids
    counts = dict(con.execute("SELECT seller_id, count(*) FROM ledger_raw GROUP BY 1").fetchall())
    heavy = {r["seller_id"]: r["approx_rows"] for r in sketches.heavy_sellers(raw).collect()}
    for seller, c in counts.items():
        if c >= 0.01 * rows:
            assert seller in heavy
        if c < 0.005 * rows:
            assert seller not in heavy
        if seller in heavy:
            assert abs(heavy[seller] - c) <= 0.0025 * rows


def test_quantiles_are_group_amounts_near_rank(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "ledger_raw.parquet"))
    q = {r["event_type"]: r for r in sketches.amount_quantiles(raw).collect()}
    amounts = {}
    for r in raw.where(F.col("amount").isNotNull()).select("event_type", "amount").collect():
        amounts.setdefault(r["event_type"], []).append(r["amount"])
    for etype, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert q[etype]["n"] == n
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[etype][name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.001 * n)


def test_learned_outliers_flag_planted_amounts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    history = staging.staged_events(spark.read.parquet(f"{base}/ledger_raw.parquet"))
    new = spark.read.parquet(f"{base}/ledger_upload.parquet")
    flagged = outliers.learned_outliers(history, new)
    assert flagged.count() == new.count()
    huge = flagged.where(F.col("amount") == F.lit("999999.99").cast("decimal(18,2)"))
    assert huge.count() > 0
    assert huge.where(~F.col("is_outlier") & (F.col("basis") != "none")).count() == 0
    normal = flagged.where(F.col("basis") == "seller_type")
    assert normal.where(F.col("is_outlier")).count() < 0.05 * normal.count()


def test_blank_ids_count_as_an_id(spark):
    got = sketches.distinct_ids(typed(spark, [Event(""), Event("a"), Event("b"), Event(None)])).first()
    assert (got.rows, round(got.approx_ids), round(got.approx_redelivered)) == (4, 3, 0)


def test_large_quantiles_are_amounts_of_the_group(spark):
    amount = Decimal("9007199254740993.17")
    got = sketches.amount_quantiles(typed(spark, [Event(amount=amount)])).first()
    assert (got.p50, got.p999) == (amount, amount)


def test_injecting_twice_gives_new_ids_again(spark, upload):
    once = faults.inject_faults(upload, 0.1).select(*upload.columns)
    known = {r.event_id for r in once.select("event_id").collect()}
    extra = faults.inject_faults(once, 0.1).where("injected_kind <> 'duplicate'").collect()
    assert extra and not known & {r.event_id for r in extra}


def test_heavy_sellers_of_a_ledger_with_very_many(spark):
    rows = spark.range(300_000).select(F.expr("""
        CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL WHEN id % 50 = 2 THEN ''
             WHEN id % 250 = 4 THEN 'light' ELSE concat('S', id) END""").alias("seller_id"))
    exact = {r.seller_id: r["count"] for r in rows.groupBy("seller_id").count().where("count > 500").collect()}
    got = {r.seller_id: r.approx_rows for r in sketches.heavy_sellers(rows).collect()}
    assert set(got) == {"hot", None, ""} and set(exact) == {"hot", None, "", "light"}
    assert all(abs(got[s] - exact[s]) <= 0.0025 * 300_000 for s in got)
    assert sketches.heavy_sellers(rows.limit(0)).count() == 0


@pytest.mark.parametrize("statistic", [sketches.heavy_sellers, sketches.amount_quantiles])
def test_one_scan_is_enough(spark, upload, statistic):
    plan = statistic(upload)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_overlap_of_deliveries(spark):
    ids = spark.range(1_200_000).select(F.col("id").cast("string").alias("event_id"), F.explode(F.expr("""
        filter(array(if(id < 600000, 'a', null), if(id >= 500000, 'b', null), if(id % 40000 = 0, 'c', null)),
               x -> x IS NOT NULL)""")).alias("delivery"))
    ids = ids.union(spark.createDataFrame([("", "c"), ("", "b"), (None, "a"), (None, "c"), ("x", None), ("0", "c")],
                                          "event_id string, delivery string"))
    summaries = sketches.delivery_summaries(ids, F.col("delivery"))
    exact = {("a", "b"): (100_000, 1_200_001), ("a", "c"): (15, 600_016), ("b", "c"): (18, 700_013)}
    got = {(r.delivery_a, r.delivery_b): r.approx_shared for r in sketches.delivery_overlap(summaries).collect()}
    assert set(got) == set(exact)
    for pair, (shared, union) in exact.items():
        assert abs(got[pair] - shared) <= 0.001 * union + 0.03 * shared
    later = sketches.delivery_overlap(summaries.where("delivery <> 'b'"), summaries.where("delivery = 'b'"))
    assert {(r.delivery_a, r.delivery_b) for r in later.collect()} == {("a", "b"), ("b", "c")}
