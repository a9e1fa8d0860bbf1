"""Write-then-read behaviour of the raw table, the versioned mart and the jobs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import assertions, balances, quality
from ledgerline.plans import jobs
from ledgerline.sources import raw_table, storage
from ledgerline.sources.mart_table import VersionedTable, publish_mart, upsert
from tests.rows import Event, raw, typed

DAY1 = dt.date(2026, 6, 1)
DAY2 = dt.date(2026, 6, 2)


def business(df):
    return sorted(tuple(r) for r in df.select(*raw_table.RAW_COLUMNS[:-1]).collect())


def seeded_raw(spark, scratch):
    path = f"{scratch}/raw"
    rows = [
        Event(event_id="a"),
        Event(event_id="b", event_ts=dt.datetime(2026, 6, 2, 8, 0, 0)),
        Event(event_id="c", event_ts=None),
    ]
    raw_table.write_raw(raw(spark, rows), path)
    return path


def test_load_day_replaces_only_that_day_and_is_idempotent(spark, scratch):
    path = seeded_raw(spark, scratch)
    file_rows = typed(spark, [Event(event_id="n1"), Event(event_id="n1"),
                              Event(event_id="n2", event_ts=dt.datetime(2026, 6, 3, 0, 0, 0)),
                              Event(event_id="n3", event_ts=None)])
    assert raw_table.load_day(path, file_rows, DAY1) == 2
    first = business(raw_table.read_raw(spark, path))
    assert raw_table.load_day(path, file_rows, DAY1) == 2
    again = business(raw_table.read_raw(spark, path))
    assert first == again
    ids = sorted(r[0] for r in again)
    assert ids == ["b", "c", "n1", "n1"]


def test_empty_slice_clears_the_day(spark, scratch):
    path = seeded_raw(spark, scratch)
    assert raw_table.load_day(path, typed(spark, [Event(event_id="z", event_ts=None)]), DAY1) == 0
    assert sorted(r[0] for r in business(raw_table.read_raw(spark, path))) == ["b", "c"]


def test_day_scan_reads_one_partition(spark, scratch):
    path = seeded_raw(spark, scratch)
    scan = raw_table.raw_day(spark, path, DAY2)
    assert [r["event_id"] for r in scan.collect()] == ["b"]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan


def test_load_all_replaces_everything(spark, scratch):
    path = seeded_raw(spark, scratch)
    n = raw_table.load_all(path, typed(spark, [Event(event_id="q"), Event(event_id="q")]))
    assert n == 2
    assert [r[0] for r in business(raw_table.read_raw(spark, path))] == ["q", "q"]
    assert raw_table.load_all(path, typed(spark, [])) == 0
    assert raw_table.read_raw(spark, path).count() == 0


def test_versions_switch_only_after_write(spark, scratch):
    mart = VersionedTable(spark, f"{scratch}/mart")
    assert mart.current() is None
    b = balances.daily_balance(typed(spark, [Event()]))
    publish_mart(mart, b)
    first, _ = mart.current()
    publish_mart(mart, b.withColumn("inflow", F.col("inflow") + 1))
    second, _ = mart.current()
    assert first != second
    assert mart.read().select("inflow").collect()[0][0] == Decimal("11.00")
    assert "month" in mart.read().columns


def test_upsert_is_idempotent_and_keeps_target_only_keys(spark):
    schema = "dt date, seller_id string, v int"
    target = spark.createDataFrame([(DAY1, "A", 1), (DAY1, "A", 2), (DAY2, "B", 3)], schema)
    updates = spark.createDataFrame([(DAY1, "A", 9), (DAY2, "C", 4)], schema)
    once = upsert(target, updates, ["seller_id", "dt"])
    twice = upsert(once, updates, ["seller_id", "dt"])
    expected = [(DAY1, "A", 9), (DAY2, "B", 3), (DAY2, "C", 4)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_gated_load_leaves_raw_untouched_when_blocked(spark, scratch):
    path = seeded_raw(spark, scratch)
    before = business(raw_table.read_raw(spark, path))
    bad = typed(spark, [Event(event_id="d"), Event(event_id="d")])
    loaded, report = jobs.gated_load_day(spark, path, bad, DAY1)
    assert loaded is False and any(r["blocking"] for r in report)
    assert business(raw_table.read_raw(spark, path)) == before
    loaded, _ = jobs.gated_load_day(spark, path, typed(spark, [Event(event_id="ok")]), DAY1)
    assert loaded is True
    assert sorted(r[0] for r in business(raw_table.read_raw(spark, path))) == ["b", "c", "ok"]


def test_daily_run_blocked_gate_keeps_mart(spark, scratch):
    path = seeded_raw(spark, scratch)
    mart = VersionedTable(spark, f"{scratch}/mart")
    publish_mart(mart, balances.daily_balance(typed(spark, [Event()])))
    before = mart.current()[0]
    with pytest.raises(quality.DQCheckFailed):
        jobs.daily_run(spark, path, typed(spark, [Event(event_id="d")] * 2), mart, DAY1)
    assert mart.current()[0] == before
    # The day was still replaced in raw.
    assert sorted(r[0] for r in business(raw_table.read_raw(spark, path))) == ["b", "c", "d", "d"]


def test_daily_run_publishes_and_asserts(spark, scratch):
    path = seeded_raw(spark, scratch)
    mart = VersionedTable(spark, f"{scratch}/mart")
    result = jobs.daily_run(spark, path, typed(spark, [Event(event_id="n")]), mart, DAY1)
    assert result.mart_published and result.loaded_rows == 1
    assert all(r["passed"] for r in result.assertion_rows)
    assert mart.read().count() == 2


def test_full_rebuild_fails_after_writing(spark, scratch):
    path = seeded_raw(spark, scratch)
    mart = VersionedTable(spark, f"{scratch}/mart")
    with pytest.raises(assertions.AssertionsFailed):
        jobs.full_rebuild(spark, path, typed(spark, [Event(event_type="Order")]), mart)
    assert mart.read().count() == 1


def test_backfill_resumes_without_repeating_days(spark, scratch):
    path = seeded_raw(spark, scratch)
    mart = VersionedTable(spark, f"{scratch}/mart")
    file_rows = typed(spark, [Event(event_id="p"), Event(event_id="q", event_ts=dt.datetime(2026, 6, 2, 1, 0, 0))])
    progress = f"{scratch}/progress"
    jobs.backfill_days(spark, path, file_rows, mart, [DAY1], progress)
    out = jobs.backfill_days(spark, path, file_rows, mart, [DAY1, DAY2], progress)
    assert sorted((r["ds"], r["loaded_rows"]) for r in out.collect()) == [(DAY1, 1), (DAY2, 1)]
    assert sorted(r[0] for r in business(raw_table.read_raw(spark, path))) == ["c", "p", "q"]


def test_incremental_update_equals_full_recompute(spark, scratch, data_dir):
    base = f"{data_dir}/odd"
    history = spark.read.parquet(f"{base}/ledger_raw.parquet")
    new = spark.read.parquet(f"{base}/ledger_upload.parquet")
    path = f"{scratch}/raw"
    raw_table.write_raw(history, path)
    mart = VersionedTable(spark, f"{scratch}/mart")
    publish_mart(mart, balances.daily_balance(history))
    got = jobs.incremental_balance(spark, path, mart, new, f"{scratch}/openings")
    cols = ["event_id", "event_ts", "seller_id", "event_type", "currency", "amount",
            "signed_amount", "direction", "source_system"]
    full = balances.daily_balance(history.select(*cols).unionByName(new.select(*cols)))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{scratch}/openings").count() > 0


def test_key_constraints_refuse_bad_writes(spark):
    batch = typed(spark, [Event(event_id="k"), Event(event_id="k"), Event(event_id="m", currency=None)])
    mart = balances.daily_balance(typed(spark, [Event()]))
    report = assertions.key_constraints(batch, mart, batch.limit(0))
    got = {(r["table_name"], r["rule"]): r["violations"] for r in report.collect()}
    assert len(got) == 13
    assert got[("raw", "primary_key")] == 2
    assert got[("raw", "not_null:currency")] == 1
    assert got[("mart", "primary_key")] == 0
    with pytest.raises(assertions.AssertionsFailed):
        assertions.enforce_constraints(report)


def test_constrained_write_refuses_before_writing(spark, scratch):
    path = seeded_raw(spark, scratch)
    before = business(raw_table.read_raw(spark, path))
    with pytest.raises(assertions.AssertionsFailed):
        jobs.constrained_raw_write(path, typed(spark, [Event(event_id="k"), Event(event_id="k")]))
    assert business(raw_table.read_raw(spark, path)) == before
    report = jobs.constrained_raw_write(path, typed(spark, [Event(event_id="ok")]))
    assert report.where("NOT passed").count() == 0
    assert "ok" in [r[0] for r in business(raw_table.read_raw(spark, path))]


def test_metrics_table_replaces_only_processed_days(spark, scratch):
    path = f"{scratch}/metrics"
    day1 = typed(spark, [Event(event_id="a"), Event(event_id="a")])
    day2 = typed(spark, [Event(event_id="b", event_ts=dt.datetime(2026, 6, 2, 1, 0, 0))])
    quality.store_metrics(quality.metrics_by_day(day1.unionByName(day2)), path)
    quality.store_metrics(quality.metrics_by_day(typed(spark, [Event(event_id="c")])), path)
    got = {(r["dt"], r["name"]): r["failed_rows"] for r in spark.read.parquet(path).collect()}
    assert got[(DAY1, "unique_event_id")] == 0
    assert got[(DAY2, "unique_event_id")] == 0
    assert len(got) == 10


def test_incremental_moves_event_to_earlier_copy(spark, scratch):
    d = dt.datetime
    history = raw(spark, [
        Event(event_id="x", event_ts=d(2026, 6, 5, 9, 0, 0), seller_id="A", signed_amount=Decimal("50.00")),
        Event(event_id="y", event_ts=d(2026, 6, 6, 9, 0, 0), seller_id="A", signed_amount=Decimal("5.00")),
        Event(event_id="z", event_ts=d(2026, 6, 1, 9, 0, 0), seller_id="B", signed_amount=Decimal("7.00")),
    ])
    new = typed(spark, [
        # A redelivery of x with an earlier time and another seller: it wins deduplication.
        Event(event_id="x", event_ts=d(2026, 6, 3, 9, 0, 0), seller_id="B", signed_amount=Decimal("50.00")),
        Event(event_id="w", event_ts=d(2026, 6, 9, 9, 0, 0), seller_id="C", signed_amount=Decimal("1.00")),
    ])
    path = f"{scratch}/raw"
    raw_table.write_raw(history, path)
    mart = VersionedTable(spark, f"{scratch}/mart")
    publish_mart(mart, balances.daily_balance(history))
    got = jobs.incremental_balance(spark, path, mart, new, f"{scratch}/openings")
    cols = raw_table.RAW_COLUMNS[:-1]
    full = balances.daily_balance(history.select(*cols).unionByName(new.select(*cols)))
    assert sorted(got.collect()) == sorted(full.collect())
    a_rows = {r["dt"]: r["running_balance"] for r in got.where("seller_id = 'A'").collect()}
    assert a_rows == {dt.date(2026, 6, 6): Decimal("5.00")}


HEADER = "event_id,event_ts,seller_id,event_type,currency,amount,signed_amount,direction,source_system"


def test_backfill_loads_a_corrected_file(spark, scratch):
    path, progress = seeded_raw(spark, scratch), f"{scratch}/progress"
    mart = VersionedTable(spark, f"{scratch}/mart")
    jobs.backfill_days(spark, path, typed(spark, [Event("wrong")]), mart, [DAY1], progress)
    jobs.backfill_days(spark, path, typed(spark, [Event("right")]), mart, [DAY1], progress)
    assert sorted(r[0] for r in business(raw_table.read_raw(spark, path))) == ["b", "c", "right"]


def test_backfill_resumes_after_a_stop(spark, scratch, monkeypatch):
    path, progress = seeded_raw(spark, scratch), f"{scratch}/progress"
    mart, rows = VersionedTable(spark, f"{scratch}/mart"), typed(spark, [Event("p")])
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "publish_balances", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.backfill_days(spark, path, rows, mart, [DAY1], progress)
    loads = []
    load = raw_table.replace_day
    monkeypatch.setattr(raw_table, "replace_day", lambda p, r, ds: loads.append(ds) or load(p, r, ds))
    out = jobs.backfill_days(spark, path, rows, mart, [DAY1, DAY2], progress)
    assert loads == [DAY2]
    assert sorted((r.ds, r.loaded_rows) for r in out.collect()) == [(DAY1, 1), (DAY2, 0)]


def test_a_writer_sees_versions_of_others(spark, scratch):
    one, two = (VersionedTable(spark, f"{scratch}/mart") for _ in range(2))
    for table, seller in ((one, "A"), (two, "B"), (one, "C")):
        rows = balances.daily_balance(typed(spark, [Event(seller_id=seller)]))
        if table.current():
            jobs.mart_upsert(table, rows)
        else:
            publish_mart(table, rows)
    assert {r.seller_id for r in two.read().collect()} == {"A", "B", "C"}


def test_ids_stored_already_are_refused(spark, scratch):
    path = seeded_raw(spark, scratch)
    with pytest.raises(assertions.AssertionsFailed, match=r"raw.primary_key \(1\)"):
        jobs.constrained_raw_write(path, typed(spark, [Event("a"), Event("new")]))
    assert len(business(raw_table.read_raw(spark, path))) == 3


def test_full_rebuild_runs_every_assertion(spark, scratch):
    mart = VersionedTable(spark, f"{scratch}/mart")
    with pytest.warns(UserWarning, match="accepted_values_event_type"):
        jobs.full_rebuild(spark, f"{scratch}/raw", typed(spark, [Event(event_type="Order")]), mart,
                          raise_on_failure=False)
    assert mart.read().count() == 1


def test_a_repeated_incremental_load_counts_once(spark, scratch, monkeypatch):
    day = dt.datetime
    history = raw(spark, [Event("x", day(2026, 6, 5), "A", signed_amount=Decimal("50.00")),
                          Event("y", day(2026, 6, 6), "A", signed_amount=Decimal("5.00"))])
    # An earlier copy moves x from seller A to seller B.
    new = typed(spark, [Event("x", day(2026, 6, 3), "B", signed_amount=Decimal("50.00"))])
    path, mart = f"{scratch}/raw", VersionedTable(spark, f"{scratch}/mart")
    raw_table.write_raw(history, path)
    publish_mart(mart, balances.daily_balance(history))
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "publish_mart", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.incremental_balance(spark, path, mart, new, f"{scratch}/o1", load="batch-7")
    got = jobs.incremental_balance(spark, path, mart, new, f"{scratch}/o2", load="batch-7")
    assert {(r.seller_id, r.running_balance) for r in got.collect()} == {
        ("A", Decimal("5.00")), ("B", Decimal("50.00"))}
    assert raw_table.read_raw(spark, path).count() == 3


def test_ids_of_the_stored_table_count_as_taken(spark):
    batch = typed(spark, [Event("new"), Event("twice"), Event("twice"), Event("stored"), Event(""), Event(None)])
    stored = raw(spark, [Event("stored"), Event("stored"), Event(""), Event("other"), Event("other"), Event(None)])
    report = assertions.key_constraints(batch, spark.createDataFrame([], "dt date, seller_id string"), stored)
    found = {(r.table_name, r.rule): r.violations for r in report.collect()}
    assert found["raw", "primary_key"] == 4  # twice (2), stored, ''
    assert found["raw", "not_null:event_id"] == 1 and found["mart", "primary_key"] == 0


def test_a_day_load_that_stops_leaves_the_old_day_whole(spark, scratch, monkeypatch):
    path, ds = f"{scratch}/raw", dt.date(2026, 6, 1)
    raw_table.load_day(path, typed(spark, [Event("old"), Event("older")]), ds)

    def held():
        return {r.event_id for r in raw_table.read_raw(spark, path).collect()}

    fails = F.udf(lambda x: 1 // 0, "string")  # breaks the write, not the count before it
    with pytest.raises(Exception, match="ZeroDivisionError"):
        raw_table.replace_day(path, typed(spark, [Event("new")]).withColumn("currency", fails("currency")), ds)
    assert held() == {"old", "older"}

    def stop_before_the_second(spark, source, target, rename=storage.rename):
        if "/new/" in source:
            raise KeyboardInterrupt
        rename(spark, source, target)

    with monkeypatch.context() as m:
        m.setattr(storage, "rename", stop_before_the_second)
        with pytest.raises(KeyboardInterrupt):
            raw_table.load_day(path, typed(spark, [Event("new")]), ds)
    raw_table.load_day(path, typed(spark, [Event("next")]), dt.date(2026, 6, 2))  # has no row of that day
    assert held() == {"new"}
