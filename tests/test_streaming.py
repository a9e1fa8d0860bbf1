"""Streaming jobs: results equal the batch jobs, and a stop and restart loses or repeats
nothing."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import balances, quality, staging
from ledgerline.schema import EVENT_COLUMNS
from ledgerline.sources import raw_table
from ledgerline.sources.mart_table import VersionedTable, publish_mart
from ledgerline.streaming import jobs as streams
from tests.rows import Event, typed


def landing_in_parts(spark, data_dir, scratch, parts=3):
    up = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_upload.parquet"))
    landing = f"{scratch}/landing"
    # Split so that ids, missing ids and missing times occur in several batches.
    up.repartition(parts).write.parquet(landing)
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    return up, landing, files


def test_ingest_survives_restart_exactly_once(spark, data_dir, scratch):
    up, landing, files = landing_in_parts(spark, data_dir, scratch)
    # Hide all but the first file, ingest, then restart once the rest arrive.
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    for f in files[1:]:
        os.rename(f"{landing}/{f}", f"{hidden}/{f}")
    raw_path = f"{scratch}/raw"
    ckpt = f"{scratch}/ckpt"
    streams.ingest_raw(spark, landing, raw_path, ckpt)
    first = raw_table.read_raw(spark, raw_path).count()
    for f in files[1:]:
        os.rename(f"{hidden}/{f}", f"{landing}/{f}")
    streams.ingest_raw(spark, landing, raw_path, ckpt, max_files_per_trigger=1)
    streams.ingest_raw(spark, landing, raw_path, ckpt)
    got = raw_table.read_raw(spark, raw_path).select(*EVENT_COLUMNS)
    assert 0 < first < got.count()
    assert got.exceptAll(up).count() == 0 and up.exceptAll(got).count() == 0


def test_dedup_stream_equals_batch_staging(spark, data_dir, scratch):
    up, landing, _ = landing_in_parts(spark, data_dir, scratch)
    history = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_raw.parquet"))
    log = f"{scratch}/kept"
    streams.seed_dedup_log(history, log)
    streams.dedup_stream(spark, landing, log, f"{scratch}/ckpt", max_files_per_trigger=1)
    streams.dedup_stream(spark, landing, log, f"{scratch}/ckpt")
    got = streams.read_dedup_log(spark, log)
    want = staging.staged_events(history.select(*EVENT_COLUMNS).unionByName(up))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_balance_stream_equals_batch(spark, data_dir, scratch):
    up, landing, _ = landing_in_parts(spark, data_dir, scratch, parts=2)
    history = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_raw.parquet"))
    raw_path = f"{scratch}/raw"
    raw_table.write_raw(history, raw_path)
    mart = VersionedTable(spark, f"{scratch}/mart")
    publish_mart(mart, balances.daily_balance(history))
    streams.balance_stream(spark, landing, raw_path, mart, f"{scratch}/ckpt",
                           max_files_per_trigger=1)
    got = mart.read().select(*balances.balances_from_staged(
        staging.staged_events(history)).columns)
    want = balances.daily_balance(history.select(*EVENT_COLUMNS).unionByName(up))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dq_metrics_stream_ignores_batch_split(spark, data_dir, scratch):
    up, landing, _ = landing_in_parts(spark, data_dir, scratch)
    metrics = f"{scratch}/metrics"
    streams.dq_metrics_stream(spark, landing, metrics, f"{scratch}/counters", f"{scratch}/ckpt",
                              max_files_per_trigger=1)
    got = spark.read.parquet(metrics).select(
        "dt", "name", "severity", "passed", "failed_rows", "rate", "total_rows")
    want = quality.metrics_by_day(up)
    cols = got.columns
    a = sorted(map(repr, got.select(*cols).collect()))
    b = sorted(map(repr, want.select(*cols).collect()))
    assert a == b
    assert got.where(F.col("dt").isNull()).count() in (0, 5)


def _split_landing(landing, files, scratch):
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    for f in files[1:]:
        os.rename(f"{landing}/{f}", f"{hidden}/{f}")
    return hidden


def _release(landing, files, hidden):
    for f in files[1:]:
        os.rename(f"{hidden}/{f}", f"{landing}/{f}")


def test_dq_metrics_stream_restart_gives_same_result(spark, data_dir, scratch):
    up, landing, files = landing_in_parts(spark, data_dir, scratch)
    hidden = _split_landing(landing, files, scratch)
    args = (f"{scratch}/metrics", f"{scratch}/counters", f"{scratch}/ckpt")
    streams.dq_metrics_stream(spark, landing, *args)
    _release(landing, files, hidden)
    streams.dq_metrics_stream(spark, landing, *args, max_files_per_trigger=1)
    got = spark.read.parquet(f"{scratch}/metrics").select(
        "dt", "name", "severity", "passed", "failed_rows", "rate", "total_rows")
    want = quality.metrics_by_day(up)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))


def test_balance_stream_restart_gives_same_mart(spark, data_dir, scratch):
    up, landing, files = landing_in_parts(spark, data_dir, scratch, parts=2)
    history = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_raw.parquet"))
    raw_path = f"{scratch}/raw"
    raw_table.write_raw(history, raw_path)
    mart = VersionedTable(spark, f"{scratch}/mart")
    publish_mart(mart, balances.daily_balance(history))
    hidden = _split_landing(landing, files, scratch)
    streams.balance_stream(spark, landing, raw_path, mart, f"{scratch}/ckpt")
    _release(landing, files, hidden)
    streams.balance_stream(spark, landing, raw_path, VersionedTable(spark, f"{scratch}/mart"),
                           f"{scratch}/ckpt")
    got = VersionedTable(spark, f"{scratch}/mart").read().drop("month")
    want = balances.daily_balance(history.select(*EVENT_COLUMNS).unionByName(up))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compacted_dedup_log_reads_the_same(spark, data_dir, scratch):
    up, landing, files = landing_in_parts(spark, data_dir, scratch)
    history = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_raw.parquet"))
    log = f"{scratch}/kept"
    snaps = VersionedTable(spark, f"{scratch}/snapshots")
    streams.seed_dedup_log(history, log)
    hidden = _split_landing(landing, files, scratch)
    streams.dedup_stream(spark, landing, log, f"{scratch}/ckpt")
    through = streams.compact_dedup_log(spark, log, snaps)
    assert through == 0
    _release(landing, files, hidden)
    streams.dedup_stream(spark, landing, log, f"{scratch}/ckpt", max_files_per_trigger=1)
    got = streams.read_dedup_log(spark, log, snaps)
    want = staging.staged_events(history.select(*EVENT_COLUMNS).unionByName(up))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    streams.compact_dedup_log(spark, log, snaps)
    again = streams.read_dedup_log(spark, log, snaps)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_a_day_load_replaces_streamed_rows_and_the_stream_goes_on(spark, scratch):
    landing, path, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"

    def deliver(*ids):
        typed(spark, [Event(i) for i in ids]).write.mode("append").parquet(landing)
        streams.ingest_raw(spark, landing, path, ckpt)

    def stored():
        return sorted(r.event_id for r in raw_table.read_raw(spark, path).collect())

    deliver("s1", "s2")
    raw_table.load_day(path, typed(spark, [Event("n")]), date(2026, 6, 1))
    assert stored() == ["n"]
    deliver("s3")
    assert stored() == ["n", "s3"]
    raw_table.load_all(path, typed(spark, [Event("all")]))
    deliver("s4")
    assert stored() == ["all", "s4"]


def test_metrics_count_missing_keys_once_over_batches(spark, scratch):
    landing = f"{scratch}/landing"
    for _ in range(2):
        typed(spark, [Event(None, None)]).write.mode("append").parquet(landing)
    streams.dq_metrics_stream(spark, landing, f"{scratch}/m", f"{scratch}/c", f"{scratch}/ckpt",
                              max_files_per_trigger=1)
    rows = quality.read_metrics(spark, f"{scratch}/m").collect()
    assert {r.total_rows for r in rows} == {2}


def test_metrics_survive_an_empty_first_file(spark, scratch):
    landing = f"{scratch}/landing"
    for events in ([], [Event()]):
        typed(spark, events).coalesce(1).write.mode("append").parquet(landing)
        streams.dq_metrics_stream(spark, landing, f"{scratch}/m", f"{scratch}/c", f"{scratch}/ckpt",
                                  max_files_per_trigger=1)
    assert {r.total_rows for r in quality.read_metrics(spark, f"{scratch}/m").collect()} == {1}


def test_csv_deliveries_are_checked_by_header(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.csv", "w") as f:
        # Invented delivery with a quoted field.
        f.write(",".join(EVENT_COLUMNS) + '\nc1,2026-06-01 08:00:00,"K,7",order,USD,1.00,1.00,in,till\n')
    streams.ingest_raw(spark, landing, f"{scratch}/raw", f"{scratch}/ckpt", fmt="csv")
    assert raw_table.read_raw(spark, f"{scratch}/raw").first().seller_id == "K,7"
    swapped = EVENT_COLUMNS.copy()
    swapped[2], swapped[3] = swapped[3], swapped[2]
    with open(f"{landing}/b.csv", "w") as f:
        f.write(",".join(swapped) + "\nc2,2026-06-01 08:00:00,order,K7,USD,1.00,1.00,in,till\n")
    with pytest.raises(Exception):
        streams.ingest_raw(spark, landing, f"{scratch}/raw", f"{scratch}/ckpt", fmt="csv")
