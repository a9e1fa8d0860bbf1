"""Runnable ledger jobs over a folder of named Parquet tables.

Each function takes a SparkSession and the folder holding `ledger_raw.parquet`,
`ledger_upload.parquet`, `upload_text.parquet` and `balance_snapshot.parquet`, and returns
the job's result as a DataFrame. Jobs that write keep their tables in a fresh folder under
the cluster's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as _dt

from ledgerline.functions import day_of
from ledgerline.operators import (
    ageing,
    assertions,
    balances,
    bookings,
    faults,
    forecast,
    outliers,
    payables,
    quality,
    reports,
    sketches,
    staging,
    statements,
)
from ledgerline.plans import jobs
from ledgerline.schema import EVENTS, TOTAL
from ledgerline.sources import compaction, files, partner_files, raw_table
from ledgerline.sources.history_table import BalanceHistory
from ledgerline.sources.kept_rows import KeptRows
from ledgerline.sources.loaded_days import LoadedDays
from ledgerline.sources.mart_table import VersionedTable, publish_mart
from ledgerline.sources.storage import COMPRESSION, materialize, read_table, work_dir
from ledgerline.sources.views import publish_views
from ledgerline.streaming import jobs as streams


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ledger_raw")


def _upload(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ledger_upload")


def _text(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "upload_text")


def _snapshot(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "balance_snapshot")


# Staging -------------------------------------------------------------------------------

def valid_key_filter(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows with a usable seller, event id and event time."""
    return staging.valid_key_filter(_raw(spark, base))


def staged_events(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned, deduplicated ledger."""
    return staging.staged_events(_raw(spark, base))


def dedup_earliest(spark: SparkSession, base: str) -> DataFrame:
    """The earliest delivery of each event id in a delivered file."""
    return staging.dedup_earliest(_upload(spark, base).select(*staging.EVENT_COLUMNS))


def sign_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Direction and signed amount derived from type and amount, on the delivered file."""
    return staging.sign_amounts(_upload(spark, base))


# Balances ------------------------------------------------------------------------------

def daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """The balance mart computed from the raw ledger."""
    return balances.daily_balance(_raw(spark, base))


def daily_flows(spark: SparkSession, base: str) -> DataFrame:
    """Daily flows over the cleaned ledger."""
    return balances.daily_flows(staging.staged_events(_raw(spark, base)))


def daily_flows_raw(spark: SparkSession, base: str) -> DataFrame:
    """Legacy daily flows straight from raw rows."""
    return balances.daily_flows_raw(_raw(spark, base))


def running_balance(spark: SparkSession, base: str) -> DataFrame:
    """Running balances recomputed over the published daily rows."""
    return balances.running_balance(_snapshot(spark, base))


# Quality -------------------------------------------------------------------------------

def dq_report(spark: SparkSession, base: str) -> DataFrame:
    """The five raw checks over the whole raw table."""
    return quality.dq_report(_raw(spark, base))


def dq_required_fields(spark: SparkSession, base: str) -> DataFrame:
    """Rows missing a required key field."""
    return quality.required_fields_check(_raw(spark, base))


def dq_unique_id(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose event id is shared with another row."""
    return quality.unique_id_check(_raw(spark, base))


def dq_amount_range(spark: SparkSession, base: str) -> DataFrame:
    """The amount check over the raw table and over the text file, one row each."""
    return quality.amount_range_check(_raw(spark, base)).select(
        F.lit("ledger_raw").alias("input_table"), "*"
    ).unionByName(
        quality.amount_range_check(_text(spark, base)).select(
            F.lit("upload_text").alias("input_table"), "*"
        )
    ).select("input_table", "name", "severity", "passed", "failed_rows")


def dq_domains(spark: SparkSession, base: str) -> DataFrame:
    """Rows outside the category domains, as a warning."""
    return quality.domains_check(_raw(spark, base))


def dq_error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of error findings among all raw rows."""
    return quality.error_rate_check(_raw(spark, base))


def dq_gate(spark: SparkSession, base: str) -> DataFrame:
    """The gate's verdict on the raw table: blocking flag, failed checks, warnings.
    `quality.enforce` raises on the same report when a run must stop."""
    return quality.gate_verdict(quality.dq_report(_raw(spark, base)))


def dq_report_export(spark: SparkSession, base: str) -> DataFrame:
    """The raw table's report as one nested record, also printed with a line for each check."""
    return quality.report_export(quality.printed(quality.dq_report(_raw(spark, base))))


def dq_metrics_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The five checks per event day of the raw table, stored in a day-partitioned metrics
    table and read back."""
    path = f"{work_dir(spark, 'dq-metrics')}/metrics"
    quality.store_metrics(quality.metrics_by_day(_raw(spark, base)), path)
    return quality.read_metrics(spark, path)


def dq_text_report(spark: SparkSession, base: str) -> DataFrame:
    """The five checks on the delivered file read as text."""
    return quality.dq_report(_text(spark, base))


# Assertions ----------------------------------------------------------------------------

def assert_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Not-null assertions on staged events and the published mart."""
    return assertions.not_null(staging.staged_events(_raw(spark, base)), _snapshot(spark, base))


def assert_unique(spark: SparkSession, base: str) -> DataFrame:
    """Repeated non-NULL event ids in the delivered file."""
    return assertions.unique_values(_upload(spark, base), "event_id")


def assert_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Staged event types and directions outside their accepted sets."""
    return assertions.accepted_values(staging.staged_events(_raw(spark, base)))


def assert_reconciles(spark: SparkSession, base: str) -> DataFrame:
    """Published mart rows whose net change does not reconcile within one cent."""
    return assertions.not_reconciled(_snapshot(spark, base))


def assert_non_negative(spark: SparkSession, base: str) -> DataFrame:
    """Published mart rows with negative inflow or outflow."""
    return assertions.negative_flows(_snapshot(spark, base))


def assertion_suite(spark: SparkSession, base: str) -> DataFrame:
    """The eleven assertions on staged events and the published mart. A scheduled run
    passes this report to `assertions.enforce_suite`, which fails the job on violations.
    The staged events are written once to the shared folder, since three assertions
    read them."""
    staged = materialize(staging.staged_events(_raw(spark, base)), work_dir(spark, "staged"))
    return assertions.suite(staged, _snapshot(spark, base))


def key_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Legacy key and not-null rules on the delivered file, as an addition to the raw table, and on
    mart rows. `jobs.constrained_raw_write` refuses a write that breaks one."""
    return assertions.key_constraints(_upload(spark, base), _snapshot(spark, base), _raw(spark, base))


# Reports -------------------------------------------------------------------------------

def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Event ids held by several raw rows."""
    return reports.duplicate_keys(_raw(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of the raw key columns."""
    return reports.null_profile(_raw(spark, base))


def large_amount_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows above the legacy sanity limit."""
    return reports.large_amount_rows(_raw(spark, base))


def late_load_days(spark: SparkSession, base: str) -> DataFrame:
    """Event days of raw that were loaded late."""
    return reports.late_load_days(_raw(spark, base))


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """How raw events were redelivered."""
    return reports.redelivery_report(_raw(spark, base))


def reload_plan(spark: SparkSession, base: str) -> DataFrame:
    """Days the new file loads or reloads."""
    return reports.reload_plan(_raw(spark, base), _upload(spark, base))


# Statements ----------------------------------------------------------------------------

def month_end_balances(spark: SparkSession, base: str) -> DataFrame:
    """Monthly seller statements."""
    return statements.month_end_balances(balances.daily_balance(_raw(spark, base)))


def balance_as_of(spark: SparkSession, base: str, as_of: _dt.date = _dt.date(2026, 5, 31)) -> DataFrame:
    """Each seller's balance at the end of `as_of`."""
    return statements.balance_as_of(balances.daily_balance(_raw(spark, base)), as_of)


def negative_balance_days(spark: SparkSession, base: str) -> DataFrame:
    """Sellers whose balance went below zero."""
    return statements.negative_balance_days(balances.daily_balance(_raw(spark, base)))


def platform_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Platform-wide daily flows and balance."""
    return statements.platform_daily_totals(balances.daily_balance(_raw(spark, base)))


def seller_recent_features(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 7- and 30-day seller features."""
    return statements.seller_recent_features(balances.daily_balance(_raw(spark, base)))


def seller_total_check(spark: SparkSession, base: str) -> DataFrame:
    """Latest balance against total net change, per seller of the published mart."""
    return statements.seller_total_check(_snapshot(spark, base))


def snapshot_vs_recompute(spark: SparkSession, base: str) -> DataFrame:
    """Disagreements between the published mart and a fresh recomputation from raw."""
    return statements.snapshot_vs_recompute(
        _snapshot(spark, base), balances.daily_balance(_raw(spark, base))
    )


# Tables and jobs that write -------------------------------------------------------------
# Each run writes into a fresh folder under the shared checkpoint folder: the raw table
# is built day-partitioned from `ledger_raw` (keeping its load times) and the published
# mart from `balance_snapshot`, then the job runs and its result is read back.

def _raw_table(spark: SparkSession, base: str, purpose: str) -> tuple[str, str]:
    work = work_dir(spark, purpose)
    raw_path = f"{work}/raw"
    raw_table.write_raw(_raw(spark, base), raw_path, mode="append")
    return work, raw_path


def _published_snapshot(spark: SparkSession, base: str, work: str) -> VersionedTable:
    mart = VersionedTable(spark, f"{work}/mart")
    snap = _snapshot(spark, base).select(
        "dt", "seller_id", *[F.col(c).cast(TOTAL).alias(c) for c in
                             ["inflow", "outflow", "net_change", "running_balance"]]
    )
    publish_mart(mart, snap)
    return mart


def raw_table_write(spark: SparkSession, base: str) -> DataFrame:
    """Writes the delivered file into a new day-partitioned raw table, stamped with one
    load time, and reads it back with its event_date partition column."""
    path = f"{work_dir(spark, 'raw-write')}/raw"
    raw_table.write_raw(raw_table.stamp_loaded_at(_upload(spark, base)), path, mode="append")
    return raw_table.read_raw(spark, path)


def raw_day_scan(spark: SparkSession, base: str, ds: _dt.date = _dt.date(2026, 6, 15)) -> DataFrame:
    """One day of the raw table. The day is pushed into the scan, which skips what holds other days
    only; `raw_table.raw_day` does the same for a day-partitioned table."""
    return staging.day_slice(_raw(spark, base), ds).select(*raw_table.RAW_COLUMNS)


def load_day(spark: SparkSession, base: str, ds: _dt.date = _dt.date(2026, 6, 30)) -> DataFrame:
    """The raw table after replacing day ds with the delivered file's rows for that day."""
    _, raw_path = _raw_table(spark, base, "load-day")
    raw_table.load_day(raw_path, _upload(spark, base), ds)
    return raw_table.read_raw(spark, raw_path).select(*raw_table.RAW_COLUMNS)


def load_all(spark: SparkSession, base: str) -> DataFrame:
    """The raw table after a full reload from the delivered file."""
    raw_path = f"{work_dir(spark, 'load-all')}/raw"
    raw_table.load_all(raw_path, _upload(spark, base))
    return raw_table.read_raw(spark, raw_path).select(*raw_table.RAW_COLUMNS)


def gated_load_day(spark: SparkSession, base: str, ds: _dt.date = _dt.date(2026, 6, 30)) -> DataFrame:
    """The raw table after a check-before-write load of day ds: unchanged when the file's
    slice for the day fails the gate."""
    _, raw_path = _raw_table(spark, base, "gated-load")
    jobs.gated_load_day(spark, raw_path, _upload(spark, base), ds)
    return raw_table.read_raw(spark, raw_path).select(*raw_table.RAW_COLUMNS)


def raw_gate_day(spark: SparkSession, base: str, ds: _dt.date = _dt.date(2026, 6, 15)) -> DataFrame:
    """The gate's five checks on one day of the raw table; `quality.enforce` on the same
    report fails a run when it blocks. `jobs.gate_day` reads a day-partitioned table instead."""
    return quality.dq_report(raw_day_scan(spark, base, ds))


def daily_run(spark: SparkSession, base: str, ds: _dt.date = _dt.date(2026, 7, 1)) -> DataFrame:
    """One scheduled run for day ds; one row: loaded rows, the gate's verdict, and whether
    the mart was published."""
    work, raw_path = _raw_table(spark, base, "daily-run")
    mart = _published_snapshot(spark, base, work)
    result = jobs.daily_run(spark, raw_path, _upload(spark, base), mart, ds,
                            raise_on_failure=False)
    return spark.createDataFrame(
        [(ds, result.loaded_rows, result.has_blocking_failures, result.mart_published)],
        "ds date, loaded_rows long, has_blocking_failures boolean, mart_published boolean",
    )


def backfill_days(spark: SparkSession, base: str,
                  first: _dt.date = _dt.date(2026, 6, 28),
                  last: _dt.date = _dt.date(2026, 7, 3)) -> DataFrame:
    """Loads and gates each day from `first` to `last`, then rebuilds the mart once."""
    work, raw_path = _raw_table(spark, base, "backfill")
    mart = _published_snapshot(spark, base, work)
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return jobs.backfill_days(spark, raw_path, _upload(spark, base), mart, days,
                              f"{work}/progress")


def full_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """The mart as written by a full rebuild from the delivered file. The assertions run after
    the write; what they find is warned about."""
    work = work_dir(spark, "full-rebuild")
    mart = _published_snapshot(spark, base, work)
    return jobs.full_rebuild(spark, f"{work}/raw", _upload(spark, base), mart,
                             raise_on_failure=False).select(*jobs.balances_cols())


def mart_full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The new mart version, month-partitioned, replacing the published one entirely."""
    work = work_dir(spark, "mart-refresh")
    mart = _published_snapshot(spark, base, work)
    return jobs.mart_full_refresh(spark, _raw(spark, base), mart).select(
        *jobs.balances_cols(), "month"
    )


def mart_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The published mart after merging balances computed from the delivered file."""
    work = work_dir(spark, "mart-upsert")
    mart = _published_snapshot(spark, base, work)
    updates = materialize(balances.daily_balance(_upload(spark, base)), f"{work}/updates")
    return jobs.mart_upsert(mart, updates)


def daily_balance_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Legacy: balances straight from raw rows, merged into the published mart."""
    work = work_dir(spark, "legacy-upsert")
    mart = _published_snapshot(spark, base, work)
    updates = materialize(balances.balances_from_raw(_raw(spark, base)), f"{work}/updates")
    return jobs.mart_upsert(mart, updates)


def incremental_balance(spark: SparkSession, base: str) -> DataFrame:
    """The mart over raw history updated incrementally with the delivered file."""
    work, raw_path = _raw_table(spark, base, "incremental")
    mart, kept = _begun_mart(spark, base, work)
    return jobs.incremental_balance(spark, raw_path, mart, _upload(spark, base),
                                    f"{work}/openings", kept=kept)


def _begun_mart(spark: SparkSession, base: str, work: str) -> tuple[VersionedTable, KeptRows]:
    """The mart over raw history, and the kept rows behind it."""
    mart, kept = VersionedTable(spark, f"{work}/mart"), KeptRows(spark, f"{work}/kept")
    kept.begin(staging.staged_events(_raw(spark, base)))
    publish_mart(mart, balances.with_running_balance(kept.daily_flows()))
    return mart, kept


def balance_history(spark: SparkSession, base: str,
                    first: _dt.date = _dt.date(2026, 6, 28), last: _dt.date = _dt.date(2026, 7, 3)) -> DataFrame:
    """Every state of the balance mart's rows: as first published from raw (run 0), then after
    loading each day from `first` to `last` (runs 1 and on) from the delivered file."""
    work, raw_path = _raw_table(spark, base, "history")
    history = BalanceHistory(spark, f"{work}/history")
    staged = raw_table.stage_by_day(_upload(spark, base), f"{work}/file")
    loading = LoadedDays(spark, raw_path, staged, first, last, f"{work}/flows")
    history.record(0, loading.balances())
    for run in range(1, (last - first).days + 2):
        ds = first + _dt.timedelta(days=run - 1)
        raw_table.replace_day(raw_path, raw_table.staged_day(staged, ds), ds)
        starts = loading.refresh()
        history.record(run, loading.balances(starts), starts)
    return history.states()


def compact_raw_table(spark: SparkSession, base: str) -> DataFrame:
    """The raw table after merging the small files that several loads left in each day."""
    raw_path = f"{work_dir(spark, 'compaction')}/raw"
    for part in range(LANDING_FILES):
        some = F.pmod(F.hash("event_id", "seller_id"), F.lit(LANDING_FILES)) == part
        raw_table.write_raw(_raw(spark, base).where(some), raw_path)
    compaction.compact(spark, raw_path).orderBy("event_date").show(10_000)
    return raw_table.read_raw(spark, raw_path).select(*raw_table.RAW_COLUMNS)


# Files ----------------------------------------------------------------------------------

def file_audit(spark: SparkSession, base: str) -> DataFrame:
    """The five checks on the delivered text file, printed and returned, loading nothing.
    `audit_file` is the command-line form, which fails on a blocking check."""
    return quality.printed(quality.dq_report(_text(spark, base)))


def audit_file(spark: SparkSession, csv_path: str) -> list:
    """Reads a delivered CSV file as text, prints the verdict and each check, and raises
    DQCheckFailed when an error check fails."""
    report = quality.dq_report(files.read_events_csv(spark, csv_path, as_text=True))
    rows = quality.collected(report)
    print(quality.verdict_text(rows))
    if any(r["blocking"] for r in rows):
        raise quality.DQCheckFailed(quality.verdict_text(rows), rows)
    return rows


def csv_typed_scan(spark: SparkSession, base: str) -> DataFrame:
    """The text file parsed under the typed schema; raises MalformedFile, with no output,
    when any value does not parse."""
    return files.parse_strict(_text(spark, base))


def typed_parse_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The text file's rows that parse, typed; the others go to a quarantine table with
    the first failing column as reason."""
    work = work_dir(spark, "quarantine")
    files.parse_with_quarantine(_text(spark, base), f"{work}/good", f"{work}/quarantine")
    return spark.read.schema(EVENTS).parquet(f"{work}/good")


def partner_file_load(spark: SparkSession, base: str) -> DataFrame:
    """The text file loaded as a partner's: every row, typed, with what became of it."""
    work, raw_path = _raw_table(spark, base, "partner")
    rows, counts = partner_files.load_partner_file(
        spark, _text(spark, base), raw_path, f"{work}/quarantine", VersionedTable(spark, f"{work}/mart"))
    print(", ".join(f"{status}: {n} rows" for status, n in sorted(counts.items())))
    return rows


def csv_export(spark: SparkSession, base: str) -> DataFrame:
    """The delivered file exported as one headered CSV file; returns its numbered lines."""
    lines = files.csv_lines(_upload(spark, base))
    path = f"{work_dir(spark, 'csv-export')}/events.csv"
    staged = materialize(lines, f"{path}.lines")
    files.write_csv(staged, path)
    return staged


def inject_faults(spark: SparkSession, base: str) -> DataFrame:
    """A dirty copy of the delivered file with 2% injected faults."""
    return faults.inject_faults(_upload(spark, base), 0.02)


# Sketches and outliers -----------------------------------------------------------------

def approx_active_sellers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active sellers per day of the staged ledger."""
    return sketches.active_sellers_daily(staging.staged_events(_raw(spark, base)))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated amount quantiles per event type over all raw rows."""
    return sketches.amount_quantiles(_raw(spark, base))


def approx_distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct event ids and redelivered rows of raw."""
    return sketches.distinct_ids(_raw(spark, base))


def approx_heavy_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Sellers holding at least 1% of raw rows, with estimated row counts."""
    return sketches.heavy_sellers(_raw(spark, base))


def delivery_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many event ids any two deliveries share, estimated: the days of raw and the delivered
    file. The summary of each is stored, and the file is compared with those of the days."""
    path = work_dir(spark, "deliveries")
    days = sketches.delivery_summaries(_raw(spark, base), day_of("event_ts").cast("string"))
    days = materialize(days, f"{path}/days")
    file = materialize(sketches.delivery_summaries(_upload(spark, base), F.lit("ledger_upload")), f"{path}/file")
    return sketches.delivery_overlap(days).unionByName(sketches.delivery_overlap(days, file))


def amount_outliers_learned(spark: SparkSession, base: str) -> DataFrame:
    """Delivered-file amounts flagged against bounds learned from the staged raw history."""
    return outliers.learned_outliers(staging.staged_events(_raw(spark, base)), _upload(spark, base))


def negative_balance_forecast(spark: SparkSession, base: str, as_of: _dt.date = _dt.date(2026, 5, 31)) -> DataFrame:
    """How likely each solvent seller is to fall below zero within 30 days of `as_of`, and
    whether it did."""
    daily = materialize(balances.daily_balance(_raw(spark, base)), work_dir(spark, "forecast-daily"))
    return forecast.negative_balance_forecast(daily, as_of)


def double_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of staged events that were probably booked more than once under different ids."""
    return bookings.double_bookings(staging.staged_events(_raw(spark, base)))


# Streaming ------------------------------------------------------------------------------
# The delivered file is split into several files in a landing folder and streamed one
# file per micro-batch until drained; the result is read back from the job's tables.

LANDING_FILES = 4


def _landing(spark: SparkSession, base: str, work: str) -> str:
    landing = f"{work}/landing"
    # By time, so that redeliveries of an id arrive in different batches.
    _upload(spark, base).repartition(LANDING_FILES, F.hash("event_ts", "seller_id")).write.option(
        "compression", COMPRESSION).parquet(landing)
    return landing


def stream_ingest_raw(spark: SparkSession, base: str) -> DataFrame:
    """The raw table after streaming the delivered file into it."""
    work, raw_path = _raw_table(spark, base, "stream-ingest")
    landing = _landing(spark, base, work)
    streams.ingest_raw(spark, landing, raw_path, f"{work}/checkpoint", max_files_per_trigger=1)
    return raw_table.read_raw(spark, raw_path).select(*raw_table.RAW_COLUMNS)


def stream_staged_events(spark: SparkSession, base: str) -> DataFrame:
    """Staged events over raw history plus the streamed delivered file."""
    work = work_dir(spark, "stream-staged")
    landing = _landing(spark, base, work)
    log = f"{work}/kept"
    streams.seed_dedup_log(_raw(spark, base), log)
    streams.dedup_stream(spark, landing, log, f"{work}/checkpoint", max_files_per_trigger=1)
    return streams.read_dedup_log(spark, log)


def stream_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """The balance mart kept current while the delivered file streams in."""
    work, raw_path = _raw_table(spark, base, "stream-balance")
    mart, kept = _begun_mart(spark, base, work)
    landing = _landing(spark, base, work)
    streams.balance_stream(spark, landing, raw_path, mart, f"{work}/checkpoint",
                           max_files_per_trigger=1, kept=kept)
    return mart.read().select(*jobs.balances_cols())


def stream_dq_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-day quality metrics of the delivered file, computed as it streams in."""
    work = work_dir(spark, "stream-dq")
    landing = _landing(spark, base, work)
    metrics = f"{work}/metrics"
    streams.dq_metrics_stream(spark, landing, metrics, f"{work}/counters",
                              f"{work}/checkpoint", max_files_per_trigger=1)
    return quality.read_metrics(spark, metrics)


# Data-quality views by producer --------------------------------------------------------

def sign_direction_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose signed amount contradicts their direction or amount."""
    return reports.sign_direction_mismatches(_raw(spark, base))


def source_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Quality findings per producer system of raw."""
    return reports.source_quality_scorecard(_raw(spark, base))


def currency_flows(spark: SparkSession, base: str) -> DataFrame:
    """Staged daily flows per seller and currency."""
    return statements.currency_flows(staging.staged_events(_raw(spark, base)))


def seller_activity_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of idle days between each seller's active days."""
    return statements.seller_activity_gaps(balances.daily_balance(_raw(spark, base)))


def dq_metrics_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each day's quality values of raw against their trailing 7-day baseline, with alerts."""
    return quality.metrics_trend(quality.metrics_by_day(_raw(spark, base)))


# Where the money stands ------------------------------------------------------------------

def seller_statement(spark: SparkSession, base: str) -> DataFrame:
    """Itemised monthly statements of all sellers, read from the published views."""
    names = publish_views(_raw(spark, base))
    return ageing.seller_statement(spark.table(names["stg_events"]),
                                   spark.table(names["seller_balance_daily"]))


def raw_to_mart_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the rows and money of raw that cleaning drops or keeps."""
    return ageing.raw_to_mart_bridge(_raw(spark, base))


def payables_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """The monthly report of what the marketplace owes its sellers."""
    staged = materialize(staging.staged_events(_raw(spark, base)), work_dir(spark, "payables"))
    return payables.payables_rollforward(staged, balances.balances_from_staged(staged))


def payout_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Which orders each payout, refund or fee was paid from."""
    staged = materialize(staging.staged_events(_raw(spark, base)), work_dir(spark, "settlement"))
    return payables.payout_settlement(staged)


def balance_ageing(spark: SparkSession, base: str, as_of: _dt.date = _dt.date(2026, 6, 30)) -> DataFrame:
    """What sellers are owed at the end of `as_of`, by age."""
    return ageing.balance_ageing(balances.daily_balance(_raw(spark, base)), as_of)
