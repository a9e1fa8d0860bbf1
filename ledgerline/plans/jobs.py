"""Jobs that write tables: loading raw days, gating them, rebuilding or merging the mart,
and updating it incrementally.

Only counts, the five report rows and the eleven assertion rows ever reach the driver;
event rows stay on the executors. Each step that must not leave a half-done state
stages its input in the shared folder first, and the mart is always published as a new
version that readers switch to only after it has been written.
"""

from __future__ import annotations

import datetime as _dt
import uuid
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import day_of
from ledgerline.operators import assertions, balances, quality, staging
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.schema import DEFAULT_ERROR_RATE_THRESHOLD, EVENT_COLUMNS, EVENT_DATE, TOTAL
from ledgerline.sources import raw_table
from ledgerline.sources.kept_rows import KeptRows
from ledgerline.sources.mart_table import VersionedTable, publish_mart, upsert
from ledgerline.sources.storage import materialize, path_exists, scratch


@dataclass
class RunResult:
    """What a scheduled run exposes: the day, loaded rows, the gate's report rows, and
    whether the mart was published and passed its assertions."""

    ds: _dt.date
    loaded_rows: int
    report: list = field(default_factory=list)
    has_blocking_failures: bool = False
    mart_published: bool = False
    assertion_rows: list = field(default_factory=list)
    error: Exception | None = None


def gate_day(spark: SparkSession, raw_path: str, ds: _dt.date,
             threshold: float = DEFAULT_ERROR_RATE_THRESHOLD) -> DataFrame:
    """The five checks on one day of raw, read from that day's partition only."""
    return quality.dq_report(raw_table.raw_day(spark, raw_path, ds), threshold)


def publish_balances(spark: SparkSession, raw_path: str, mart: VersionedTable,
                     staged_path: str) -> tuple[DataFrame, DataFrame]:
    """Rebuilds the mart from all raw history and publishes it; returns staged events and
    the published mart for the assertions that follow. The staged events are written once
    to `staged_path` because both the mart and the assertions read them."""
    raw = raw_table.read_raw(spark, raw_path).select(*raw_table.RAW_COLUMNS)
    staged = materialize(staging.staged_events(raw), staged_path)
    publish_mart(mart, balances.balances_from_staged(staged))
    return staged, mart.read()


def daily_run(
    spark: SparkSession,
    raw_path: str,
    file_rows: DataFrame,
    mart: VersionedTable,
    ds: _dt.date,
    threshold: float = DEFAULT_ERROR_RATE_THRESHOLD,
    raise_on_failure: bool = True,
) -> RunResult:
    """The scheduled run for day ds: replace the day in raw, gate it, and only if nothing
    blocks rebuild the mart from all history and assert it. Stops at the first failure;
    raw keeps the new day even when the gate blocks, and the mart then stays unchanged."""
    result = RunResult(ds=ds, loaded_rows=raw_table.load_day(raw_path, file_rows, ds))
    report = result.report = quality.collected(gate_day(spark, raw_path, ds, threshold))
    result.has_blocking_failures = any(r["blocking"] for r in report)
    if result.has_blocking_failures:
        result.error = quality.DQCheckFailed(quality.verdict_text(report), report)
    else:
        with scratch(spark, "staged") as staged_path:
            staged, published = publish_balances(spark, raw_path, mart, staged_path)
            result.mart_published = True
            suite = assertions.suite(staged, published)
            try:
                result.assertion_rows = assertions.enforce_suite(suite)
            except assertions.AssertionsFailed as failed:
                result.assertion_rows = failed.rows
                result.error = failed
    if raise_on_failure and result.error is not None:
        raise result.error
    return result


def full_rebuild(
    spark: SparkSession, raw_path: str, file_rows: DataFrame, mart: VersionedTable,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Reloads the whole raw table from one file, rebuilds and publishes the mart, and runs
    the assertions with no raw gate. When one fails, the mart has been written already; the
    job then fails, or with `raise_on_failure` off warns. Returns the published mart."""
    raw_table.load_all(raw_path, file_rows)
    with scratch(spark, "staged") as staged_path:
        staged, published = publish_balances(spark, raw_path, mart, staged_path)
        try:
            assertions.enforce_suite(assertions.suite(staged, published))
        except assertions.AssertionsFailed as failed:
            if raise_on_failure:
                raise
            warnings.warn(str(failed), stacklevel=2)
    return published


def backfill_days(
    spark: SparkSession,
    raw_path: str,
    file_rows: DataFrame,
    mart: VersionedTable,
    days: list[_dt.date],
    progress_path: str,
    threshold: float = DEFAULT_ERROR_RATE_THRESHOLD,
) -> DataFrame:
    """Loads and gates each day in ascending order (a blocked day does not stop later ones),
    then rebuilds the mart once from the final raw table. The file is parsed once into a
    day-partitioned staging table, so each day reads only its own slice.

    Finished days are recorded in a progress table under the file's content, so a rerun after a
    stop resumes with the first unfinished day, while a corrected file starts afresh. So does any
    rerun after a finished backfill. Every load replaces its whole day, so no day is duplicated."""
    with scratch(spark, "backfill-file") as stage_path:
        staged = raw_table.stage_by_day(file_rows, stage_path)
        content = staged.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*EVENT_COLUMNS).cast("decimal(38)"))).first()
        past = _progress(spark, progress_path).where(F.col("run").startswith(f"{content[0]}/{content[1]}/"))
        run = f"{content[0]}/{content[1]}/{past.where('ds IS NULL').count()}"
        done = {r.ds for r in past.where(F.col("run") == run).collect()}
        for ds in sorted(set(days) - done):
            loaded = raw_table.replace_day(raw_path, raw_table.staged_day(staged, ds), ds)
            report = gate_day(spark, raw_path, ds, threshold).collect()
            _record(spark, progress_path, run, ds, loaded, any(r["blocking"] for r in report))
    with scratch(spark, "staged") as staged_path:
        publish_balances(spark, raw_path, mart, staged_path)
    _record(spark, progress_path, run, None, None, None)  # finished
    return _progress(spark, progress_path).where((F.col("run") == run) & F.col("ds").isin(list(days))).drop("run")


PROGRESS = "run string, ds date, loaded_rows long, has_blocking_failures boolean"


def _progress(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROGRESS)
    return spark.read.schema(PROGRESS).parquet(path)


def _record(spark: SparkSession, path: str, *row) -> None:
    spark.createDataFrame([row], PROGRESS).write.mode("append").parquet(path)


def gated_load_day(
    spark: SparkSession, raw_path: str, file_rows: DataFrame, ds: _dt.date,
    threshold: float = DEFAULT_ERROR_RATE_THRESHOLD,
) -> tuple[bool, list]:
    """Check-before-write load: parses the whole file, gates the file's slice for ds, and replaces the day in raw
    only when nothing blocks. Returns whether the day was loaded, and the report rows."""
    with scratch(spark, "gated-load") as path:
        staged_slice = raw_table.staged_day(raw_table.stage_by_day(file_rows, path), ds)
        report = quality.collected(quality.dq_report(staged_slice, threshold))
        if any(r["blocking"] for r in report):
            return False, report
        raw_table.replace_day(raw_path, staged_slice, ds)
        return True, report


def constrained_raw_write(raw_path: str, batch: DataFrame, mart_rows: DataFrame | None = None,
                          loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Appends a batch to the raw table only if it satisfies the legacy constraints (all nine
    columns present, event_id unique in the batch and the table; for mart rows, (seller_id, dt)
    unique and present). The batch is staged and checked first; nothing is written when a rule
    fails, and AssertionsFailed names the broken rules. Returns the constraint report."""
    spark = batch.sparkSession
    with scratch(spark, "constrained-batch") as path:
        staged = materialize(batch.select(*EVENT_COLUMNS), path)
        mart = mart_rows if mart_rows is not None else spark.createDataFrame(
            [], "dt date, seller_id string")
        report = assertions.key_constraints(staged, mart, raw_table.read_raw(spark, raw_path))
        rows = assertions.enforce_constraints(report)
        raw_table.write_raw(raw_table.stamp_loaded_at(staged, loaded_at), raw_path)
        return spark.createDataFrame(rows, report.schema)


def mart_full_refresh(spark: SparkSession, raw: DataFrame, mart: VersionedTable) -> DataFrame:
    """Publishes daily_balance over `raw` as a complete new mart version (all months)."""
    publish_mart(mart, balances.daily_balance(raw))
    return mart.read()


def mart_upsert(mart: VersionedTable, updates: DataFrame) -> DataFrame:
    """Merges balance rows into the current mart by (seller_id, dt) and publishes the result
    as a new version; the current version is only read, never overwritten."""
    merged = upsert(mart.read().select(*balances_cols()), updates.select(*balances_cols()),
                    ["seller_id", "dt"])
    publish_mart(mart, merged)
    return mart.read().select(*balances_cols())


def incremental_balance(
    spark: SparkSession,
    raw_path: str,
    mart: VersionedTable,
    new_events: DataFrame,
    openings_path: str,
    stage_input: bool = True,
    load: str | None = None,
    kept: KeptRows | None = None,
) -> DataFrame:
    """Appends new events to raw and updates the mart by recomputing, for each affected
    seller only, the days from its earliest affected day on, starting from the seller's
    opening balance (its running balance on the last earlier mart day).

    A seller-day is affected when a new row lands on it, or when a new copy of an event
    moves that event away from it (a copy with an earlier time wins deduplication). The
    opening balances used are kept as a table per run.

    With `kept`, the kept row of each id, the raw table is only appended to, never read. `kept`
    has to cover all of raw, so begin it anew after days of raw were replaced. Without it, events
    whose ids occur in the affected range are re-deduplicated, by a semi join of the raw ids.

    A run under a `load` id can be repeated after a stop at any point: it replaces the rows that
    it added to raw, and looks for affected sellers in raw without them."""
    previous = mart.read().select(*balances_cols())
    with scratch(spark, "incremental") as tmp:
        stamped = raw_table.stamp_loaded_at(new_events)
        # A delivered file is staged so it is parsed once; a micro-batch can always be
        # re-read from its durable source files, so streams pass stage_input=False.
        new_rows = materialize(stamped, f"{tmp}/incoming") if stage_input else stamped
        if kept is None:
            starts, flows = _flows_by_search(spark, raw_path, new_rows, load, tmp)
        else:
            load = load or f"batch-{uuid.uuid4().hex}"
            raw_table.write_raw(new_rows, raw_path, load=load)
            starts = _first_days(kept.add(new_rows, load), tmp)
            flows = kept.daily_flows(starts)

        openings = (
            previous.join(starts, "seller_id")
            .where(F.col("dt") < F.col("from_dt"))
            .groupBy("seller_id")
            .agg(F.max_by("running_balance", "dt").cast(TOTAL).alias("opening_balance"))
        )
        openings = materialize(
            starts.join(openings, "seller_id", "left").select(
                "seller_id", "from_dt",
                F.coalesce("opening_balance", F.lit(0).cast(TOTAL)).alias("opening_balance"),
            ),
            openings_path,
        )
        recomputed = (
            balances.with_running_balance(flows)
            .join(openings, "seller_id")
            .select(
                "dt", "seller_id", "inflow", "outflow", "net_change",
                (F.col("running_balance") + F.col("opening_balance")).cast(TOTAL)
                .alias("running_balance"),
            )
        )
        unchanged = previous.join(starts, "seller_id", "left").where(
            F.col("from_dt").isNull() | (F.col("dt") < F.col("from_dt"))
        ).select(*balances_cols())
        publish_mart(mart, recomputed, unchanged)
    return mart.read().select(*balances_cols())


def _first_days(touched: DataFrame, tmp: str) -> DataFrame:
    """Each affected seller with its earliest affected day, sized once for every join with it."""
    starts = touched.groupBy("seller_id").agg(F.min("dt").alias("from_dt"))
    return bounded_broadcast(materialize(starts, f"{tmp}/affected"))


def _flows_by_search(spark: SparkSession, raw_path: str, new_rows: DataFrame, load: str | None,
                     tmp: str) -> tuple[DataFrame, DataFrame]:
    """Appends the new rows to raw, and finds the affected sellers with their first affected days,
    and their daily flows from there on, by searching raw for copies of events."""
    old_raw = raw_table.read_raw(spark, raw_path, without_load=load)

    new_valid = staging.valid_key_filter(new_rows)
    new_ids = new_valid.select("event_id")
    old_hits = staging.staged_events(copies_of(spark, old_raw, new_ids, f"{tmp}/new-ids"))
    touched = new_valid.select("seller_id", day_of("event_ts").alias("dt")).unionByName(
        old_hits.select("seller_id", day_of("event_ts").alias("dt"))
    )
    starts = _first_days(touched, tmp)

    raw_table.write_raw(new_rows, raw_path, load=load)
    raw = raw_table.read_raw(spark, raw_path)
    earliest = starts.select(F.min("from_dt")).scalar()
    in_scope = (
        raw.where(F.col(EVENT_DATE) >= earliest)
        .join(starts, "seller_id")
        .where(day_of("event_ts") >= F.col("from_dt"))
    )
    candidate_ids = staging.valid_key_filter(in_scope).select("event_id")
    copies = copies_of(spark, raw, candidate_ids, f"{tmp}/candidate-ids")
    kept = (
        staging.staged_events(copies)
        .join(starts, "seller_id")
        .where(day_of("event_ts") >= F.col("from_dt"))
        .select(*EVENT_COLUMNS)
    )
    return starts, balances.daily_flows(kept)


def copies_of(spark: SparkSession, raw: DataFrame, ids: DataFrame, ids_path: str) -> DataFrame:
    """Every raw row whose event_id is among `ids`. The days holding such rows are found
    first from the id column alone (Parquet reads one column); full rows are then read
    from those day partitions only. The day list is bounded by the calendar."""
    wanted = bounded_broadcast(materialize(ids.distinct(), ids_path))
    days = [
        r[0] for r in raw.select("event_id", EVENT_DATE).join(wanted, "event_id", "left_semi")
        .select(EVENT_DATE).distinct().collect()
    ]
    known = [d for d in days if d is not None]
    in_days = F.col(EVENT_DATE).isin(known) if known else F.lit(False)
    if len(known) < len(days):
        in_days = in_days | F.col(EVENT_DATE).isNull()
    return raw.where(in_days).join(wanted, "event_id", "left_semi").select(*raw_table.RAW_COLUMNS)


def balances_cols() -> list[str]:
    return ["dt", "seller_id", "inflow", "outflow", "net_change", "running_balance"]


def _day_verdicts_sql(days: str, ds_filter: str) -> str:
    from ledgerline.operators.quality import report_by_day_sql

    return f"""
WITH days AS ({days}),
rep AS ({report_by_day_sql("(SELECT * FROM ledger_upload WHERE " + ds_filter + ")")}),
v AS (SELECT dt, bool_or(blocking) AS blocking, max(total_rows) AS n FROM rep GROUP BY dt)
SELECT days.ds, CAST(coalesce(v.n, 0) AS BIGINT) AS loaded_rows,
       coalesce(v.blocking, false) AS has_blocking_failures
FROM days LEFT JOIN v ON v.dt = days.ds
"""


# A scheduled run's outcome follows from the file's slice for the day: after the load,
# raw's rows for the day are exactly that slice.
DAILY_RUN_SQL = (
    "SELECT ds, loaded_rows, has_blocking_failures, NOT has_blocking_failures AS mart_published"
    " FROM (" + _day_verdicts_sql("SELECT DATE '2026-07-01' AS ds",
                                  "CAST(event_ts AS DATE) = DATE '2026-07-01'") + ")"
)

BACKFILL_DAYS_SQL = _day_verdicts_sql(
    "SELECT CAST(d AS DATE) AS ds FROM generate_series(DATE '2026-06-28', DATE '2026-07-03',"
    " INTERVAL 1 DAY) g(d)",
    "CAST(event_ts AS DATE) BETWEEN DATE '2026-06-28' AND DATE '2026-07-03'",
)

RAW_DAY_SCAN_SQL = "SELECT * FROM ledger_raw WHERE CAST(event_ts AS DATE) = DATE '2026-06-15'"
