"""Raw data-quality checks, the blocking gate and the report export.

All five checks come from one scan: rows are grouped by (group keys, event_id) with the
per-row counters summed on the map side, then a second, tiny aggregate per group keys
turns them into the report. The uniqueness check needs the per-id counts, so that shuffle
is unavoidable; everything else rides along in it. NULL and hot ids are absorbed by partial
aggregation. Works on typed tables and on files read as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions import (
    blank_or_null,
    day_of,
    decimal_lit,
    in_domain,
    parse_timestamp_text,
    text_amount_out_of_range,
)
from ledgerline.schema import (
    DEFAULT_ERROR_RATE_THRESHOLD,
    DEFAULT_MAX_AMOUNT,
    DIRECTIONS,
    EVENT_TYPES,
    REQUIRED_COLUMNS,
)
from ledgerline.sources.storage import path_exists

# Report order, check name, severity.
CHECKS = [
    (1, "required_fields_not_null", "error"),
    (2, "unique_event_id", "error"),
    (3, "amount_within_range", "error"),
    (4, "categorical_domains", "warning"),
    (5, "error_row_rate", "error"),
]
METRICS = ("dt date, name string, severity string, passed boolean, failed_rows long, rate double,"
           " total_rows long")
CHECK_NAMES = [name for _, name, _ in CHECKS]


class DQCheckFailed(Exception):
    """Raised when an error-severity check fails; the message is the report summary."""

    def __init__(self, summary: str, report_rows: list | None = None):
        super().__init__(summary)
        self.summary = summary
        self.report_rows = report_rows or []


def missing_required(events: DataFrame) -> Column:
    """Row has a NULL required field, or '' in a text one. Counted once per row."""
    types = {f.name: f.dataType for f in events.schema.fields}
    cond = F.lit(False)
    for c in REQUIRED_COLUMNS:
        cond = cond | blank_or_null(c, types[c])
    return cond


def amount_out_of_range(events: DataFrame, max_amount=DEFAULT_MAX_AMOUNT) -> Column:
    """amount is missing, not a number, or above max_amount in absolute value, exactly."""
    if isinstance(events.schema["amount"].dataType, StringType):
        return text_amount_out_of_range(F.col("amount"), max_amount)
    amount = F.col("amount").cast("decimal(38,18)")
    return amount.isNull() | (F.abs(amount) > decimal_lit(max_amount, 38, 18))


def outside_domains(events: DataFrame) -> Column:
    """event_type or direction outside its accepted set; NULL is outside; exact case."""
    return ~in_domain("event_type", EVENT_TYPES) | ~in_domain("direction", DIRECTIONS)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def id_counts(
    events: DataFrame, group_by: list[Column] | None = None, max_amount=DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """Per (group keys `_g0`..., event_id): rows n and the per-row counters of checks 1, 3
    and 4, summed map-side before the shuffle."""
    keys = [c.alias(f"_g{i}") for i, c in enumerate(group_by or [])]
    return events.groupBy(*keys, F.col("event_id")).agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(missing_required(events)).alias("c1"),
        _count_if(amount_out_of_range(events, max_amount)).alias("c3"),
        _count_if(outside_domains(events)).alias("c4"),
    )


def counts_from_ids(per_id: DataFrame, key_names: list[str]) -> DataFrame:
    """total_rows and failed_rows of checks 1-4 per group, from per-id counters."""
    aggs = [
        F.sum("n").cast("long").alias("total_rows"),
        F.sum("c1").cast("long").alias("f1"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("long").alias("f2"),
        F.sum("c3").cast("long").alias("f3"),
        F.sum("c4").cast("long").alias("f4"),
    ]
    out = per_id.groupBy(*key_names).agg(*aggs) if key_names else per_id.agg(*aggs)
    return out.select(
        *key_names,
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ["total_rows", "f1", "f2", "f3", "f4"]],
    )


def check_counts(
    events: DataFrame, group_by: list[Column] | None = None, max_amount=DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """One row per group (one row overall when `group_by` is empty) with total_rows and the
    failed_rows of checks 1-4, in one scan and one shuffle on (group, event_id)."""
    per_id = id_counts(events, group_by, max_amount)
    return counts_from_ids(per_id, [f"_g{i}" for i in range(len(group_by or []))])


def report_rows(counts: DataFrame, threshold: float, keep: list[str]) -> DataFrame:
    """The five report rows per row of `counts` (see check_counts), keeping `keep` columns."""
    return _report_rows(counts, threshold, keep)


def _report_rows(counts: DataFrame, threshold: float, keep: list[str]) -> DataFrame:
    total = F.col("total_rows")
    error_rows = F.col("f1") + F.col("f2") + F.col("f3")
    rate = F.when(total > 0, error_rows.cast("double") / total.cast("double")).otherwise(
        F.lit(0.0)
    )
    rate_ok = rate <= F.lit(float(threshold))
    blocking = (F.col("f1") > 0) | (F.col("f2") > 0) | (F.col("f3") > 0) | ~rate_ok
    null_rate = F.lit(None).cast("double")
    entries = []
    for (pos, name, severity), failed, passed, r in [
        (CHECKS[0], F.col("f1"), F.col("f1") == 0, null_rate),
        (CHECKS[1], F.col("f2"), F.col("f2") == 0, null_rate),
        (CHECKS[2], F.col("f3"), F.col("f3") == 0, null_rate),
        (CHECKS[3], F.col("f4"), F.col("f4") == 0, null_rate),
        (CHECKS[4], F.lit(0).cast("long"), rate_ok, rate),
    ]:
        entries.append(
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(name).alias("name"),
                F.lit(severity).alias("severity"),
                passed.alias("passed"),
                failed.alias("failed_rows"),
                r.alias("rate"),
            )
        )
    return counts.select(
        *keep,
        F.inline(F.array(*entries)),
        total.alias("total_rows"),
        blocking.alias("blocking"),
        error_rows.alias("error_rows"),
    )


REPORT_COLUMNS = [
    "position", "name", "severity", "passed", "failed_rows", "rate", "total_rows", "blocking",
]


def dq_report(
    events: DataFrame,
    threshold: float = DEFAULT_ERROR_RATE_THRESHOLD,
    max_amount=DEFAULT_MAX_AMOUNT,
) -> DataFrame:
    """The five checks over the whole input, one row per check in report order."""
    counts = check_counts(events, max_amount=max_amount)
    return _report_rows(counts, threshold, []).select(*REPORT_COLUMNS)


def required_fields_check(events: DataFrame) -> DataFrame:
    """Rows missing event_id, event_ts or seller_id, counted once per row; no shuffle."""
    return _single_row_check(events, missing_required(events), "required_fields_not_null", "error")


def amount_range_check(events: DataFrame, max_amount=DEFAULT_MAX_AMOUNT) -> DataFrame:
    """Rows whose amount is missing, not a number, or above max_amount; no shuffle."""
    return _single_row_check(
        events, amount_out_of_range(events, max_amount), "amount_within_range", "error"
    )


def domains_check(events: DataFrame) -> DataFrame:
    """Rows with event_type or direction outside the accepted sets; a warning; no shuffle."""
    return _single_row_check(events, outside_domains(events), "categorical_domains", "warning")


def _single_row_check(events: DataFrame, cond: Column, name: str, severity: str) -> DataFrame:
    failed = F.coalesce(_count_if(cond), F.lit(0).cast("long"))
    return events.agg(failed.alias("failed_rows")).select(
        F.lit(name).alias("name"),
        F.lit(severity).alias("severity"),
        (F.col("failed_rows") == 0).alias("passed"),
        "failed_rows",
    )


def unique_id_check(events: DataFrame) -> DataFrame:
    """Every row whose event_id is shared with another row; NULL ids equal each other."""
    per_id = events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    failed = F.coalesce(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("long"), F.lit(0).cast("long")
    )
    return per_id.agg(failed.alias("failed_rows")).select(
        F.lit("unique_event_id").alias("name"),
        F.lit("error").alias("severity"),
        (F.col("failed_rows") == 0).alias("passed"),
        "failed_rows",
    )


def error_rate_check(
    events: DataFrame, threshold: float = DEFAULT_ERROR_RATE_THRESHOLD, max_amount=DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """Sum of failed_rows of the three error checks over total rows (0 for no rows)."""
    counts = check_counts(events, max_amount=max_amount)
    rows = _report_rows(counts, threshold, []).where(F.col("position") == 5)
    return rows.select(
        "name", "severity", "passed", "failed_rows",
        F.col("error_rows").cast("long").alias("error_rows"), "total_rows", "rate",
    )


def gate_verdict(report: DataFrame) -> DataFrame:
    """One row from a dq_report: total_rows; blocking; the failed check names in report
    order (either severity); and the number of failed warning checks."""
    failed = F.filter(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "name", "passed"))),
            lambda s: F.when(~s["passed"], s["name"]),
        ),
        lambda x: x.isNotNull(),
    )
    return report.agg(
        F.max("total_rows").alias("total_rows"),
        F.coalesce(F.bool_or("blocking"), F.lit(False)).alias("blocking"),
        failed.alias("failed_checks"),
        F.sum(F.when(~F.col("passed") & (F.col("severity") == "warning"), 1).otherwise(0))
        .cast("int")
        .alias("warnings"),
    )


def collected(report: DataFrame) -> list[dict]:
    """The report's rows on the driver, in report order, each with its details as text."""
    rows = report.withColumn("details", report_details()).collect()
    return sorted((r.asDict() for r in rows), key=lambda r: r["position"])


def verdict_text(rows: list[dict]) -> str:
    """What collected rows say, for people: the verdict, then a line for each check, passed or not."""
    each = [f"{r['name']}: {r['details']}, {'OK' if r['passed'] else 'FAIL (' + r['severity'] + ')'}" for r in rows]
    blocked = "blocked" if any(r["blocking"] for r in rows) else "may proceed"
    checked = max((r["total_rows"] for r in rows), default=0)
    return "\n".join([f"{checked} rows, {blocked}", *each])


def printed(report: DataFrame) -> DataFrame:
    """Prints what a report says and returns its rows, which are computed once for both."""
    rows = collected(report)
    print(verdict_text(rows))
    return report.sparkSession.createDataFrame([[r[c] for c in report.columns] for r in rows], report.schema)


def enforce(report: DataFrame) -> list[dict]:
    """Raises DQCheckFailed when an error check failed; otherwise returns the five collected rows
    for downstream steps. Only the report reaches the driver."""
    rows = collected(report)
    if any(r["blocking"] for r in rows):
        raise DQCheckFailed(verdict_text(rows), rows)
    return rows


def report_details() -> Column:
    """Human-readable text for one check, in English."""
    return (
        F.when(
            F.col("name") == "error_row_rate",
            F.format_string("error rate %.2f%%", F.col("rate") * 100.0),
        )
        .otherwise(F.format_string("%d failing rows", F.col("failed_rows")))
    )


def report_export(report: DataFrame) -> DataFrame:
    """The report as one nested record: total_rows, has_blocking_failures and the five
    checks in report order, each with name, passed, severity, failed_rows and details."""
    item = F.struct(
        F.col("position"),
        F.struct(
            F.col("name"),
            F.col("passed"),
            F.col("severity"),
            report_details().alias("details"),
            F.col("failed_rows"),
        ).alias("check"),
    )
    return report.agg(
        F.max("total_rows").alias("total_rows"),
        F.coalesce(F.bool_or("blocking"), F.lit(False)).alias("has_blocking_failures"),
        F.transform(F.sort_array(F.collect_list(item)), lambda s: s["check"]).alias("checks"),
    )


def metrics_by_day(
    events: DataFrame, threshold: float = DEFAULT_ERROR_RATE_THRESHOLD, max_amount=DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """The five checks per event day (NULL event_ts forms one NULL day); an id repeated on
    two days is not a duplicate here. One row per (dt, check)."""
    if isinstance(events.schema["event_ts"].dataType, StringType):
        # Text times are parsed with the delivery rule; a malformed time has no day.
        dt = F.to_date(parse_timestamp_text(F.col("event_ts"))[0])
    else:
        dt = day_of("event_ts")
    counts = check_counts(events, [dt], max_amount=max_amount).withColumnRenamed("_g0", "dt")
    return _report_rows(counts, threshold, ["dt"]).select(
        "dt", "name", "severity", "passed", "failed_rows", "rate", "total_rows"
    )


# Oracle SQL for the report over a table; {table} and {amount_bad} are filled in.
_REPORT_SQL = """
WITH per_id AS (
  SELECT event_id, count(*) AS n,
         sum(CASE WHEN event_id IS NULL OR event_id = '' OR event_ts IS NULL {ts_blank}
                   OR seller_id IS NULL OR seller_id = '' THEN 1 ELSE 0 END) AS c1,
         sum(CASE WHEN {amount_bad} THEN 1 ELSE 0 END) AS c3,
         sum(CASE WHEN coalesce(event_type IN ('order','payout','refund','fee'), false)
                   AND coalesce(direction IN ('in','out'), false) THEN 0 ELSE 1 END) AS c4
  FROM {table} GROUP BY event_id),
t AS (
  SELECT coalesce(sum(n), 0) AS total_rows, coalesce(sum(c1), 0) AS f1,
         coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS f2,
         coalesce(sum(c3), 0) AS f3, coalesce(sum(c4), 0) AS f4 FROM per_id),
r AS (
  SELECT *, CASE WHEN total_rows > 0 THEN (f1 + f2 + f3) / total_rows ELSE 0.0 END AS err_rate
  FROM t),
v AS (
  SELECT *, (f1 > 0 OR f2 > 0 OR f3 > 0 OR err_rate > 0.02) AS blocking FROM r),
checks AS (
  SELECT 1 AS position, 'required_fields_not_null' AS name, 'error' AS severity,
         f1 = 0 AS passed, f1 AS failed_rows, CAST(NULL AS DOUBLE) AS rate, total_rows,
         blocking FROM v
  UNION ALL SELECT 2, 'unique_event_id', 'error', f2 = 0, f2, NULL, total_rows, blocking FROM v
  UNION ALL SELECT 3, 'amount_within_range', 'error', f3 = 0, f3, NULL, total_rows, blocking FROM v
  UNION ALL SELECT 4, 'categorical_domains', 'warning', f4 = 0, f4, NULL, total_rows, blocking
            FROM v
  UNION ALL SELECT 5, 'error_row_rate', 'error', err_rate <= 0.02, 0, err_rate, total_rows,
            blocking FROM v)
SELECT CAST(position AS INTEGER) AS position, name, severity, passed,
       CAST(failed_rows AS BIGINT) AS failed_rows, CAST(rate AS DOUBLE) AS rate,
       CAST(total_rows AS BIGINT) AS total_rows, blocking
FROM checks
"""

_TYPED_AMOUNT_BAD = "amount IS NULL OR abs(amount) > 10000"
_TEXT_AMOUNT_BAD = (
    "NOT coalesce(regexp_matches(trim(amount, ' '), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$'), false)"
    " OR TRY_CAST(trim(amount, ' ') AS DECIMAL(38,18)) IS NULL"
    " OR abs(TRY_CAST(trim(amount, ' ') AS DECIMAL(38,18))) > 10000"
)


def report_sql(table: str, text: bool = False) -> str:
    """Oracle SQL of dq_report over a typed or text table."""
    return _REPORT_SQL.format(
        table=table,
        ts_blank="OR event_ts = ''" if text else "",
        amount_bad=_TEXT_AMOUNT_BAD if text else _TYPED_AMOUNT_BAD,
    )


DQ_REPORT_SQL = report_sql("ledger_raw")
DQ_TEXT_REPORT_SQL = report_sql("upload_text", text=True)

DQ_REQUIRED_FIELDS_SQL = """
SELECT 'required_fields_not_null' AS name, 'error' AS severity, count(*) = 0 AS passed,
       CAST(count(*) AS BIGINT) AS failed_rows
FROM ledger_raw
WHERE event_id IS NULL OR event_id = '' OR event_ts IS NULL OR seller_id IS NULL OR seller_id = ''
"""

DQ_UNIQUE_ID_SQL = """
SELECT 'unique_event_id' AS name, 'error' AS severity, coalesce(sum(n), 0) = 0 AS passed,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS failed_rows
FROM (SELECT event_id, count(*) AS n FROM ledger_raw GROUP BY event_id HAVING count(*) > 1)
"""

DQ_DOMAINS_SQL = """
SELECT 'categorical_domains' AS name, 'warning' AS severity, count(*) = 0 AS passed,
       CAST(count(*) AS BIGINT) AS failed_rows
FROM ledger_raw
WHERE NOT (coalesce(event_type IN ('order','payout','refund','fee'), false)
           AND coalesce(direction IN ('in','out'), false))
"""

DQ_AMOUNT_RANGE_SQL = (
    "SELECT 'ledger_raw' AS input_table, 'amount_within_range' AS name, 'error' AS severity,"
    " count(*) = 0 AS passed, CAST(count(*) AS BIGINT) AS failed_rows FROM ledger_raw WHERE "
    + _TYPED_AMOUNT_BAD
    + " UNION ALL SELECT 'upload_text', 'amount_within_range', 'error', count(*) = 0,"
    " CAST(count(*) AS BIGINT) FROM upload_text WHERE "
    + _TEXT_AMOUNT_BAD
)

DQ_ERROR_RATE_SQL = """
WITH c AS (
  SELECT
    (SELECT count(*) FROM ledger_raw) AS total_rows,
    (SELECT count(*) FROM ledger_raw WHERE event_id IS NULL OR event_id = '' OR event_ts IS NULL
        OR seller_id IS NULL OR seller_id = '')
    + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ledger_raw GROUP BY event_id
        HAVING count(*) > 1))
    + (SELECT count(*) FROM ledger_raw WHERE amount IS NULL OR abs(amount) > 10000) AS error_rows)
SELECT 'error_row_rate' AS name, 'error' AS severity,
       (CASE WHEN total_rows > 0 THEN error_rows / total_rows ELSE 0.0 END) <= 0.02 AS passed,
       CAST(0 AS BIGINT) AS failed_rows, CAST(error_rows AS BIGINT) AS error_rows,
       CAST(total_rows AS BIGINT) AS total_rows,
       CAST(CASE WHEN total_rows > 0 THEN error_rows / total_rows ELSE 0.0 END AS DOUBLE) AS rate
FROM c
"""


def report_by_day_sql(source: str, text: bool = False) -> str:
    """Oracle SQL of the five checks per event day over a table or subquery; one row per
    (dt, check) with the day's blocking flag."""
    return f"""
WITH src AS (SELECT *, CAST(event_ts AS DATE) AS dt FROM {source}),
per_id AS (
  SELECT dt, event_id, count(*) AS n,
         sum(CASE WHEN event_id IS NULL OR event_id = '' OR event_ts IS NULL
                   OR seller_id IS NULL OR seller_id = '' THEN 1 ELSE 0 END) AS c1,
         sum(CASE WHEN {_TEXT_AMOUNT_BAD if text else _TYPED_AMOUNT_BAD} THEN 1 ELSE 0 END) AS c3,
         sum(CASE WHEN coalesce(event_type IN ('order','payout','refund','fee'), false)
                   AND coalesce(direction IN ('in','out'), false) THEN 0 ELSE 1 END) AS c4
  FROM src GROUP BY dt, event_id),
t AS (
  SELECT dt, sum(n) AS total_rows, sum(c1) AS f1,
         sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS f2, sum(c3) AS f3, sum(c4) AS f4
  FROM per_id GROUP BY dt),
r AS (SELECT *, (f1 + f2 + f3) / total_rows AS err_rate FROM t),
checks AS (
  SELECT dt, 'required_fields_not_null' AS name, 'error' AS severity, f1 = 0 AS passed,
         f1 AS failed_rows, CAST(NULL AS DOUBLE) AS rate FROM r
  UNION ALL SELECT dt, 'unique_event_id', 'error', f2 = 0, f2, NULL FROM r
  UNION ALL SELECT dt, 'amount_within_range', 'error', f3 = 0, f3, NULL FROM r
  UNION ALL SELECT dt, 'categorical_domains', 'warning', f4 = 0, f4, NULL FROM r
  UNION ALL SELECT dt, 'error_row_rate', 'error', err_rate <= 0.02, 0, err_rate FROM r)
SELECT checks.dt, name, severity, passed, CAST(failed_rows AS BIGINT) AS failed_rows,
       CAST(rate AS DOUBLE) AS rate, CAST(total_rows AS BIGINT) AS total_rows,
       (f1 > 0 OR f2 > 0 OR f3 > 0 OR err_rate > 0.02) AS blocking
FROM checks JOIN r ON checks.dt IS NOT DISTINCT FROM r.dt
"""


DQ_METRICS_BY_DAY_SQL = (
    "SELECT dt, name, severity, passed, failed_rows, rate, total_rows FROM ("
    + report_by_day_sql("ledger_raw") + ")"
)

DQ_GATE_SQL = f"""
WITH rep AS ({DQ_REPORT_SQL})
SELECT max(total_rows) AS total_rows, bool_or(blocking) AS blocking,
       coalesce(list(name ORDER BY position) FILTER (WHERE NOT passed), []) AS failed_checks,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'warning') AS INTEGER) AS warnings
FROM rep
"""

RAW_GATE_DAY_SQL = report_sql(
    "(SELECT * FROM ledger_raw WHERE CAST(event_ts AS DATE) = DATE '2026-06-15')"
)
FILE_AUDIT_SQL = DQ_TEXT_REPORT_SQL

STREAM_DQ_METRICS_SQL = (
    "SELECT dt, name, severity, passed, failed_rows, rate, total_rows FROM ("
    + report_by_day_sql("ledger_upload") + ")"
)


def store_metrics(metrics: DataFrame, path: str) -> None:
    """Appends or replaces the processed days in a day-partitioned metrics table: days
    present in `metrics` are overwritten, every other stored day is kept."""
    (
        metrics.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics table; without rows if no day has been stored yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], METRICS)
    return spark.read.schema(METRICS).parquet(path).select(*[c.split()[0] for c in METRICS.split(",")])


def metrics_trend(metrics: DataFrame, days: int = 7, factor: float = 2.0) -> DataFrame:
    """Per (dt, check) of a per-day metrics table: the day's value (the error rate for
    error_row_rate, else failed_rows / total_rows), its mean over the previous `days`
    calendar days with metrics, and `alert` when the value exceeds `factor` times that
    baseline. Rows without a day are left out. The window holds one row per day and check."""
    value = F.coalesce(
        F.col("rate"),
        F.when(F.col("total_rows") > 0, F.col("failed_rows") / F.col("total_rows")),
        F.lit(0.0),
    ).cast("double")
    w = (
        Window.partitionBy("name")
        .orderBy(F.unix_date(F.col("dt")))
        .rangeBetween(-days, -1)
    )
    out = metrics.where(F.col("dt").isNotNull()).withColumn("value", value)
    baseline = F.avg("value").over(w)
    return out.select(
        "dt", "name", "severity", "value", baseline.alias("baseline")
    ).withColumn(
        "alert",
        F.coalesce(
            (F.col("value") > F.lit(factor) * F.col("baseline")) & (F.col("value") > 0),
            F.lit(False),
        ),
    )


DQ_METRICS_TREND_SQL = (
    "WITH m AS (SELECT dt, name, severity, CAST(coalesce(rate, CASE WHEN total_rows > 0"
    " THEN failed_rows / total_rows END, 0.0) AS DOUBLE) AS value FROM ("
    + report_by_day_sql("ledger_raw")
    + ") WHERE dt IS NOT NULL), t AS (SELECT dt, name, severity, value, avg(value) OVER ("
    "PARTITION BY name ORDER BY dt RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS"
    " PRECEDING) AS baseline FROM m) SELECT dt, name, severity, value, baseline,"
    " coalesce(value > 2.0 * baseline AND value > 0, false) AS alert FROM t"
)
