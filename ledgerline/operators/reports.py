"""Operational reports over the raw table: repeated ids, NULL keys, large amounts, late
loads, redelivery and the reload plan for a new file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import day_of, decimal_lit, utc_day
from ledgerline.operators.joins import keys_present
from ledgerline.schema import TIE_BREAK_COLUMNS


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Each event_id held by more than one row, with n; all NULL ids form one value."""
    return (
        raw.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL counts of event_id, event_ts and seller_id; blanks are not NULL. On no rows the
    counts are NULL, as a sum over nothing is."""
    return raw.agg(
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"null_{c}")
          for c in ["event_id", "event_ts", "seller_id"]]
    )


def large_amount_rows(raw: DataFrame, limit="1000000") -> DataFrame:
    """Rows whose amount is strictly above `limit`; one-sided, NULL never qualifies."""
    return raw.where(F.col("amount") > decimal_lit(limit))


def late_load_days(raw: DataFrame) -> DataFrame:
    """Per event day: rows, rows loaded more than one day after the day (by the UTC date of
    _loaded_at), first and last load time, and the largest lag in days."""
    lag = F.datediff(utc_day("_loaded_at"), F.col("dt"))
    return (
        raw.where(F.col("event_ts").isNotNull())
        .withColumn("dt", day_of("event_ts"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(lag > 1, 1).otherwise(0)).cast("long").alias("late_rows"),
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def redelivery_report(raw: DataFrame) -> DataFrame:
    """For each non-NULL event_id held by several rows: copies, first and last event time,
    distinct event days, and whether the copies differ in content (NULL equals NULL).

    One grouped aggregate with map-side partial aggregation, so a hot id is reduced before
    the shuffle. The set of an id's event days is bounded by the calendar, not by its
    number of copies."""
    content = F.struct(*[F.col(c) for c in TIE_BREAK_COLUMNS])
    per_id = (
        raw.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.size(F.collect_set(day_of("event_ts"))).alias("days"),
            F.min(content).alias("cmin"),
            F.max(content).alias("cmax"),
        )
    )
    return per_id.where(F.col("copies") > 1).select(
        "event_id",
        F.col("copies").cast("long").alias("copies"),
        "first_ts",
        "last_ts",
        F.col("days").cast("int").alias("days"),
        (~F.col("cmin").eqNullSafe(F.col("cmax"))).alias("content_differs"),
    )


def reload_plan(raw: DataFrame, upload: DataFrame) -> DataFrame:
    """Per event day of the new file: its rows, raw's rows that day, the distinct new ids
    seen nowhere in raw, and whether the day is a reload (raw already holds rows)."""
    file_days = upload.where(F.col("event_ts").isNotNull()).withColumn("dt", day_of("event_ts"))
    file_rows = file_days.groupBy("dt").agg(F.count(F.lit(1)).alias("file_rows"))
    raw_rows = (
        raw.where(F.col("event_ts").isNotNull())
        .groupBy(day_of("event_ts").alias("dt"))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    file_ids = file_days.where(F.col("event_id").isNotNull()).select("dt", "event_id").distinct()
    known = keys_present(raw, file_ids, ["event_id"])
    unseen = (
        file_ids.join(known, on="event_id", how="left_anti")
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("unseen_ids"))
    )
    return (
        file_rows.join(raw_rows, on="dt", how="left")
        .join(unseen, on="dt", how="left")
        .select(
            "dt",
            "file_rows",
            F.coalesce("raw_rows", F.lit(0).cast("long")).alias("raw_rows"),
            F.coalesce("unseen_ids", F.lit(0).cast("long")).alias("unseen_ids"),
            (F.coalesce("raw_rows", F.lit(0)) > 0).alias("is_reload"),
        )
    )


DUPLICATE_KEYS_SQL = """
SELECT event_id, count(*) AS n FROM ledger_raw GROUP BY event_id HAVING count(*) > 1
"""

NULL_PROFILE_SQL = """
SELECT CAST(sum(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_event_id,
       CAST(sum(CASE WHEN event_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_event_ts,
       CAST(sum(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_seller_id
FROM ledger_raw
"""

LARGE_AMOUNT_ROWS_SQL = "SELECT * FROM ledger_raw WHERE amount > 1000000"

LATE_LOAD_DAYS_SQL = """
SELECT CAST(event_ts AS DATE) AS dt, count(*) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(event_ts AS DATE),
            CAST(timezone('UTC', _loaded_at) AS DATE)) > 1) AS BIGINT) AS late_rows,
       min(_loaded_at) AS first_load, max(_loaded_at) AS last_load,
       CAST(max(date_diff('day', CAST(event_ts AS DATE), CAST(timezone('UTC', _loaded_at) AS DATE)))
            AS INTEGER) AS max_lag_days
FROM ledger_raw WHERE event_ts IS NOT NULL GROUP BY 1
"""

REDELIVERY_REPORT_SQL = """
SELECT event_id, count(*) AS copies, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CAST(count(DISTINCT CAST(event_ts AS DATE)) AS INTEGER) AS days,
       count(DISTINCT (seller_id, event_type, currency, amount, signed_amount, direction,
                       source_system)) > 1 AS content_differs
FROM ledger_raw WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

RELOAD_PLAN_SQL = """
WITH f AS (SELECT CAST(event_ts AS DATE) AS dt, event_id FROM ledger_upload WHERE event_ts IS NOT NULL),
fr AS (SELECT dt, count(*) AS file_rows FROM f GROUP BY dt),
rr AS (SELECT CAST(event_ts AS DATE) AS dt, count(*) AS raw_rows FROM ledger_raw
       WHERE event_ts IS NOT NULL GROUP BY 1),
u AS (SELECT dt, count(DISTINCT event_id) AS unseen_ids FROM f
      WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM ledger_raw WHERE event_id IS NOT NULL)
      GROUP BY dt)
SELECT fr.dt, CAST(file_rows AS BIGINT) AS file_rows, CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(unseen_ids, 0) AS BIGINT) AS unseen_ids, coalesce(raw_rows, 0) > 0 AS is_reload
FROM fr LEFT JOIN rr ON fr.dt = rr.dt LEFT JOIN u ON fr.dt = u.dt
"""


def sign_direction_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose signed_amount contradicts their direction or amount: an 'in' row with a
    negative signed amount, an 'out' row with a positive one, or |signed_amount| differing
    from amount. Balances use only the sign, so these rows move money the wrong way.
    `reason` names the first contradiction found."""
    signed, amount, direction = F.col("signed_amount"), F.col("amount"), F.col("direction")
    reason = (
        F.when((direction == "in") & (signed < 0), F.lit("in_with_negative_sign"))
        .when((direction == "out") & (signed > 0), F.lit("out_with_positive_sign"))
        .when(F.abs(signed) != amount, F.lit("magnitude_differs"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def source_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Per producer (source_system, NULL its own group): rows, rows missing a required
    field, rows with an amount out of range, rows outside the category domains, rows
    whose sign contradicts their direction, and the share of rows with any of these.
    One grouped aggregate with map-side partial counts."""
    from ledgerline.operators.quality import (
        amount_out_of_range,
        missing_required,
        outside_domains,
    )

    signed, direction = F.col("signed_amount"), F.col("direction")
    wrong_sign = F.coalesce(
        ((direction == "in") & (signed < 0)) | ((direction == "out") & (signed > 0)), F.lit(False)
    )
    flags = {
        "missing_required": missing_required(raw),
        "amount_out_of_range": amount_out_of_range(raw),
        "outside_domains": outside_domains(raw),
        "wrong_sign": wrong_sign,
    }
    any_flag = F.lit(False)
    for cond in flags.values():
        any_flag = any_flag | cond
    return raw.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.when(c, 1).otherwise(0)).cast("long").alias(name) for name, c in flags.items()],
        (F.sum(F.when(any_flag, 1).otherwise(0)) / F.count(F.lit(1))).cast("double")
        .alias("flagged_share"),
    )


SIGN_DIRECTION_MISMATCHES_SQL = """
SELECT *, CASE WHEN direction = 'in' AND signed_amount < 0 THEN 'in_with_negative_sign'
               WHEN direction = 'out' AND signed_amount > 0 THEN 'out_with_positive_sign'
               ELSE 'magnitude_differs' END AS reason
FROM ledger_raw
WHERE (direction = 'in' AND signed_amount < 0) OR (direction = 'out' AND signed_amount > 0)
   OR abs(signed_amount) <> amount
"""

SOURCE_QUALITY_SCORECARD_SQL = """
WITH f AS (
  SELECT source_system,
    (event_id IS NULL OR event_id = '' OR event_ts IS NULL OR seller_id IS NULL OR seller_id = '') AS m,
    (amount IS NULL OR abs(amount) > 10000) AS a,
    NOT (coalesce(event_type IN ('order','payout','refund','fee'), false)
         AND coalesce(direction IN ('in','out'), false)) AS d,
    coalesce((direction = 'in' AND signed_amount < 0) OR (direction = 'out' AND signed_amount > 0), false) AS w
  FROM ledger_raw)
SELECT source_system, count(*) AS rows,
       CAST(count(*) FILTER (WHERE m) AS BIGINT) AS missing_required,
       CAST(count(*) FILTER (WHERE a) AS BIGINT) AS amount_out_of_range,
       CAST(count(*) FILTER (WHERE d) AS BIGINT) AS outside_domains,
       CAST(count(*) FILTER (WHERE w) AS BIGINT) AS wrong_sign,
       CAST(count(*) FILTER (WHERE m OR a OR d OR w) AS DOUBLE) / count(*) AS flagged_share
FROM f GROUP BY source_system
"""
