"""Seller statements derived from the balance mart: monthly closings, balance as of a date,
negative-balance history, platform totals, trailing-window features, and reconciliation of
a published mart against a fresh recomputation.

All work on daily rows (one per seller and active day), never on events, so their
shuffles carry pre-aggregated data only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_key
from ledgerline.schema import TOTAL

MEASURES = ["inflow", "outflow", "net_change", "running_balance"]


def month_end_balances(balances: DataFrame) -> DataFrame:
    """Per seller and month: the month's flows, active days, and the running balance on the
    seller's last active day of the month."""
    return balances.groupBy("seller_id", month_key("dt").alias("month")).agg(
        F.sum("inflow").cast(TOTAL).alias("inflow"),
        F.sum("outflow").cast(TOTAL).alias("outflow"),
        F.sum("net_change").cast(TOTAL).alias("net_change"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.max_by("running_balance", "dt").cast(TOTAL).alias("closing_balance"),
    )


def balance_as_of(balances: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each seller's balance at the end of `as_of`: the running balance on its latest active
    day on or before that date. Sellers first active later are absent."""
    return (
        balances.where(F.col("dt") <= F.lit(as_of))
        .groupBy("seller_id")
        .agg(
            F.max("dt").alias("last_active"),
            F.max_by("running_balance", "dt").cast(TOTAL).alias("balance"),
        )
    )


def negative_balance_days(balances: DataFrame) -> DataFrame:
    """Sellers whose running balance went below zero: first negative day, number of
    negative days, lowest balance and latest balance."""
    negative = F.col("running_balance") < 0
    return (
        balances.groupBy("seller_id")
        .agg(
            F.min(F.when(negative, F.col("dt"))).alias("first_negative"),
            F.sum(F.when(negative, 1).otherwise(0)).cast("long").alias("negative_days"),
            F.min("running_balance").cast(TOTAL).alias("min_balance"),
            F.max_by("running_balance", "dt").cast(TOTAL).alias("last_balance"),
        )
        .where(F.col("negative_days") > 0)
    )


def platform_daily_totals(balances: DataFrame) -> DataFrame:
    """Per day: active sellers, total flows, and the platform balance, i.e. the sum over all
    sellers of their latest running balance on or before the day. That sum equals the
    cumulative net change of all sellers up to the day, so it is a running sum over one row
    per calendar day: a window over a table bounded by the number of days, not by sellers."""
    per_day = balances.groupBy("dt").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("inflow").cast(TOTAL).alias("inflow"),
        F.sum("outflow").cast(TOTAL).alias("outflow"),
        F.sum("net_change").cast(TOTAL).alias("net_change"),
    )
    w = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("total_balance", F.sum("net_change").over(w).cast(TOTAL))


def seller_recent_features(balances: DataFrame) -> DataFrame:
    """Per seller and active day: inflow, outflow and net change over the trailing 7 and 30
    calendar days (idle days count as days), active days in the 30-day window, and the day's
    running balance. A range frame over the day number, so sparse days are handled."""
    day = F.unix_date(F.col("dt"))
    by_seller = Window.partitionBy("seller_id").orderBy(day)
    w7 = by_seller.rangeBetween(-6, 0)
    w30 = by_seller.rangeBetween(-29, 0)
    return balances.select(
        "seller_id",
        "dt",
        F.sum("inflow").over(w7).cast(TOTAL).alias("inflow_7d"),
        F.sum("outflow").over(w7).cast(TOTAL).alias("outflow_7d"),
        F.sum("net_change").over(w7).cast(TOTAL).alias("net_7d"),
        F.sum("inflow").over(w30).cast(TOTAL).alias("inflow_30d"),
        F.sum("outflow").over(w30).cast(TOTAL).alias("outflow_30d"),
        F.sum("net_change").over(w30).cast(TOTAL).alias("net_30d"),
        F.count(F.lit(1)).over(w30).cast("int").alias("active_days_30d"),
        F.col("running_balance").cast(TOTAL).alias("balance"),
    )


def seller_total_check(mart: DataFrame) -> DataFrame:
    """Per seller: its latest day, the running balance on it (the largest non-NULL one when
    the day repeats), the sum of all its net changes (NULL as 0), and whether they match."""
    last = F.max(F.struct(F.col("dt"), F.col("running_balance").cast(TOTAL).alias("rb")))
    out = mart.groupBy("seller_id").agg(
        F.max("dt").alias("last_dt"),
        last.alias("_last"),
        F.sum(F.coalesce(F.col("net_change"), F.lit(0))).cast(TOTAL).alias("total_net"),
    )
    last_balance = F.col("_last.rb")
    return out.select(
        "seller_id",
        "last_dt",
        last_balance.alias("last_balance"),
        "total_net",
        F.coalesce(last_balance == F.col("total_net"), F.lit(False)).alias("matches"),
    )


def snapshot_vs_recompute(snapshot: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys where a published mart and a fresh recomputation disagree. The fresh side is
    limited to days up to the snapshot's latest day. Statuses: missing_in_fresh,
    missing_in_snapshot, or different (any measure differs or is NULL on one side)."""
    latest = snapshot.select(F.max("dt")).scalar()
    s = snapshot.select(
        "seller_id", "dt", *[F.col(m).cast(TOTAL).alias(f"snap_{m}") for m in MEASURES]
    ).withColumn("_s", F.lit(True))
    f = fresh.where(F.col("dt") <= latest).select(
        "seller_id", "dt", *[F.col(m).cast(TOTAL).alias(f"fresh_{m}") for m in MEASURES]
    ).withColumn("_f", F.lit(True))
    joined = s.join(f, on=["seller_id", "dt"], how="full_outer")
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"snap_{m}").eqNullSafe(F.col(f"fresh_{m}"))
    status = (
        F.when(F.col("_f").isNull(), F.lit("missing_in_fresh"))
        .when(F.col("_s").isNull(), F.lit("missing_in_snapshot"))
        .when(differs, F.lit("different"))
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "seller_id", "dt", "status",
            *[f"snap_{m}" for m in MEASURES], *[f"fresh_{m}" for m in MEASURES],
        )
    )


def _over_balances(body: str) -> str:
    from ledgerline.operators.balances import balance_sql

    return f"WITH b AS ({balance_sql('ledger_raw')})\n{body}"


MONTH_END_BALANCES_SQL = _over_balances("""
SELECT seller_id, CAST(year(dt) * 100 + month(dt) AS INTEGER) AS month,
       CAST(sum(inflow) AS DECIMAL(38,2)) AS inflow, CAST(sum(outflow) AS DECIMAL(38,2)) AS outflow,
       CAST(sum(net_change) AS DECIMAL(38,2)) AS net_change, CAST(count(*) AS INTEGER) AS active_days,
       CAST(arg_max(running_balance, dt) AS DECIMAL(38,2)) AS closing_balance
FROM b GROUP BY 1, 2
""")

BALANCE_AS_OF_SQL = _over_balances("""
SELECT seller_id, max(dt) AS last_active, CAST(arg_max(running_balance, dt) AS DECIMAL(38,2)) AS balance
FROM b WHERE dt <= DATE '2026-05-31' GROUP BY seller_id
""")

NEGATIVE_BALANCE_DAYS_SQL = _over_balances("""
SELECT seller_id, min(dt) FILTER (WHERE running_balance < 0) AS first_negative,
       CAST(count(*) FILTER (WHERE running_balance < 0) AS BIGINT) AS negative_days,
       CAST(min(running_balance) AS DECIMAL(38,2)) AS min_balance,
       CAST(arg_max(running_balance, dt) AS DECIMAL(38,2)) AS last_balance
FROM b GROUP BY seller_id HAVING count(*) FILTER (WHERE running_balance < 0) > 0
""")

PLATFORM_DAILY_TOTALS_SQL = _over_balances("""
, d AS (SELECT dt, count(*) AS sellers, sum(inflow) AS inflow, sum(outflow) AS outflow,
              sum(net_change) AS net_change FROM b GROUP BY dt),
last AS (SELECT d.dt, sum(x.rb) AS total_balance FROM d JOIN (
           SELECT seller_id, dt AS from_dt, running_balance AS rb,
                  lead(dt) OVER (PARTITION BY seller_id ORDER BY dt) AS to_dt FROM b) x
         ON x.from_dt <= d.dt AND (x.to_dt IS NULL OR x.to_dt > d.dt) GROUP BY d.dt)
SELECT d.dt, CAST(sellers AS BIGINT) AS sellers, CAST(inflow AS DECIMAL(38,2)) AS inflow,
       CAST(outflow AS DECIMAL(38,2)) AS outflow, CAST(net_change AS DECIMAL(38,2)) AS net_change,
       CAST(total_balance AS DECIMAL(38,2)) AS total_balance
FROM d JOIN last ON d.dt = last.dt
""")

SELLER_RECENT_FEATURES_SQL = _over_balances("""
SELECT seller_id, dt,
  CAST(sum(inflow) OVER w7 AS DECIMAL(38,2)) AS inflow_7d,
  CAST(sum(outflow) OVER w7 AS DECIMAL(38,2)) AS outflow_7d,
  CAST(sum(net_change) OVER w7 AS DECIMAL(38,2)) AS net_7d,
  CAST(sum(inflow) OVER w30 AS DECIMAL(38,2)) AS inflow_30d,
  CAST(sum(outflow) OVER w30 AS DECIMAL(38,2)) AS outflow_30d,
  CAST(sum(net_change) OVER w30 AS DECIMAL(38,2)) AS net_30d,
  CAST(count(*) OVER w30 AS INTEGER) AS active_days_30d,
  CAST(running_balance AS DECIMAL(38,2)) AS balance
FROM b
WINDOW w7 AS (PARTITION BY seller_id ORDER BY dt RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY seller_id ORDER BY dt RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
""")

SELLER_TOTAL_CHECK_SQL = """
WITH l AS (SELECT seller_id, max(dt) AS last_dt FROM balance_snapshot GROUP BY seller_id),
lb AS (SELECT s.seller_id, max(s.running_balance) AS last_balance FROM balance_snapshot s
       JOIN l ON s.seller_id = l.seller_id AND s.dt = l.last_dt GROUP BY s.seller_id),
t AS (SELECT seller_id, sum(coalesce(net_change, 0)) AS total_net FROM balance_snapshot GROUP BY seller_id)
SELECT l.seller_id, l.last_dt, CAST(lb.last_balance AS DECIMAL(38,2)) AS last_balance,
       CAST(t.total_net AS DECIMAL(38,2)) AS total_net,
       coalesce(lb.last_balance = t.total_net, false) AS matches
FROM l JOIN lb ON l.seller_id = lb.seller_id JOIN t ON l.seller_id = t.seller_id
"""

SNAPSHOT_VS_RECOMPUTE_SQL = _over_balances("""
, f AS (SELECT * FROM b WHERE dt <= (SELECT max(dt) FROM balance_snapshot)),
j AS (
  SELECT coalesce(s.seller_id, f.seller_id) AS seller_id, coalesce(s.dt, f.dt) AS dt,
         s.seller_id IS NOT NULL AS has_s, f.seller_id IS NOT NULL AS has_f,
         CAST(s.inflow AS DECIMAL(38,2)) AS snap_inflow, CAST(s.outflow AS DECIMAL(38,2)) AS snap_outflow,
         CAST(s.net_change AS DECIMAL(38,2)) AS snap_net_change,
         CAST(s.running_balance AS DECIMAL(38,2)) AS snap_running_balance,
         f.inflow AS fresh_inflow, f.outflow AS fresh_outflow, f.net_change AS fresh_net_change,
         f.running_balance AS fresh_running_balance
  FROM balance_snapshot s FULL OUTER JOIN f ON s.seller_id = f.seller_id AND s.dt = f.dt)
SELECT seller_id, dt,
       CASE WHEN NOT has_f THEN 'missing_in_fresh' WHEN NOT has_s THEN 'missing_in_snapshot'
            ELSE 'different' END AS status,
       snap_inflow, snap_outflow, snap_net_change, snap_running_balance,
       fresh_inflow, fresh_outflow, fresh_net_change, fresh_running_balance
FROM j
WHERE NOT has_f OR NOT has_s
   OR snap_inflow IS DISTINCT FROM fresh_inflow OR snap_outflow IS DISTINCT FROM fresh_outflow
   OR snap_net_change IS DISTINCT FROM fresh_net_change
   OR snap_running_balance IS DISTINCT FROM fresh_running_balance
""")


def currency_flows(staged: DataFrame) -> DataFrame:
    """Per (dt, seller_id, currency) of the staged ledger: rows, inflow, outflow and net
    change, as daily_flows computes them. The balance mart sums across currencies; this
    shows how much of each day's movement was in which currency (NULL its own group)."""
    from ledgerline.functions import day_of
    from ledgerline.operators.balances import flow_sums

    return staged.groupBy(
        day_of("event_ts").alias("dt"), F.col("seller_id"), F.col("currency")
    ).agg(F.count(F.lit(1)).alias("rows"), *flow_sums(F.col("signed_amount")))


def seller_activity_gaps(balances: DataFrame, min_gap_days: int = 1) -> DataFrame:
    """Each run of idle days between two active days of a seller: the active day before it,
    the active day after it, and the idle days in between (at least `min_gap_days`). A lag
    over each seller's active days, so the window holds one row per seller and day."""
    w = Window.partitionBy("seller_id").orderBy("dt")
    prev = F.lag("dt").over(w)
    gaps = balances.select("seller_id", prev.alias("last_active"), F.col("dt").alias("next_active"))
    idle = F.datediff("next_active", "last_active") - 1
    return gaps.where(F.col("last_active").isNotNull()).select(
        "seller_id", "last_active", "next_active", idle.cast("int").alias("idle_days")
    ).where(F.col("idle_days") >= min_gap_days)


CURRENCY_FLOWS_SQL = """
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_ts, seller_id NULLS FIRST, event_type NULLS FIRST, currency NULLS FIRST,
               amount NULLS FIRST, signed_amount NULLS FIRST, direction NULLS FIRST,
               source_system NULLS FIRST) AS rn
    FROM ledger_raw
    WHERE seller_id IS NOT NULL AND seller_id <> '' AND event_id IS NOT NULL
      AND event_ts IS NOT NULL) s
  WHERE rn = 1)
SELECT CAST(event_ts AS DATE) AS dt, seller_id, currency, count(*) AS rows,
       CAST(coalesce(sum(CASE WHEN signed_amount > 0 THEN signed_amount END), 0) AS DECIMAL(38,2)) AS inflow,
       CAST(coalesce(sum(CASE WHEN signed_amount < 0 THEN -signed_amount END), 0) AS DECIMAL(38,2)) AS outflow,
       CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(38,2)) AS net_change
FROM staged GROUP BY 1, 2, 3
"""

SELLER_ACTIVITY_GAPS_SQL = _over_balances("""
, g AS (SELECT seller_id, lag(dt) OVER (PARTITION BY seller_id ORDER BY dt) AS last_active,
               dt AS next_active FROM b)
SELECT seller_id, last_active, next_active,
       CAST(date_diff('day', last_active, next_active) - 1 AS INTEGER) AS idle_days
FROM g WHERE last_active IS NOT NULL AND date_diff('day', last_active, next_active) - 1 >= 1
""")
