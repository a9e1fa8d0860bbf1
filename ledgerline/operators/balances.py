"""Daily flows and running balances.

Flows are one grouped aggregate with map-side partial sums, so the hot seller costs one
partial row per (day, map task). The running balance is a window over daily rows, which
hold at most one row per seller and day, so no window partition can grow with event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import day_of
from ledgerline.operators.staging import staged_events
from ledgerline.schema import TOTAL



def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def flow_sums(amount: Column) -> list[Column]:
    """inflow, outflow and net_change aggregates of a signed amount; 0.00 when nothing
    counts, and a NULL amount counts as nothing. The net change is the difference of the other
    two, so a shuffle carries two sums only."""
    inflow = F.sum(F.when(amount > 0, amount).otherwise(_zero()))
    outflow = F.sum(F.when(amount < 0, -amount).otherwise(_zero()))
    return [
        inflow.cast(TOTAL).alias("inflow"),
        outflow.cast(TOTAL).alias("outflow"),
        (inflow - outflow).cast(TOTAL).alias("net_change"),
    ]


def daily_flows(events: DataFrame) -> DataFrame:
    """Per (dt, seller_id): inflow is the sum of positive signed_amount, outflow the absolute
    sum of negative ones, net_change the sum of all. Each is 0.00, never NULL, when nothing
    counts. Only the sign of signed_amount matters. NULL dt or seller form their own group."""
    return (
        events.groupBy(day_of("event_ts").alias("dt"), F.col("seller_id"))
        .agg(*flow_sums(F.col("signed_amount")))
    )


def with_running_balance(daily: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """Adds running_balance: the sum of net_change over the seller's rows up to and including
    this one, from zero over all history. A NULL net_change adds nothing. `order_by` breaks
    ties between rows of one seller and day when the input holds several."""
    order = [F.col("dt").asc_nulls_first(), *(order_by or [])]
    w = (
        Window.partitionBy("seller_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    net = F.coalesce(F.col("net_change").cast(TOTAL), F.lit(0).cast(TOTAL))
    return daily.withColumn("running_balance", F.sum(net).over(w).cast(TOTAL))


def running_balance(daily: DataFrame) -> DataFrame:
    """Recomputes running_balance over a table of daily rows, ignoring any stored value.
    Rows of one seller and day are ordered by net_change, inflow, outflow, NULLs first."""
    cols = ["dt", "seller_id", "inflow", "outflow", "net_change"]
    rows = daily.select(
        "dt", "seller_id", *[F.col(c).cast(TOTAL).alias(c) for c in cols[2:]]
    )
    return with_running_balance(
        rows,
        [F.col(c).asc_nulls_first() for c in ["net_change", "inflow", "outflow"]],
    ).select(*cols, "running_balance")


def balances_from_staged(staged: DataFrame) -> DataFrame:
    """daily_flows then running_balance, over already staged events."""
    return with_running_balance(daily_flows(staged)).select(
        "dt", "seller_id", "inflow", "outflow", "net_change", "running_balance"
    )


def daily_balance(raw: DataFrame) -> DataFrame:
    """The balance mart: each seller's daily inflow, outflow, net change and running
    balance, after cleaning and earliest-wins deduplication of the raw ledger."""
    return balances_from_staged(staged_events(raw))


def daily_flows_raw(raw: DataFrame) -> DataFrame:
    """Legacy flows straight from raw: every row counts, with no cleaning or dedup."""
    return daily_flows(raw)


def balances_from_raw(raw: DataFrame) -> DataFrame:
    """Legacy balances straight from raw rows, leaving out rows whose key parts are NULL."""
    rows = raw.where(F.col("event_ts").isNotNull() & F.col("seller_id").isNotNull())
    return with_running_balance(daily_flows(rows)).select(
        "dt", "seller_id", "inflow", "outflow", "net_change", "running_balance"
    )


_STAGED = """
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_ts, seller_id NULLS FIRST, event_type NULLS FIRST, currency NULLS FIRST,
               amount NULLS FIRST, signed_amount NULLS FIRST, direction NULLS FIRST,
               source_system NULLS FIRST) AS rn
    FROM {table}
    WHERE seller_id IS NOT NULL AND seller_id <> '' AND event_id IS NOT NULL
      AND event_ts IS NOT NULL) s
  WHERE rn = 1
"""

_FLOWS = """
  SELECT CAST(event_ts AS DATE) AS dt, seller_id,
         CAST(coalesce(sum(CASE WHEN signed_amount > 0 THEN signed_amount END), 0) AS DECIMAL(38,2)) AS inflow,
         CAST(coalesce(sum(CASE WHEN signed_amount < 0 THEN -signed_amount END), 0) AS DECIMAL(38,2)) AS outflow,
         CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(38,2)) AS net_change
  FROM {source}
  GROUP BY 1, 2
"""


def balance_sql(table: str) -> str:
    """Oracle SQL of daily_balance over the named table."""
    return (
        "WITH staged AS (" + _STAGED.format(table=table) + "), daily AS ("
        + _FLOWS.format(source="staged")
        + """)
SELECT dt, seller_id, inflow, outflow, net_change,
       CAST(sum(net_change) OVER (PARTITION BY seller_id ORDER BY dt
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
FROM daily"""
    )


DAILY_BALANCE_SQL = balance_sql("ledger_raw")

DAILY_FLOWS_SQL = (
    "WITH staged AS (" + _STAGED.format(table="ledger_raw") + ") " + _FLOWS.format(source="staged")
)

DAILY_FLOWS_RAW_SQL = _FLOWS.format(source="ledger_raw")

RUNNING_BALANCE_SQL = """
SELECT dt, seller_id, CAST(inflow AS DECIMAL(38,2)) AS inflow,
       CAST(outflow AS DECIMAL(38,2)) AS outflow, CAST(net_change AS DECIMAL(38,2)) AS net_change,
       CAST(sum(coalesce(net_change, 0)) OVER (
            PARTITION BY seller_id
            ORDER BY dt, net_change NULLS FIRST, inflow NULLS FIRST, outflow NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
FROM balance_snapshot
"""

FULL_REBUILD_SQL = balance_sql("ledger_upload")

MART_FULL_REFRESH_SQL = (
    "SELECT *, CAST(year(dt) * 100 + month(dt) AS INTEGER) AS month FROM ("
    + balance_sql("ledger_raw") + ")"
)

INCREMENTAL_BALANCE_SQL = balance_sql(
    "(SELECT event_id, event_ts, seller_id, event_type, currency, amount, signed_amount,"
    " direction, source_system FROM ledger_raw UNION ALL SELECT * FROM ledger_upload)"
)

_SNAPSHOT_AS_MART = """
  SELECT dt, seller_id, CAST(inflow AS DECIMAL(38,2)) AS inflow,
         CAST(outflow AS DECIMAL(38,2)) AS outflow, CAST(net_change AS DECIMAL(38,2)) AS net_change,
         CAST(running_balance AS DECIMAL(38,2)) AS running_balance
  FROM balance_snapshot"""


def _merge_sql(updates: str) -> str:
    return f"""
WITH u AS ({updates}), t AS ({_SNAPSHOT_AS_MART})
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM u WHERE u.seller_id = t.seller_id AND u.dt = t.dt)
UNION ALL SELECT * FROM u
"""


MART_UPSERT_SQL = _merge_sql(balance_sql("ledger_upload"))

DAILY_BALANCE_UPSERT_SQL = _merge_sql(
    "WITH daily AS ("
    + _FLOWS.format(
        source="(SELECT * FROM ledger_raw WHERE event_ts IS NOT NULL AND seller_id IS NOT NULL)"
    )
    + """) SELECT dt, seller_id, inflow, outflow, net_change,
       CAST(sum(net_change) OVER (PARTITION BY seller_id ORDER BY dt
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
FROM daily"""
)
