"""Assertions on the staged events and the balance mart, and key constraints checked
before writes (Parquet enforces neither keys nor NOT NULL).

Each assertion is a violation query that passes when it returns no rows. The suite turns
all eleven into counts in one plan: every branch reads the same staged events, so Spark
reuses the deduplication shuffle instead of repeating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import decimal_lit
from ledgerline.operators.joins import keys_present
from ledgerline.schema import DIRECTIONS, EVENT_COLUMNS, EVENT_TYPES

STAGING_NOT_NULL = ["event_id", "seller_id"]
MART_NOT_NULL = ["dt", "seller_id", "inflow", "outflow"]
ACCEPTED = {"event_type": EVENT_TYPES, "direction": DIRECTIONS}


class AssertionsFailed(Exception):
    """Raised after reporting when any assertion found violations."""

    def __init__(self, message: str, rows: list | None = None):
        super().__init__(message)
        self.rows = rows or []


def _null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    counts = df.agg(
        *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in columns]
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.lit(0).cast("long")).alias("failures"))
        for c in columns
    ]
    return counts.select(F.lit(model).alias("model"), F.inline(F.array(*entries))).select(
        "model", "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def not_null(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Six not-null assertions: staging event_id and seller_id; mart dt, seller_id, inflow
    and outflow. failures counts NULL rows; blank '' passes."""
    return _null_counts(staged, "staging", STAGING_NOT_NULL).unionByName(
        _null_counts(mart, "mart", MART_NOT_NULL)
    )


def unique_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with n its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values(staged: DataFrame) -> DataFrame:
    """Each non-NULL event_type or direction value outside its accepted set, with the number
    of staged rows holding it. Exact comparison, so 'Order' and 'IN' are listed."""
    pairs = staged.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                  for c in ACCEPTED]
            )
        )
    )
    bad = F.lit(False)
    for c, values in ACCEPTED.items():
        bad = bad | ((F.col("column_name") == c) & ~F.col("value").isin(values))
    return (
        pairs.where(F.col("value").isNotNull() & bad)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def not_reconciled(mart: DataFrame) -> DataFrame:
    """Mart rows where |net_change - (inflow - outflow)| > 0.01, exactly in decimals."""
    gap = F.abs(F.col("net_change") - (F.col("inflow") - F.col("outflow")))
    return mart.where(gap > decimal_lit("0.01"))


def negative_flows(mart: DataFrame) -> DataFrame:
    """Mart rows with negative inflow or outflow; a negative balance is allowed."""
    return mart.where((F.col("inflow") < 0) | (F.col("outflow") < 0))


def suite(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """The eleven assertions, one row each: assertion, model, failures, passed.

    Three passes over the staged events (not-null counts, repeated ids, bad category
    values for both columns in one grouping) and one over the mart (all four not-null
    counts and both invariants as conditional counts). Callers that also build the mart
    from the staged events should pass them materialized, so they are computed once."""
    staging_nulls = staged.agg(
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"not_null_{c}") for c in STAGING_NOT_NULL]
    )
    repeated = unique_values(staged, "event_id").agg(
        F.count(F.lit(1)).alias("unique_event_id")
    )
    bad_values = accepted_values(staged).groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    accepted = bad_values.agg(
        *[F.sum(F.when(F.col("column_name") == c, F.col("n")).otherwise(0)).cast("long")
          .alias(f"accepted_values_{c}") for c in ACCEPTED]
    )
    gap = F.abs(F.col("net_change") - (F.col("inflow") - F.col("outflow")))
    mart_counts = mart.agg(
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"not_null_{c}") for c in MART_NOT_NULL],
        F.sum(F.coalesce(gap > decimal_lit("0.01"), F.lit(False)).cast("long"))
        .alias("assert_balance_reconciles"),
        F.sum(F.coalesce((F.col("inflow") < 0) | (F.col("outflow") < 0), F.lit(False))
              .cast("long")).alias("assert_inflow_outflow_non_negative"),
    )

    def rows(counts: DataFrame, model: str, names: list[str]) -> DataFrame:
        entries = [
            F.struct(F.lit(n).alias("assertion"), F.lit(model).alias("model"),
                     F.coalesce(F.col(n), F.lit(0)).cast("long").alias("failures"))
            for n in names
        ]
        return counts.select(F.inline(F.array(*entries)))

    out = (
        rows(staging_nulls, "staging", [f"not_null_{c}" for c in STAGING_NOT_NULL])
        .unionByName(rows(repeated, "staging", ["unique_event_id"]))
        .unionByName(rows(accepted, "staging", [f"accepted_values_{c}" for c in ACCEPTED]))
        .unionByName(rows(mart_counts, "mart", [f"not_null_{c}" for c in MART_NOT_NULL]
                          + ["assert_balance_reconciles", "assert_inflow_outflow_non_negative"]))
    )
    return out.select("assertion", "model", "failures", (F.col("failures") == 0).alias("passed"))


def enforce_suite(report: DataFrame) -> list:
    """Collects the eleven rows and raises AssertionsFailed naming each failed one."""
    rows = [r.asDict() for r in report.collect()]
    failed = [f"{r['model']}.{r['assertion']} ({r['failures']})" for r in rows if not r["passed"]]
    if failed:
        raise AssertionsFailed("assertions failed: " + ", ".join(sorted(failed)), rows)
    return rows


def key_constraints(raw_batch: DataFrame, mart: DataFrame, stored: DataFrame) -> DataFrame:
    """Legacy constraints checked before a write: raw requires all nine columns and an event_id
    that neither the batch nor the `stored` raw table holds already; the mart requires seller_id
    and dt and a unique (seller_id, dt). One row per (table_name, rule) with violations, the rows
    to write that break the rule, and passed."""
    return _constraints(raw_batch, "raw", ["event_id"], EVENT_COLUMNS, stored).unionByName(
        _constraints(mart, "mart", ["seller_id", "dt"], ["seller_id", "dt"])
    )


def _constraints(df: DataFrame, table: str, keys: list[str], required: list[str],
                 stored: DataFrame | None = None) -> DataFrame:
    non_null_key = F.lit(True)
    for k in keys:
        non_null_key = non_null_key & F.col(k).isNotNull()
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}") for c in required],
    )
    taken = F.col("n") > 1
    if stored is not None:
        held = keys_present(stored, df, keys).withColumn("held", F.lit(True))
        per_key = per_key.join(held, keys, "left")
        taken = taken | F.col("held").isNotNull()
    shared = F.when(non_null_key & taken, F.col("n")).otherwise(0)
    totals = per_key.agg(
        F.sum(shared).cast("long").alias("primary_key"),
        *[F.sum(f"null_{c}").cast("long").alias(f"not_null:{c}") for c in required],
    )
    rules = [f"not_null:{c}" for c in required] + ["primary_key"]
    entries = [
        F.struct(F.lit(r).alias("rule"),
                 F.coalesce(F.col(f"`{r}`"), F.lit(0).cast("long")).alias("violations"))
        for r in rules
    ]
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries))).select(
        "table_name", "rule", "violations", (F.col("violations") == 0).alias("passed")
    )


def enforce_constraints(report: DataFrame) -> list:
    """Refuses the write: raises when any constraint rule has violations. Returns the report's rows."""
    rows = report.collect()
    failed = [f"{r['table_name']}.{r['rule']} ({r['violations']})" for r in rows if not r["passed"]]
    if failed:
        raise AssertionsFailed("write refused, constraints violated: " + ", ".join(failed),
                               [r.asDict() for r in rows])
    return rows


_STAGED = """(SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_ts, seller_id NULLS FIRST, event_type NULLS FIRST, currency NULLS FIRST,
               amount NULLS FIRST, signed_amount NULLS FIRST, direction NULLS FIRST,
               source_system NULLS FIRST) AS rn
    FROM ledger_raw
    WHERE seller_id IS NOT NULL AND seller_id <> '' AND event_id IS NOT NULL
      AND event_ts IS NOT NULL) s WHERE rn = 1)"""

ASSERT_NOT_NULL_SQL = f"""
WITH st AS {_STAGED}
SELECT model, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'staging' AS model, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM st
  UNION ALL SELECT 'staging', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM st
  UNION ALL SELECT 'mart', 'dt', count(*) FILTER (WHERE dt IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'mart', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'mart', 'inflow', count(*) FILTER (WHERE inflow IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'mart', 'outflow', count(*) FILTER (WHERE outflow IS NULL) FROM balance_snapshot)
"""

ASSERT_UNIQUE_SQL = """
SELECT event_id AS value, count(*) AS n FROM ledger_upload
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

ASSERT_ACCEPTED_VALUES_SQL = f"""
WITH st AS {_STAGED}
SELECT 'event_type' AS column_name, event_type AS value, count(*) AS n FROM st
WHERE event_type IS NOT NULL AND event_type NOT IN ('order', 'payout', 'refund', 'fee')
GROUP BY event_type
UNION ALL
SELECT 'direction', direction, count(*) FROM st
WHERE direction IS NOT NULL AND direction NOT IN ('in', 'out') GROUP BY direction
"""

ASSERT_RECONCILES_SQL = """
SELECT * FROM balance_snapshot WHERE abs(net_change - (inflow - outflow)) > 0.01
"""

ASSERT_NON_NEGATIVE_SQL = """
SELECT * FROM balance_snapshot WHERE inflow < 0 OR outflow < 0
"""

ASSERTION_SUITE_SQL = f"""
WITH st AS {_STAGED}
SELECT assertion, model, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'not_null_event_id' AS assertion, 'staging' AS model, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM st
  UNION ALL SELECT 'not_null_seller_id', 'staging', count(*) FILTER (WHERE seller_id IS NULL) FROM st
  UNION ALL SELECT 'not_null_dt', 'mart', count(*) FILTER (WHERE dt IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'not_null_seller_id', 'mart', count(*) FILTER (WHERE seller_id IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'not_null_inflow', 'mart', count(*) FILTER (WHERE inflow IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'not_null_outflow', 'mart', count(*) FILTER (WHERE outflow IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'unique_event_id', 'staging', count(*) FROM
    (SELECT event_id FROM st WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values_event_type', 'staging', count(DISTINCT event_type) FROM st
    WHERE event_type NOT IN ('order', 'payout', 'refund', 'fee')
  UNION ALL SELECT 'accepted_values_direction', 'staging', count(DISTINCT direction) FROM st
    WHERE direction NOT IN ('in', 'out')
  UNION ALL SELECT 'assert_balance_reconciles', 'mart', count(*) FROM balance_snapshot
    WHERE abs(net_change - (inflow - outflow)) > 0.01
  UNION ALL SELECT 'assert_inflow_outflow_non_negative', 'mart', count(*) FROM balance_snapshot
    WHERE inflow < 0 OR outflow < 0)
"""

KEY_CONSTRAINTS_SQL = """
WITH raw_pk AS (SELECT count(*) AS v FROM ledger_upload WHERE event_id IN (
    SELECT event_id FROM ledger_upload WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
    UNION SELECT event_id FROM ledger_raw WHERE event_id IS NOT NULL)),
mart_pk AS (SELECT coalesce(sum(n), 0) AS v FROM (
    SELECT count(*) AS n FROM balance_snapshot WHERE seller_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY seller_id, dt HAVING count(*) > 1)),
r AS (
  SELECT 'raw' AS table_name, 'not_null:event_id' AS rule, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:event_type', count(*) FILTER (WHERE event_type IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:currency', count(*) FILTER (WHERE currency IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:amount', count(*) FILTER (WHERE amount IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:signed_amount', count(*) FILTER (WHERE signed_amount IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:direction', count(*) FILTER (WHERE direction IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'not_null:source_system', count(*) FILTER (WHERE source_system IS NULL) FROM ledger_upload
  UNION ALL SELECT 'raw', 'primary_key', v FROM raw_pk
  UNION ALL SELECT 'mart', 'not_null:seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'mart', 'not_null:dt', count(*) FILTER (WHERE dt IS NULL) FROM balance_snapshot
  UNION ALL SELECT 'mart', 'primary_key', v FROM mart_pk)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
"""
