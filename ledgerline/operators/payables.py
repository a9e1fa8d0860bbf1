"""What the marketplace owes its sellers: the monthly report, and which orders each payout used up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_key
from ledgerline.schema import TOTAL

# The report's columns and the event types that they add up.
LINES = {"orders": "order", "payouts": "payout", "refunds": "refund", "fees": "fee"}
# Marks of a seller that one task sorts at a time, on average.
MARKS_PER_RANGE = 100_000


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def payables_rollforward(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per month with events: opening_balance, the month's orders, payouts, refunds, fees and
    other money, closing_balance, and what is due to sellers and from them at the month's end.

    `daily` is the balance mart of the `staged` events. A seller that was idle in a month still has
    its balance. It isn't repeated for every month; only what a month changed is added up, and the
    windows over months see one row for each."""
    known = F.coalesce(F.col("event_type").isin(list(LINES.values())), F.lit(False))
    months = staged.groupBy(month_key("event_ts").alias("month")).agg(
        *[_total(F.when(F.col("event_type") == kind, F.col("signed_amount"))).alias(name) for name, kind in LINES.items()],
        _total(F.when(~known, F.col("signed_amount"))).alias("other"), _total(F.col("signed_amount")).alias("net"))

    ends = daily.groupBy("seller_id", month_key("dt").alias("month")).agg(
        F.max_by("running_balance", "dt").alias("balance"))
    before = F.coalesce(F.lag("balance").over(Window.partitionBy("seller_id").orderBy("month")), F.lit(0).cast(TOTAL))

    def owed(balance: Column) -> Column:
        return F.greatest(balance, F.lit(0).cast(TOTAL))

    changes = ends.withColumn("before", before).groupBy("month").agg(
        F.sum(owed(F.col("balance")) - owed(F.col("before"))).alias("to_change"),
        F.sum(owed(-F.col("balance")) - owed(-F.col("before"))).alias("from_change"))

    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum("net").over(so_far).cast(TOTAL)
    return months.join(changes, "month").select(
        "month", (closing - F.col("net")).cast(TOTAL).alias("opening_balance"), *LINES, "other",
        closing.alias("closing_balance"), F.sum("to_change").over(so_far).cast(TOTAL).alias("due_to_sellers"),
        F.sum("from_change").over(so_far).cast(TOTAL).alias("due_from_sellers"))


def _marks(events: DataFrame) -> DataFrame:
    """Events that move money, each with the place where its money ends when all money that its seller
    moved the same way is laid end to end, in order of time and id. `range` numbers equal stretches
    of a seller's places, with about MARKS_PER_RANGE marks each. A seller's days are summed up
    first, so that the events of a busy seller are placed day by day and not in one task."""
    is_in = F.col("signed_amount") > 0
    rows = events.where(F.col("signed_amount") != 0).select(
        "seller_id", "event_id", "event_ts", "event_type", is_in.alias("is_in"),
        F.abs("signed_amount").cast(TOTAL).alias("amount"), F.to_date("event_ts").alias("day"))
    days = rows.groupBy("seller_id", "day").agg(
        _total(F.when(F.col("is_in"), F.col("amount"))).alias("came"),
        _total(F.when(~F.col("is_in"), F.col("amount"))).alias("went"), F.count(F.lit(1)).alias("marks"))
    seller = Window.partitionBy("seller_id")
    earlier = seller.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "seller_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("came", "went")],
        F.greatest(F.sum("came").over(seller), F.sum("went").over(seller)).alias("all"),
        F.ceil(F.sum("marks").over(seller) / MARKS_PER_RANGE).alias("ranges"))
    in_day = Window.partitionBy("seller_id", "day", "is_in").orderBy("event_ts", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = F.when(F.col("is_in"), F.col("came_before")).otherwise(F.col("went_before"))
    placed = rows.join(days, ["seller_id", "day"]).withColumn(
        "place", (before + F.sum("amount").over(in_day)).cast(TOTAL))
    return placed.select(
        "seller_id", F.coalesce(F.floor(F.col("place").cast("double") / F.col("all").cast("double") * F.col("ranges")).cast(
            "long"), F.lit(0)).alias("range"), "place", "is_in", "event_id", "event_ts", "event_type")


def payout_settlement(staged: DataFrame) -> DataFrame:
    """Which money in each payout, refund, fee or other money out was paid from: seller_id,
    in_event_id, in_ts, out_event_id, out_ts, out_type and amount.

    A seller's money out uses up its money in, the earliest first, also where the money out came
    first. Money in that is left over has no out columns, and money out that nothing covers no in
    columns.

    Laid end to end, the money in and the money out of a seller are two rulers, and the result has a
    row for each stretch between two neighbouring marks of either. All marks are sorted by their
    place, and each stretch belongs to the events whose marks come next. A busy seller's marks are
    split into ranges of places, each of which learns from those behind it what comes next."""
    event = F.struct("event_id", "event_ts", "event_type")
    # Dealt by range before anything is grouped by seller: a busy seller's marks never meet in one task.
    marks = _marks(staged).repartition("seller_id", "range")
    # A place has a mark of money in, of money out, or of both.
    placed = marks.groupBy("seller_id", "range", "place").agg(
        F.max(F.when(F.col("is_in"), event)).alias("in"), F.max(F.when(~F.col("is_in"), event)).alias("out"))

    # From the last mark back, so that what comes next is what was seen last.
    back = Window.partitionBy("seller_id", "range").orderBy(F.desc("place"))
    ahead = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = placed.groupBy("seller_id", "range").agg(
        F.min_by("in", F.when(F.col("in").isNotNull(), F.col("place"))).alias("first_in"),
        F.min_by("out", F.when(F.col("out").isNotNull(), F.col("place"))).alias("first_out"),
        F.max("place").alias("last_place"))
    later = Window.partitionBy("seller_id").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    around = firsts.select(
        "seller_id", "range", F.last("first_in", ignorenulls=True).over(later).alias("next_in"),
        F.last("first_out", ignorenulls=True).over(later).alias("next_out"),
        F.lag("last_place").over(Window.partitionBy("seller_id").orderBy("range")).alias("place_before"))
    stretches = placed.join(around, ["seller_id", "range"]).select(
        "seller_id", F.coalesce(F.last("in", ignorenulls=True).over(ahead), "next_in").alias("in"),
        F.coalesce(F.last("out", ignorenulls=True).over(ahead), "next_out").alias("out"),
        (F.col("place") - F.coalesce(F.lead("place").over(back), "place_before", F.lit(0))).cast(TOTAL).alias("amount"))
    return stretches.select(
        "seller_id", F.col("in.event_id").alias("in_event_id"), F.col("in.event_ts").alias("in_ts"),
        F.col("out.event_id").alias("out_event_id"), F.col("out.event_ts").alias("out_ts"),
        F.col("out.event_type").alias("out_type"), "amount")


_STAGED = """
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_ts, seller_id NULLS FIRST, event_type NULLS FIRST, currency NULLS FIRST,
               amount NULLS FIRST, signed_amount NULLS FIRST, direction NULLS FIRST,
               source_system NULLS FIRST) AS rn
    FROM ledger_raw
    WHERE seller_id IS NOT NULL AND seller_id <> '' AND event_id IS NOT NULL
      AND event_ts IS NOT NULL)
  WHERE rn = 1"""

PAYABLES_ROLLFORWARD_SQL = f"""
WITH staged AS ({_STAGED}),
lines AS (
  SELECT CAST(year(event_ts) * 100 + month(event_ts) AS INTEGER) AS month,
         coalesce(sum(signed_amount) FILTER (WHERE event_type = 'order'), 0) AS orders,
         coalesce(sum(signed_amount) FILTER (WHERE event_type = 'payout'), 0) AS payouts,
         coalesce(sum(signed_amount) FILTER (WHERE event_type = 'refund'), 0) AS refunds,
         coalesce(sum(signed_amount) FILTER (WHERE event_type = 'fee'), 0) AS fees,
         coalesce(sum(signed_amount) FILTER (WHERE coalesce(
           event_type NOT IN ('order', 'payout', 'refund', 'fee'), true)), 0) AS other
  FROM staged GROUP BY 1),
held AS (
  SELECT m.month, s.seller_id, sum(coalesce(s.signed_amount, 0)) AS balance
  FROM lines m JOIN staged s ON year(s.event_ts) * 100 + month(s.event_ts) <= m.month
  GROUP BY 1, 2),
ends AS (
  SELECT month, sum(balance) AS closing, coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS due_to,
         coalesce(-sum(balance) FILTER (WHERE balance < 0), 0) AS due_from
  FROM held GROUP BY month)
SELECT month, CAST(closing - orders - payouts - refunds - fees - other AS DECIMAL(38,2)) AS opening_balance,
       CAST(orders AS DECIMAL(38,2)) AS orders, CAST(payouts AS DECIMAL(38,2)) AS payouts,
       CAST(refunds AS DECIMAL(38,2)) AS refunds, CAST(fees AS DECIMAL(38,2)) AS fees,
       CAST(other AS DECIMAL(38,2)) AS other, CAST(closing AS DECIMAL(38,2)) AS closing_balance,
       CAST(due_to AS DECIMAL(38,2)) AS due_to_sellers, CAST(due_from AS DECIMAL(38,2)) AS due_from_sellers
FROM lines JOIN ends USING (month)
"""

PAYOUT_SETTLEMENT_SQL = f"""
WITH staged AS ({_STAGED}),
ruled AS (
  SELECT seller_id, event_id, event_ts, event_type, signed_amount > 0 AS is_in, abs(signed_amount) AS amount,
         sum(abs(signed_amount)) OVER (PARTITION BY seller_id, signed_amount > 0 ORDER BY event_ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
  FROM staged WHERE signed_amount <> 0),
ins AS (SELECT *, upto - amount AS since FROM ruled WHERE is_in),
outs AS (SELECT *, upto - amount AS since FROM ruled WHERE NOT is_in),
sums AS (SELECT seller_id, coalesce(max(upto) FILTER (WHERE is_in), 0) AS came,
                coalesce(max(upto) FILTER (WHERE NOT is_in), 0) AS went FROM ruled GROUP BY seller_id)
SELECT i.seller_id, i.event_id AS in_event_id, i.event_ts AS in_ts, o.event_id AS out_event_id,
       o.event_ts AS out_ts, o.event_type AS out_type,
       CAST(least(i.upto, o.upto) - greatest(i.since, o.since) AS DECIMAL(38,2)) AS amount
FROM ins i JOIN outs o ON i.seller_id = o.seller_id AND i.since < o.upto AND o.since < i.upto
UNION ALL
SELECT seller_id, event_id, event_ts, NULL, NULL, NULL, CAST(upto - greatest(since, went) AS DECIMAL(38,2))
FROM ins JOIN sums USING (seller_id) WHERE upto > went
UNION ALL
SELECT seller_id, NULL, NULL, event_id, event_ts, event_type, CAST(upto - greatest(since, came) AS DECIMAL(38,2))
FROM outs JOIN sums USING (seller_id) WHERE upto > came
"""
