"""Where the ledger's money stands: itemised statements, what cleaning drops, and how long
balances have been owed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import day_of, month_key
from ledgerline.operators import staging
from ledgerline.schema import TOTAL


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(TOTAL)


def seller_statement(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Every staged event as a line of its seller's monthly statement, with the balance before
    the month and after the event. `mart` is the daily balance of the same events.

    Lines are numbered and summed within a day only; the day's start comes from the mart. So
    a seller with very many events is spread over its days."""
    events = staged.withColumn("dt", day_of("event_ts"))
    by_day = Window.partitionBy("seller_id").orderBy("dt")
    by_month = Window.partitionBy("seller_id", "month").orderBy("dt")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy("seller_id", "dt").agg(F.count(F.lit(1)).alias("lines"))
        .join(mart.select("seller_id", "dt", "running_balance"), ["seller_id", "dt"])
        .withColumn("before", _money(F.lag("running_balance").over(by_day)))
        .withColumn("month", month_key("dt"))
        .select("seller_id", "dt", "month", "before", F.first("before").over(by_month).alias("opening_balance"),
                F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"))
    )
    line = Window.partitionBy("seller_id", "dt").orderBy("event_ts", "event_id")
    so_far = F.sum(_money(F.col("signed_amount"))).over(line.rowsBetween(Window.unboundedPreceding, 0))
    return events.join(days, ["seller_id", "dt"]).select(
        "seller_id", "month", (F.col("lines_before") + F.row_number().over(line)).alias("line_no"),
        "event_id", "event_ts", "event_type", "currency", "signed_amount", "opening_balance",
        (F.col("before") + so_far).cast(TOTAL).alias("balance_after"))


def raw_to_mart_bridge(raw: DataFrame) -> DataFrame:
    """Rows and money of raw per day, split into what cleaning drops as invalid, what it drops as
    redelivered, and what it keeps. A row without a time belongs to the NULL day."""
    def sums(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(day_of("event_ts").alias("dt")).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), _money(F.sum("signed_amount")).alias(f"{name}_net"))

    out = sums(raw, "raw").alias("r")
    for name, part in (("valid", staging.valid_key_filter(raw)), ("staged", staging.staged_events(raw))):
        out = out.join(sums(part, name).withColumnRenamed("dt", f"{name}_dt"),
                       F.col("dt").eqNullSafe(F.col(f"{name}_dt")), "left")

    def part(kind: str, expr: Column) -> Column:
        return expr.cast("long" if kind == "rows" else TOTAL)

    def of(name: str, kind: str) -> Column:
        return F.coalesce(F.col(f"{name}_{kind}"), F.lit(0))

    return out.select("dt", "raw_rows", "raw_net", *[
        part(kind, value(kind)).alias(f"{name}_{kind}")
        for name, value in (("invalid", lambda k: of("raw", k) - of("valid", k)),
                            ("duplicate", lambda k: of("valid", k) - of("staged", k)),
                            ("staged", lambda k: of("staged", k)))
        for kind in ("rows", "net")])


def balance_ageing(mart: DataFrame, as_of: _dt.date) -> DataFrame:
    """Sellers that are owed money at the end of `as_of`, split by the age of what is owed. All
    outflows are set against the oldest inflows first."""
    known = mart.where(F.col("dt") <= F.lit(as_of))
    spent = known.groupBy("seller_id").agg(F.sum("outflow").alias("spent"),
                                           F.max_by("running_balance", "dt").alias("balance"))
    earned = F.sum("inflow").over(Window.partitionBy("seller_id").orderBy("dt").rowsBetween(
        Window.unboundedPreceding, 0))
    left = F.greatest(F.lit(0).cast(TOTAL), F.least(F.col("inflow"), F.col("earned") - F.col("spent")))
    open_days = known.withColumn("earned", earned).join(spent.where("balance > 0"), "seller_id").select(
        "seller_id", "balance", "dt", left.alias("open"), F.datediff(F.lit(as_of), "dt").alias("age"))
    spans = {"open_0_30": (0, 30), "open_31_60": (31, 60), "open_61_90": (61, 90), "open_over_90": (91, 1 << 30)}
    return open_days.groupBy("seller_id").agg(
        F.max("balance").cast(TOTAL).alias("balance"),
        *[_money(F.sum(F.when(F.col("age").between(*span), F.col("open")))).alias(name)
          for name, span in spans.items()],
        F.min(F.when(F.col("open") > 0, F.col("dt"))).alias("oldest_open"))
