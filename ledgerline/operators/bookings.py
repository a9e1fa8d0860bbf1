"""Events that were probably booked twice under different ids.

A producer that retries with a new id leaves events alike in everything but id and time. Alike
events form a group when each follows the one before it within a gap, so a long series of retries
is one group, however long it lasts.

The steps split a set of alike events by day, so that one that holds a third of the ledger is
still shared among tasks. A day also gets the moments shortly before it, which tell whether its
first events continue a group. Only the groups that touch the end of a day are then joined up
over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import day_of
from ledgerline.schema import TIE_BREAK_COLUMNS

GAP_SECONDS = 15 * 60
DAY_SECONDS = 86_400


def double_bookings(staged: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per group of two or more alike events: first_id, event_ids (ascending), seller_id,
    event_type, signed_amount, events, first_ts, last_ts and excess, the money booked too often.

    Events are alike when all columns but id and time are equal, NULL equalling NULL. An event
    joins the group of the alike event before it if at most `gap_seconds` (up to a day) lie
    between them. `staged` holds each event id once."""
    if not 0 <= gap_seconds <= DAY_SECONDS:
        raise ValueError(f"the gap must lie between 0 and {DAY_SECONDS} seconds, not {gap_seconds}")
    # Equal times are in one group anyway, so a day has at most one row for each second.
    second = F.hour("event_ts") * 3600 + F.minute("event_ts") * 60 + F.floor(F.second("event_ts")).cast("int")
    moments = staged.groupBy(*TIE_BREAK_COLUMNS, "event_ts").agg(F.collect_list("event_id").alias("ids")).select(
        "*", (F.unix_date(day_of("event_ts")).cast("long") * DAY_SECONDS + second).alias("at"))
    day = F.floor(F.col("at") / DAY_SECONDS)
    until_midnight = (day + 1) * DAY_SECONDS - F.col("at")
    # The next day needs to know the time only.
    seen = moments.select("*", F.explode(F.when(
        until_midnight <= gap_seconds, F.array(day, day + 1)).otherwise(F.array(day))).alias("day")).withColumn(
            "ids", F.when(F.col("day") == day, F.col("ids")))

    in_day = Window.partitionBy(*TIE_BREAK_COLUMNS, "day").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_day) > gap_seconds, F.lit(True))
    marked = seen.withColumn("starts", starts).where("ids IS NOT NULL")
    pieces = (
        marked.withColumn("piece", F.sum(F.col("starts").cast("int")).over(in_day))
        .groupBy(*TIE_BREAK_COLUMNS, "day", "piece")
        .agg(F.flatten(F.collect_list("ids")).alias("ids"), F.min("event_ts").alias("first_ts"),
             F.max("event_ts").alias("last_ts"), F.max("at").alias("last_at"), F.bool_or("starts").alias("starts"))
    )
    # At most two pieces of a day touch its ends: the first and the last.
    open_ = ~F.col("starts") | (F.col("last_at") + gap_seconds >= (F.col("day") + 1) * DAY_SECONDS)
    over_days = Window.partitionBy(*TIE_BREAK_COLUMNS, "open").orderBy("first_ts")
    number = F.when(F.col("open"), F.sum(F.col("starts").cast("long")).over(over_days)).otherwise(
        -F.col("day") * DAY_SECONDS - F.col("piece") - 1)
    groups = (
        pieces.withColumn("open", open_).withColumn("number", number)
        .groupBy(*TIE_BREAK_COLUMNS, "open", "number")
        .agg(F.array_sort(F.flatten(F.collect_list("ids"))).alias("event_ids"),
             F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .where(F.size("event_ids") > 1)
    )
    events = F.size("event_ids").cast("long")
    return groups.select(
        F.col("event_ids")[0].alias("first_id"), "event_ids", "seller_id", "event_type", "signed_amount",
        events.alias("events"), "first_ts", "last_ts",
        (F.col("signed_amount") * (events - 1).cast("decimal(19,0)")).cast("decimal(38,2)").alias("excess"),
    )


DOUBLE_BOOKINGS_SQL = """
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_ts, seller_id NULLS FIRST, event_type NULLS FIRST, currency NULLS FIRST,
               amount NULLS FIRST, signed_amount NULLS FIRST, direction NULLS FIRST,
               source_system NULLS FIRST) AS rn
    FROM ledger_raw
    WHERE seller_id IS NOT NULL AND seller_id <> '' AND event_id IS NOT NULL
      AND event_ts IS NOT NULL)
  WHERE rn = 1),
marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER alike > INTERVAL 15 MINUTE, true) AS starts
  FROM staged
  WINDOW alike AS (PARTITION BY seller_id, event_type, currency, amount, signed_amount, direction,
                                source_system ORDER BY event_ts)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY seller_id, event_type, currency, amount, signed_amount, direction, source_system
    ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number
  FROM marked)
SELECT min(event_id) AS first_id, list(event_id ORDER BY event_id) AS event_ids, seller_id, event_type,
       signed_amount, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CAST(signed_amount * (count(*) - 1) AS DECIMAL(38,2)) AS excess
FROM numbered
GROUP BY seller_id, event_type, currency, amount, signed_amount, direction, source_system, number
HAVING count(*) > 1
"""
