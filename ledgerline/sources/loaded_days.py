"""Balances of a raw table while a range of its days is loaded, one day after another.

Other days don't change meanwhile. So their events are deduplicated and added up once, before the
first load. After each load, only the rows of the range are read again, with the copies that
their ids have on other days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import balances, staging
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.schema import EVENT_COLUMNS, EVENT_DATE, TOTAL
from ledgerline.sources.kept_rows import SUMS, counted_flows
from ledgerline.sources.raw_table import read_raw
from ledgerline.sources.storage import COMPRESSION, materialize

# What daily flows need of an event.
FLOW_COLUMNS = ["event_ts", "seller_id", "signed_amount"]


class LoadedDays:
    """The raw table at `raw_path`, whose days from `first` to `last` are about to be replaced by those
    of `file` (as `raw_table.stage_by_day` returns it). Keeps its own tables under `path`."""

    def __init__(self, spark: SparkSession, raw_path: str, file: DataFrame, first: _dt.date, last: _dt.date,
                 path: str):
        self.spark, self.raw_path, self.path = spark, raw_path, path.rstrip("/")
        self._in_range = F.col(EVENT_DATE).between(F.lit(first), F.lit(last))
        self._refreshed = 0
        others = self._other_days(file)
        self._copies = others.where("in_range").select(*EVENT_COLUMNS)
        self._settled = materialize(counted_flows(others.where("NOT in_range")), f"{self.path}/settled")
        self._open = self._range_flows()

    def _other_days(self, file: DataFrame) -> DataFrame:
        """The earliest delivery of each id outside the range. `in_range` tells whether the id also occurs
        in it, now or in the file; if not, the row only has what flows need."""
        events = [staging.valid_key_filter(rows).select(*EVENT_COLUMNS, in_range.alias("in_range"))
                  for rows, in_range in ((read_raw(self.spark, self.raw_path), self._in_range),
                                         (file.where(self._in_range), F.lit(True)))]
        earliest = events[0].unionByName(events[1]).groupBy("event_id").agg(
            F.min(F.when(~F.col("in_range"), staging.earliest_key())).alias("kept"), F.max("in_range").alias("in_range"))
        columns = [F.col("event_id") if c == "event_id" else F.col(f"kept.{c}") for c in EVENT_COLUMNS]
        rows = earliest.where(F.col("kept").isNotNull()).select("in_range", *[
            (column if c in FLOW_COLUMNS else F.when(F.col("in_range"), column)).alias(c)
            for c, column in zip(EVENT_COLUMNS, columns)])
        path = f"{self.path}/other-days"
        rows.write.partitionBy("in_range").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _range_flows(self) -> DataFrame:
        """Daily flows, as the raw table is now, of all ids that occur in the range at some time."""
        rows = read_raw(self.spark, self.raw_path).where(self._in_range).select(*EVENT_COLUMNS)
        return materialize(counted_flows(staging.staged_events(rows.unionByName(self._copies))),
                           f"{self.path}/range-{self._refreshed}")

    def refresh(self) -> DataFrame:
        """Reads the range again after a load. Returns the sellers whose flows changed, each with the first
        day that did (seller_id, from_dt)."""
        before, self._refreshed = self._open, self._refreshed + 1
        self._open = self._range_flows()
        undone = before.select("dt", "seller_id", *[(-F.col(c)).cast(before.schema[c].dataType).alias(c) for c in SUMS])
        changes = _summed(self._open.unionByName(undone)).where(" OR ".join(f"{c} <> 0" for c in SUMS))
        starts = changes.groupBy("seller_id").agg(F.min("dt").alias("from_dt"))
        return bounded_broadcast(materialize(starts, f"{self.path}/starts-{self._refreshed}"))

    def balances(self, starts: DataFrame | None = None) -> DataFrame:
        """The balance mart over the raw table as last read; with `starts`, its rows of these sellers from
        these days on."""
        flows = self._settled.unionByName(self._open)
        if starts is None:
            # By seller at once: a seller has two rows a day at most, and running balances need them together.
            flows = flows.repartition("seller_id")
        else:
            # All earlier days become one row without a day. It comes first, as the opening balance.
            flows = flows.join(starts, "seller_id").withColumn("dt", F.when(F.col("dt") >= F.col("from_dt"), F.col("dt")))
        daily = balances.with_running_balance(_summed(flows))
        return daily.where(F.col("dt").isNotNull()).select("dt", "seller_id", *SUMS[1:], "running_balance")


def _summed(flows: DataFrame) -> DataFrame:
    return flows.groupBy("dt", "seller_id").agg(
        F.sum("events").alias("events"), *[F.sum(c).cast(TOTAL).alias(c) for c in SUMS[1:]])
