"""The kept row of every event id, and the daily flows that kept rows add up to.

Balances count each event once, by its earliest delivery. This table remembers which delivery
that is, so a new load neither searches the raw table for older copies nor reads its days again:

- `rows` holds the deliveries that were kept when they came, in buckets by event id. A load
  reads the buckets of its own ids only. The earliest row of an id is the one that counts.
- `flows` holds what each load added to a seller's day or took from it, by month. Their sums are
  the daily flows over all kept rows.

Each load writes folders of its own. Repeating it under the same name replaces them, so a load
that stopped halfway can simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ledgerline.functions import day_of, month_key
from ledgerline.operators import balances, joins, staging
from ledgerline.schema import EVENT_COLUMNS, EVENTS, TOTAL
from ledgerline.sources.storage import COMPRESSION, folder_names, materialize, scratch

MOST_BUCKETS = 256
SUMS = ["events", "inflow", "outflow", "net_change"]
FLOWS = StructType([
    StructField("dt", DateType()), StructField("seller_id", StringType()), StructField("events", LongType()),
    *[StructField(c, TOTAL) for c in SUMS[1:]],
    StructField("month", IntegerType()), StructField("load", StringType()),
])


class KeptRows:
    """Kept rows and daily flows under `root`. More `buckets` suit larger ledgers; a table keeps
    the number that it was begun with. Unless told otherwise, it follows the session's number of shuffle
    partitions: deduplication then leaves each bucket in one task, and no second shuffle has to."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        root = root.rstrip("/")
        begun = [int(name.removeprefix("rows-")) for name in folder_names(spark, root) if name.startswith("rows-")]
        self.spark, self.buckets = spark, buckets or next(iter(begun), None) or _fitting_buckets(spark)
        self._rows_path = f"{root}/rows-{self.buckets}"
        self._flows_path = f"{root}/daily-flows"

    def begin(self, staged: DataFrame) -> None:
        """Starts the table with staged events (one row per id). They are computed once; the flows
        are added up from the stored rows."""
        self._write_rows(staged, "first")
        self._write_flows(counted_flows(self._rows().where(F.col("load") == "first")), "first")

    def add(self, events: DataFrame, load: str) -> DataFrame:
        """Takes in a load of raw events, and returns its changes to flows. Rows without usable keys
        count for nothing, and nor do copies that are no earlier than the kept row."""
        with scratch(self.spark, "kept-rows") as tmp:
            new = materialize(staging.staged_events(events).withColumn("bucket", self._bucket()), f"{tmp}/new")
            old = self._copies(new, load, tmp)
            before = joins.bounded_broadcast(old.select("event_id", staging.earliest_key().alias("before")))
            both = new.join(before, "event_id", "left").withColumn("now", staging.earliest_key())
            earlier = F.col("now") < F.col("before")
            self._write_rows(both.where(F.col("before").isNull() | earlier), load)
            replaced = both.where(earlier).select("event_id", "before.*")
            self._write_flows(
                counted_flows(self._rows().where(F.col("load") == load))
                .unionByName(counted_flows(replaced, sign=-1)), load)
        return self._flow_changes().where(F.col("load") == load)

    def _copies(self, new: DataFrame, load: str, tmp: str) -> DataFrame:
        """The kept rows of the ids in `new`. The stored rows are not shuffled: the ids are sent to them,
        a few buckets at a time if there are too many for one broadcast."""
        rows, size = joins.measured_size(new.select("event_id"))
        touched = sorted(r[0] for r in new.select("bucket").distinct().collect())
        # Half of what a broadcast may hold, since buckets differ.
        turns = 1 + max(2 * rows // joins.BROADCAST_ROW_LIMIT, 2 * size // joins.BROADCAST_BYTE_LIMIT)
        found = []
        for turn in range(min(turns, max(1, len(touched)))):
            some = F.col("bucket").isin(touched[turn::turns])
            ids = joins.bounded_broadcast(new.where(some).select("event_id"))
            stored = self._rows(without_load=load).where(some).join(ids, "event_id", "left_semi")
            found.append(materialize(staging.dedup_earliest(stored), f"{tmp}/old-{turn}"))
        return reduce(DataFrame.unionByName, found)

    def events(self) -> DataFrame:
        """The staged events: the earliest delivery of each id."""
        return staging.dedup_earliest(self._rows().select(*EVENT_COLUMNS))

    def daily_flows(self, starts: DataFrame | None = None) -> DataFrame:
        """Flows per (dt, seller_id) over all kept rows. With `starts` (seller_id, from_dt), only of
        these sellers from these days on; earlier months are not read."""
        changes = self._flow_changes()
        if starts is None:
            # By seller at once: a seller has few rows a day, and running balances need them together.
            changes = changes.repartition("seller_id")
        else:
            first = starts.agg(F.min("from_dt")).first()[0]
            changes = (
                changes.where(F.col("month") >= month_key(F.lit(first).cast("date")))
                .join(starts, "seller_id").where(F.col("dt") >= F.col("from_dt"))
            )
        sums = changes.groupBy("dt", "seller_id").agg(*[F.sum(c).alias(c) for c in SUMS])
        # A day that lost its last event has no row.
        return sums.where("events > 0").select(
            "dt", "seller_id", *[F.col(c).cast(TOTAL).alias(c) for c in SUMS[1:]])

    def _bucket(self):
        return F.pmod(F.hash("event_id"), F.lit(self.buckets))

    def _rows(self, without_load: str | None = None) -> DataFrame:
        schema = StructType([*EVENTS.fields, StructField("bucket", IntegerType()), StructField("load", StringType())])
        rows = self.spark.read.schema(schema).parquet(self._rows_path)
        return rows if without_load is None else rows.where(F.col("load") != without_load)

    def _flow_changes(self) -> DataFrame:
        return self.spark.read.schema(FLOWS).parquet(self._flows_path)

    def _write_rows(self, rows: DataFrame, load: str) -> None:
        # No shuffle: deduplicated rows lie by the hash of their id already.
        _write(rows.select(*EVENT_COLUMNS, self._bucket().alias("bucket")), self._rows_path, "bucket", load)

    def _write_flows(self, flows: DataFrame, load: str) -> None:
        _write(flows.withColumn("month", month_key("dt")).hint("rebalance", "month"), self._flows_path, "month", load)


def _fitting_buckets(spark: SparkSession) -> int:
    """The largest number of buckets that divides the number of shuffle partitions."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n for n in range(1, MOST_BUCKETS + 1) if partitions % n == 0)


def counted_flows(events: DataFrame, sign: int = 1) -> DataFrame:
    """Daily flows with their number of events; with sign -1, what it takes to undo them."""
    flows = events.groupBy(day_of("event_ts").alias("dt"), "seller_id").agg(
        F.count(F.lit(1)).alias("events"), *balances.flow_sums(F.col("signed_amount")))
    return flows.select("dt", "seller_id", *[(F.col(c) * sign).cast(FLOWS[c].dataType).alias(c) for c in SUMS])


def _write(rows: DataFrame, path: str, part: str, load: str) -> None:
    (
        rows.withColumn("load", F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(part, "load")
        .parquet(path)
    )
