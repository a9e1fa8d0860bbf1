"""Keeps the event table in step with its source from a stream of change records.

A change record says what an event looks like since `changed_at`, or that it is gone. Records may
come late, repeatedly or in any order. For each event the latest change counts. A deletion stays in
the table as a marker, or else an older correction that arrives after it would bring the event back.

The table is a snapshot and a folder of changes for every micro-batch since. A batch writes only
its own changes, so it costs no more on a large table than on a small one, and a batch that is
replayed after a stop replaces its own folder. Readers take the latest change of each event over
both. `ChangedTable.compact` folds the folders into a new snapshot now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampNTZType

from ledgerline.schema import EVENT_COLUMNS, EVENTS, TIE_BREAK_COLUMNS
from ledgerline.sources.mart_table import VersionedTable
from ledgerline.sources.storage import path_exists
from ledgerline.streaming.jobs import run_stream

CHANGED_AT, DELETED = "changed_at", "deleted"
CHANGES = StructType([*EVENTS.fields, StructField(CHANGED_AT, TimestampNTZType()), StructField(DELETED, BooleanType())])
_BATCH = "batch"


class ChangedTable:
    """The stored event table under `root`, with all changes applied so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.snapshots = VersionedTable(spark, f"{root.rstrip('/')}/snapshots")
        self.changes_path = f"{root.rstrip('/')}/changes"

    def create(self, events: DataFrame) -> None:
        """Starts the table with `events`, which any change to the same event replaces."""
        never = F.lit(None).cast(TimestampNTZType())
        self.snapshots.publish(events.select(
            *EVENT_COLUMNS, never.alias(CHANGED_AT), F.lit(False).alias(DELETED)), tag="-1")

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Adds the changes of one micro-batch, in place of any that were written under its id."""
        latest_changes(changes).write.mode("overwrite").parquet(f"{self.changes_path}/{_BATCH}={batch_id}")

    def _with_markers(self) -> tuple[DataFrame, int]:
        """The latest change of each event, deletions too, and the last batch among them."""
        snapshot, through = self.snapshots.read(), int(self.snapshots.current_tag())
        if not path_exists(self.spark, self.changes_path):
            return snapshot, through
        batches = self.spark.read.schema(StructType([*CHANGES.fields, StructField(_BATCH, IntegerType())])).parquet(
            self.changes_path)
        last = batches.agg(F.max(_BATCH)).first()[0]
        if last is None or last <= through:
            return snapshot, through
        newer = batches.where((F.col(_BATCH) > through) & (F.col(_BATCH) <= last)).drop(_BATCH)
        return latest_changes(snapshot.unionByName(newer)), last

    def read(self) -> DataFrame:
        """The events as they are now."""
        return self._with_markers()[0].where(~F.col(DELETED)).select(*EVENT_COLUMNS)

    def compact(self) -> None:
        """Publishes a snapshot of all changes so far, deletion markers included. Batches that
        arrive meanwhile are read on top of it."""
        rows, last = self._with_markers()
        self.snapshots.publish(rows, tag=str(last))


def latest_changes(changes: DataFrame) -> DataFrame:
    """One change for each event_id: the latest. At the same time a deletion beats what else was
    said, and of several versions the one that sorts last by its columns counts, NULLs first. So
    neither the order nor the repetition of changes matters. Aggregated before the shuffle, so an
    id with very many changes costs one row per task."""
    order = [CHANGED_AT, DELETED, *TIE_BREAK_COLUMNS, "event_ts"]
    latest = changes.groupBy("event_id").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select(*[c if c == "event_id" else F.col(f"latest.{c}").alias(c) for c in CHANGES.names])


def apply_changes(spark: SparkSession, landing: str, table: ChangedTable, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Applies change records as they arrive as Parquet files in `landing`. Records without an
    event_id or a time say nothing and are left out. After a stop, the stream goes on from its
    checkpoint with the same result."""
    reader = spark.readStream.schema(CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(landing).where(f"event_id IS NOT NULL AND {CHANGED_AT} IS NOT NULL")
    writer = changes.writeStream.foreachBatch(table.write_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)
