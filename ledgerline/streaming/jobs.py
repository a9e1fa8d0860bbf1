"""Streaming jobs over a landing folder of delivered event files.

- Raw ingestion writes each micro-batch to the raw table under a load id of its own. A batch
  that is replayed after a stop replaces its own rows, so each source row lands exactly once.
- Deduplication keeps the earliest delivery per id as streaming state; every micro-batch
  writes the ids it changed to its own folder of a change log, so a replayed batch simply
  rewrites the same folder. Reading takes the earliest row per id over the log, which
  equals the state, since "earliest" is associative.
- Balances apply each micro-batch with the incremental update (affected sellers only);
  balances depend only on the set of distinct events, so a replayed batch changes nothing.
- Quality metrics keep per-(day, id) counters as state and rewrite the touched days of a
  day-partitioned metrics table after each batch.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import day_of
from ledgerline.operators import quality, staging
from ledgerline.plans import jobs
from ledgerline.schema import DEFAULT_ERROR_RATE_THRESHOLD, EVENT_COLUMNS, EVENTS
from ledgerline.sources.files import CSV_OPTIONS, TYPED_OPTIONS
from ledgerline.sources.kept_rows import KeptRows
from ledgerline.sources.mart_table import VersionedTable
from ledgerline.sources.raw_table import stamp_loaded_at, write_raw
from ledgerline.sources.storage import materialize, path_exists, scratch, work_dir


def landing_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing folder, read with the fixed typed schema."""
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, **TYPED_OPTIONS).csv(landing)
    return reader.parquet(landing)


def run_stream(writer, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q = writer.trigger(**trigger).start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_raw(spark: SparkSession, landing: str, raw_path: str, checkpoint: str,
               available_now: bool = True, max_files_per_trigger: int | None = None,
               fmt: str = "parquet") -> StreamingQuery:
    """Appends every new landing row to the raw table, stamped with its batch's load time,
    day-partitioned. Exactly once per source row across stops and restarts."""
    src = landing_stream(spark, landing, fmt, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_raw(stamp_loaded_at(batch), raw_path, load=_load_id(checkpoint, batch_id))

    return run_stream(src.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), available_now)


def _load_id(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch alike whenever it is replayed from its stream's checkpoint."""
    return f"stream-{zlib.crc32(checkpoint.rstrip('/').encode()):08x}-{batch_id}"


def dedup_stream(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the earliest delivery of each event id as state; each batch writes the ids it
    updated to `<log>/batch=<id>`. A copy that arrives later with an earlier time replaces
    the kept row."""
    valid = staging.valid_key_filter(landing_stream(spark, landing, "parquet",
                                                    max_files_per_trigger))
    kept = staging.dedup_earliest(valid.select(*EVENT_COLUMNS))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/batch={batch_id}")

    writer = (
        kept.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    return run_stream(writer, available_now)


def seed_dedup_log(history: DataFrame, log_path: str) -> None:
    """Writes the staged history as the log's first entry, before the stream starts."""
    staging.staged_events(history).write.mode("overwrite").parquet(
        f"{log_path.rstrip('/')}/batch=-1"
    )


def read_dedup_log(spark: SparkSession, log_path: str,
                   snapshots: VersionedTable | None = None) -> DataFrame:
    """The current staged events: the earliest row per id over the change log. With
    compacted snapshots, only the newest snapshot and the batches after it are read."""
    changes = spark.read.parquet(log_path)
    if snapshots is None or snapshots.current() is None:
        return staging.dedup_earliest(changes.select(*EVENT_COLUMNS))
    through = int(snapshots.current_tag())
    newer = changes.where(F.col("batch") > through).select(*EVENT_COLUMNS)
    return staging.dedup_earliest(snapshots.read().select(*EVENT_COLUMNS).unionByName(newer))


def compact_dedup_log(spark: SparkSession, log_path: str, snapshots: VersionedTable) -> int:
    """Publishes the current staged events as a snapshot tagged with the last batch it
    covers, so later reads skip every older batch folder. Returns that batch id. Safe to
    run while the stream is stopped or between its batches: batches written after the
    snapshot are read on top of it."""
    through = spark.read.parquet(log_path).agg(F.max("batch")).collect()[0][0]
    # Bounded to the batches seen now, so a batch landing during compaction is not lost.
    if snapshots.current() is None:
        current = staging.dedup_earliest(
            spark.read.parquet(log_path).where(F.col("batch") <= through).select(*EVENT_COLUMNS)
        )
    else:
        done = int(snapshots.current_tag())
        current = staging.dedup_earliest(
            snapshots.read().select(*EVENT_COLUMNS).unionByName(
                spark.read.parquet(log_path)
                .where((F.col("batch") > done) & (F.col("batch") <= through))
                .select(*EVENT_COLUMNS)
            )
        )
    snapshots.publish(current, tag=str(through))
    return through


def balance_stream(spark: SparkSession, landing: str, raw_path: str, mart: VersionedTable,
                   checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None,
                   kept: KeptRows | None = None) -> StreamingQuery:
    """Updates the balance mart after every micro-batch: the batch's events are appended to
    raw and each affected seller is recomputed from its earliest affected day. With `kept`, no
    batch reads the raw table."""
    src = landing_stream(spark, landing, "parquet", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        jobs.incremental_balance(
            spark, raw_path, mart, batch.select(*EVENT_COLUMNS),
            work_dir(spark, f"openings-batch-{batch_id}"), stage_input=False,
            load=_load_id(checkpoint, batch_id), kept=kept,
        )

    writer = src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def dq_metrics_stream(spark: SparkSession, landing: str, metrics_path: str, counters_path: str,
                      checkpoint: str, threshold: float = DEFAULT_ERROR_RATE_THRESHOLD,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps per-(day, id) check counters as streaming state. After each batch, the updated
    counters replace their keys in a day-partitioned counters table (only the touched days
    are rewritten), and those days' five check rows replace theirs in the day-partitioned
    metrics table. Counts do not depend on the batch split, and a replayed batch writes the
    same totals again."""
    src = landing_stream(spark, landing, "parquet", max_files_per_trigger)
    per_id = quality.id_counts(src, [day_of("event_ts")]).withColumnRenamed("_g0", "dt")
    counter_cols = ["dt", "event_id", "n", "c1", "c3", "c4"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        with scratch(spark, f"dq-batch-{batch_id}") as tmp:
            updates = materialize(batch.select(*counter_cols), f"{tmp}/updates")
            days = updates.select(F.col("dt").alias("_day")).distinct()
            merged = updates
            if path_exists(spark, counters_path):
                kept = (
                    spark.read.schema(updates.schema).parquet(counters_path)  # may hold no file yet
                    .join(days, F.col("dt").eqNullSafe(F.col("_day")), "left_semi")
                    .alias("k").join(updates.alias("u"), F.expr(
                        "k.dt <=> u.dt AND k.event_id <=> u.event_id"), "left_anti")
                )
                merged = kept.select(*counter_cols).unionByName(updates)
            # Staged before the overwrite: a table is never read and overwritten in one step.
            merged = materialize(merged, f"{tmp}/merged")
            _replace_days(merged, counters_path)
            counts = quality.counts_from_ids(merged, ["dt"])
            rows = quality.report_rows(counts, threshold, ["dt"]).select(
                "dt", "name", "severity", "passed", "failed_rows", "rate", "total_rows"
            )
            _replace_days(rows, metrics_path)

    writer = (
        per_id.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return run_stream(writer, available_now)


def _replace_days(rows: DataFrame, path: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
