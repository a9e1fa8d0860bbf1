"""The raw event table.

Layout: Parquet under `<path>/event_date=YYYY-MM-DD/load=<id>/`, rows sorted by seller and
time inside each day, plus `_loaded_at`, the load time. Batch loads and streams write the same
layout. A load that is repeated under its id replaces its own folders, so nothing counts
twice. Replacing a day replaces its folder, with whatever any load put there. Rows without
an event time belong to no day and live in the NULL-date partition.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerline.functions import day_of
from ledgerline.schema import EVENT_COLUMNS, EVENT_DATE, EVENTS, LOADED_AT, RAW_EVENTS
from ledgerline.sources import storage
from ledgerline.sources.storage import folder_names, materialize_counted, path_exists, scratch

RAW_COLUMNS = [*EVENT_COLUMNS, LOADED_AT]
# Partition column below the day: which load wrote a row.
LOAD = "load"
# Folder for days that are being replaced or were; its name hides it from readers.
SWAPS = "_swaps"


def stamp_loaded_at(events: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Adds _loaded_at, one load time for the whole write (injectable for tests)."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return events.select(*EVENT_COLUMNS, stamp.alias(LOADED_AT))


def _layout(rows: DataFrame, load: str | None) -> DataFrame:
    # One shuffle clustered by day; AQE's rebalance splits a hot day over several writer
    # tasks and merges small days, with no sampling pass over the input. Each file is
    # sorted by seller and time.
    return (
        rows.withColumn(EVENT_DATE, day_of("event_ts"))
        .hint("rebalance", EVENT_DATE)
        .withColumn(LOAD, F.lit(load or f"batch-{uuid.uuid4().hex}"))
        .sortWithinPartitions(EVENT_DATE, LOAD, "seller_id", "event_ts")
    )


def write_raw(events: DataFrame, path: str, mode: str = "append", load: str | None = None) -> None:
    """Writes raw rows (nine columns plus _loaded_at). `append` creates the table when missing;
    `overwrite` replaces the whole table (all days). An append under a `load` id that was used
    before replaces what that load wrote to the same days."""
    again = load is not None and mode == "append"
    (
        _layout(events.select(*RAW_COLUMNS), load)
        .write.mode("overwrite" if again else mode)
        .option("partitionOverwriteMode", "dynamic" if again else "static")
        .option("compression", storage.COMPRESSION)
        .partitionBy(EVENT_DATE, LOAD)
        .parquet(path)
    )


def raw_schema() -> StructType:
    """The stored columns, and those that the folders' names hold."""
    return StructType([*RAW_EVENTS.fields, StructField(EVENT_DATE, DateType()), StructField(LOAD, StringType())])


def read_raw(spark: SparkSession, path: str, without_load: str | None = None) -> DataFrame:
    """The raw table with its event_date partition column, optionally without one load's rows."""
    schema = raw_schema()
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop(LOAD)
    rows = spark.read.schema(schema).parquet(path)
    if without_load is not None:
        rows = rows.where(F.col(LOAD) != without_load)
    return rows.drop(LOAD)


def raw_day(spark: SparkSession, path: str, ds: _dt.date) -> DataFrame:
    """Rows of one calendar day, read from that day's partition only."""
    return read_raw(spark, path).where(F.col(EVENT_DATE) == F.lit(ds)).select(*RAW_COLUMNS)


def replace_day(raw_path: str, day_rows: DataFrame, ds: _dt.date,
                loaded_at: _dt.datetime | None = None) -> int:
    """Puts `day_rows` (already parsed and staged) in the place of day ds of the raw table and
    returns how many rows were written. Only that day's partition is touched; an empty `day_rows`
    leaves the day empty. `day_rows` should be staged data: it is read twice, once to count and
    once to write.

    The new day is written beside the old one, and two renames then switch them, so a load that
    stops while it writes leaves the old day whole. The replaced rows stay in the table's `_swaps`
    folder, which readers don't see, until someone clears it."""
    spark, root = day_rows.sparkSession, raw_path.rstrip("/")
    finish_swaps(spark, root)
    count = day_rows.count()
    day, swap = f"{EVENT_DATE}={ds.isoformat()}", f"{root}/{SWAPS}/{uuid.uuid4().hex}"
    (
        stamp_loaded_at(day_rows, loaded_at)
        .withColumn(LOAD, F.lit(f"batch-{uuid.uuid4().hex}"))
        .hint("rebalance")
        .sortWithinPartitions(LOAD, "seller_id", "event_ts")
        .write.mode("errorifexists")
        .partitionBy(LOAD)
        .parquet(f"{swap}/new/{day}")
    )
    switch_day(spark, root, swap, day)
    return count


def switch_day(spark: SparkSession, root: str, swap: str, day: str, merged: list[str] | None = None) -> None:
    """Puts `<swap>/new/<day>` in the place of the table's folder for that day, which moves to
    `<swap>/old`. With `merged`, the new folder stands for these loads only; others stay in the day."""
    for load in merged or []:
        storage.make_folder(spark, f"{swap}/merged/{day}/{load}")
    if path_exists(spark, f"{root}/{day}"):
        storage.rename(spark, f"{root}/{day}", f"{swap}/old/{day}")
    _put_in_place(spark, root, swap, day)


def _put_in_place(spark: SparkSession, root: str, swap: str, day: str) -> None:
    merged = folder_names(spark, f"{swap}/merged/{day}")
    for load in folder_names(spark, f"{swap}/old/{day}") if merged else []:
        if load.startswith(f"{LOAD}=") and load not in merged:
            storage.rename(spark, f"{swap}/old/{day}/{load}", f"{swap}/new/{day}/{load}")
    storage.rename(spark, f"{swap}/new/{day}", f"{root}/{day}")


def finish_swaps(spark: SparkSession, raw_path: str) -> None:
    """Puts new days in their place whose switch stopped halfway. Every load of a day and every
    compaction does this first."""
    swaps = f"{raw_path.rstrip('/')}/{SWAPS}"
    for swap in folder_names(spark, swaps):
        for day in folder_names(spark, f"{swaps}/{swap}/old"):
            if path_exists(spark, f"{swaps}/{swap}/new/{day}") and not path_exists(spark, f"{raw_path.rstrip('/')}/{day}"):
                _put_in_place(spark, raw_path.rstrip("/"), f"{swaps}/{swap}", day)


def stage_by_day(file_rows: DataFrame, path: str) -> DataFrame:
    """Parses the whole file once into a day-partitioned staging table, so each day's
    slice is a pruned read rather than another scan of the file."""
    (
        file_rows.select(*EVENT_COLUMNS)
        .withColumn(EVENT_DATE, day_of("event_ts"))
        .hint("rebalance", EVENT_DATE)
        .write.mode("errorifexists")
        .partitionBy(EVENT_DATE)
        .parquet(path)
    )
    schema = StructType([*EVENTS.fields, StructField(EVENT_DATE, DateType())])
    return file_rows.sparkSession.read.schema(schema).parquet(path)


def load_day(
    raw_path: str,
    file_rows: DataFrame,
    ds: _dt.date,
    loaded_at: _dt.datetime | None = None,
) -> int:
    """Replaces day `ds` of the raw table with the file's rows dated ds and returns their
    count. The whole file is parsed into a staging folder first, so a malformed value on any
    row fails the load before anything is deleted. Then only the day's partition is
    overwritten, leaving every other day untouched. An empty slice clears the day."""
    with scratch(file_rows.sparkSession, "load-day") as path:
        return replace_day(raw_path, staged_day(stage_by_day(file_rows, path), ds), ds, loaded_at)


def staged_day(staged: DataFrame, ds: _dt.date) -> DataFrame:
    """One day of a file staged by stage_by_day, from its partition only."""
    return staged.where(F.col(EVENT_DATE) == F.lit(ds)).select(*EVENT_COLUMNS)


def load_all(raw_path: str, file_rows: DataFrame, loaded_at: _dt.datetime | None = None) -> int:
    """Replaces the whole raw table with every file row (nothing filtered) and returns the
    count. The file is parsed into a staging folder before the table is touched."""
    spark = file_rows.sparkSession
    with scratch(spark, "load-all") as path:
        staged, count = materialize_counted(stamp_loaded_at(file_rows, loaded_at), path)
        write_raw(staged, raw_path, mode="overwrite")
    return count
