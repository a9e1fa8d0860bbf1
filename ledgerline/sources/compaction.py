"""Merges the many small files that streams leave in the raw table.

All days in need are merged by one job, into a hidden folder beside the table's. Each day then
changes places with its merged copy. Only loads that were there when the job began are merged; those
that arrive meanwhile move over to the new folder as they are. A day that was compacted and got no
load since has one compacted load and is left alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import EVENT_DATE
from ledgerline.sources.raw_table import LOAD, SWAPS, finish_swaps, raw_schema, switch_day
from ledgerline.sources.storage import folder_names

COMPACTED = f"{LOAD}=compacted-"


def _files(spark: SparkSession, folder: str) -> int:
    return sum(name.endswith(".parquet") for name in folder_names(spark, folder))


def compact(spark: SparkSession, raw_path: str) -> DataFrame:
    """Leaves each day of the raw table in few large files, sorted by seller and time. Returns a row for
    each day: event_date (NULL for rows without a time), files_before and files_after.

    No row changes. If the job stops while it merges, nothing has happened; if it stops while days
    change places, the next load or compaction finishes the day at hand."""
    root = raw_path.rstrip("/")
    finish_swaps(spark, root)
    days = [d for d in folder_names(spark, root) if d.startswith(f"{EVENT_DATE}=")]
    loads = {d: folder_names(spark, f"{root}/{d}") for d in days}
    loads = {d: [x for x in found if x.startswith(f"{LOAD}=")] for d, found in loads.items()}
    before = {d: sum(_files(spark, f"{root}/{d}/{x}") for x in found) for d, found in loads.items()}
    merged = {d: found for d, found in loads.items()
              if before[d] > 1 and not (len(found) == 1 and found[0].startswith(COMPACTED))}
    if merged:
        swap, name = f"{root}/{SWAPS}/{uuid.uuid4().hex}", f"{COMPACTED.split('=')[1]}{uuid.uuid4().hex}"
        rows = spark.read.schema(raw_schema()).option("basePath", root).parquet(
            *[f"{root}/{d}/{x}" for d, found in merged.items() for x in found])
        (
            rows.withColumn(LOAD, F.lit(name))
            .hint("rebalance", EVENT_DATE)
            .sortWithinPartitions(EVENT_DATE, LOAD, "seller_id", "event_ts")
            .write.partitionBy(EVENT_DATE, LOAD)
            .parquet(f"{swap}/new")
        )
        for day, found in merged.items():
            switch_day(spark, root, swap, day, merged=found)
    after = {d: sum(_files(spark, f"{root}/{d}/{x}") for x in folder_names(spark, f"{root}/{d}")) for d in days}
    report = [(None if "__HIVE" in d else d.split("=")[1], before[d], after[d]) for d in days]
    return spark.createDataFrame(report, "day string, files_before int, files_after int").select(
        F.to_date("day").alias(EVENT_DATE), "files_before", "files_after")
