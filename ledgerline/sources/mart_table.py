"""The balance mart as a versioned table.

Each publish writes a complete new version under `<root>/versions/<id>`, month-partitioned
and sorted by seller and day, and only after that write has committed appends one row to
the version log `<root>/_log`. Readers follow the newest logged version, so they never see
a half-written mart, and a failed publish leaves the previous version current. Writing a
new location also avoids reading and overwriting the same files in one step.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions import month_key


LOG_SCHEMA = "version string, path string, schema string, tag string"


class VersionedTable:
    """A table whose readers switch atomically from one complete version to the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tag: str | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def publish(self, df: DataFrame, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, tag: str | None = None,
                unchanged: DataFrame | None = None) -> str:
        """Writes `df` as a new version, then makes it current; `tag` is a free-form label
        kept in the log (for example how far a snapshot reaches). `unchanged` holds more rows of the
        version, read from one with the same partitions, so they need no shuffle. Returns its path."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/versions/{version}"
        out = df
        if partition_by:
            # Clustered by partition value; AQE splits oversized ones and merges small ones.
            out = out.hint("rebalance", *partition_by)
        if unchanged is not None:
            out = out.unionByName(unchanged)
        if sort_by:
            out = out.sortWithinPartitions(*(partition_by or []), *sort_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, df.schema.json(), tag)], LOG_SCHEMA
        )
        entry.write.mode("append").parquet(self.log_path)
        return path

    def current(self) -> tuple[str, StructType] | None:
        """(path, schema) of the newest published version, or None before the first."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            top = log.orderBy(F.col("version").desc()).limit(1).collect()
        except AnalysisException:
            return None
        if not top:
            return None
        self._tag = top[0]["tag"]
        return top[0]["path"], StructType.fromJson(json.loads(top[0]["schema"]))

    def current_tag(self) -> str | None:
        """The tag of the newest published version, or None."""
        return self._tag if self.current() is not None else None

    def read(self) -> DataFrame:
        """The newest published version, whoever wrote it."""
        found = self.current()
        if found is None:
            raise FileNotFoundError(f"no version published under {self.root}")
        path, schema = found
        return self.spark.read.schema(schema).parquet(path)


def mart_layout(balances: DataFrame) -> DataFrame:
    """Adds month = year * 100 + month of dt, the mart's partition column."""
    return balances.withColumn("month", month_key("dt"))


def publish_mart(mart: VersionedTable, balances: DataFrame, unchanged: DataFrame | None = None) -> str:
    """Publishes a full mart: month-partitioned, sorted by seller_id then dt. Rows that stay as the
    current version has them may come as `unchanged`, which spares them a shuffle."""
    return mart.publish(mart_layout(balances), partition_by=["month"], sort_by=["seller_id", "dt"],
                        unchanged=None if unchanged is None else mart_layout(unchanged))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed merge: each update row replaces every target row with its key, new keys are
    inserted, and target rows whose key the updates lack stay exactly as they were.
    An anti join plus a union, so applying the same merge twice changes nothing."""
    cols = target.columns
    kept = target.join(updates.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))
