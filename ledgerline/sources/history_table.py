"""Keeps every published state of the balance mart, without a copy of the mart for each run.

A run adds only the rows that it changed, each with the run's number: new values, or that a key is
gone. The mart of any run is the latest of these rows for each key up to that run. Recording a run
again replaces what it had added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType, StructField, StructType

from ledgerline.schema import TOTAL
from ledgerline.sources.storage import path_exists

KEYS = ["seller_id", "dt"]
MEASURES = ["inflow", "outflow", "net_change", "running_balance"]
RUN, GONE = "run", "gone"
_SCHEMA = StructType([StructField("seller_id", StringType()), StructField("dt", DateType()),
                      *[StructField(m, TOTAL) for m in MEASURES], StructField(GONE, BooleanType()),
                      StructField(RUN, IntegerType())])


class BalanceHistory:
    """The history stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _changes(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def _state(self, run: int, starts: DataFrame | None = None) -> DataFrame:
        """The latest change of each key up to `run`, from those runs' folders only. With `starts`,
        of these sellers from these days on."""
        changes = self._changes().where(F.col(RUN) <= run)
        if starts is not None:
            changes = changes.join(starts, "seller_id").where(F.col("dt") >= F.col("from_dt"))
        latest = changes.groupBy(*KEYS).agg(
            F.max_by(F.struct(*MEASURES, GONE), RUN).alias("latest"))
        return latest.select(*KEYS, "latest.*").where(~F.col(GONE)).drop(GONE)

    def record(self, run: int, mart: DataFrame, starts: DataFrame | None = None) -> None:
        """Adds what `mart`, published by `run`, changed since the run before. Runs are recorded in
        ascending order; only the latest may be recorded again.

        With `starts` (seller_id, from_dt), `mart` holds the rows of these sellers from these days on,
        and all other rows stay as they were. Only the former are compared."""
        later = self._changes().where(F.col(RUN) > run)
        if not later.isEmpty():
            raise ValueError(f"runs after {run} are recorded already")

        def marked(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(*KEYS, F.struct(*[F.col(m).cast(TOTAL).alias(m) for m in MEASURES]).alias(name))

        both = marked(mart, "new").join(marked(self._state(run - 1, starts), "old"), KEYS, "full")
        changed = both.where(~F.col("new").eqNullSafe(F.col("old")))
        changed.select(*KEYS, *[F.col(f"new.{m}").alias(m) for m in MEASURES], F.col("new").isNull().alias(GONE)).write.mode(
            "overwrite").parquet(f"{self.path}/{RUN}={run}")

    def mart(self, run: int) -> DataFrame:
        """The mart as `run` published it."""
        return self._state(run).select("dt", "seller_id", *MEASURES)

    def states(self) -> DataFrame:
        """One row for each state of a key: the key, first_run, last_run (NULL while it holds) and the
        four measures."""
        ends: Column = F.lead(RUN).over(Window.partitionBy(*KEYS).orderBy(RUN)) - 1
        return self._changes().withColumn("last_run", ends).where(~F.col(GONE)).select(
            *KEYS, F.col(RUN).alias("first_run"), "last_run", *MEASURES)
