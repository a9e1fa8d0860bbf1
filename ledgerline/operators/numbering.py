"""Global row numbers without a single-partition window.

A range-partitioned sort is written once to the shared folder with each row's partition
id and per-partition position; a one-row-per-partition table of counts then gives every
partition its offset. No task ever holds more than its own partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.storage import work_dir


def numbered(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """`df` plus `name`, its 1-based position in `order`. Rows equal in every ordering key
    get consecutive numbers in an unspecified order."""
    spark = df.sparkSession
    path = work_dir(spark, "numbered")
    df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).write.parquet(path)
    staged = spark.read.parquet(path)
    sizes = staged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    # One row per partition of the sort: bounded by the partition count, safe to broadcast.
    return staged.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long").alias(name),
    )
