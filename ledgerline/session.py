"""Session settings for running the ledger jobs on a cluster.

The jobs rely on adaptive query execution: it coalesces small shuffle partitions, splits
skewed ones in joins, and sizes the `rebalance` writes. Shuffle partitions are sized from
the input so that each post-shuffle partition holds about `target_partition_bytes`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def recommended_conf(input_bytes: int | None = None,
                     target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for a cluster run; `input_bytes` is the size of the raw table, if known."""
    partitions = 200
    if input_bytes:
        partitions = max(200, int(input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Applies recommended_conf to a running session (all are runtime SQL settings)."""
    for key, value in recommended_conf(input_bytes).items():
        spark.conf.set(key, value)
    return spark
