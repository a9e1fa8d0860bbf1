"""Where jobs keep their tables, and how they read named Parquet tables.

Working tables live under the shared folder the cluster names in `spark.checkpoint.dir`,
never on a machine-local disk, so a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Of tables that hold event rows: their random ids take about half the bytes that snappy leaves.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads the Parquet table `name` stored as `<base>/<name>.parquet`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs keep their tables in that shared folder"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes `df` to `path` as Parquet and reads it back, cutting the lineage so later
    steps neither recompute it nor depend on tasks that may be lost."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    """The cluster's file system that holds `path`, and the path as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the cluster's file system."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    fs, hpath = _located(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates an empty folder and those above it."""
    fs, hpath = _located(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Moves a folder to a path that doesn't exist yet."""
    fs, hpath = _located(spark, source)
    _, goal = _located(spark, target)
    fs.mkdirs(goal.getParent())
    if not fs.rename(hpath, goal):
        raise OSError(f"could not rename {source} to {target}")


def materialize_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """As materialize, also returning the row count. The count is observed during the
    write; an input with no partitions reports no metrics, which means no rows."""
    seen = Observation("rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    try:
        return back, seen.get["rows"]
    except (Py4JJavaError, KeyError):
        return back, back.count()


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder under the shared root for data consumed inside the `with` block; the
    folder, which this run created, is deleted when the block ends."""
    path = work_dir(spark, purpose)
    try:
        yield path
    finally:
        fs, hpath = _located(spark, path)
        if fs.exists(hpath):
            fs.delete(hpath, True)
