"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize, work_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b), where root is the smallest node of its
    component; the smallest node itself has no row.

    Each round points the neighbours of every node at the smallest of them, first the larger
    ones, then the smaller ones, until every component is a star around its root. Rounds grow
    with the logarithm of a component's size. Each is written to the shared folder, so a lost
    executor costs one round at most."""
    path = work_dir(edges.sparkSession, "components")
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, mark = materialize(down.where("a > b").distinct(), f"{path}/0"), None
    for step in range(1, 1000):
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b")).union(least).distinct()
        state = materialize(smaller, f"{path}/{step}")
        now = state.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == mark:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
    raise RuntimeError("components did not settle")
