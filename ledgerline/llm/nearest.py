"""Nearest neighbours by cosine, from a vantage-point tree for each shard of the vectors.

A tree splits its shard by distance from a chosen vector, again and again. The triangle
inequality tells how near anything on the other side of a split can be; sides that can't hold
a nearer vector are skipped. With `factor` above one a side counts as that many times farther
away, which skips more and may miss some neighbours; one gives exact results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ledgerline.sources.storage import materialize, read_table, work_dir

NEAREST, FACTOR = 5, 1.0
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 8_192, 256
# Distances this close may be equal ones that were rounded differently.
ROUNDING = 1e-6


class VantagePointTree:
    """Splits rows of unit vectors; a query set is searched together, side by side."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._rng = np.random.default_rng(0)
        self.root = self._split(np.arange(len(vectors)))

    def _split(self, rows: np.ndarray):
        if len(rows) > LEAF_ROWS:
            point = self.vectors[self._rng.choice(rows)]
            far = _distances(self.vectors[rows], point[None])[:, 0]
            radius = np.median(far)
            inside = far <= radius
            if not inside.all():
                return point, radius, self._split(rows[inside]), self._split(rows[~inside])
        return rows  # a leaf: few rows, or equal ones

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0):
        """(query, row) pairs that include each query's k nearest, and all rows as near as the
        last of them."""
        reach = np.full((len(queries), k), np.inf)
        self._visit(self.root, queries, np.arange(len(queries)), reach, factor, None)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        # The first visit only went down the nearer sides, to learn how near neighbours are.
        limit = np.full_like(reach, np.inf)
        self._visit(self.root, queries, np.arange(len(queries)), limit, factor, found, reach[:, -1])
        at, rows, far = (np.concatenate(x) for x in zip(*found))
        near = far <= limit[at, -1] + ROUNDING
        return at[near], rows[near]

    def _visit(self, node, queries, at, best, factor, found, reach=None):
        if not len(at):
            return
        if isinstance(node, np.ndarray):
            far = _distances(queries[at], self.vectors[node])
            best[at] = np.sort(np.hstack([best[at], far]), axis=1)[:, :best.shape[1]]
            if found is not None:
                limit = np.minimum(best[at, -1], reach[at]) + ROUNDING
                q, row = np.nonzero(far <= limit[:, None])
                found.append((at[q], node[row], far[q, row]))
            return
        point, radius, inner, outer = node
        gap = _distances(queries[at], point[None])[:, 0] - radius
        if found is None:
            to_inner, to_outer = gap <= 0, gap > 0
        else:
            limit = np.minimum(best[at, -1], reach[at]) + ROUNDING
            to_inner, to_outer = gap * factor <= limit, -gap * factor <= limit
        self._visit(inner, queries, at[to_inner], best, factor, found, reach)
        self._visit(outer, queries, at[to_outer], best, factor, found, reach)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of unit vectors, which rise as cosines fall."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: str, k: int = NEAREST, factor: float = FACTOR,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` rows with the largest cosine for each row that the SQL condition `queries` picks.

    Returns query_id, rank (from 1), `id_col` and score, the cosine in double precision; ties go
    to the smaller id. A row is never its own neighbour; other rows with the query's id are not
    either. With fewer than `k` others, a query has as many rows. Vectors that are null, empty or
    zero, or hold null, NaN or infinite components, take no part. All others must have one
    length."""
    spark = vectors.sparkSession
    v = F.col(vector_col)
    size = F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    # NaN and infinite parts make the sum so; a null one makes it null.
    usable = vectors.where((size > 0) & (size < float("inf")) & ~F.isnan(size)).select(
        F.col(id_col).alias("id"), v.cast("array<double>").alias("vector"),
        F.expr(f"coalesce({queries}, false)").alias("asks"))
    stored = materialize(usable, work_dir(spark, "nearest"))
    n, asking = stored.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = n // SHARD_ROWS + 1, asking // QUERY_ROWS + 1
    # Every block of queries meets every shard in a task of its own.
    # Both sides name them in one type: equal numbers of other types go to different tasks.
    spread = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)).cast("int")
    sides = [stored.select("id", "vector", (spread % shards).alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")),
             stored.where("asks").select("id", "vector", (spread % blocks).alias("block"),
                                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))]
    kind = stored.schema["id"].dataType
    schema = StructType([StructField("query_id", kind), StructField("id", kind),
                         StructField("score", DoubleType())])

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = rows["id"].to_numpy(), asked["id"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": asked["id"][:0], "id": asked["id"][:0], "score": pa.array([], pa.float64())})
        x, q = _matrix(rows["vector"]), _matrix(asked["vector"])
        unit, unit_q = (m / np.abs(m).max(1, keepdims=True) for m in (x, q))
        unit, unit_q = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (unit, unit_q))
        at, row = VantagePointTree(unit).search(unit_q, k + 1, factor)
        other = query_ids[at] != ids[row]
        at, row = at[other], row[other]
        score = (unit_q[at] * unit[row]).sum(1)
        order = np.lexsort((ids[row], -score, at))
        at, row, score = at[order], row[order], score[order]
        first = np.searchsorted(at, at)
        top = np.arange(len(at)) - first < k
        return pa.table({"query_id": asked["id"].take(pa.array(at[top])), "id": rows["id"].take(pa.array(row[top])),
                         "score": score[top]})

    keys = ["shard", "block"]
    found = sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInArrow(search, schema)
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("far"), "id"))), 1, k).alias("top"))
    return ranked.select("query_id", F.posexplode("top").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).cast(IntegerType()).alias("rank"), F.col("hit.id").alias(id_col),
        (-F.col("hit.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth of `embeddings`."""
    return nearest(read_table(spark, base, "embeddings"), "vec_id % 50 = 0")
