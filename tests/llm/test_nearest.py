import os

import numpy as np
import pytest

from ledgerline.llm import nearest


def by_hand(ids, vectors, k=5):
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i, v in zip(ids, x):
        if i % 50 == 0:
            cos = x @ v
            ranked = sorted((-round(c, 9), j) for j, c in zip(ids, cos) if j != i)[:k]
            out[i] = [(j, -c) for c, j in ranked]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_factor_one_is_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 300)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8)).round(1)
    vectors[100:500] = vectors[0]  # a vector that very many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = by_hand(range(900), np.float32(vectors))
    assert found(nearest.nearest(df, "vec_id % 50 = 0", factor=1.0)) == want


def test_useless_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [1.0, 1.0]), (50, []), (7, [2.0, 2.0]), (None, [1.0, 0.5])]
    df = spark.createDataFrame([(*r, 1) for r in rows[:-1]], "vec_id long, embedding array<float>, id int")
    assert found(nearest.nearest(df, "vec_id % 50 = 0")) == {0: [(6, round(0.5**0.5, 9)), (7, round(0.5**0.5, 9))]}
    assert nearest.nearest(df.limit(0), "vec_id % 50 = 0").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    table = spark.read.parquet(f"{base}/embeddings.parquet").toPandas()
    want = by_hand(table.vec_id.tolist(), np.stack(table.embedding))
    got = found(nearest.embedding_neighbours(spark, base))
    hits = sum(len({j for j, _ in want[q]} & {j for j, _ in got[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))


def test_every_shard_meets_every_query_in_a_task_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 300)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 10)
    vectors = np.random.default_rng(1).normal(size=(1500, 3))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    coalesced = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesced, "false")
    try:
        assert found(nearest.nearest(df, "vec_id % 50 = 0")) == by_hand(range(1500), vectors)
    finally:
        spark.conf.unset(coalesced)
