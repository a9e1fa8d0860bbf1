import hashlib
import math
import os

import numpy as np
import pytest

from ledgerline.llm import vector_codes


def nearest_by_hand(entries, rows):
    far = ((rows[:, None] - entries) ** 2).sum(2)
    return far.argmin(1), far.min(1)


def by_hand(vectors, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks of vectors in the order of their ids."""
    rows = np.array([[math.floor(1024 * x) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = rows[:entries].swapaxes(0, 1).copy()
    for _ in range(rounds):
        for part, book in enumerate(books):
            entry, _ = nearest_by_hand(book, rows[:, part])
            for e in np.unique(entry):
                book[e] = rows[entry == e, part].sum(0) // (entry == e).sum()
    found = [nearest_by_hand(book, rows[:, part]) for part, book in enumerate(books)]
    return np.stack([f[0] for f in found], 1), sum(f[1] for f in found), books


@pytest.mark.parametrize("spread", [3, 1000])
def test_the_search_finds_the_nearest_entry(spread):
    draw = np.random.default_rng(0)
    entries = draw.integers(-spread, spread, (256, 3))  # a small spread has many ties and equal entries
    rows = draw.integers(-spread, spread, (9000, 3))
    for got, want in zip(vector_codes.Codebook(entries).nearest(rows), nearest_by_hand(entries, rows)):
        assert (got == want).all()


def test_the_search_leaves_out_far_entries():
    draw = np.random.default_rng(1)
    groups = draw.integers(-100_000, 100_000, (16, 4))
    entries = np.repeat(groups, 16, 0) + draw.integers(-50, 50, (256, 4))
    book = vector_codes.Codebook(entries)
    rows = entries[::2] + 1
    at, _, visited = book._search(rows)
    assert (at == nearest_by_hand(entries, rows)[0]).all()
    assert visited.mean() < 0.5


def test_codes_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    draw = np.random.default_rng(2)
    good = np.float32(draw.normal(size=(600, 8)).round(1))
    good[100:300] = good[0]  # a vector that a third of the rows share
    rows = [(i, v.tolist(), "x", i) for i, v in enumerate(good)]
    bad = [None, [None] * 8, [nan] + [0.0] * 7, [0.0] * 7 + [-inf]]
    df = spark.createDataFrame(rows + [(-i - 1, v, "x", 1) for i, v in enumerate(bad)],
                               "vec_id long, embedding array<float>, code string, total int").repartition(5)
    codes, books = vector_codes.compressed(df)
    want_codes, want_error, want_books = by_hand(good)
    got = codes.toPandas().sort_values("vec_id")
    assert got.vec_id.tolist() == list(range(600)) and got.total.tolist() == list(range(600))
    assert [list(c) for c in got.code] == want_codes.tolist()
    assert got.error.tolist() == want_error.tolist()
    assert (np.array(books) == want_books).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(2, [1.0] * 4), (2, [1.0] * 4), (1, [-0.1] * 4), (3, None)], schema)
    codes, books = vector_codes.compressed(few)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == [
        (1, b"\0" * 4, 0), (2, b"\1" * 4, 0), (2, b"\1" * 4, 0)]
    assert books[0].tolist() == [[-103], [1024], [1024]]
    assert vector_codes.compressed(few.where("vec_id = 3"))[0].count() == 0
    with pytest.raises(Exception, match="one length"):
        vector_codes.compressed(spark.createDataFrame([(1, [1.0] * 4), (2, [1.0] * 8)], schema))


def test_codes_of_the_embeddings_table(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    table = spark.read.parquet(f"{base}/embeddings.parquet").toPandas().sort_values("vec_id")
    good = table[[v is not None and np.isfinite(np.array(v, float)).all() for v in table.embedding]]
    codes, error, books = by_hand(good.embedding.tolist())
    got = vector_codes.embedding_codes(spark, base).toPandas().sort_values("vec_id")
    assert got.vec_id.tolist() == good.vec_id.tolist()
    assert got.code.tolist() == [bytes(c.tolist()).hex() for c in codes]
    assert got.error.tolist() == error.tolist()
    labels = good.label.fillna(-1).to_numpy()
    assert got.label_error.tolist() == [int(error[labels == x].sum()) for x in labels]
    numbers = ",".join(map(str, books.ravel().tolist()))
    assert set(got.codebooks_sha256) == {hashlib.sha256(numbers.encode()).hexdigest()}
