"""Broadcasts happen only under the measured row and byte budgets."""

from ledgerline.operators.joins import bounded_broadcast, measured_size


def _is_broadcast(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower() or \
        "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_measured_size_counts_string_bytes(spark):
    df = spark.createDataFrame([("ab", 1), ("", 2), (None, 3)], "s string, n long")
    rows, size = measured_size(df)
    assert rows == 3
    assert size == 3 * (8 + 16) + 2


def test_broadcast_respects_budgets(spark):
    df = spark.createDataFrame([("x" * 100,)] * 10, "s string")
    assert _is_broadcast(bounded_broadcast(df))
    assert not _is_broadcast(bounded_broadcast(df, row_limit=5))
    assert not _is_broadcast(bounded_broadcast(df, byte_limit=500))
