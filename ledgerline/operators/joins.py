"""Join helpers that broadcast only behind a measured size bound.

A side is broadcast only after one pass has measured it: its row count, and its byte size
as the exact length of every string plus the fixed width of every other column. Beyond
either budget the join stays a shuffle join, where AQE's skew handling splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
)

# Budgets for a table shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Per-row overhead of a broadcast hash relation, on top of the values.
ROW_OVERHEAD = 16


def fixed_width(t: DataType) -> int:
    """Bytes a non-string value takes in a broadcast relation."""
    if isinstance(t, (BooleanType, ByteType)):
        return 1
    if isinstance(t, ShortType):
        return 2
    if isinstance(t, (IntegerType, DateType)):
        return 4
    if isinstance(t, DecimalType) and t.precision > 18:
        return 16
    return 8


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of `df` in one aggregate pass."""
    var = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
           for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = sum(fixed_width(f.dataType) for f in df.schema.fields
                if not isinstance(f.dataType, (StringType, BinaryType)))
    width = F.lit(fixed + ROW_OVERHEAD)
    for v in var:
        width = width + v
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width.cast("long")).alias("b")).collect()[0]
    return row["n"], row["b"] or 0


def bounded_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                      byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """`small` with a broadcast hint when it is measured to fit both budgets; otherwise
    `small` unchanged. Callers pass a materialized or cheap-to-read side, since the
    measurement reads it once more."""
    rows, size = measured_size(small)
    return F.broadcast(small) if rows <= row_limit and size <= byte_limit else small


def keys_present(big: DataFrame, keys: DataFrame, on: list[str],
                 row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The distinct rows of `keys` that occur in `big`. With a small key set, `big` is
    filtered map-side against a broadcast copy of the keys, so only matching keys are
    shuffled rather than every row of `big`."""
    distinct_keys = keys.select(*on).where(_all_not_null(on)).distinct()
    probe = bounded_broadcast(distinct_keys, row_limit)
    return big.select(*on).join(probe, on=on, how="left_semi").distinct()


def _all_not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
