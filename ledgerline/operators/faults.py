"""Fault injection: a dirty copy of a clean event set, to exercise the quality checks.

Rows are drawn by a seeded hash of their content rather than a random generator, so a rerun
(or a retried task) draws the same rows and kinds. Exactly k = max(1, floor(n * fraction))
extra rows are appended: the k rows with the smallest hash, found by numbering a
pre-filtered candidate set rather than sorting the whole input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.numbering import numbered
from ledgerline.schema import EVENT_COLUMNS

KINDS = ["duplicate", "blank_seller", "huge_amount"]
HUGE_AMOUNT = "999999.99"
NEW_ID = "inj-"


def inject_faults(events: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Every input row unchanged (injected_kind NULL) plus k extra rows, each a copy of an
    input row that is an exact duplicate, a copy with a new id and seller '', or a copy
    with a new id and amount and signed_amount 999999.99."""
    base = events.select(*EVENT_COLUMNS, F.lit(None).cast("string").alias("injected_kind"))
    if fraction <= 0:
        return base
    # No input id starts with one more NEW_ID than the input ids do at most.
    lead = F.length(F.regexp_extract("event_id", f"^({NEW_ID})*", 0)) / len(NEW_ID)
    n, repeats = events.agg(F.count(F.lit(1)), F.max(lead)).first()
    if n == 0:
        return base
    k = max(1, math.floor(n * fraction))
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in EVENT_COLUMNS])
    unit = (F.abs(draw % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0))
    scored = events.select(*EVENT_COLUMNS).withColumn("_u", unit)
    # Candidates: a band comfortably above the k-th smallest draw; widen to all rows if the
    # band happens to hold fewer than k.
    band = min(1.0, fraction * 1.5 + 50.0 / n)
    candidates = scored.where(F.col("_u") < band)
    if candidates.count() < k:
        candidates = scored
    order = [F.col("_u"), *[F.col(c).asc_nulls_first() for c in EVENT_COLUMNS]]
    picked = numbered(candidates, order, "_rank").where(F.col("_rank") <= k)
    kind = F.element_at(
        F.array(*[F.lit(x) for x in KINDS]),
        (F.abs(F.xxhash64(F.lit(seed + 1), F.col("_rank")) % 3) + 1).cast("int"),
    )
    new_id = F.concat(
        F.lit(NEW_ID * (int(repeats or 0) + 1)), F.col("_rank").cast("string"), F.lit("-"),
        F.substring(F.sha2(F.concat_ws("|", F.lit(seed), F.col("_rank"),
                                       F.coalesce(F.col("event_id"), F.lit(""))), 256), 1, 16),
    )
    huge = F.lit(HUGE_AMOUNT).cast("decimal(18,2)")
    extra = picked.withColumn("injected_kind", kind).select(
        F.when(F.col("injected_kind") == "duplicate", F.col("event_id")).otherwise(new_id)
        .alias("event_id"),
        "event_ts",
        F.when(F.col("injected_kind") == "blank_seller", F.lit("")).otherwise(F.col("seller_id"))
        .alias("seller_id"),
        "event_type",
        "currency",
        F.when(F.col("injected_kind") == "huge_amount", huge).otherwise(F.col("amount"))
        .alias("amount"),
        F.when(F.col("injected_kind") == "huge_amount", huge).otherwise(F.col("signed_amount"))
        .alias("signed_amount"),
        "direction",
        "source_system",
        "injected_kind",
    )
    return base.unionByName(extra)
