"""Amount outliers against bounds learned from history.

For every (seller_id, event_type) of the staged history, approximate quartiles give
Tukey's far-out fences [Q1 - k * IQR, Q3 + k * IQR]. They are blended with the event type's
fences over all sellers: n rows of the seller's own weigh n / (n + 30). The quantile summaries merge on the map
side, so the hot seller costs one summary per task. The bound tables hold one row per
seller and type, so they are broadcast only when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import bounded_broadcast
from ledgerline.sources.storage import materialize, work_dir

FENCE = 3.0
# Rows of own history that weigh as much as the event type's fences.
PRIOR_ROWS = 30
ACCURACY = 1000


def fences(history: DataFrame) -> DataFrame:
    """Fences per (event_type, seller_id) and per event_type alone (seller_id NULL, level
    'event_type'), from one pass over the history: a rollup computes both levels."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.75], ACCURACY)
    by = (
        history.where(F.col("amount").isNotNull())
        .rollup("event_type", "seller_id")
        .agg(F.count(F.lit(1)).alias("history_rows"), q.alias("_q"),
             F.grouping_id().alias("_level"))
    )
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return by.where(F.col("_level") < 3).select(
        "event_type",
        "seller_id",
        F.when(F.col("_level") == 0, F.lit("seller_type")).otherwise(F.lit("event_type"))
        .alias("level"),
        "history_rows",
        (F.col("_q")[0] - F.lit(FENCE) * iqr).alias("lower"),
        (F.col("_q")[1] + F.lit(FENCE) * iqr).alias("upper"),
    )


def learned_outliers(history: DataFrame, events: DataFrame,
                     prior_rows: int = PRIOR_ROWS) -> DataFrame:
    """Every row of `events` with the bounds applied to it, where they came from
    (seller_type: blended with the seller's own history; event_type alone; or none) and whether its amount lies outside them."""
    # Written once: the fences are computed from the whole history, then sized and joined.
    learned = materialize(fences(history), work_dir(history.sparkSession, "fences"))
    own = F.col("history_rows")
    s = bounded_broadcast(learned.where(F.col("level") == "seller_type").select(
        "seller_id", "event_type", F.col("lower").alias("s_lower"), F.col("upper").alias("s_upper"),
        (own / (own + prior_rows)).alias("weight")))
    # Measured apart: few event types must not travel with the many sellers' rows.
    t = bounded_broadcast(learned.where(F.col("level") == "event_type").select(
        F.col("event_type").alias("_t_type"), F.col("lower").alias("t_lower"),
        F.col("upper").alias("t_upper"),
    ))
    joined = events.join(s, ["seller_id", "event_type"], "left").join(
        t, F.col("event_type").eqNullSafe(F.col("_t_type")), "left"
    )
    def blended(side: str) -> Column:
        return F.coalesce(F.col("weight") * F.col(f"s_{side}") + (1 - F.col("weight")) * F.col(f"t_{side}"),
                          f"t_{side}")

    lower, upper = blended("lower"), blended("upper")
    basis = (
        F.when(F.col("s_lower").isNotNull(), F.lit("seller_type"))
        .when(F.col("t_lower").isNotNull(), F.lit("event_type"))
        .otherwise(F.lit("none"))
    )
    amount = F.col("amount").cast("double")
    return joined.select(
        "event_id", "event_ts", "seller_id", "event_type", "amount",
        lower.cast("decimal(18,2)").alias("lower_bound"),
        upper.cast("decimal(18,2)").alias("upper_bound"),
        basis.alias("basis"),
        F.coalesce((amount < lower) | (amount > upper), F.lit(False)).alias("is_outlier"),
    )
