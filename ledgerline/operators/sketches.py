"""Approximate statistics that stay cheap at any scale.

Each task sums its rows up in sketches of a fixed size, and only sketches are merged, so no id,
seller or amount is ever shuffled. Distinct counts use HyperLogLog sketches, whose exact (coupon)
mode counts small sets exactly. Quantiles use KLL sketches, which return amounts that occur, heavy
sellers a frequent-items sketch, and overlaps theta sketches, which can be intersected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import day_of
from ledgerline.schema import MONEY

# log2 of the sketch's register count: 2^14 registers, about 0.8% standard error.
SELLER_SKETCH_LG_K = 14
# 2^16 registers, about 0.4% standard error, for the much larger id counts.
ID_SKETCH_LG_K = 16
QUANTILES = [0.5, 0.9, 0.99, 0.999]
# A KLL sketch of this size has a rank error of about 0.0002, and takes about 0.8 MB.
QUANTILE_SKETCH_K = 32_768
# Sellers that a frequent-items sketch keeps: counts are off by 3.5 / 16,384 of all rows at most.
TRACKED_SELLERS = 12_000
# log2 of the ids that a theta sketch samples. With 2^17 the error of an overlap is, four times out
# of four standard deviations, below 0.1% of both deliveries' ids plus 3% of the shared ones.
OVERLAP_SKETCH_LG_K = 17


def _marked(column: str) -> Column:
    """Sketches ignore empty strings, so every text gets a character in front."""
    return F.concat(F.lit("#"), column)


def active_sellers_daily(staged: DataFrame) -> DataFrame:
    """Per event day: exact staged rows and an estimate of distinct sellers."""
    return staged.groupBy(day_of("event_ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("seller_id", SELLER_SKETCH_LG_K))
        .cast("double")
        .alias("approx_sellers"),
    )


def amount_sketches(events: DataFrame, *by: Column) -> DataFrame:
    """Per event_type and `by`: n, the count of non-NULL amounts, and sketch, a KLL sketch of them
    in cents. Sketches of several days or files merge with kll_merge_agg_bigint."""
    cents = (F.col("amount") * 100).cast("long")
    return events.where(F.col("amount").isNotNull()).groupBy("event_type", *by).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_K).alias("sketch"))


def amount_quantiles(events: DataFrame) -> DataFrame:
    """Per event_type (NULL its own group): the count of non-NULL amounts and estimates of the
    0.5, 0.9, 0.99 and 0.999 quantiles, each an amount that occurs in the group. One pass."""
    names = ["p50", "p90", "p99", "p999"]
    return amount_sketches(events).select("event_type", "n", *[
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(20,0)") / 100).cast(MONEY).alias(name)
        for q, name in zip(QUANTILES, names)])


def distinct_ids(events: DataFrame) -> DataFrame:
    """One row: exact rows, an estimate of distinct non-NULL event ids, and the implied
    redelivered rows (rows minus distinct ids minus NULL-id rows). No shuffle of ids."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(_marked("event_id"), ID_SKETCH_LG_K)).cast("double")
    return events.agg(
        F.count(F.lit(1)).alias("rows"),
        est.alias("approx_ids"),
        F.sum(F.col("event_id").isNull().cast("long")).alias("_null_ids"),
    ).select(
        "rows",
        "approx_ids",
        (F.col("rows") - F.col("approx_ids") - F.coalesce(F.col("_null_ids"), F.lit(0)))
        .cast("double")
        .alias("approx_redelivered"),
    )


def heavy_sellers(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers (NULL its own value) that hold at least `min_share` of all rows, with estimates of
    their rows and shares. None with less than half of `min_share` is among them. One pass, in
    which no row leaves its task."""
    most = int(2 / min_share) + 1  # so many sellers can hold half of min_share
    if most > TRACKED_SELLERS:
        raise ValueError(f"shares below {2 / TRACKED_SELLERS:.2%} are too small to tell")
    seller = F.coalesce(_marked("seller_id"), F.lit(""))
    found = events.select(seller.alias("seller")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(seller, {most}, {TRACKED_SELLERS})").alias("top"))
    return found.select("n", F.explode("top").alias("s")).select(
        F.when(F.col("s.item") != "", F.substring("s.item", 2, 1 << 30)).alias("seller_id"),
        F.col("s.count").cast("double").alias("approx_rows"),
        (F.col("s.count") / F.col("n")).cast("double").alias("share"),
    ).where(F.col("share") >= 0.75 * min_share)


def delivery_summaries(events: DataFrame, delivery: Column) -> DataFrame:
    """A theta sketch of the distinct non-NULL event ids of each delivery: (delivery, ids). It is at
    most 1 MB, however many ids there are. Rows without a delivery or an id are left out."""
    return events.select(delivery.alias("delivery"), _marked("event_id").alias("id")).dropna().groupBy(
        "delivery").agg(F.theta_sketch_agg("id", OVERLAP_SKETCH_LG_K).alias("ids"))


def delivery_overlap(summaries: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """How many ids each two deliveries share, from their summaries alone: delivery_a (the first by
    name), delivery_b, approx_shared. With `new`, only pairs with one of those summaries."""
    a = summaries.select(F.col("delivery").alias("a"), F.col("ids").alias("ids_a"))
    b = (summaries if new is None else new).select(F.col("delivery").alias("b"), F.col("ids").alias("ids_b"))
    # Every pair is a row of the result, so there is nothing to join by.
    pairs = a.join(b, F.col("a") < F.col("b") if new is None else F.col("a") != F.col("b"))
    return pairs.select(
        F.least("a", "b").alias("delivery_a"), F.greatest("a", "b").alias("delivery_b"),
        F.theta_sketch_estimate(F.theta_intersection("ids_a", "ids_b")).cast("double").alias("approx_shared")).distinct()
