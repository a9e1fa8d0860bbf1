"""How likely a solvent seller is to fall below zero soon, learned from the ledger itself.

The state of each seller is taken on the day of the forecast and, in the same way, on earlier days a
week apart. The earlier states are the examples: by the day of the forecast it is known whether the
balance went below zero in the month after them. A logistic regression learns from these, so nothing
later than the day of the forecast has a part in it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import TOTAL
from ledgerline.sources.storage import materialize, work_dir

HORIZON_DAYS = 30
# Earlier days with examples, and the days between two of them.
EXAMPLE_DAYS, EXAMPLE_STEP = 8, 7
TRAITS = ["size", "cushion", "worst_day", "drift", "activity", "idle"]


def _states(daily: DataFrame, days: list[_dt.date], horizon: int) -> DataFrame:
    """Per seller and day of `days` on which it has a balance: the balance, traits of the `horizon`
    days up to then, and fell, whether the balance was below zero within as many days after."""
    at = F.explode(F.array(*map(F.lit, days))).alias("day")
    age = F.datediff("day", "dt")
    rows = daily.select("*", at).where(age >= -horizon)
    known, recent = age >= 0, age.between(0, horizon - 1)

    def log(c: Column) -> Column:
        return F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0)))

    found = rows.groupBy("seller_id", "day").agg(
        F.max_by(F.when(known, F.col("running_balance")), F.when(known, F.col("dt"))).alias("balance"),
        F.sum(F.when(recent, F.col("inflow"))).alias("inflow"), F.sum(F.when(recent, F.col("outflow"))).alias("outflow"),
        F.max(F.when(recent, F.col("outflow"))).alias("worst"), F.count_if(recent).alias("active"),
        F.least(F.min(F.when(known, age)), F.lit(horizon)).alias("idle"),
        F.coalesce(F.min(F.when(~known, F.col("running_balance"))) < 0, F.lit(False)).alias("fell"))
    size, moved = log(F.col("balance")), F.coalesce(F.col("inflow") + F.col("outflow"), F.lit(0)).cast("double")
    return found.where("balance >= 0").select(
        "seller_id", "day", "balance", "fell", size.alias("size"), (size - log(F.col("outflow"))).alias("cushion"),
        (size - log(F.col("worst"))).alias("worst_day"),
        (F.coalesce(F.col("inflow") - F.col("outflow"), F.lit(0)).cast("double") / (moved + 1)).alias("drift"),
        (F.col("active") / horizon).alias("activity"), (F.col("idle") / horizon).alias("idle"))


def negative_balance_forecast(daily: DataFrame, as_of: _dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row for each seller whose balance at the end of `as_of` is known and zero or more:
    seller_id, balance, risk (the chance, from 0 to 1, of a balance below zero within `horizon` days
    after `as_of`) and went_negative (whether the mart `daily` shows that it happened).

    With examples of one outcome only, or of none, all sellers get the same risk."""
    path = work_dir(daily.sparkSession, "forecast")
    past = daily.where(F.col("dt") <= F.lit(as_of))
    last = as_of - _dt.timedelta(days=horizon)
    days = [last - _dt.timedelta(days=EXAMPLE_STEP * i) for i in range(EXAMPLE_DAYS)]
    # Traits need a whole month, so the ledger's first one has no examples unless it is all there is.
    first = past.agg(F.min("dt")).first()[0] or as_of
    days = [d for d in days if (d - first).days >= horizon - 1] or days
    known = materialize(_states(past, [as_of, *days], horizon), f"{path}/states")
    examples = known.where(F.col("day") < F.lit(as_of)).withColumn("label", F.col("fell").cast("double"))
    seen, fell = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = known.where(F.col("day") == F.lit(as_of))
    traits = VectorAssembler(inputCols=TRAITS, outputCol="features")
    if 0 < fell < seen:
        model = LogisticRegression(regParam=0.01).fit(traits.transform(examples))
        scored = model.transform(traits.transform(now)).withColumn("risk", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("risk", F.lit((fell + 0.5) / (seen + 1)))
    after = daily.where(F.datediff("dt", F.lit(as_of)).between(1, horizon))
    outcome = after.groupBy("seller_id").agg((F.min("running_balance") < 0).alias("went_negative"))
    return scored.join(outcome, "seller_id", "left").select(
        "seller_id", F.col("balance").cast(TOTAL).alias("balance"), "risk",
        F.coalesce("went_negative", F.lit(False)).alias("went_negative"))
