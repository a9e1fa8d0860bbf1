"""Named views over the ledger, so analysts can query it with Spark SQL by name.

`stg_events` is the staged ledger and `seller_balance_daily` the balance mart computed from
it; both are lazy, so a SQL query over them is planned together with its own filters and
projections by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators import balances, staging


def publish_views(raw: DataFrame, prefix: str = "") -> dict[str, str]:
    """Registers `<prefix>raw_events`, `<prefix>stg_events` and
    `<prefix>seller_balance_daily` as temporary views of the session; returns their names."""
    spark = raw.sparkSession

    def publish(name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(prefix + name)
        return spark.table(prefix + name)

    staged = publish("stg_events", staging.staged_events(publish("raw_events", raw)))
    publish("seller_balance_daily", balances.balances_from_staged(staged))
    return {name: prefix + name for name in ("raw_events", "stg_events", "seller_balance_daily")}
