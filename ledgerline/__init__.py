"""ledgerline: a seller money ledger on Spark.

Loads orders, payouts, refunds and fees into day-partitioned raw tables, checks them with
data-quality rules that can block a run, removes redelivered events, and computes each
seller's daily inflow, outflow, net change and running balance in exact decimals.
Every step is a DataFrame transformation, so the same code runs on a laptop or a cluster.
"""

__all__ = ["schema"]
