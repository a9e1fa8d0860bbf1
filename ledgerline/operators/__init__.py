"""DataFrame -> DataFrame operators of the ledger: staging, balances, quality, assertions,
reports, statements, sketches, outliers and fault injection."""
