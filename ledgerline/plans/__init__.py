"""Jobs of the ledger: the runnable entry points that read named tables from a folder."""
