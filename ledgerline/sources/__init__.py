"""Sources and sinks: named Parquet tables, delivered CSV files, the day-partitioned raw
table and the versioned, month-partitioned balance mart."""
