"""Readers (Parquet tables, text and CSV files, JDBC) and sinks (Parquet
appends, snapshots, merges, SQL views)."""
