"""Readers and writers: exported tables, Parquet zones, landed CSV, JDBC and message logs."""
