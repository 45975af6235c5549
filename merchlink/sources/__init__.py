"""Readers and writers: Parquet tables, delimited text, the partner feed, JDBC."""
