"""Readers and writers: text, CSV, JSON feeds, Parquet, JDBC tables and message topics."""
