"""Readers and writers: landing CSV, typed Parquet, catalog tables, JDBC."""
