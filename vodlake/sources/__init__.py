"""Readers and writers at the edges of the library: Parquet tables, object stores, JDBC."""
