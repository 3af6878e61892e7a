"""Readers and writers: Parquet tables, CSV exports, the intake topic, JDBC."""
