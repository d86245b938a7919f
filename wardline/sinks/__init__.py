"""Sinks: keyed Parquet tables and HTTP delivery of JSON bodies."""
