"""Readers and writers: Parquet tables, text, CSV, JSON, Avro and file streams."""
