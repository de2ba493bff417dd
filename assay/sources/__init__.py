"""Readers and writers: parquet tables, whole-file JSON landings and result sinks."""
