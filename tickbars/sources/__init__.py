"""Readers and writers: Parquet tables, tick files, the topic log, JDBC and sinks."""
