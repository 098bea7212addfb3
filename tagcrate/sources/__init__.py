"""Readers and writers: Parquet, delimited text, nested JSON, databases and audio folders."""
