"""Streaming jobs that incrementally update tables from scrapes, tag reads and changes."""
