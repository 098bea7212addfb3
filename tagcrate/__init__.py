"""Scrape, validate, repair and report on the tags of very large audio collections with Spark."""

__version__ = "0.1.0"
