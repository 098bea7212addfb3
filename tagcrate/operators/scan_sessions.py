"""Sessionize each scanner's changes using partial sessions that can be merged in any order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros

from tagcrate.functions.values import round_down

# Durations are in microseconds, which unlike intervals do not depend on the time zone.
_MINUTE_US = 60_000_000
SESSION_GAP_US = 30 * _MINUTE_US
LATE_THRESHOLD_US = 60 * _MINUTE_US

_COUNTS = ("changes", "removals", "late_changes")


def build_partial_sessions(changes: DataFrame) -> DataFrame:
    """Aggregate already deduplicated changes into partial sessions for `merge_sessions`."""
    is_late = unix_micros("logged_at") - unix_micros("scanned_at") > LATE_THRESHOLD_US
    return _merge_by_gap_bucket(
        changes.select(
            "scanner_id",
            col("scanned_at").alias("started_at"),
            col("scanned_at").alias("ended_at"),
            lit(1).alias("changes"),
            col("removed").cast("int").alias("removals"),
            is_late.cast("int").alias("late_changes"),
        )
    )


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each scanner's full or partial sessions that are at most `SESSION_GAP_US` apart.

    Regardless of change volume, a scanner's window holds at most one row per gap-sized time bucket.
    """
    by_start = Window.partitionBy("scanner_id").orderBy("started_at")
    preceding = by_start.rowsBetween(Window.unboundedPreceding, -1)
    gap_us = unix_micros("started_at") - unix_micros(F.max("ended_at").over(preceding))
    is_new_session = coalesce(gap_us > SESSION_GAP_US, lit(True))
    flagged = _merge_by_gap_bucket(pieces).withColumn("opens_session", is_new_session)
    return _summed(
        flagged.withColumn("group", count_if("opens_session").over(by_start))
    )


def _merge_by_gap_bucket(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions that start in the same time bucket of width `SESSION_GAP_US`."""
    bucket = round_down(unix_micros("started_at"), SESSION_GAP_US)
    return _summed(pieces.withColumn("group", bucket))


def _summed(pieces: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per scanner and `group`."""
    sessions = pieces.groupBy("scanner_id", "group").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _COUNTS),
    )
    return sessions.drop("group")
