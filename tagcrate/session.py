"""Spark session setup and configuration helpers."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_GROUP_ROWS = "spark.tagcrate.hotGroupRows"

_SMALL_GROUP_ROWS = 10_000
_LARGE_GROUP_ROWS = 1_000_000

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoids a sort when partitioning output into clean and quarantined rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same plans. Spark recompiles them each time unless
    # they all fit in the codegen cache and their sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by `settings`."""
    config = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tagcrate").config(map=config).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_group_rows(spark: SparkSession, table_rows: int = 0) -> int:
    """Return the row count above which a group is considered hot and split across tasks.

    Unless configured, the threshold is the average shuffle partition size, subject to a minimum:
    splitting takes extra passes, which only pay off if a group is large or dominates its table.
    """
    rows_per_partition = table_rows // shuffle_partitions(spark)
    min_threshold = max(_SMALL_GROUP_ROWS, min(_LARGE_GROUP_ROWS, table_rows // 8))
    return int(
        spark.conf.get(HOT_GROUP_ROWS, str(max(rows_per_partition, min_threshold)))
    )
