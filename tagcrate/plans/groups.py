"""Aggregations that never buffer a whole group, and detection of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when, xxhash64

from tagcrate.session import hot_group_rows

# Enough sampled rows to estimate a group's size to within about 10%.
_SAMPLES_PER_HOT_GROUP = 100

# Enough tasks to keep a large cluster busy, and few enough sketches for one task to merge.
_MAX_SKETCHES = 4_096


def top_by(value: str, weight: str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by smallest value."""
    sort_key = struct(-col(weight), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), sort_key))["value"]


def most_frequent(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return the non-null mode of each column per group, breaking ties by smallest value.

    Values are pre-aggregated into counts, so no task holds all values of a group.
    """
    value_counts = df.groupingSets(
        [[*keys, name] for name in columns], *keys, *columns
    ).count()
    return value_counts.groupBy(*keys).agg(
        *(top_by(name, "count").alias(name) for name in columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Uses an aggregation to support streaming."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    A single task merges a group's sketches from all partitions. With one partition per input
    split, that task's work would grow with the table size.
    """
    return df.coalesce(_MAX_SKETCHES)


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the columns as strings, because equal numbers of different widths hash differently."""
    return xxhash64(*(col(name).cast("string") for name in keys))


def hot_group_predicate(
    df: DataFrame, keys: Sequence[str], max_groups: int = 10_000
) -> Column | None:
    """Return a predicate for groups above the session's hot-group threshold, or None if none are.

    Only the `max_groups` largest are included, so any other has under 1/`max_groups` of the rows.
    Sizes are estimated from a small sample, which affects work distribution but never results.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / hot_group_rows(spark))
    sample_counts = (
        df.select(*keys).sample(fraction, seed=0).rollup(key_hash(keys)).count()
    )
    large_groups = sample_counts.where(col("count") > hot_group_rows(spark) * fraction)
    sizes = dict(large_groups.orderBy(desc("count")).take(max_groups + 1))
    # The rollup's grand total has a null key.
    estimated_rows = round(sizes.pop(None, 0) / fraction)
    threshold = hot_group_rows(spark, estimated_rows) * fraction
    hot_hashes = [group_hash for group_hash, size in sizes.items() if size > threshold]
    return key_hash(keys).isin(hot_hashes) if hot_hashes else None
