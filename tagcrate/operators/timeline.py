"""End-of-day collection totals, computed without building daily snapshots.

Each row contributes +1 on the day it becomes valid and -1 on the day it expires. These deltas are
aggregated by album and day before running totals are taken, so every window has at most one row
per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lead,
    lit,
    sequence,
    unix_micros,
    when,
)

from tagcrate.functions.values import round_down
from tagcrate.operators.changes import CHANGE_ORDER
from tagcrate.plans.groups import latest_per_key
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.plans.staging import materialize, materialize_with_metrics
from tagcrate.schema import ALBUM_KEY

_MICROSECONDS_PER_DAY = 86_400_000_000
_TOTALS = ("raw_records", "artists", "albums", "timed", "total_ms")


def daily_totals(flat_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `raw_records`, `artists`, `albums` and `total_ms` per UTC `day` the changes span."""
    states, day_range = materialize_with_metrics(
        _daily_states(changes), first=F.min("day"), last=F.max("day")
    )
    first_day, last_day = (
        lit(day_range[bound]).cast("int") for bound in ("first", "last")
    )
    first_changes = states.groupBy("filename").agg(F.min("day").alias("until"))
    baseline = salted_lookup_join(
        flat_df, materialize(first_changes), ["filename"]
    ).withColumn("day", first_day)
    interval_columns = ["day", "until", *ALBUM_KEY, "length"]
    deltas = materialize(
        _daily_deltas(
            baseline.select(interval_columns).union(
                states.where("NOT removed").select(interval_columns)
            )
        )
    )

    deltas_by_day = (
        flat_df.sparkSession.range(1)
        .select(explode(sequence(first_day, last_day)).alias("day"))
        .unionByName(deltas.drop(*ALBUM_KEY), allowMissingColumns=True)
        .unionByName(
            _distinct_count_deltas(deltas, ["artist"], "artists"),
            allowMissingColumns=True,
        )
        .unionByName(
            _distinct_count_deltas(deltas, ALBUM_KEY, "albums"),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in _TOTALS))
    )
    totals = deltas_by_day.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in _TOTALS}
    )
    return totals.select(
        date_from_unix_date("day").alias("day"),
        "raw_records",
        "artists",
        "albums",
        when(col("timed") > 0, col("total_ms").cast("bigint")).alias("total_ms"),
    )


def _daily_states(changes: DataFrame) -> DataFrame:
    """Return the latest change per file and `day`, valid `until` the day the file next changes."""
    midnight = round_down(unix_micros("scanned_at"), _MICROSECONDS_PER_DAY)
    day = (
        call_function("div", midnight, lit(_MICROSECONDS_PER_DAY))
        .cast("int")
        .alias("day")
    )
    dated_changes = changes.select(
        "filename", day, *ALBUM_KEY, "length", "removed", *CHANGE_ORDER
    )
    states = latest_per_key(dated_changes, ["filename", "day"], CHANGE_ORDER).drop(
        *CHANGE_ORDER
    )
    return states.withColumn(
        "until", lead("day").over(Window.partitionBy("filename").orderBy("day"))
    )


def _daily_deltas(intervals: DataFrame) -> DataFrame:
    """Compute the net change per album and day. `timed` counts rows with a non-null length."""
    signed = intervals.selectExpr(
        *ALBUM_KEY, "length", "stack(2, day, 1, until, -1) AS (day, sign)"
    )
    sign = col("sign")
    length = col("length").cast("decimal(20, 0)")
    return (
        signed.dropna(subset="day")
        .groupBy(*ALBUM_KEY, "day")
        .agg(
            F.sum(sign).alias("raw_records"),
            F.sum(when(length.isNotNull(), sign)).alias("timed"),
            F.sum(sign * length).alias("total_ms"),
        )
    )


def _distinct_count_deltas(
    deltas: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Emit +1 on each `day` a key's row count becomes positive and -1 when it drops to zero."""

    def presence_flag(row_count: Column) -> Column:
        return (row_count > 0).cast("int")

    daily = (
        deltas.dropna(subset=list(keys))
        .groupBy(*keys, "day")
        .agg(F.sum("raw_records").alias("gain"))
    )
    running_count = F.sum("gain").over(Window.partitionBy(*keys).orderBy("day"))
    return daily.select(
        "day",
        (
            presence_flag(running_count) - presence_flag(running_count - col("gain"))
        ).alias(output_column),
    )
