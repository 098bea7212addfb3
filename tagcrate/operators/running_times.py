"""Compute each song's track position and cumulative running time within its album."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    spark_partition_id,
    struct,
    when,
)

from tagcrate.functions.durations import time_text
from tagcrate.plans.groups import hot_group_predicate
from tagcrate.plans.joins import lookup_join, salted_lookup_join
from tagcrate.plans.staging import materialize
from tagcrate.plans.windows import ordered_groups, running_sum


def album_running_times(songs: DataFrame) -> DataFrame:
    """Return each numbered song's position, length and running time, sorted by album and track.

    `fmtTrack` has the form `<track>/<sum of the album's track numbers>`. Songs with the same track
    number share a running time. One range shuffle serves both the windows and the final sort.
    """
    tracks = songs.where(col("ALBUM_ID").isNotNull() & col("track").isNotNull())
    tracks = tracks.select("ALBUM_ID", "title", "track", "length")
    is_hot = hot_group_predicate(tracks, ["ALBUM_ID"])
    with_sums = (
        _with_window_sums(tracks)
        if is_hot is None
        else _with_skew_aware_sums(tracks, is_hot)
    )
    return with_sums.select(
        "ALBUM_ID",
        "title",
        concat_ws("/", "track", "sums.numbers").alias("fmtTrack"),
        time_text(col("length")).alias("fmtLength"),
        time_text(col("sums.elapsed")).alias("fmtRunningTime"),
    )


def _with_window_sums(songs: DataFrame) -> DataFrame:
    """Add `sums` and sort the songs, processing each album in a single task."""
    partitioned = songs.repartitionByRange("ALBUM_ID")
    return partitioned.withColumn("sums", _window_sums("ALBUM_ID")).orderBy(
        "ALBUM_ID", "track"
    )


def _with_skew_aware_sums(songs: DataFrame, is_hot: Column) -> DataFrame:
    """Like `_with_window_sums`, but join precomputed sums for hot albums.

    This lets a hot album be split across any number of tasks by a `piece` key that sorts by track.
    Other albums have a null `piece` and each stay in a single partition.
    """
    joined = salted_lookup_join(
        songs, _sums_by_track(songs.where(is_hot)), ["ALBUM_ID", "track"]
    )
    split_key = when(col("sums").isNotNull(), struct("track", spark_partition_id()))
    return (
        joined.withColumn("piece", split_key)
        .repartitionByRange("ALBUM_ID", "piece")
        .withColumn("sums", coalesce("sums", _window_sums("ALBUM_ID", "piece")))
        .orderBy("ALBUM_ID", "piece", "track")
    )


def _window_sums(*partition_cols: str) -> Column:
    """Build a struct of the album's track number sum (`numbers`) and running time (`elapsed`).

    The running time includes the current track.
    """
    by_track = Window.partitionBy(*partition_cols).orderBy("track")
    full_window = by_track.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = by_track.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return struct(
        F.sum("track").over(full_window).alias("numbers"),
        F.sum("length").over(running_window).alias("elapsed"),
    )


def _sums_by_track(songs: DataFrame) -> DataFrame:
    """Compute the same `sums` as `_window_sums` from rows pre-aggregated by album and track."""
    track_totals = materialize(
        songs.groupBy("ALBUM_ID", "track").agg(
            F.sum("track").alias("number_sum"), F.sum("length").alias("length_sum")
        )
    )
    album_totals = track_totals.groupBy("ALBUM_ID").agg(
        F.sum("number_sum").alias("numbers")
    )
    ordered = ordered_groups(track_totals, ["ALBUM_ID"], ["track"])
    joined = lookup_join(
        ordered.add(elapsed=running_sum("length_sum")).rows(),
        album_totals,
        ["ALBUM_ID"],
    )
    sums = struct("numbers", "elapsed").alias("sums")
    return materialize(joined.select("ALBUM_ID", "track", sums))
