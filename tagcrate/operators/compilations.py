"""Suggest performers for compilation songs by matching recordings elsewhere in the collection.

Common titles such as `Intro` have many songs on both sides, so a pairwise join is avoided. Instead,
each title's songs are bucketed by length into cells, and a sweep line over each cell counts the
artists in range and finds the nearest. A cell has at most one row per millisecond in or near it,
regardless of the number of songs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    last,
    least,
    lit,
    struct,
    when,
)

from tagcrate.functions.text import lower_trim
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.plans.staging import materialize

_COMPILATION_ARTIST = "various artists"
_CELL_KEY = ("title_key", "cell")


def suggest_performers(flat_df: DataFrame, max_gap_ms: int = 2_000) -> DataFrame:
    """Match each compilation song to artists with the same title and a length within `max_gap_ms`.

    Case and surrounding spaces are ignored. The artist with the closest length is suggested, with
    ties broken by name in code point order.
    """
    cell_width = max_gap_ms + 1
    keys = {
        "title_key": lower_trim("title"),
        "artist_key": lower_trim("artist"),
        "cell": call_function("div", col("length"), lit(cell_width)),
        "offset": col("length") % cell_width,
    }
    valid = flat_df.withColumns(keys).where(
        "title_key != '' AND artist_key != '' AND length > 0"
    )
    is_compilation = col("artist_key") == _COMPILATION_ARTIST
    songs = valid.where(is_compilation).select(
        "filename", "title", "length", *_CELL_KEY, "offset"
    )
    songs = materialize(songs.distinct())

    recordings = valid.where(~is_compilation).groupBy(
        *_CELL_KEY, "offset", "artist_key"
    )
    candidates = _expand_to_adjacent_cells(
        songs, materialize(recordings.agg(F.min("artist").alias("artist"))), cell_width
    )
    suggestions = materialize(
        _sweep_candidates(songs, materialize(candidates), max_gap_ms)
    )
    return salted_lookup_join(songs, suggestions, [*_CELL_KEY, "offset"]).drop(
        *_CELL_KEY, "offset"
    )


def _expand_to_adjacent_cells(
    songs: DataFrame, candidates: DataFrame, cell_width: int
) -> DataFrame:
    """Replicate each candidate to its own and both adjacent cells, keeping cells with songs."""
    shifted = candidates.withColumn("shift", explode(lit([-1, 0, 1]))).withColumns(
        {
            "cell": col("cell") + col("shift"),
            "offset": col("offset") - col("shift") * cell_width,
        }
    )
    song_cells = materialize(songs.select(*_CELL_KEY).distinct())
    return salted_lookup_join(shifted.drop("shift"), song_cells, _CELL_KEY, "left_semi")


def _build_range_events(candidates: DataFrame, max_gap_ms: int) -> DataFrame:
    """Emit the offsets at which each artist enters (`change` = 1) or exits (-1) the match range.

    The range of a candidate in or before the cell begins at the cell's start. The range of a later
    candidate extends to the cell's end.
    """
    offset = col("offset")
    is_after_cell = col("offset") > max_gap_ms
    exit_offset = F.max(when(~is_after_cell, offset + max_gap_ms + 1).otherwise(0))
    reentry_offset = F.min(
        when(is_after_cell, offset - max_gap_ms).otherwise(max_gap_ms + 1)
    )
    by_artist = candidates.groupBy(*_CELL_KEY, "artist_key")
    artist_ranges = by_artist.agg(
        exit_offset.alias("leaves"), reentry_offset.alias("returns")
    )
    events_expr = (
        "stack(3, 0L, 1, leaves, -1, greatest(leaves, returns), 1) AS (offset, change)"
    )
    return artist_ranges.selectExpr(*_CELL_KEY, events_expr)


def _sweep_candidates(
    songs: DataFrame, candidates: DataFrame, max_gap_ms: int
) -> DataFrame:
    """Compute the `candidates` count, `length_gap` and `suggested_artist` at each song offset."""
    sweep_points = (
        songs.select(*_CELL_KEY, "offset", lit(True).alias("has_song"))
        .unionByName(candidates.drop("artist_key"), allowMissingColumns=True)
        .unionByName(
            _build_range_events(candidates, max_gap_ms), allowMissingColumns=True
        )
        .groupBy(*_CELL_KEY, "offset")
        .agg(bool_or("has_song"), F.min("artist"), F.sum("change"))
        .toDF(*_CELL_KEY, "offset", "has_song", "artist", "change")
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    candidate = when(isnotnull("artist"), struct("offset", "artist"))

    def find_nearest(order: Column) -> Column:
        nearest = last(candidate, ignorenulls=True).over(cell_window.orderBy(order))
        gap = F.abs(nearest["offset"] - col("offset"))
        match = struct(
            gap.alias("length_gap"), nearest["artist"].alias("suggested_artist")
        )
        return when(gap <= max_gap_ms, match)

    with_matches = sweep_points.withColumns(
        {
            "candidates": coalesce(
                F.sum("change").over(cell_window.orderBy("offset")), lit(0)
            ),
            "match": least(find_nearest(asc("offset")), find_nearest(desc("offset"))),
        }
    )
    return with_matches.where("has_song").select(
        *_CELL_KEY, "offset", "candidates", "match.*"
    )
