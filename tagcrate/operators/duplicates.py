"""Detect duplicate songs stored in more than one file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from tagcrate.functions.text import lower_trim
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.plans.staging import materialize
from tagcrate.plans.windows import lead_value, ordered_groups, lag_value, running_max

_SONG_KEY = ("artist_key", "title_key")
_GROUP_KEY = (*_SONG_KEY, "min_length")


def duplicate_files(flat: DataFrame, tolerance_ms: int = 2_000) -> DataFrame:
    """Return one row per file in each group of duplicate songs, with the group's aggregates.

    Songs with the same artist and title (case-insensitive) belong to one group as long as each is
    at most `tolerance_ms` longer than the previous one in length order.
    """
    candidates = _group_by_length(flat, tolerance_ms)
    files = materialize(
        candidates.groupBy(*_GROUP_KEY, "filename").agg(F.max("length").alias("length"))
    )
    groups = files.groupBy(*_GROUP_KEY).agg(
        F.max("length").alias("max_length"),
        count("*").alias("files"),
        F.min("filename").alias("first_filename"),
    )
    return salted_lookup_join(
        files.drop("length"), groups.where("files > 1"), _GROUP_KEY, "inner"
    )


def duplicate_groups(files: DataFrame) -> DataFrame:
    """Reduce the output of `duplicate_files` to one row per group."""
    return files.where("filename = first_filename").drop("filename")


def _group_by_length(flat: DataFrame, tolerance_ms: int) -> DataFrame:
    """Return songs that have a match of similar length, with `min_length` identifying the group.

    Most songs have no match and are filtered out after this single shuffle.
    """
    songs = flat.select(
        lower_trim("artist").alias("artist_key"),
        lower_trim("title").alias("title_key"),
        "length",
        "filename",
    ).where("length > 0 AND artist_key != '' AND title_key != ''")
    length = col("length")
    # The filename hash breaks ties, so a hot key can be split between files of equal length.
    sort_cols = [length, xxhash64("filename")]
    matches_previous = coalesce(length - col("shorter") <= tolerance_ms, lit(False))
    matches_next = col("longer") - length <= tolerance_ms
    return (
        ordered_groups(songs, _SONG_KEY, sort_cols, copies_matter=False)
        .add(shorter=lag_value(length), longer=lead_value(length))
        .where(matches_previous | matches_next)
        .add(min_length=running_max(when(~matches_previous, length)))
        .rows()
    )
