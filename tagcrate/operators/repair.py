"""Detect inconsistent tags and repair them using data from the rest of the collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    when,
)

from tagcrate.functions.paths import folder_of, stem_of
from tagcrate.functions.tags import has_album, valid_year
from tagcrate.functions.text import empty_to_null, has_non_ascii, is_blank, ungarbled
from tagcrate.plans.groups import most_frequent, top_by
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.schema import ALBUM_KEY, FLAT_COLUMNS, VALID_TRACK

# Tags that should be identical for all files in an album's folder.
FOLDER_TAGS = ("artist", "album", "genre", "year")

_LEADING_NUMBER = r"\A([0-9]{1,3})[ ._-]+"


def find_track_number_issues(flat: DataFrame) -> DataFrame:
    """Return albums with `missing` track numbers or numbers `repeated` across different files."""
    tracks = (
        flat.where(has_album() & col("track").between(*VALID_TRACK))
        .groupBy(*ALBUM_KEY, "track")
        .agg((F.min("filename") != F.max("filename")).alias("is_repeated"))
    )
    # The arrays are bounded regardless of album size: each valid track number appears at most once.
    repeated = collect_list(when(col("is_repeated"), col("track")))
    missing = array_except(sequence(lit(1), F.max("track")), collect_list("track"))
    albums = tracks.groupBy(*ALBUM_KEY).agg(
        F.max("track").alias("highest"),
        missing.alias("missing"),
        sort_array(repeated).alias("repeated"),
    )
    return albums.where(size("missing") + size("repeated") > 0)


def find_folder_conflicts(flat: DataFrame) -> DataFrame:
    """Return each (folder, tag) pair that has conflicting values, with its most frequent value."""
    # Files in a folder mostly share tags, so pre-aggregating leaves few rows to unpivot.
    string_tags = (col(tag).cast("string").alias(tag) for tag in FOLDER_TAGS)
    combinations = flat.groupBy(
        folder_of("filename").alias("folder"), *string_tags
    ).count()
    value_counts = (
        combinations.unpivot(["folder", "count"], list(FOLDER_TAGS), "tag", "value")
        .where(col("value").isNotNull())
        .groupBy("folder", "tag", "value")
        .agg(F.sum("count").alias("rows"))
    )
    tag_stats = value_counts.groupBy("folder", "tag").agg(
        count("*").alias("variants"),
        top_by("value", "rows").alias("top_value"),
        F.max("rows").alias("top_rows"),
        (F.sum("rows") - F.max("rows")).alias("other_rows"),
    )
    return tag_stats.where("variants > 1")


def fill_from_album(
    flat: DataFrame, *extra_cols: str, only: Column | None = None
) -> DataFrame:
    """Impute missing genres and missing or invalid years with the album's most frequent value.

    Returns the flat columns, `extra_cols`, `genre_changed` and `year_changed`. Rows with nothing to
    impute bypass the join. `only` filters the rows to fill and return; the most frequent values are
    still computed from all rows.
    """
    album_songs = flat.where(has_album()).withColumn("year", valid_year())
    modes = most_frequent(album_songs, ALBUM_KEY, "genre", "year")
    modes = modes.withColumnsRenamed({"genre": "album_genre", "year": "album_year"})

    needs_fill = _needs_album_tags()
    joined = salted_lookup_join(
        flat.where(needs_fill if only is None else only), modes, ALBUM_KEY
    )
    if only is None:
        joined = joined.unionByName(flat.where(~needs_fill), allowMissingColumns=True)
    filled = {
        "genre": coalesce("genre", "album_genre"),
        "year": coalesce(valid_year(), "album_year", "year"),
    }
    changed = {
        f"{tag}_changed": ~value.eqNullSafe(col(tag)) for tag, value in filled.items()
    }
    return joined.withColumns({**changed, **filled}).select(
        *FLAT_COLUMNS, *extra_cols, *changed
    )


def tags_from_filename(flat: DataFrame) -> DataFrame:
    """Suggest missing titles and track numbers by parsing filenames like `03 - Title.mp3`."""
    files = (
        flat.where(_needs_title() | _needs_track())
        .groupBy("filename")
        .agg(
            bool_or(_needs_title()).alias("no_title"),
            bool_or(_needs_track()).alias("no_track"),
        )
    )
    title, track = _parse_title_and_track(col("filename"))
    return files.select(
        "filename",
        when(col("no_title"), title).alias("suggested_title"),
        when(col("no_track"), track).alias("suggested_track"),
    )


def fill_from_filename(flat: DataFrame, *extra_cols: str) -> DataFrame:
    """Fill missing titles and track numbers from filenames, decoding garbled names first.

    Returns the flat columns and `extra_cols`.
    """
    title, track = _parse_title_and_track(col("path"))
    filled = {
        "title": coalesce(when(_needs_title(), title), "title"),
        "track": coalesce(when(_needs_track(), track), "track"),
    }
    with_path = flat.withColumn(
        "path", coalesce(ungarbled(col("filename")), "filename")
    )
    return with_path.withColumns(filled).select(*FLAT_COLUMNS, *extra_cols)


def needs_filling() -> Column:
    """Return whether `fill_from_album` or `fill_from_filename` may change the row; never null."""
    return _needs_album_tags() | _needs_title() | _needs_track()


def _needs_album_tags() -> Column:
    return has_album() & (col("genre").isNull() | valid_year().isNull())


def _needs_title() -> Column:
    return col("title").isNull() | is_blank("title")


def _needs_track() -> Column:
    return col("track").isNull() & has_album()


def _parse_title_and_track(path: Column) -> tuple[Column, Column]:
    """Parse the title and track number from a filename; each is null if absent."""
    stem = stem_of(path)
    track = empty_to_null(regexp_extract(stem, _LEADING_NUMBER, 1)).cast("int")
    return empty_to_null(regexp_replace(stem, _LEADING_NUMBER, "")), when(
        track >= 1, track
    )


def recover_filenames(flat: DataFrame) -> DataFrame:
    """Map each garbled filename to its original path, or to null if it cannot be recovered."""
    filenames = flat.select("filename").where(has_non_ascii("filename")).distinct()
    return filenames.withColumn("repaired", ungarbled(col("filename")))
