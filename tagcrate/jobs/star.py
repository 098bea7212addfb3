"""Jobs that build and query the star schema.

Each id is the hex MD5 hash of a name. It depends only on the row's own values, so it is
deterministic across runs and clusters. Album ids hash the concatenated artist and title.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagcrate.operators import star
from tagcrate.operators.nesting import flatten
from tagcrate.operators.star import (
    ALBUMS,
    ARTISTS,
    DIMENSIONS,
    GENRES,
    SONGS,
    build_id_table,
)
from tagcrate.plans.staging import materialize, new_staging_path, run_concurrently
from tagcrate.schema import FLAT_COLUMNS
from tagcrate.sources.tables import read_artist_docs, read_table


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension table.

    Returns `ARTIST_ID` and `ARTIST` for each distinct artist of `flat_tags`, including blank names.
    """
    return build_id_table(read_table(spark, data_dir, "flat_tags"), ARTISTS)


def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension table.

    Returns `GENRE_ID` and `GENRE` for each distinct genre of `flat_tags`, including blank names.
    """
    return build_id_table(read_table(spark, data_dir, "flat_tags"), GENRES)


def dim_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the album dimension table, keyed by artist and title.

    Returns the distinct `ALBUM_ID` and `ALBUM` of `flat_tags`. Albums without an artist have a
    null id.
    """
    return build_id_table(read_table(spark, data_dir, "flat_tags"), ALBUMS)


def dim_albums_skip_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the album dimension table, excluding null or blank titles and artists.

    Use this when every album in a catalogue must have an id and a readable name. Returns the
    distinct `ALBUM_ID` and `ALBUM` of the remaining rows of `flat_tags`.
    """
    return build_id_table(
        read_table(spark, data_dir, "flat_tags"), ALBUMS, skip_blank=True
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Normalise the collection into three dimension tables and a song fact table.

    Writes `albums`, `artists`, `genres` and `songs` under `output`. Returns the fact table: every
    row of `flat_tags`, with `ALBUM_ID`, `ARTIST_ID` and `GENRE_ID` replacing the three names.
    """
    flat = read_table(spark, data_dir, "flat_tags")
    return star.write_star_schema(flat, output or new_staging_path(spark, "star"))[
        SONGS
    ]


def replace_by_hash_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up existing dimension ids for newly scanned files by hash.

    Returns `change_id`, `filename` and the three ids for each row of `tag_changes`, excluding
    removals. Ids missing from the dimensions of `flat_tags` are null, preserving referential
    integrity. A row is duplicated if two titles share its album id; see `album_id_collisions`.
    """
    flat = read_table(spark, data_dir, "flat_tags")
    scanned = read_table(spark, data_dir, "tag_changes").where(~col("removed"))
    dim_tables = {
        dimension: build_id_table(flat, dimension) for dimension in DIMENSIONS
    }
    with_ids = star.replace_by_hash(scanned, dim_tables)
    return with_ids.select("change_id", "filename", *(d.id_column for d in DIMENSIONS))


def replace_by_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up artist and genre ids by name for songs from other collections.

    Returns `filename`, `title` and `album` for every song of `artist_docs`, with the matching
    `ARTIST_ID` and `GENRE_ID` from the dimensions of `flat_tags`. Unmatched names get a null id.
    """
    flat = read_table(spark, data_dir, "flat_tags")
    songs = flatten(read_artist_docs(spark, data_dir, "title", "filename", "genre"))
    dim_tables = {
        dimension: build_id_table(flat, dimension) for dimension in (ARTISTS, GENRES)
    }
    with_ids = star.replace_by_value(songs, dim_tables)
    return with_ids.select(
        "filename", "title", "album", ARTISTS.id_column, GENRES.id_column
    )


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the song fact table to its dimensions, as a downstream consumer would.

    Returns the flat columns, showing where normalising `flat_tags` is lossy: a song without an
    artist loses its album, and a song with a colliding album id appears once per album title.
    """
    flat = read_table(spark, data_dir, "flat_tags")
    tables = star.star_schema(flat, names=star.materialize_distinct_names(flat))
    songs = tables.pop(SONGS)
    # Materialise the dimensions so that broadcast decisions use their actual sizes.
    dim_tables = run_concurrently(spark, materialize, list(tables.values()))
    return songs.transform(star.denormalize, *dim_tables).select(*FLAT_COLUMNS)


def album_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find album id collisions and suggest an unambiguous id for each album.

    Artist `AB` with album `C` has the same hash as artist `A` with album `BC`. Returns each
    colliding `artist` and `album` of `flat_tags` with its `ALBUM_ID`, the number of `pairs` sharing
    that id, its own `row_count`, and a `safe_id` hashed with a separator between artist and album.
    """
    return star.find_key_collisions(read_table(spark, data_dir, "flat_tags"), ALBUMS)
