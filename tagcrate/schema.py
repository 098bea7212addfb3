"""Schemas for a collection's two representations: the flat table and the nested artist document."""

TAG_COLUMNS = ("album", "artist", "genre", "title", "track", "year", "length")
FLAT_COLUMNS = (*TAG_COLUMNS, "filename")
TEXT_TAGS = ("album", "artist", "genre", "title")
NUMBER_TYPES = {"track": "int", "year": "int", "length": "bigint"}

# Album titles are not unique across artists, so albums need a composite key.
ALBUM_KEY = ("artist", "album")
ENTRY_KEY = (*ALBUM_KEY, "year")
SONG_FIELDS = ("track", "title", "filename", "genre", "length")

# Inclusive bounds for valid track numbers and release years.
VALID_TRACK = (1, 1_000)
VALID_YEAR = (1920, 10_000)

# Spark stores each row or line of text in a single array, which is limited to just under 2 GB.
MAX_ROW_BYTES = 2_000_000_000


def _fields_ddl(names: tuple[str, ...], numbers_as_text: bool) -> str:
    types = {} if numbers_as_text else NUMBER_TYPES
    return ", ".join(f"{name} {types.get(name, 'string')}" for name in names)


def songs_type(
    fields: tuple[str, ...] = SONG_FIELDS, *, numbers_as_text: bool = False
) -> str:
    """Return the DDL type of an album entry's song array."""
    return f"array<struct<{_fields_ddl(fields, numbers_as_text)}>>"


def document_schema(
    songs_key: str = "songs",
    *,
    song_fields: tuple[str, ...] = SONG_FIELDS,
    numbers_as_text: bool = False,
) -> str:
    """Return the DDL schema of an artist document with each entry's songs under `songs_key`."""
    entry_ddl = _fields_ddl(("album", "year"), numbers_as_text)
    songs_ddl = songs_type(song_fields, numbers_as_text=numbers_as_text)
    return (
        f"artist string, albums array<struct<{entry_ddl}, `{songs_key}` {songs_ddl}>>"
    )


FLAT_SCHEMA = _fields_ddl(FLAT_COLUMNS, numbers_as_text=False)
FLAT_TEXT_SCHEMA = _fields_ddl(FLAT_COLUMNS, numbers_as_text=True)
DOCUMENT_SCHEMA = document_schema()
FRAMES_TYPE = "array<struct<frame_id string, texts array<string>>>"

TABLE_SCHEMAS = {
    "flat_tags": FLAT_SCHEMA,
    "tsv_lines": "line_id bigint, scrape_file string, line_text string",
    "tag_changes": (
        "change_id bigint, scanner_id bigint, scanned_at timestamp, logged_at timestamp, "
        f"removed boolean, moved_from string, {FLAT_SCHEMA}"
    ),
    "dir_entries": (
        "entry_id bigint, parent_id bigint, entry_name string, is_dir boolean, "
        "size_bytes bigint, modified_at timestamp"
    ),
    "tag_reads": (
        f"read_id bigint, entry_id bigint, read_at timestamp, frames {FRAMES_TYPE}, "
        "audio_seconds double"
    ),
    "artist_docs": DOCUMENT_SCHEMA,
    "json_lines": "line_id bigint, export_file string, line_text string",
    "check_rules": (
        "rule_id bigint, rule_kind string, tag_name string, min_value bigint, max_value bigint, "
        "conditional_on string, anti_conditional_on string"
    ),
}
