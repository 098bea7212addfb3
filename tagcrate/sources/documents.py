"""Read and write artist documents as JSON Lines.

Documents are written in *fragments* with a bounded number of songs. An artist's album entries are
sorted and serialized in parallel, and the task that writes the artist's line only concatenates the
fragments. No task has to hold all songs of an artist, or even of an entry, in memory at once.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    floor,
    format_string,
    from_json,
    get,
    inline,
    instr,
    isnotnull,
    isnull,
    json_tuple,
    lag,
    lead,
    left,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    when,
    zip_with,
)

from tagcrate.plans.staging import observe_metrics
from tagcrate.schema import (
    DOCUMENT_SCHEMA,
    ENTRY_KEY,
    MAX_ROW_BYTES,
    SONG_FIELDS,
    document_schema,
    songs_type,
)

_FRAGMENT_SONGS = 1_000

# `monotonically_increasing_id` starts each partition's IDs at a multiple of this value.
_ROWS_PER_TASK = 2**33

_WRITE_OPTIONS = {"ignoreNullFields": "true"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FAIL_FAST = {"mode": "FAILFAST"}
_END_MARKER = "tagcrate: end of line"

# Matches only between album entries, since quotes in strings are escaped and songs use other keys.
_ENTRY_SEPARATOR_PATTERN = r',(?=\{"(?:album|year|songs)":)'

# Matches a JSON array in which at least one object has a song field.
_SONG_LIST_PATTERN = rf'(?s)\A\[.*?"({"|".join(SONG_FIELDS)})"\s*:'


def write_documents(
    songs: DataFrame, path: str, *, songs_key: str = "songs", single_file: bool = False
) -> int:
    """Write one line per artist, omitting null fields, to a directory that must not exist yet.

    Returns the number of lines written. `single_file` writes everything in one task, so use it
    only for small collections.
    """
    fragments = render_fragments(songs, songs_key)
    assembled_df = assemble_fragments(
        fragments.repartition(1) if single_file else fragments
    )
    observed_df, observation = observe_metrics(
        assembled_df, lines=count_if("starts_line")
    )
    fragment_writer(observed_df).save(path)
    return observation.get["lines"]


def render_fragments(songs: DataFrame, songs_key: str = "songs") -> DataFrame:
    """Serialize each album entry in track order to JSON `text` chunks numbered by `fragment`."""
    track_window = Window.partitionBy(*ENTRY_KEY).orderBy(*SONG_FIELDS)
    indexed_df = songs.select(
        *ENTRY_KEY,
        *SONG_FIELDS,
        (row_number().over(track_window) - 1).alias("place"),
        lead(lit(False), default=True).over(track_window).alias("is_last"),
    )
    # Serialize after the window to avoid shuffling each song as both columns and JSON.
    indexed_df = indexed_df.withColumn(
        "song", to_json(struct(*SONG_FIELDS), _WRITE_OPTIONS)
    )
    fragment = floor(col("place") / _FRAGMENT_SONGS).alias("fragment")
    songs_json = array_join(
        sort_array(collect_list(struct("place", "song")))["song"], ","
    )
    fragments = indexed_df.groupBy(*ENTRY_KEY, fragment).agg(
        concat_ws("", songs_json, when(bool_or("is_last"), "]}")).alias("text")
    )
    prefix = when(col("fragment") == 0, _json_prefix(songs_key, "album", "year"))
    return fragments.withColumn("text", concat_ws("", prefix, "text"))


def assemble_fragments(fragments: DataFrame, file_key: str | None = None) -> DataFrame:
    """Sort fragments and add JSON delimiters so their `text` concatenates to one line per artist.

    Each task writes one file, or one per value of the `file_key` column. A row with a null
    `fragment` is already a complete line. A line too long to read back raises an error that names
    the artist.
    """
    window = Window.partitionBy(file_key or "artist").orderBy(*ENTRY_KEY, "fragment")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    artist_key = struct("artist")
    is_fragment = col("fragment").isNotNull()
    text_bytes = octet_length("text")
    annotated_df = fragments.withColumns(
        {
            "starts_line": ~lag(artist_key).over(window).eqNullSafe(artist_key),
            "ends_line": ~lead(artist_key).over(window).eqNullSafe(artist_key),
            "offset": F.sum(text_bytes).over(running_window) - text_bytes,
        }
    )
    line_start = F.max(when(col("starts_line"), col("offset"))).over(running_window)
    annotated_df = annotated_df.withColumn(
        "line_bytes", col("offset") + text_bytes - line_start
    )

    position_in_partition = monotonically_increasing_id() % _ROWS_PER_TASK
    position_in_file = col("offset") if file_key else position_in_partition
    error_message = format_string(
        "too many songs for one JSON line: artist %s", "artist"
    )
    text = concat_ws(
        "",
        when(col("line_bytes") > MAX_ROW_BYTES, raise_error(error_message)).cast(
            "string"
        ),
        when(col("starts_line") & (position_in_file > 0), "\n"),
        when(
            is_fragment,
            when(col("starts_line"), _json_prefix("albums", "artist")).otherwise(","),
        ),
        "text",
        when(is_fragment & col("ends_line"), "]}"),
    )
    return annotated_df.select(
        *filter(None, [file_key]), "starts_line", text.alias("text")
    )


def fragment_writer(assembled_df: DataFrame) -> DataFrameWriter:
    """Return a writer that concatenates the `text` values from `assemble_fragments`.

    Spark requires a separator after every row. Every value ends in a closing brace, so that brace
    is used as the separator. As a result, files have no trailing newline.
    """
    df = assembled_df.drop("starts_line").withColumn(
        "text", left("text", length("text") - 1)
    )
    return df.write.format("text").options(lineSep="}", maxRecordsPerFile=0)


def _json_prefix(list_key: str, *fields: str) -> Column:
    """Serialize `fields` as a JSON object, ending at the opening bracket of `list_key`."""
    empty_array = array().cast("array<int>").alias(list_key)
    object_json = to_json(struct(*fields, empty_array), _WRITE_OPTIONS)
    return left(object_json, length(object_json) - len("]}"))


def read_export(spark: SparkSession, *paths: str) -> DataFrame:
    """Read documents exported by this library. For other sources, see `parse_documents`."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(list(paths), mode="FAILFAST")


def read_export_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the raw `line_text` and `artist` of each line exported by this library."""
    artist = json_tuple(_with_empty_list("line_text", "albums"), "artist").alias(
        "artist"
    )
    return read_lines(spark, *paths).select("line_text", artist)


def split_export_lines(lines: DataFrame, condition: Column) -> DataFrame:
    """Split `read_export_lines` rows matching `condition` into one raw fragment per album entry.

    Other lines are left intact, with a null `fragment`.
    """
    albums_prefix = '"albums":['
    start = instr("line_text", albums_prefix) + len(albums_prefix)
    entries_json = substring(
        "line_text", start, length("line_text") - len("]}") - start + 1
    )
    texts = when(condition, split(entries_json, _ENTRY_SEPARATOR_PATTERN)).otherwise(
        array("line_text")
    )
    fragment = when(condition, 0).alias("fragment")
    entries = lines.select("artist", fragment, explode(texts).alias("text"))
    key = from_json(
        _with_empty_list("text", "songs"), "album string, year int", _FAIL_FAST
    )
    key = when(isnotnull("fragment"), key)
    return entries.select("artist", inline(array(key)), "fragment", "text")


def parse_export_entries(entries: DataFrame, condition: Column) -> DataFrame:
    """Parse each `split_export_lines` entry matching `condition` into its own document.

    Matching rows get `albums` and a null `text`. Other rows keep `text` and have null `albums`.
    """
    songs = from_json("text", f"songs {songs_type()}", _FAIL_FAST)["songs"]
    albums = when(condition, array(struct("album", "year", songs.alias("songs"))))
    content = struct(
        when(~condition, col("text")).alias("text"), albums.alias("albums")
    )
    return entries.select(*ENTRY_KEY, "fragment", inline(array(content)))


def _with_empty_list(json_column: str, list_key: str) -> Column:
    """Empty a JSON object's `list_key` array, which comes last and makes up most of the text."""
    return concat(
        substring_index(json_column, f'"{list_key}":[', 1), lit(f'"{list_key}":[]}}')
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read JSON Lines files into an unparsed `line_text` column."""
    return spark.read.text(list(paths), lineSep="\n").select(
        col("value").alias("line_text")
    )


def parse_documents(
    lines: DataFrame, songs_key: str = "songs", *, any_key: bool = False
) -> DataFrame:
    """Parse `artist` and `albums` from lines that contain exactly one complete JSON object.

    `line_text` is kept only for malformed, non-blank lines. Exports of untyped scrapes store
    numbers as strings, so all numbers are read as strings; apply `parse_numeric_tags` after
    flattening. Arrays under `songs_key` are renamed to `songs`. With `any_key`, entries missing
    that key are searched for a song array under another key.
    """
    # Unlike a projection, a generator is not inlined into later filters, so a line is parsed once.
    parsed_df = lines.withColumn(
        "_parsed", explode(array(_parse_with_end_marker(songs_key)))
    )
    is_complete = (size("_parsed") == 2) & (get("_parsed", 1)["artist"] == _END_MARKER)
    document_type = f"struct<{document_schema(numbers_as_text=True)}>"
    document = when(is_complete, get("_parsed", 0)).cast(document_type)
    albums = col("_document.albums")
    is_malformed = isnull("_document") & col("line_text").rlike(r"\S")
    columns = {
        "artist": col("_document.artist"),
        "albums": _infer_song_lists(albums) if any_key else albums,
        "line_text": when(is_malformed, col("line_text")),
    }
    return (
        parsed_df.withColumn("_document", document)
        .withColumns(columns)
        .drop("_document")
    )


def _parse_with_end_marker(songs_key: str) -> Column:
    """Parse the line as the first element of an array, followed by a sentinel document.

    `from_json` ignores anything after the first value and returns partial results for truncated
    input. The sentinel is the second and last element only if the line is exactly one value.
    """
    wrapped_json = concat(lit("["), "line_text", lit(f',{{"artist":"{_END_MARKER}"}}]'))
    schema = f"array<struct<{document_schema(songs_key, numbers_as_text=True)}>>"
    return from_json(wrapped_json, schema, _STRICT_JSON)


def _infer_song_lists(albums: Column) -> Column:
    """Fill in missing `songs` from each entry's song-like array, failing if there are several.

    A line is parsed a second time only if one of its entries is missing `songs`.
    """

    def fill_missing_songs(entry: Column, fields: Column) -> Column:
        candidates = map_filter(fields, lambda _, text: text.rlike(_SONG_LIST_PATTERN))
        error_message = concat_ws(
            " ", lit("name the songs key, one of:"), map_keys(candidates)
        )
        first_match = get(map_values(candidates), 0)
        songs_json = when(size(candidates) > 1, raise_error(error_message)).otherwise(
            first_match
        )
        inferred_songs = from_json(
            songs_json, songs_type(numbers_as_text=True), _STRICT_JSON
        )
        return entry.withField("songs", coalesce(entry["songs"], inferred_songs))

    entry_maps = from_json("line_text", "albums array<map<string, string>>")["albums"]
    has_missing_songs = exists(albums, lambda entry: entry["songs"].isNull())
    return coalesce(
        when(has_missing_songs, zip_with(albums, entry_maps, fill_missing_songs)),
        albums,
    )
