"""Jobs that write, read and merge nested artist documents.

Each artist document has one entry per album and year, and each entry has an array of songs.
If a row or line would exceed Spark's 2 GB read limit, the job fails and reports the artist.
"""

from pyspark.sql import DataFrame, SparkSession

from tagcrate.functions.tags import parse_numeric_tags
from tagcrate.operators import nesting, validation
from tagcrate.operators.comparing import compare_titles
from tagcrate.operators.json_schema import schema_report
from tagcrate.plans.staging import materialize, new_staging_path, write_table
from tagcrate.sources import documents
from tagcrate.sources.tables import read_artist_docs, read_table


def nest_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an album table with each album's songs in track order.

    Returns `artist`, `album`, `year` and a `songs` array. Every row of `flat_tags` appears in
    exactly one array, so singles and songs without an artist are grouped under null keys.
    """
    return nesting.nest_albums(
        nesting.prepare_for_export(read_table(spark, data_dir, "flat_tags"))
    )


def export_nested_json(
    spark: SparkSession, data_dir: str, output: str = "", *, single_file: bool = False
) -> DataFrame:
    """Export the collection as JSON Lines, with one document per artist.

    Writes `flat_tags` to the new directory `output`, as one file if `single_file` is set. Returns
    the songs read back from the export: the flat columns, `doc_albums` (number of album entries in
    the document) and `entry_songs` (number of songs in the entry).
    """
    output = output or new_staging_path(spark, "export")
    songs_df = nesting.prepare_for_export(read_table(spark, data_dir, "flat_tags"))
    documents.write_documents(songs_df, output, single_file=single_file)
    return nesting.flatten_with_sizes(documents.read_export(spark, output))


def nested_album_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track count and duration per album from nested documents.

    Returns `artist`, `album`, `year`, `nbrTracks` and `totalTime` (as `minutes:seconds`).
    An album that spans multiple documents in `artist_docs` is aggregated into one row.
    """
    return nesting.album_times(
        nesting.flatten(read_artist_docs(spark, data_dir, "length"))
    )


def nested_track_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each album entry's songs are stored in track order.

    Other exporters do not sort their arrays. Returns the `artist`, `album` and `year` of each
    non-empty entry in `artist_docs`, with its `track_numbers` as stored, an `in_order` flag and
    its `total_ms`.
    """
    return nesting.track_numbers(read_artist_docs(spark, data_dir, "track", "length"))


def nested_source_report(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Run the flat table's counts and validation rules on nested documents.

    Writes rule violations for the songs in `artist_docs` to `output`. Returns `measure` and
    `value` for the three `collection_stats` counts and for each built-in rule.
    """
    songs_df = nesting.flatten(read_table(spark, data_dir, "artist_docs"))
    validation.list_violations(songs_df).write.parquet(
        output or new_staging_path(spark, "violations")
    )
    return validation.health_measures(songs_df)


def merge_artist_docs(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Merge overlapping exports into one deduplicated document per artist.

    Writes the merged `artist_docs` to `output`. Returns the `artist`, `album` and `year` of each
    written entry, with counts of retained `songs` and `dropped` duplicates, and its `total_ms`.
    """
    docs_df = read_table(spark, data_dir, "artist_docs")
    merged_df = nesting.nest_artists(materialize(nesting.flatten(docs_df).distinct()))
    written_df = write_table(
        merged_df, output or new_staging_path(spark, "merged-documents")
    )
    return nesting.dropped_songs(
        read_artist_docs(spark, data_dir, "length"), written_df
    )


def compare_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare song titles per album between the flat and nested collections.

    Returns `artist` and `album` with distinct title counts: `in_both`, `only_flat` (only in
    `flat_tags`) and `only_nested` (only in `artist_docs`).
    """
    doc_songs_df = nesting.flatten(read_artist_docs(spark, data_dir, "title"))
    return compare_titles(read_table(spark, data_dir, "flat_tags"), doc_songs_df)


def json_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema of JSON exports to find unknown or mixed-type fields.

    Returns each `path` (such as `albums[].year`) and `json_type` pair found in `json_lines`, with
    its `occurrences` and `documents` counts. Malformed lines are skipped.
    """
    return schema_report(read_table(spark, data_dir, "json_lines"))


def load_json_flat(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Rebuild the flat table from JSON exports, quarantining malformed lines.

    Writes the songs in `json_lines` to `<output>/flat`, and any non-blank line that is not a single
    complete JSON object to `<output>/quarantine`. Numbers may be encoded as strings. Returns each
    song's `line_id` and flat columns.
    """
    output = output or new_staging_path(spark, "loaded-json")
    parsed_df = materialize(
        documents.parse_documents(read_table(spark, data_dir, "json_lines"))
    )
    malformed_df = parsed_df.dropna(subset="line_text")
    malformed_df.select("line_id", "export_file", "line_text").write.parquet(
        f"{output}/quarantine"
    )
    songs_df = nesting.flatten(parsed_df, "line_id").withColumns(parse_numeric_tags())
    return write_table(songs_df, f"{output}/flat")
