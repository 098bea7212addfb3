"""Jobs that apply and analyze the change log.

For each file, the latest change by event time takes precedence, regardless of arrival order.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagcrate.operators import changes, moves, timeline
from tagcrate.operators.nesting import artist_totals
from tagcrate.operators.star import DIMENSIONS, Dimension
from tagcrate.operators.upkeep import StoredCollection, StoredExport, StoredIdTable
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import new_staging_path, run_concurrently, write_table
from tagcrate.sources.tables import read_table


def merge_tag_changes(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Merge the change log into the stored flat table without rescraping.

    The first run initializes `output` from `flat_tags`, and every run merges `tag_changes` in a
    single commit. Returns the full table: the flat columns, plus `change_id` for changed files.
    """
    collection = StoredCollection(
        spark, output or new_staging_path(spark, "collection")
    )
    collection.create(read_table(spark, data_dir, "flat_tags"))
    collection.merge(read_table(spark, data_dir, "tag_changes"))
    return collection.read().drop("scanned_at")


def upsert_id_tables(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Insert new artists, albums and genres into the dimension tables.

    The first run builds the tables under `output` from `flat_tags`, and every run inserts new
    values from `tag_changes`. Rows are never deleted, so existing ids stay valid. Returns
    `dataset`, `id`, `name` and, for inserted rows, `added_by`: the first change with that name.
    """
    output = output or new_staging_path(spark, "id-tables")
    flat_df = read_table(spark, data_dir, "flat_tags")
    changes_df = read_table(spark, data_dir, "tag_changes")

    def upsert(dimension: Dimension) -> DataFrame:
        table = StoredIdTable(spark, f"{output}/{dimension.dataset}", dimension)
        table.create(flat_df)
        table.add(changes_df)
        dimension_df = table.read().select(lit(dimension.dataset), "*")
        return dimension_df.toDF("dataset", "id", "name", "added_by")

    return reduce(DataFrame.union, run_concurrently(spark, upsert, DIMENSIONS))


def refresh_nested_export(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Incrementally refresh a JSON export, rebuilding only affected artists.

    The first run exports `flat_tags` under `output`, and every run applies `tag_changes` by writing
    new directories for the affected artist buckets. Returns each exported `artist` with its
    `albums`, `songs` and `total_ms`, and whether it has been `affected` since the first run.
    """
    export = StoredExport(spark, output or new_staging_path(spark, "export"))
    export.create(read_table(spark, data_dir, "flat_tags"))
    export.refresh(read_table(spark, data_dir, "tag_changes"))
    affected_df = export.affected_artists().withColumn("affected", lit(True))
    artists_df = lookup_join(
        artist_totals(export.read()), affected_df, ["artist"], null_safe=True
    )
    return artists_df.fillna({"affected": False})


def tag_history(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Build an SCD Type 2 history of each file's tags, for tracing bad edits.

    Writes to `output` and returns one row per change in `tag_changes` that gave a file new tags:
    `change_id`, a 1-based `version`, `valid_from`, `valid_to` and the flat columns. `valid_to` is
    null for the current version.
    """
    history_df = changes.tag_history(read_table(spark, data_dir, "tag_changes"))
    return write_table(history_df, output or new_staging_path(spark, "tag-history"))


def follow_file_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each moved file's final path, to locate files in old reports.

    Returns the `change_id` and `moved_from` of each move in `tag_changes`, with the
    `final_filename` after all subsequent moves and the number of `hops`, including this move.
    """
    return moves.follow_moves(read_table(spark, data_dir, "tag_changes"))


def collection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals to track the collection's size over time.

    Replays `tag_changes` on `flat_tags`. Returns every UTC `day` from the first change to the last,
    with end-of-day values for `raw_records`, `artists`, `albums` and `total_ms`.
    """
    return timeline.daily_totals(
        read_table(spark, data_dir, "flat_tags"),
        read_table(spark, data_dir, "tag_changes"),
    )
