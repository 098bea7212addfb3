"""Incremental updates of a collection's stored tables and exports from the change log.

Updates are atomic and idempotent: each is a single commit, so an interruption leaves either the old
or the new state, and reapplying the same changes has no effect.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, lit, xxhash64

from tagcrate.operators.changes import apply_changes, latest_changes
from tagcrate.operators.nesting import flatten, prepare_for_export
from tagcrate.operators.star import Dimension, build_id_table
from tagcrate.plans.joins import lookup_join, needs_shuffle, salted_lookup_join
from tagcrate.plans.staging import hadoop_path, materialize, materialize_with_metrics
from tagcrate.schema import FLAT_SCHEMA
from tagcrate.session import shuffle_partitions
from tagcrate.sources import documents
from tagcrate.sources.stored import (
    StoredTable,
    appended,
    bucket_of,
    new_commit_path,
    finish_commit,
    list_commits,
)

_MAX_INT = 2**31 - 1


class StoredCollection:
    """The flat table with all changes merged so far.

    Tracks the latest scan time of each changed file and keeps tombstones for removed files, so
    changes can be merged in any order and across any number of runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"{FLAT_SCHEMA}, change_id bigint, scanned_at timestamp, removed boolean"
        )
        self._table = StoredTable(spark, folder, schema, self._merged)

    def create(self, flat_df: DataFrame) -> None:
        """Store the initial scrape that precedes all changes, unless one already exists."""
        self._table.create(flat_df)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert or delete the changed files, unless this `version` has already been merged."""
        self._table.commit(latest_changes(changes), version)

    def read(self) -> DataFrame:
        """Return the flat rows with `change_id` and `scanned_at` (null for initial scrape rows)."""
        return self._table.read().where("removed IS NOT TRUE").drop("removed")

    @staticmethod
    def _merged(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        baseline = snapshot.where("change_id IS NULL")
        unchanged = salted_lookup_join(
            baseline, changes.select("filename"), ["filename"], "left_anti"
        )
        all_changes = appended(snapshot.where("change_id IS NOT NULL"), changes)
        return unchanged.unionByName(latest_changes(all_changes))


class StoredIdTable:
    """An id table that is append-only, so ids referenced elsewhere stay valid."""

    def __init__(self, spark: SparkSession, folder: str, dimension: Dimension):
        self._dimension = dimension
        self._pair = [dimension.id_column, dimension.name_column]
        schema = f"{dimension.id_column} string, {dimension.name_column} string, added_by bigint"
        self._table = StoredTable(spark, folder, schema)

    def create(self, flat_df: DataFrame) -> None:
        """Store the (id, name) pairs of the initial scrape, unless the table already exists."""
        self._table.create(build_id_table(flat_df, self._dimension).dropna())

    def add(self, changes: DataFrame) -> None:
        """Insert new (id, name) pairs, setting `added_by` to the first change containing each."""
        incoming_pairs = (
            changes.where(~col("removed"))
            .groupBy(self._dimension.key(), self._dimension.column)
            .agg(F.min("change_id"))
            .toDF(*self._pair, "added_by")
            .dropna()
        )
        self._table.commit(incoming_pairs.join(self.read(), self._pair, "left_anti"))

    def read(self) -> DataFrame:
        """Return the id, name and `added_by` (null for pairs from the initial scrape)."""
        return self._table.read()


class StoredExport:
    """A JSON Lines export, partitioned into folders by artist hash bucket.

    A refresh reads and rewrites only the buckets that contain an affected artist. The current
    export consists of the latest folder of each bucket, and any JSON reader can load `folders`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        # Hashed index of each file's current and past locations, so finding its old entry needs no
        # document scan. Collisions only cause a redundant rebuild, as changes match on filename.
        schema = "file bigint, owner int, entry int"
        self._places = StoredTable(
            spark, f"{folder}/places", schema, key="file", rebalance=False
        )
        self._affected = StoredTable(spark, f"{folder}/affected", "artist string")

    def create(self, flat_df: DataFrame) -> None:
        """Write the initial export with one bucket per shuffle partition, unless it exists."""
        if not list_commits(self._spark, self._folder):
            buckets = shuffle_partitions(self._spark)
            songs = prepare_for_export(flat_df)
            self._write(documents.render_fragments(songs), range(buckets), buckets)
            self._places.create(_song_locations(songs, buckets))

    def folders(self) -> list[str]:
        """Return the latest folder of each bucket, in bucket order."""
        latest_paths = {}
        for commit in list_commits(self._spark, self._folder):
            file_system, pattern = hadoop_path(self._spark, f"{commit.path}/bucket=*")
            paths = (
                status.getPath().toString()
                for status in file_system.globStatus(pattern)
            )
            latest_paths |= {int(path.rpartition("=")[2]): path for path in paths}
        return [latest_paths[bucket] for bucket in range(len(latest_paths))]

    def read(self) -> DataFrame:
        """Read the current documents."""
        return documents.read_export(self._spark, *self.folders())

    def affected_artists(self) -> DataFrame:
        """Return the artists with songs added or removed since the initial export."""
        return self._affected.read().distinct()

    def refresh(self, changes: DataFrame) -> None:
        """Rebuild the documents of artists with added or removed songs.

        Their unaffected album entries, and the other lines in their buckets, are copied byte for
        byte. The export does not store scan times, so `changes` must include the latest change for
        each changed file.
        """
        folders = self.folders()
        buckets = len(folders)
        # No-op unless the location index is missing, e.g. after an interrupted `create`.
        self._places.create(_song_locations(flatten(self.read()), buckets))

        latest, change_metrics = materialize_with_metrics(
            latest_changes(changes), files=count("*")
        )
        upserts = prepare_for_export(latest.where(~col("removed")))
        new_locations = _song_locations(upserts, buckets)
        file_hashes = latest.select(_file_hash())
        locations = self._places.read_matching(
            file_hashes, key_count=change_metrics["files"]
        ).unionByName(new_locations)
        stale_locations, location_metrics = materialize_with_metrics(
            locations.drop("file").distinct(),
            buckets=collect_set(col("owner") % buckets),
        )
        if not (affected_buckets := sorted(location_metrics["buckets"])):
            return

        lines = documents.read_export_lines(
            self._spark, *(folders[bucket] for bucket in affected_buckets)
        )
        stale_songs, unchanged_fragments = self._taken_apart(
            lines, stale_locations, buckets
        )
        # Both tables are append-only, so a failure that leaves them ahead of the documents is safe.
        self._affected.commit(_find_affected_artists(stale_songs, latest))
        self._places.commit(new_locations)
        rebuilt = documents.render_fragments(
            prepare_for_export(apply_changes(stale_songs, latest))
        )
        self._write(rebuilt.unionByName(unchanged_fragments), affected_buckets, buckets)

    @staticmethod
    def _taken_apart(
        lines: DataFrame, locations: DataFrame, buckets: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the songs in entries at `locations`, and other entries and lines as fragments."""
        artist_flags = materialize(locations.select("owner").distinct()).withColumn(
            "touched", lit(True)
        )
        lines = lookup_join(
            lines.select("*", _artist_hash(buckets)), artist_flags, ["owner"]
        )
        stale_flags = locations.withColumn("stale", lit(True))

        def split_and_flag(lines: DataFrame) -> DataFrame:
            entries = documents.split_export_lines(lines, isnotnull("touched"))
            keyed = entries.select("*", _artist_hash(buckets), _entry_hash())
            return lookup_join(keyed, stale_flags, locations.columns).drop(
                *locations.columns
            )

        flagged = split_and_flag(lines.where("touched"))
        entries = documents.parse_export_entries(flagged, isnotnull("stale"))
        if not needs_shuffle(stale_flags):
            # Re-splitting the lines during the copy takes less I/O than materializing all entries.
            return materialize(flatten(entries)), split_and_flag(lines).where(
                "stale IS NULL"
            ).drop("stale")

        entries = materialize(entries)
        unchanged_entries = entries.where("text IS NOT NULL").drop("albums")
        unchanged_lines = lines.where("touched IS NULL").selectExpr(
            "artist", "line_text AS text"
        )
        return flatten(entries), unchanged_entries.unionByName(
            unchanged_lines, allowMissingColumns=True
        )

    def _write(
        self, fragments: DataFrame, affected_buckets: Iterable[int], buckets: int
    ) -> None:
        """Commit a new folder for each affected bucket, including buckets that are now empty."""
        bucketed = fragments.select("*", bucket_of("artist", buckets))
        writer = documents.fragment_writer(
            documents.assemble_fragments(bucketed, "bucket")
        )
        commits = list_commits(self._spark, self._folder)
        version = commits[-1].version + 1 if commits else 0
        path = new_commit_path(self._folder, version, is_snapshot=not commits)
        for bucket in affected_buckets:
            file_system, bucket_path = hadoop_path(
                self._spark, f"{path}/bucket={bucket}"
            )
            file_system.mkdirs(bucket_path)
        finish_commit(writer.partitionBy("bucket").mode("append"), path)


def _find_affected_artists(songs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return artists for whom the latest `changes` upsert a song or remove one of `songs`."""
    upsert_artists = materialize(
        changes.where(~col("removed")).select("artist").distinct()
    )
    other_songs = lookup_join(
        songs, upsert_artists, ["artist"], "left_anti", null_safe=True
    )
    other_songs = materialize(other_songs.select("artist", "filename"))
    removed_songs = salted_lookup_join(
        other_songs, changes.select("filename"), ["filename"], "inner"
    )
    return upsert_artists.unionByName(removed_songs.select("artist").distinct())


def _song_locations(songs: DataFrame, buckets: int) -> DataFrame:
    """Return each song's location in an export with the given number of buckets."""
    return songs.select(_file_hash(), _artist_hash(buckets), _entry_hash())


def _file_hash() -> Column:
    return xxhash64("filename").alias("file")


def _artist_hash(buckets: int) -> Column:
    """Hash the artist so that the result modulo `buckets` is the artist's bucket."""
    return bucket_of("artist", _MAX_INT // buckets * buckets).alias("owner")


def _entry_hash() -> Column:
    return F.hash("album", col("year").cast("int")).alias("entry")
