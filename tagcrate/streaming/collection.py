"""Streaming jobs that maintain materialized views of the collection from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tagcrate.functions.tags import has_album
from tagcrate.operators.changes import CHANGE_ORDER
from tagcrate.operators.upkeep import StoredCollection
from tagcrate.plans.groups import latest_per_key
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import temporary_table
from tagcrate.schema import ALBUM_KEY, FLAT_COLUMNS
from tagcrate.sources.stored import StoredTable, aggregating_merge
from tagcrate.streaming.base import TableJob

_ALBUM_KEY_SCHEMA = "artist string, album string"
_TOTALS_SCHEMA = "songs bigint, timed bigint, total_ms bigint"


class CurrentTags(TableJob):
    """Maintains each changed file's current tags. Late changes never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._files = StoredCollection(spark, f"{folder}/files")

    def read(self) -> DataFrame:
        return self._files.read()

    def _needed(self, stream: DataFrame) -> DataFrame:
        return stream.select(*FLAT_COLUMNS, "removed", *CHANGE_ORDER)

    def _commit(self, batch: DataFrame, version: int) -> None:
        self._files.merge(batch, version)


class AlbumTotals(TableJob):
    """Maintains each album's song count and duration, initialized from the static scrape `flat`.

    Each batch retracts its files' previous contributions and adds their current ones. It reads
    only the buckets of those files, and writes only the deltas and the per-file state.
    """

    _FILE = ("filename", *ALBUM_KEY, "length")
    _SUMS = ("songs", "timed", "total_ms")

    def __init__(self, spark: SparkSession, folder: str, flat: DataFrame):
        super().__init__(spark, folder)
        self._flat = flat
        self._scraped = StoredTable(
            spark,
            f"{folder}/scraped",
            f"filename string, {_ALBUM_KEY_SCHEMA}, {_TOTALS_SCHEMA}",
            key="filename",
        )
        self._files = StoredTable(
            spark,
            f"{folder}/files",
            f"filename string, {_ALBUM_KEY_SCHEMA}, length bigint, removed boolean, "
            "scanned_at timestamp, change_id bigint",
            aggregating_merge(self._deciding),
            key="filename",
        )
        self._totals = StoredTable(
            spark,
            f"{folder}/totals",
            f"{_ALBUM_KEY_SCHEMA}, {_TOTALS_SCHEMA}",
            aggregating_merge(
                lambda partials: self._summed(partials).where("songs > 0")
            ),
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # Pre-aggregate duplicate rows so that no filename becomes a hot key later.
        self._scraped.create(self._summed(self._counted(self._flat), "filename"))
        self._totals.create(self._summed(self._scraped.read()))
        return super().start(stream, every)

    def read(self) -> DataFrame:
        total_ms = when(col("timed") > 0, col("total_ms")).alias("total_ms")
        return self._totals.read().select(*ALBUM_KEY, "songs", total_ms)

    def _needed(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._FILE, "removed", *CHANGE_ORDER)

    def _commit(self, batch: DataFrame, version: int) -> None:
        with temporary_table(self._deciding(batch)) as updates:
            history = self._files.read_matching(updates, before=version)
            old_state = self._deciding(history).where("NOT removed")
            new_state = self._deciding(history.unionByName(updates)).where(
                "NOT removed"
            )
            # A file's scraped rows contribute to the totals until its first change.
            scraped = self._scraped.read_matching(updates)
            superseded = lookup_join(
                scraped, history.select("filename"), ["filename"], "left_anti"
            )
            retractions = self._counted(old_state).unionByName(superseded)
            negated = retractions.withColumns({name: -col(name) for name in self._SUMS})
            deltas = self._counted(new_state).unionByName(negated)
            self._totals.commit(self._summed(deltas), version)
            self._files.commit(updates, version)

    @staticmethod
    def _deciding(changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, ["filename"], CHANGE_ORDER)

    @staticmethod
    def _counted(df: DataFrame) -> DataFrame:
        """Return each row's contribution to its album totals. `timed` counts non-null lengths."""
        return df.where(has_album()).select(
            "filename",
            *ALBUM_KEY,
            lit(1).alias("songs"),
            isnotnull("length").cast("int").alias("timed"),
            col("length").alias("total_ms"),
        )

    @classmethod
    def _summed(cls, df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, *ALBUM_KEY).agg(
            *(F.sum(name).alias(name) for name in cls._SUMS)
        )


class NewAlbums(TableJob):
    """Tracks albums that appear in the change log but not in the static scrape `flat`.

    Files already counted for an album are stored to prevent double counting. Each batch reads
    only the buckets of its own artists and files.
    """

    def __init__(self, spark: SparkSession, folder: str, flat: DataFrame):
        super().__init__(spark, folder)
        self._flat = flat
        self._known = StoredTable(
            spark, f"{folder}/known", _ALBUM_KEY_SCHEMA, key="artist"
        )
        self._files = StoredTable(
            spark,
            f"{folder}/files",
            f"{_ALBUM_KEY_SCHEMA}, filename string",
            key="filename",
        )
        self._albums = StoredTable(
            spark,
            f"{folder}/albums",
            f"{_ALBUM_KEY_SCHEMA}, first_seen timestamp, files bigint, new_artist boolean",
            aggregating_merge(self._summed),
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        self._known.create(
            self._flat.select(*ALBUM_KEY).dropna(subset="artist").distinct()
        )
        return super().start(stream, every)

    def read(self) -> DataFrame:
        return self._albums.read()

    def _needed(self, stream: DataFrame) -> DataFrame:
        upserts = stream.where(~col("removed") & has_album())
        return upserts.select(*ALBUM_KEY, "filename", "scanned_at")

    def _commit(self, batch: DataFrame, version: int) -> None:
        file_key = [*ALBUM_KEY, "filename"]
        first_seen = batch.groupBy(*file_key).agg(
            F.min("scanned_at").alias("first_seen")
        )
        with temporary_table(first_seen) as staged, temporary_table(
            self._on_new_albums(staged)
        ) as new:
            already_counted = self._files.read_matching(new, before=version)
            files = new.join(
                already_counted.withColumn("files", lit(0)), file_key, "left"
            )
            files = files.fillna({"files": 1})
            self._albums.commit(self._summed(files), version)
            self._files.commit(files.where("files = 1").select(*file_key), version)

    def _on_new_albums(self, files: DataFrame) -> DataFrame:
        """Return the rows for new albums, setting `new_artist` if the artist is also new."""
        known_albums = self._known.read_matching(files)
        known_artists = known_albums.select(
            "artist", lit(False).alias("new_artist")
        ).distinct()
        unmatched = lookup_join(files, known_albums, ALBUM_KEY, "left_anti")
        return lookup_join(unmatched, known_artists, ["artist"]).fillna(
            {"new_artist": True}
        )

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return df.groupBy(*ALBUM_KEY).agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("files").alias("files"),
            bool_and("new_artist").alias("new_artist"),
        )
