"""Streaming jobs that detect rule violations, sessions and file moves in scanner events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_micros, when

from tagcrate.operators.moves import MOVE_TOLERANCE_US, is_relocation, match_removals
from tagcrate.operators.rules import RuleSet
from tagcrate.operators.scan_sessions import merge_sessions, build_partial_sessions
from tagcrate.operators.validation import TAG_RULES
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import temporary_table
from tagcrate.sources.stored import StoredTable, aggregating_merge
from tagcrate.streaming.base import TableJob


def _batch_range_filter(batch: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a filter on the batch's value range plus `margin`, so Parquet can skip older data."""
    low, high = batch.agg(F.min(column) - margin, F.max(column) + margin).first()
    return col(column).between(lit(low), lit(high))


def _exclude_stored_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows whose `change_id` is not already stored."""
    stored_ids = stored.select("change_id").where(
        _batch_range_filter(incoming, "change_id")
    )
    return incoming.join(stored_ids, "change_id", "left_anti")


class RuleAlerts(TableJob):
    """Appends one alert per change and violated rule, deduplicating redelivered changes."""

    def __init__(self, spark: SparkSession, folder: str, rules: RuleSet = TAG_RULES):
        super().__init__(spark, folder)
        self._rules = rules
        schema = "change_id bigint, rule string, filename string, scanned_at timestamp"
        self._alerts = StoredTable(spark, f"{folder}/alerts", schema)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _needed(self, stream: DataFrame) -> DataFrame:
        upserts = stream.where("NOT removed")
        return self._rules.violations(
            upserts, "change_id", "filename", "scanned_at"
        ).drop("value")

    def _commit(self, batch: DataFrame, version: int) -> None:
        with temporary_table(batch.distinct()) as alerts:
            self._alerts.commit(
                _exclude_stored_changes(self._alerts.read(before=version), alerts),
                version,
            )


class ScanSessions(TableJob):
    """Maintains each scanner's sessions. A late change may extend a session or merge two."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counted = StoredTable(spark, f"{folder}/counted", "change_id bigint")
        self._sessions = StoredTable(
            spark,
            f"{folder}/sessions",
            "scanner_id bigint, started_at timestamp, ended_at timestamp, "
            "changes bigint, removals bigint, late_changes bigint",
            aggregating_merge(merge_sessions),
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _needed(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "change_id", "scanner_id", "scanned_at", "logged_at", "removed"
        )

    def _commit(self, batch: DataFrame, version: int) -> None:
        with temporary_table(batch.distinct()) as changes:
            new_changes = _exclude_stored_changes(
                self._counted.read(before=version), changes
            )
            self._sessions.commit(build_partial_sessions(new_changes), version)
            self._counted.commit(new_changes.select("change_id"), version)


class MoveClassifier(TableJob):
    """Classifies file relocations as moves or copies.

    A copy is reclassified as a move when the removal of its source file arrives. Each batch is
    matched together with the stored moves and removals for the same filenames and time range.
    """

    _MOVE = ("change_id", "moved_from", "filename", "scanned_us")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Store epoch microseconds, because Spark writes no data-skipping statistics for timestamps.
        removal_schema = "change_id bigint, filename string, scanned_us bigint"
        self._removals = StoredTable(spark, f"{folder}/removals", removal_schema)
        self._verdicts = StoredTable(
            spark,
            f"{folder}/verdicts",
            f"{removal_schema}, moved_from string, removal_id bigint, verdict string",
            aggregating_merge(self._decided),
        )

    def read(self) -> DataFrame:
        verdicts = self._verdicts.read()
        return verdicts.select(
            "change_id", "moved_from", "filename", "removal_id", "verdict"
        )

    def _needed(self, stream: DataFrame) -> DataFrame:
        changes = stream.withColumn("scanned_us", unix_micros("scanned_at"))
        return changes.where(col("removed") | is_relocation()).select(
            "removed", *self._MOVE
        )

    def _commit(self, batch: DataFrame, version: int) -> None:
        with temporary_table(batch.distinct()) as changes:
            moves = changes.where("NOT removed").select(*self._MOVE)
            removals = changes.where("removed").drop("removed", "moved_from")
            time_filter = _batch_range_filter(changes, "scanned_us", MOVE_TOLERANCE_US)
            stored_moves = self._verdicts.read_unmerged(before=version).where(
                time_filter
            )
            stored_removals = self._removals.read(before=version).where(time_filter)

            removed_paths = removals.select(
                col("filename").alias("moved_from")
            ).distinct()
            source_paths = moves.select(col("moved_from").alias("filename")).distinct()
            affected_moves = lookup_join(
                stored_moves, removed_paths, ["moved_from"], "left_semi"
            )
            source_removals = lookup_join(
                stored_removals, source_paths, ["filename"], "left_semi"
            )
            matched = match_removals(
                moves.union(affected_moves.select(*self._MOVE)),
                removals.unionByName(source_removals),
            )
            self._verdicts.commit(self._decided(matched), version)
            self._removals.commit(
                removals.join(stored_removals, "change_id", "left_anti"), version
            )

    @classmethod
    def _decided(cls, matches: DataFrame) -> DataFrame:
        moves = matches.groupBy(*cls._MOVE).agg(F.min("removal_id").alias("removal_id"))
        return moves.withColumn(
            "verdict", when(isnull("removal_id"), "copy").otherwise("move")
        )
