"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch commits.

Rows can arrive arbitrarily late and must not be dropped, so watermarks cannot be used to evict
state. Unbounded state is therefore kept in stored tables rather than on the executors.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share a folder. Reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), or as `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class TableJob(StreamJob):
    """A streaming job that commits each micro-batch to stored tables.

    The batch ID determines the commit version, and a batch reads tables as they were before that
    version. Retries are thus idempotent: they get the same result and commit only what is missing.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self._needed(stream).writeStream
        # Version 0 is reserved for the initial snapshot, written before the stream starts.
        return writer.foreachBatch(
            lambda batch, batch_id: self._commit(batch, batch_id + 1)
        )

    @abstractmethod
    def _needed(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns for `_commit`, whose own filters are not pushed down."""

    @abstractmethod
    def _commit(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""
