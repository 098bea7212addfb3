"""Streaming jobs that ingest scrape files and track the progress of a running scrape."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from tagcrate.operators.scraping import LENGTH_SOURCES, length_source
from tagcrate.schema import FLAT_SCHEMA
from tagcrate.sources.delimited import parse_records
from tagcrate.sources.stored import StoredTable, aggregating_merge
from tagcrate.streaming.base import StreamJob, TableJob


class ScrapeLoader(StreamJob):
    """Parses streamed scrape lines into typed records and appends them to a table exactly once."""

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"scrape_file string, {FLAT_SCHEMA}")
        return reader.parquet(f"{self.folder}/records")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = parse_records(stream).writeStream.format("parquet")
        return writer.option("path", f"{self.folder}/records")


class ScrapeProgress(TableJob):
    """Counts streamed tag reads by UTC hour and length source."""

    _COUNTS = ("reads", *LENGTH_SOURCES)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self._COUNTS)]
        )
        self._hours = StoredTable(
            spark, f"{folder}/hours", schema, aggregating_merge(self._summed)
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def _needed(self, stream: DataFrame) -> DataFrame:
        return stream.select("read_at", length_source().alias("source"))

    def _commit(self, batch: DataFrame, version: int) -> None:
        counts = batch.groupBy(
            window("read_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            count("*").alias("reads"),
            *(count_if(col("source") == name).alias(name) for name in LENGTH_SOURCES),
        )
        self._hours.commit(counts, version)

    @classmethod
    def _summed(cls, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in cls._COUNTS)
        )
