"""Readers for a data folder's input tables, each a `<table>.parquet` file or folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagcrate.schema import TABLE_SCHEMAS, document_schema

# Approximate micro-batch size when processing a backlog, to limit the work lost on interruption.
BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_artist_docs(
    spark: SparkSession, data_dir: str, *song_fields: str
) -> DataFrame:
    """Read `artist_docs` with only `song_fields`, as Spark cannot prune doubly nested arrays."""
    schema = document_schema(song_fields=song_fields)
    return spark.read.schema(schema).parquet(f"{data_dir}/artist_docs.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and newly arriving files. The table must already exist."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # File streams require a directory or glob; the braces make a glob that also matches one file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(pattern)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
