"""Staging tables in the cluster's shared directory.

Writing a table truncates lineage, survives executor loss and gives Spark size statistics for
choosing between a broadcast join and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from tagcrate.session import is_single_process

SHARED_FOLDER_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagcrate-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_staging_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/tagcrate/{name}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a path that must not exist yet, and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Like `write_table`, but partition the output by `partition_column` in a single pass."""
    rows.write.partitionBy(partition_column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_scratch(spark: SparkSession, writer: DataFrameWriter) -> str:
    """Write to a new directory that is deleted on application exit, and return its path."""
    path = new_staging_path(spark, "scratch")
    writer.save(path)
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.deleteOnExit(jvm_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read it back, so they are computed only once."""
    spark = rows.sparkSession
    path = write_scratch(spark, rows.write.format("parquet"))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows until the context exits, so micro-batches do not accumulate files."""
    path = new_staging_path(rows.sparkSession, "scratch")
    table = write_table(rows, path)
    try:
        yield table
    finally:
        file_system, jvm_path = hadoop_path(rows.sparkSession, path)
        file_system.delete(jvm_path, True)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the rows with an `Observation` whose metrics are available after the write.

    Write the result without another shuffle, or a retried stage would be counted twice.
    """
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_columns), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and collect aggregate metrics during the write."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def repartition_for_compute(
    rows: DataFrame, unique_column: str, num_partitions: int
) -> DataFrame:
    """Repartition into `num_partitions` partitions, with a minimum of one per core.

    Use this for work that is expensive relative to its input size, since Spark sizes tasks by bytes.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_partitions, num_cores), unique_column)


def run_concurrently(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run `action` on a few items, one thread each, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, which unlike a table preserves partitioning and order."""
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
