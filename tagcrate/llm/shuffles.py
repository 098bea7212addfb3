"""Helpers to avoid shuffles, handle skewed keys and clean up shuffle files in multi-step jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tagcrate.llm.texts import row_key
from tagcrate.plans.staging import materialize_with_metrics
from tagcrate.session import shuffle_partitions

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Keeps the broadcast hash table of row keys below 100 MB.
_MAX_BROADCAST_KEYS = 500_000


def select_row_keys(rows: DataFrame) -> DataFrame:
    """Select the `row_key` column for use as a join key when filtering documents.

    The keys are counted and, if few enough, broadcast to avoid shuffling the texts. Above the
    limit, the join shuffles the texts once.
    """
    keys, metrics = materialize_with_metrics(rows.select("row_key"), count=count("*"))
    return broadcast(keys) if metrics["count"] <= _MAX_BROADCAST_KEYS else keys


def drop_rejected_rows(
    docs: DataFrame, rejected: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Drop the rows of `docs` whose `row_key` is in `rejected`, preserving all columns.

    If `distinct` is set, also deduplicate rows with the same id and text.
    """
    keyed = docs.select(row_key(), struct("*").alias("row"))
    if distinct and not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(["row_key"])
    return keyed.join(select_row_keys(rejected), "row_key", "left_anti").select("row.*")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_col: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, using a salted join instead of a window to avoid skew.

    The salt is derived from `salt_col`, which should vary within a group. Aggregates are replicated
    only to the salts present in each group, so small groups do not fan out. Keys must not be null.
    """
    salt = pmod(xxhash64(salt_col), lit(shuffle_partitions(rows.sparkSession)))
    salted = rows.withColumn("_salt", salt)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"), *agg_exprs)
    salted_aggregates = groups.withColumn("_salt", explode("_salt"))
    return salted.join(salted_aggregates, [*keys, "_salt"]).drop("_salt")


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after materialized steps."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
