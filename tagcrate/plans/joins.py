"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tagcrate.plans.groups import hot_group_predicate, key_hash
from tagcrate.plans.staging import materialize
from tagcrate.session import shuffle_partitions

# Only the largest keys are salted. Any other key has under 1% of the rows and is left to Spark.
_MAX_SALTED_KEYS = 100

_TILE_ROWS = 500
_MAX_TILES = 4_096


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` with few rows per key.

    Spark broadcasts a small lookup table; otherwise AQE splits skewed partitions at runtime. AQE
    can only do so if neither of the join's shuffles is shared with an adjacent aggregation or
    join. Adding a hash of the key to the join condition guarantees this.
    """
    right_keys = [f"_their_{name}" for name in on]
    conditions = [key_hash(on) == key_hash(right_keys)]
    for left, right in zip(map(col, on), map(col, right_keys)):
        conditions.append(left.eqNullSafe(right) if null_safe else left == right)
    return df.join(
        lookup_df.withColumnsRenamed(dict(zip(on, right_keys))), conditions, how
    ).drop(*right_keys)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a salted `lookup_join` on stored data whose hot keys may have many duplicate rows.

    Spark detects skew by compressed size, so it misses skew caused by duplicates. Unless one side
    can be broadcast, hot keys are detected up front, from `keys_like` if given as a cheaper
    alternative to scanning `df`. Their rows are salted by input partition, and the matching lookup
    rows are replicated for each salt value.
    """
    keys_like = df if keys_like is None else keys_like
    can_broadcast = _fits_broadcast(lookup_df) or _fits_broadcast(keys_like)
    is_hot = (
        None if can_broadcast else hot_group_predicate(keys_like, on, _MAX_SALTED_KEYS)
    )
    if is_hot is None:
        return lookup_join(df, lookup_df, on, how, null_safe=null_safe)

    num_salts = when(is_hot, shuffle_partitions(df.sparkSession)).otherwise(1)
    # Unlike a random salt, the partition id is stable across task retries.
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(
        salted, replicated, [*on, "_salt"], how, null_safe=null_safe
    ).drop("_salt")


def reusable_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a `salted_lookup_join` whose result will be read multiple times.

    The result is materialized only if the join requires a shuffle. Recomputing a broadcast join is
    cheaper than writing a copy of the rows.
    """
    joined = salted_lookup_join(df, lookup_df, on)
    return joined if _fits_broadcast(lookup_df) else materialize(joined)


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether a lookup join against `df` requires a shuffle."""
    return not _fits_broadcast(df)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, on: str, key_rows: str
) -> DataFrame:
    """Inner join on a key that may have many rows on both sides.

    Such keys produce large output from small input, so Spark does not detect them as skewed. Each
    key's rows in `left_df` are hashed into tiles, and its rows in `right_df` are replicated to
    every tile. `key_rows` names a column holding the key's size, which sets the tile count and
    must be the same on both sides.
    """
    num_tiles = least(ceil(col(key_rows) / _TILE_ROWS), lit(_MAX_TILES))
    tiled = left_df.withColumn("_tile", pmod(xxhash64(*left_df.columns), num_tiles))
    replicated = right_df.withColumn("_tile", explode(sequence(lit(0), num_tiles - 1)))
    joined = tiled.join(replicated.drop(key_rows).hint("merge"), [on, "_tile"])
    return joined.drop("_tile", key_rows)
