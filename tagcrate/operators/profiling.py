"""Profile the flat columns with exact statistics and sketch-based estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tagcrate.functions.paths import root_of
from tagcrate.functions.tags import has_album
from tagcrate.functions.text import is_blank
from tagcrate.plans.groups import coalesce_for_sketches
from tagcrate.schema import ALBUM_KEY, FLAT_COLUMNS, NUMBER_TYPES, TEXT_TAGS

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14
_SKETCHES = ("artists", "albums", "files")

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def column_profile(flat: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and min/max for every flat column in a single scan.

    For text columns, the min and max are string lengths.
    """

    def build_cell(name: str) -> Column:
        text, number = (None, col(name)) if name in NUMBER_TYPES else (col(name), None)
        return struct(
            lit(name).alias("column_name"),
            lit(text).cast("string").alias("text"),
            lit(number).cast("bigint").alias("number"),
        )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    unpivoted = flat.select(inline(array(*map(build_cell, FLAT_COLUMNS))))
    counts = unpivoted.groupBy("column_name", "text", "number").count()
    # Placeholder rows with a null count ensure every column is reported, even for an empty table.
    names = explode(lit(list(FLAT_COLUMNS))).alias("column_name")
    counts = counts.unionByName(
        flat.sparkSession.range(1).select(names), allowMissingColumns=True
    )
    value_or_length = coalesce("number", length("text"))
    return counts.groupBy("column_name").agg(
        count_rows_where(value_or_length.isNull()).alias("null_rows"),
        count_rows_where(is_blank("text")).alias("blank_rows"),
        count(value_or_length).alias("distinct_values"),
        F.min(value_or_length).alias("smallest"),
        F.max(value_or_length).alias("largest"),
    )


def root_summaries(flat: DataFrame) -> DataFrame:
    """Return each root's row count and HyperLogLog sketches of its artists, albums and files.

    Summaries from different scrapes can be unioned and passed to `estimate_stats`.
    """
    # Hash the values first, because sketches ignore empty strings.
    hashes = (
        when(col("artist").isNotNull(), xxhash64("artist")),
        when(has_album(), xxhash64(*ALBUM_KEY)),
        xxhash64("filename"),
    )
    by_root = coalesce_for_sketches(flat).groupBy(root_of("filename").alias("root"))
    return by_root.agg(
        count("*").alias("raw_records"),
        *(
            hll_sketch_agg(c, _SKETCH_BITS).alias(name)
            for name, c in zip(_SKETCHES, hashes)
        ),
    )


def estimate_stats(summaries: DataFrame) -> DataFrame:
    """Estimate counts per root from `root_summaries`, plus a grand total row with a null root."""
    totals = {
        "raw_records": F.sum("raw_records"),
        **{name: hll_sketch_estimate(hll_union_agg(name)) for name in _SKETCHES},
    }
    counts = [coalesce(total, lit(0)).alias(name) for name, total in totals.items()]
    per_root = summaries.groupBy("root").agg(*counts)
    return per_root.unionByName(summaries.agg(*counts), allowMissingColumns=True)


def length_quantiles(
    flat: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate song length percentiles per genre, with rank error up to 0.05 percentage points."""
    fractions = [percent / 100 for percent in percents]
    genre_stats = (
        coalesce_for_sketches(flat.where(col("length").isNotNull()))
        .groupBy("genre")
        .agg(
            count("*").alias("songs"),
            percentile_approx("length", fractions, _QUANTILE_ACCURACY).alias("length"),
        )
        .withColumn("percent", lit(list(percents)))
    )
    quantiles = genre_stats.select(
        "genre", "songs", inline(arrays_zip("percent", "length"))
    )
    return quantiles.select("genre", "percent", "songs", "length")


def frequent_values(
    flat: DataFrame, tags: Sequence[str] = TEXT_TAGS, inverse_support: int = 1_000
) -> DataFrame:
    """Return text tag values found in at least 1 / `inverse_support` of rows, with row counts.

    The first pass finds candidates using a fixed number of counters per tag, with no false
    negatives. The second counts the candidates exactly. Neither pass shuffles the infrequent
    values, which are the vast majority.
    """
    freq_items = (
        coalesce_for_sketches(flat)
        .freqItems(list(tags), support=0.5 / inverse_support)
        .toDF(*tags)
    )
    candidates = freq_items.unpivot([], list(tags), "tag", "values").select(
        "tag", explode("values").alias("value"), lit(True).alias("is_candidate")
    )
    # The broadcast and the window both hold at most 2 * inverse_support rows per tag.
    counts = (
        flat.unpivot([], list(tags), "tag", "value")
        .join(broadcast(candidates), ["tag", "value"], "left")
        .groupBy("tag", when(col("is_candidate"), col("value")).alias("value"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("all_rows", F.sum("estimated_rows").over(Window.partitionBy("tag")))
    )
    is_frequent = col("estimated_rows") * inverse_support >= col("all_rows")
    return counts.where(col("value").isNotNull() & is_frequent).drop("all_rows")
