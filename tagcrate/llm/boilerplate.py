"""Remove boilerplate lines shared by many sites, such as cookie notices and footers.

Lines are classified by distinct site count, not total frequency. Each task builds a HyperLogLog
sketch of the sites per line, so a line on a billion pages costs one small sketch per task. Exact
counts are computed only for estimates close to the threshold. No Python runs on the executors.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from tagcrate.llm.texts import digest, row_key
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize

# The relative standard error of a HyperLogLog sketch with m registers is this factor / sqrt(m).
_HLL_ERROR_FACTOR = 1.04
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 5, sketch_bits: int = 10
) -> DataFrame:
    """Remove lines found in at least `min_sites` sources from docs (`doc_id`, `text`, `source`).

    Texts are split on line feeds and lines are compared after trimming whitespace. Returns one row
    per input row, including duplicates: `doc_id`, the cleaned `text`, the original `n_lines`, and
    `n_removed`.

    Blank lines are always kept. A null source does not count as a site, but its documents are still
    cleaned. A null text stays null and has zero lines; an all-boilerplate text becomes empty. IDs
    may be null or non-unique, and texts may be any length. Empty input returns an empty result.
    """
    keyed_docs = docs.select(
        row_key(), "text", col("source").cast("string").alias("site")
    )
    lines = materialize(_hash_lines(keyed_docs))
    boilerplate = materialize(find_boilerplate_lines(lines, min_sites, sketch_bits))
    removed_positions = (
        lines.join(boilerplate, "line_hash", "left_semi")
        .groupBy("row_key")
        .agg(collect_set("pos").alias("removed"))
    )
    annotated_docs = lookup_join(
        keyed_docs.drop("site"), removed_positions, ["row_key"]
    ).withColumns(
        {"lines": split("text", "\n"), "removed": coalesce("removed", array())}
    )
    kept_positions = array_except(sequence(lit(0), array_size("lines") - 1), "removed")
    return annotated_docs.select(
        "row_key.doc_id",
        array_join(
            transform(kept_positions, lambda pos: get("lines", pos)), "\n"
        ).alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("bigint").alias("n_lines"),
        size("removed").cast("bigint").alias("n_removed"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line_hash` that has at least `min_sites` distinct `site` values.

    Each sketch has 2 ** `sketch_bits` registers. Lines whose estimate is within six standard errors
    of the threshold fall back to an exact count.
    """
    margin = (
        min_sites * _MARGIN_STD_ERRORS * _HLL_ERROR_FACTOR / math.sqrt(2**sketch_bits)
    )
    line_sites = lines.where(col("site").isNotNull()).select("line_hash", "site")
    # Hash the site names because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    estimates = line_sites.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("sites")
    )
    candidates = materialize(
        estimates.where(col("sites") >= math.floor(min_sites - margin))
    )

    is_above_margin = col("sites") > math.ceil(min_sites + margin)
    borderline = line_sites.join(
        candidates.where(~is_above_margin), "line_hash", "left_semi"
    )
    exact_counts = (
        borderline.distinct().groupBy("line_hash").agg(count("*").alias("sites"))
    )
    confirmed = exact_counts.where(col("sites") >= min_sites)
    return candidates.where(is_above_margin).unionByName(confirmed).select("line_hash")


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return each non-blank line's position and hash, dropping its text to avoid shuffling it."""
    lines = keyed_docs.select("row_key", "site", posexplode(split("text", "\n")))
    trimmed = btrim("col", lit(" \t\v\f\r"))
    return (
        lines.where(trimmed != "").withColumn("line_hash", digest(trimmed)).drop("col")
    )
