"""Anomaly ranking for files that pass validation but are outliers in the collection.

Each signal measures a tag's surprisal in bits against a genre, folder or collection-wide baseline.
A file's score is the sum of its signals, and its reason is the strongest signal. Most files trigger
no signals and are filtered out before the shuffle by filename.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    percentile_approx,
    struct,
    when,
)

from tagcrate.functions.paths import folder_of
from tagcrate.functions.text import is_blank
from tagcrate.operators.profiling import frequent_values
from tagcrate.operators.repair import FOLDER_TAGS, find_folder_conflicts
from tagcrate.operators.validation import TAG_RULES
from tagcrate.plans.groups import coalesce_for_sketches, top_by
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.plans.ordering import number_rows
from tagcrate.plans.staging import materialize
from tagcrate.schema import TEXT_TAGS

_MAX_BITS = 10.0
_BLANK_BITS = 6.0

# Rule violations are encoded as an extra signal, so validation and scoring share a single pass.
_BROKEN_RULE = "broken_rule"

# Genres with fewer songs are flagged as rare and have too few samples for numeric outlier detection.
_MIN_GENRE_SONGS = 20

# A title is treated as a placeholder if it occurs in more than this many files and in at least one
# in every `_PLACEHOLDER_ONE_IN` files.
_MAX_PLAUSIBLE_COPIES = 16
_PLACEHOLDER_ONE_IN = 2_000

# Values more than this many interquartile ranges (IQRs) from the genre median are outliers. Under a
# Laplace distribution, each additional IQR adds two bits of surprisal.
_IQR_THRESHOLD = 2.5
_BITS_PER_IQR = 2


@dataclass(frozen=True)
class _NumericFeature:
    """A numeric tag scaled to a roughly symmetric distribution, with a minimum IQR on that scale."""

    tag: str
    scaled: str
    least_spread: float

    def quartiles(self) -> Column:
        percentiles = percentile_approx(expr(self.scaled), [0.25, 0.5, 0.75], 1_000)
        return percentiles.alias(f"usual_{self.tag}")

    def bits(self) -> Column:
        q1, median, q3 = (col(f"usual_{self.tag}")[index] for index in range(3))
        iqr = greatest(q3 - q1, lit(self.least_spread))
        return _BITS_PER_IQR * (
            F.abs(expr(self.scaled) - median) / iqr - _IQR_THRESHOLD
        )


_NUMERIC_FEATURES = (
    _NumericFeature("length", "ln(if(length < 1, 1, length))", least_spread=0.3),
    _NumericFeature("year", "double(year)", least_spread=10.0),
    _NumericFeature("track", "ln(track)", least_spread=1.0),
)


def compute_genre_baselines(flat: DataFrame) -> DataFrame:
    """Compute per-genre song counts and feature quartiles from rows that pass validation."""
    valid_rows = coalesce_for_sketches(flat.where(~TAG_RULES.any_broken()))
    return valid_rows.groupBy("genre").agg(
        count("*").alias("genre_songs"),
        *(feature.quartiles() for feature in _NUMERIC_FEATURES),
    )


def rank_anomalies(
    flat: DataFrame, baselines: DataFrame, min_score: float = 2.0
) -> DataFrame:
    """Rank files with no violations and a score of at least `min_score` bits, highest first."""
    lookups = {
        "genre": baselines,
        "title": _find_placeholder_titles(flat),
        "folder": _folder_majorities(flat),
    }
    enriched = with_folder = flat.withColumn("folder", folder_of("filename"))
    for join_key, lookup in lookups.items():
        enriched = salted_lookup_join(
            enriched, lookup, [join_key], keys_like=with_folder
        )
    signals = {
        **_genre_outlier_signals(),
        **_folder_mismatch_signals(),
        **_missing_value_signals(),
        _BROKEN_RULE: when(TAG_RULES.any_broken(), _MAX_BITS),
    }
    signal_rows = enriched.withColumns(signals).unpivot(
        "filename", list(signals), "reason", "bits"
    )
    anomalies = (
        signal_rows.where("bits > 0")
        .groupBy("filename", "reason")
        .agg(least(F.max("bits"), lit(_MAX_BITS)).alias("bits"))
        .groupBy("filename")
        .agg(
            F.round(F.sum("bits"), 3).alias("score"),
            top_by("reason", "bits").alias("reason"),
            bool_or(col("reason") == _BROKEN_RULE).alias("fails"),
        )
        .where((col("score") >= min_score) & ~col("fails"))
        .drop("fails")
    )
    return number_rows(anomalies, "rank", desc("score"), "filename")


def _find_placeholder_titles(flat: DataFrame) -> DataFrame:
    """Return high-frequency titles such as `Track 01`, with their counts as `copies`."""
    frequent_titles = frequent_values(flat, ["title"], _PLACEHOLDER_ONE_IN)
    return materialize(
        frequent_titles.select("value", "estimated_rows").toDF("title", "copies")
    )


def _folder_majorities(flat: DataFrame) -> DataFrame:
    """Map each folder's conflicting tags to their `top_value` and mismatch surprisal in `bits`."""
    surprisal = log2(1 + col("top_rows") / col("other_rows")).alias("bits")
    by_tag = map_from_entries(
        collect_list(struct("tag", struct("top_value", surprisal)))
    )
    return materialize(
        find_folder_conflicts(flat).groupBy("folder").agg(by_tag.alias("majority"))
    )


def _genre_outlier_signals() -> dict[str, Column]:
    """Build signals for rare genres and for numeric outliers in genres with enough songs."""
    genre_songs = col("genre_songs")
    signals = {"rare_genre": log2(_MIN_GENRE_SONGS / genre_songs)}
    for feature in _NUMERIC_FEATURES:
        signals[f"unusual_{feature.tag}"] = when(
            genre_songs >= _MIN_GENRE_SONGS, feature.bits()
        )
    return signals


def _folder_mismatch_signals() -> dict[str, Column]:
    """Build signals for tags that differ from the folder majority; larger majorities score higher."""
    signals = {}
    for tag in FOLDER_TAGS:
        majority = col("majority")[tag]
        is_mismatch = col(tag).cast("string") != majority["top_value"]
        signals[f"{tag}_unlike_folder"] = when(is_mismatch, majority["bits"])
    return signals


def _missing_value_signals() -> dict[str, Column]:
    """Build signals for blank tags and placeholder titles."""
    signals = {f"blank_{tag}": when(is_blank(tag), _BLANK_BITS) for tag in TEXT_TAGS}
    return signals | {"placeholder_title": log2(col("copies") / _MAX_PLAUSIBLE_COPIES)}
