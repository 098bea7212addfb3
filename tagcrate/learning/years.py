"""Predict an album's release year from the release years of its artist and genre.

The model is a table of median years per artist, per genre and for the whole collection. An album's
prediction is the inverse-variance weighted mean of its groups' medians, so an artist with a short
career gets a high weight and `Various Artists` gets almost none.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    median,
    percentile_approx,
    when,
)

from tagcrate.learning.holdout import is_training_example, labelled_albums
from tagcrate.plans.groups import coalesce_for_sketches
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.plans.staging import materialize, write_table
from tagcrate.schema import ALBUM_KEY

# Prior standard deviation in years for each kind of group, and the prior's pseudocount in albums.
_PRIOR_SPREAD = {"artist": 4.0, "genre": 12.0, "collection": 20.0}
_PRIOR_PSEUDOCOUNT = 2

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _explode_groups(albums: DataFrame) -> DataFrame:
    """Return one row per album and group (`kind`, `name`) that it belongs to."""
    with_groups = albums.select(
        "*", col("artist").alias("_artist"), lit("").alias("collection")
    )
    group_cols = [col("_artist").alias("artist"), "genre", "collection"]
    return with_groups.unpivot([*ALBUM_KEY, "year"], group_cols, "kind", "name").dropna(
        subset="name"
    )


def train(albums: DataFrame) -> DataFrame:
    """Fit each group's `median` year and `weight` on albums labelled with a `year`."""
    group_stats = (
        _explode_groups(coalesce_for_sketches(albums))
        .groupBy("kind", "name")
        .agg(
            count("*").alias("albums"),
            percentile_approx("year", [0.25, 0.5, 0.75], 1_000).alias("quartiles"),
        )
    )
    quartiles = col("quartiles")
    degrees_of_freedom = col("albums") - 1
    observed_std = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    prior_std = coalesce(*(when(col("kind") == k, v) for k, v in _PRIOR_SPREAD.items()))
    sum_of_squares = (
        degrees_of_freedom * observed_std**2 + _PRIOR_PSEUDOCOUNT * prior_std**2
    )
    weight = (degrees_of_freedom + _PRIOR_PSEUDOCOUNT) / sum_of_squares
    return group_stats.select(
        "kind", "name", quartiles[1].alias("median"), weight.alias("weight")
    )


def predict(model: DataFrame, albums: DataFrame) -> DataFrame:
    """Return each album's `predicted_year`, passing its `year` through as `actual_year`."""
    weighted_mean = F.sum(col("median") * col("weight")) / F.sum("weight")
    return (
        salted_lookup_join(_explode_groups(albums), model, ["kind", "name"])
        .groupBy(*ALBUM_KEY, col("year").alias("actual_year"))
        .agg(F.round(F.round(weighted_mean, 6)).cast("int").alias("predicted_year"))
    )


def suggest_years(flat: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model, then predict years for held-out and undated albums."""
    albums = materialize(labelled_albums(flat))
    model = write_table(train(albums.where(is_training_example("year"))), model_path)
    return predict(model, albums.where(~is_training_example("year")))


def held_out_error(suggestions: DataFrame) -> DataFrame:
    """Return one row with the held-out count and the median and mean absolute error in years."""
    abs_error = F.abs(col("predicted_year") - col("actual_year"))
    return suggestions.where(col("actual_year").isNotNull()).agg(
        count("*").alias("held_out"),
        median(abs_error).alias("median_error"),
        avg(abs_error).alias("mean_error"),
    )
