"""Machine learning jobs. Each saves its model in addition to returning a result."""

from pyspark.sql import DataFrame, SparkSession

from tagcrate.learning import clusters, genres, suspects, years
from tagcrate.plans.staging import materialize, new_staging_path, write_table
from tagcrate.sources.tables import read_table


def predict_missing_genre(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Predict a genre for each album that is missing one.

    Trains on the labelled albums in `flat_tags`, with a 3/16 holdout split. Writes the `model`,
    the `suggestions` and the holdout `accuracy` under `output`. Returns `artist`, `album`,
    `actual_genre` and `predicted_genre` for unlabelled and holdout albums.
    """
    output = output or new_staging_path(spark, "genre-model")
    predictions_df = genres.suggest_genres(
        read_table(spark, data_dir, "flat_tags"), f"{output}/model"
    )
    written_df = write_table(predictions_df, f"{output}/suggestions")
    genres.held_out_accuracy(written_df).write.json(f"{output}/accuracy")
    return written_df


def predict_missing_year(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Predict a release year for each album without a valid one.

    Trains on the albums in `flat_tags` that have a valid year, with a 3/16 holdout split. Writes
    the `model`, the `suggestions` and the holdout `error` under `output`. Returns `artist`,
    `album`, `actual_year` and `predicted_year` for unlabelled and holdout albums.
    """
    output = output or new_staging_path(spark, "year-model")
    predictions_df = years.suggest_years(
        read_table(spark, data_dir, "flat_tags"), f"{output}/model"
    )
    written_df = write_table(predictions_df, f"{output}/suggestions")
    years.held_out_error(written_df).write.json(f"{output}/error")
    return written_df


def cluster_artists(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Cluster artists into eight groups by genre distribution, for browsing.

    Writes the cluster centroids (mean share per genre) to `output`. Returns each `artist` in
    `flat_tags` with at least five genre-tagged `songs`, along with its 0-based `cluster`.
    """
    profiles_df = materialize(
        clusters.genre_profiles(read_table(spark, data_dir, "flat_tags"))
    )
    assignments_df = clusters.cluster_profiles(profiles_df)
    centroids_df = clusters.cluster_centres(profiles_df, assignments_df)
    centroids_df.write.parquet(output or new_staging_path(spark, "cluster-centres"))
    return assignments_df


def score_suspect_tags(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Rank files that pass validation but have anomalous tags.

    Writes baseline statistics for each genre in `flat_tags` to `output`. Returns the `filename` of
    each file that is an outlier for its genre or directory, or has a blank or placeholder tag,
    with its `score` (surprisal in bits), top contributing `reason` and 1-based `rank`.
    """
    flat_df = read_table(spark, data_dir, "flat_tags")
    baselines_df = write_table(
        suspects.compute_genre_baselines(flat_df),
        output or new_staging_path(spark, "genre-norms"),
    )
    return suspects.rank_anomalies(flat_df, baselines_df)
