"""Tests for the ML models: holdout quality, label leakage and empty training data."""

import json
from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, octet_length, size, when

from tagcrate.jobs import learning as jobs
from tagcrate.learning import clusters, genres, suspects, years
from tagcrate.sources.tables import read_table
from tests.helpers import (
    collect_multiset,
    make_flat_df,
    generate_songs,
    measure_io_bytes,
    collect_rows,
    run_sql,
    make_song,
    read_output_lines,
)


def album_labels(data_dir: str, label: str) -> pd.DataFrame:
    """Compute each album's most frequent `label` and its holdout flag using DuckDB."""
    query = f"""
        SELECT artist, album, first(label ORDER BY label IS NULL, n DESC, label) AS label,
               md5(artist || album) < '3' AS held_out
        FROM (SELECT artist, album, {label} AS label, count(*) AS n FROM flat_tags GROUP BY ALL)
        WHERE artist || album IS NOT NULL GROUP BY artist, album"""
    return (
        run_sql(query, data_dir).to_pandas().set_index(["artist", "album"]).sort_index()
    )


def split(
    labels: pd.DataFrame, predictions_df, label_col: str
) -> tuple[pd.Series, pd.DataFrame]:
    """Verify which albums were scored, then return the training labels and holdout predictions."""
    predictions_pdf = (
        predictions_df.toPandas().set_index(["artist", "album"]).sort_index()
    )
    needs_prediction = labels.held_out | labels.label.isna()
    pd.testing.assert_series_equal(
        predictions_pdf[label_col], labels.label[needs_prediction], check_names=False
    )
    return labels.label[~needs_prediction], predictions_pdf.dropna(subset=label_col)


def test_genre_model_outperforms_majority_class_baseline(spark, sample_dir, tmp_path):
    predictions_df = jobs.predict_missing_genre(spark, sample_dir, str(tmp_path))
    train_labels, holdout = split(
        album_labels(sample_dir, "genre"), predictions_df, "actual_genre"
    )
    accuracy = (holdout.predicted_genre == holdout.actual_genre).mean()

    assert accuracy > (holdout.actual_genre == train_labels.mode()[0]).mean() + 0.4
    assert {
        genre for (genre,) in collect_rows(predictions_df.select("predicted_genre"))
    } <= set(train_labels)
    (metrics,) = map(json.loads, read_output_lines(tmp_path / "accuracy"))
    assert metrics == {"held_out": len(holdout), "accuracy": pytest.approx(accuracy)}


def test_year_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    predictions_df = jobs.predict_missing_year(spark, sample_dir, str(tmp_path))
    labels = album_labels(
        sample_dir, "CASE WHEN year BETWEEN 1920 AND 10000 THEN year END"
    )
    train_labels, holdout = split(labels, predictions_df, "actual_year")
    median_error = (holdout.predicted_year - holdout.actual_year).abs().median()

    assert (
        median_error
        <= 0.4 * (holdout.actual_year - train_labels.median()).abs().median()
    )
    assert (
        predictions_df.where("predicted_year BETWEEN 1920 AND 10000").count()
        == predictions_df.count()
    )
    (metrics,) = map(json.loads, read_output_lines(tmp_path / "error"))
    assert (metrics["held_out"], metrics["median_error"]) == (
        len(holdout),
        median_error,
    )


@pytest.mark.parametrize(
    ("suggest", "label", "other"),
    [(genres.suggest_genres, "genre", "Polka"), (years.suggest_years, "year", 1925)],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, suggest, label, other
):
    songs_df = read_table(spark, odd_dir, "flat_tags")
    is_holdout = F.md5(concat("artist", "album")) < "3"
    relabelled_df = songs_df.withColumn(
        label, when(is_holdout, other).otherwise(col(label))
    )
    before, after = (
        collect_multiset(suggest(df, f"{tmp_path}/{name}").drop(f"actual_{label}"))
        for name, df in {"before": songs_df, "after": relabelled_df}.items()
    )
    assert before == after


@pytest.mark.parametrize("suggest", [genres.suggest_genres, years.suggest_years])
def test_prediction_is_null_without_training_labels(tmp_path, suggest):
    predictions_df = suggest(
        make_flat_df(make_song(genre=None, year=7)), f"{tmp_path}/model"
    )
    assert collect_rows(predictions_df) == [("Artist", "Album", None, None)]


def test_album_with_unseen_features_falls_back_to_most_frequent_genre(tmp_path):
    assert md5(b"ArtistAlbum").hexdigest() >= "3"
    unseen_song = make_song(
        artist="X", album="Y", title=None, genre=None, year=None, length=None
    )
    predictions_df = genres.suggest_genres(
        make_flat_df(make_song(), unseen_song), f"{tmp_path}/model"
    )
    assert collect_rows(predictions_df) == [("X", "Y", None, "Rock")]


def test_genre_model_io_is_less_than_twice_total_title_bytes(configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    songs_df = generate_songs(60_000)
    io_bytes = measure_io_bytes(
        lambda: genres.suggest_genres(songs_df, f"{tmp_path}/model").collect()
    )
    assert 0 < io_bytes < 2 * songs_df.agg(F.sum(octet_length("title"))).first()[0]


def test_per_word_training_for_large_albums_matches_per_album_training(
    spark, monkeypatch, tmp_path
):
    def train_and_collect(model_path: str) -> tuple:
        return collect_multiset(
            genres.suggest_genres(songs_df, model_path)
        ), collect_multiset(spark.read.parquet(model_path))

    title_with_genre = concat_ws(" ", "title", "genre")
    songs_df = (
        generate_songs(4_000)
        .where("track <= pmod(hash(album), 20)")
        .withColumn("title", title_with_genre)
    )
    expected = train_and_collect(f"{tmp_path}/gathered")
    monkeypatch.setattr(genres, "_GATHERED_SONGS", 8)
    assert train_and_collect(f"{tmp_path}/by_word") == expected

    large_album_df = make_flat_df(*(make_song(title=f"Title {n}") for n in range(9)))
    features_df = genres.album_features(
        large_album_df, make_flat_df(make_song()).select("artist", "album", "genre")
    )
    assert collect_multiset(features_df.select(size("words"))) == {(0,): 1, (1,): 11}


def test_clusters_are_compact_and_centroids_equal_mean_profiles(
    spark, sample_dir, tmp_path
):
    assignments = jobs.cluster_artists(spark, sample_dir, f"{tmp_path}/out").toPandas()
    songs_pdf = (
        read_table(spark, sample_dir, "flat_tags").select("artist", "genre").toPandas()
    )
    counts = pd.crosstab(songs_pdf.artist, songs_pdf.genre)
    counts = counts[counts.sum(axis=1) >= 5]
    assignments = assignments.set_index("artist").sort_index()
    assert assignments.songs.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.cluster) <= set(range(8))

    profiles = counts.div(assignments.songs, axis=0)
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments.cluster)
    ]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for centroid in spark.read.parquet(f"{tmp_path}/out").collect():
        assert centroid.share == pytest.approx(
            centroids.loc[centroid.cluster, centroid.genre]
        )


def test_assigns_artists_to_nearest_centroid_with_high_genre_cardinality():
    rng = np.random.default_rng(0)
    artist_genres = np.column_stack(
        [rng.integers(12, size=400), rng.integers(1_500, size=(400, 4))]
    )
    songs = [
        make_song(artist=f"{n}{suffix}", genre=str(g))
        for suffix in "ab"
        for n in range(400)
        for g in artist_genres[n]
    ]
    assignments_df = clusters.cluster_profiles(
        clusters.genre_profiles(make_flat_df(*songs))
    )
    cluster_by_artist = dict(collect_rows(assignments_df.drop("songs")))
    cluster_ids = np.array([cluster_by_artist[f"{n}a"] for n in range(400)])
    assert cluster_ids.tolist() == [cluster_by_artist[f"{n}b"] for n in range(400)]

    profiles = np.array(
        [np.bincount(genre_ids, minlength=1_500) / 5 for genre_ids in artist_genres]
    )
    assert profiles.any(axis=0).sum() > 512
    distances = {
        c: ((profiles - profiles[cluster_ids == c].mean(axis=0)) ** 2).sum(axis=1)
        for c in set(cluster_ids)
    }
    min_distances = np.min(list(distances.values()), axis=0)
    assert [distances[c][n] for n, c in enumerate(cluster_ids)] == pytest.approx(
        min_distances
    )


def test_injected_anomalies_are_ranked_with_reason(spark, sample_dir):
    def make_test_song(name: str, **overrides) -> dict:
        defaults = {
            "genre": "Gravel Rock",
            "year": 1990,
            "length": 200_000,
            "title": name,
        }
        return make_song(**defaults | overrides, filename=f"/planted/{name}")

    anomalies = {
        "unusual_length": {"length": 40},
        "unusual_track": {"track": 999},
        "year_unlike_folder": {"year": 1991},
        "artist_unlike_folder": {"artist": "Artsit"},
        "blank_title": {"title": " "},
    }
    songs_df = read_table(spark, sample_dir, "flat_tags").union(
        make_flat_df(
            *(make_test_song(f"fine {n}", track=n) for n in range(1, 13)),
            *(make_test_song(reason, **tags) for reason, tags in anomalies.items()),
            make_test_song("breaks a rule", length=40, track=0),
        )
    )
    ranked = suspects.rank_anomalies(
        songs_df, suspects.compute_genre_baselines(songs_df)
    ).collect()
    actual = {
        row.filename: row.reason
        for row in ranked
        if row.filename.startswith("/planted/")
    }

    assert actual == {f"/planted/{reason}": reason for reason in anomalies}
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert len(ranked) < 0.1 * songs_df.count()


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_missing_genre,
        jobs.predict_missing_year,
        jobs.cluster_artists,
        jobs.score_suspect_tags,
    ],
)
def test_jobs_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, job):
    assert job(spark, odd_dir).collect()
    assert not job(spark, empty_dir).collect()
