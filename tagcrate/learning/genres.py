"""Album genre prediction from artist, title words, song lengths and release year.

The naive Bayes model is stored as a table of weights per feature and genre. Its size grows with the
collection's artists and vocabulary, so training uses aggregations and inference uses joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    isnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
)

from tagcrate.functions.tags import has_album, valid_year
from tagcrate.learning.holdout import is_training_example, labelled_albums
from tagcrate.plans.groups import top_by
from tagcrate.plans.joins import lookup_join, salted_lookup_join
from tagcrate.plans.staging import materialize, write_table
from tagcrate.schema import ALBUM_KEY

# Pseudo-counts, in albums, that smooth each feature towards the genre prior. Artists need less
# smoothing because one album is strong evidence for an artist but weak evidence for a word.
_ARTIST_SMOOTHING = 0.5
_SMOOTHING = 20.0

# Prune genres below this share of a feature's albums, leaving at most 50 genres per feature.
_MIN_SHARE = 0.02

# Most words co-occur with most genres by chance. Keep a word-genre pair only if its count exceeds
# the expected count by this many standard deviations.
_WORD_Z_THRESHOLD = 3

_LENGTH_RANGE_MS = (10_000, 3_600_000)
_LOG_LENGTH_STEP = 0.125
_YEAR_STEP = 8
_FEATURE_KEY = ("kind", "feature")

# Maximum album size, in songs, for collecting all of its titles into a single row.
_GATHERED_SONGS = 10_000


def album_features(flat: DataFrame, albums: DataFrame) -> DataFrame:
    """Return `albums` with distinct `words` and other features (`traits`), none derived from genre.

    Each album has one row, to avoid storing and shuffling its key for every word. Only very large
    albums have an additional row per word.
    """
    songs = flat.where(has_album())
    size_flags = songs.groupBy(*ALBUM_KEY).agg(
        (count("*") > _GATHERED_SONGS).alias("is_large")
    )
    large_keys = materialize(size_flags.where("is_large"))

    is_small = isnull("is_large")
    by_album = salted_lookup_join(songs, large_keys, ALBUM_KEY).groupBy(*ALBUM_KEY)
    aggregated = by_album.agg(
        bool_and(is_small).alias("is_small"),
        collect_set(when(is_small, col("title"))).alias("titles"),
        avg(when(col("length").between(*_LENGTH_RANGE_MS), log("length"))).alias(
            "log_length"
        ),
        avg(valid_year()).alias("year"),
    )
    words = when(col("is_small"), array_distinct(_extract_words("titles"))).otherwise(
        array()
    )
    metadata_features = array(
        _feature("artist", col("artist")),
        _feature("length", floor(col("log_length") / _LOG_LENGTH_STEP)),
        _feature("era", floor(col("year") / _YEAR_STEP)),
    )
    album_rows = aggregated.select(
        *ALBUM_KEY, words.alias("words"), metadata_features.alias("traits")
    )

    large_albums = materialize(albums.join(large_keys, list(ALBUM_KEY), "left_semi"))
    word_rows = (
        salted_lookup_join(
            songs.select(*ALBUM_KEY, "title"), large_albums, ALBUM_KEY, "inner"
        )
        .select(*albums.columns, explode(_extract_words("title")).alias("word"))
        .distinct()
        .select(*albums.columns, array("word").alias("words"), array().alias("traits"))
    )
    return album_rows.join(albums, list(ALBUM_KEY)).unionByName(word_rows)


def _extract_words(title_column: str) -> Column:
    """Tokenise the album name and `title_column` (a string or an array) into lower-case words."""
    text = lower(concat_ws(" ", title_column, "album"))
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _feature(kind: str, value: Column) -> Column:
    return struct(lit(kind).alias("kind"), value.cast("string").alias("feature"))


def _explode_features(features: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `album_features` into one row per (`kind`, `feature`) pair, with `keep_columns`."""
    pairs = concat(transform("words", lambda word: _feature("word", word)), "traits")
    return features.select(*keep_columns, inline(pairs)).dropna(subset="feature")


def train(albums: DataFrame, features: DataFrame) -> DataFrame:
    """Train on labelled albums and return a `weight` for each informative feature-genre pair."""
    num_albums = albums.agg(count("*")).scalar()
    genre_counts = albums.groupBy("genre").count()
    priors = genre_counts.select("genre", (col("count") / num_albums).alias("prior"))
    counts = materialize(
        _explode_features(features, "genre").groupBy(*_FEATURE_KEY, "genre").count()
    )
    totals = counts.groupBy(*_FEATURE_KEY).agg(F.sum("count").alias("seen"))
    counts = lookup_join(counts, totals, _FEATURE_KEY).where(
        col("count") >= col("seen") * _MIN_SHARE
    )

    smoothing = when(col("kind") == "artist", _ARTIST_SMOOTHING).otherwise(_SMOOTHING)
    posterior = (col("count") + smoothing * col("prior")) / (col("seen") + smoothing)
    weight = log(posterior / col("prior")).alias("weight")
    selected = lookup_join(counts, priors, ["genre"]).where(
        (col("kind") != "word") | _is_significant()
    )
    return selected.select(*_FEATURE_KEY, "genre", "prior", weight).where("weight > 0")


def _is_significant() -> Column:
    """Check whether a feature-genre `count`, minus one, significantly exceeds the expected count."""
    expected = col("seen") * col("prior")
    return col("count") - 1 > expected + _WORD_Z_THRESHOLD * sqrt(expected)


def predict(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return the `predicted_genre` for each album with at least one feature in the model."""

    def join_weights(condition: Column) -> DataFrame:
        exploded = _explode_features(features, *ALBUM_KEY).where(condition)
        return salted_lookup_join(
            exploded, materialize(model.where(condition)), _FEATURE_KEY, "inner"
        )

    # Artists dominate the model, while words dominate the feature rows. Joining them separately
    # avoids shuffling the words as long as their subset of the model can be broadcast.
    is_artist = col("kind") == "artist"
    scores = (
        join_weights(is_artist)
        .unionByName(join_weights(~is_artist))
        .groupBy(*ALBUM_KEY, "genre")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(F.round(log(F.max("prior")) + F.sum("weight"), 9).alias("score"))
    )
    return scores.groupBy(*ALBUM_KEY).agg(
        top_by("genre", "score").alias("predicted_genre")
    )


def suggest_genres(flat: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model, then predict genres for holdout and unlabelled albums."""
    albums = materialize(labelled_albums(flat).select(*ALBUM_KEY, "genre"))
    features = materialize(album_features(flat, albums))
    is_training = is_training_example("genre")
    training_albums = albums.where(is_training)
    inference_albums = albums.where(~is_training)
    model = write_table(train(training_albums, features.where(is_training)), model_path)

    predictions = predict(model, features.where(~is_training))
    fallback_genre = (
        training_albums.groupBy("genre").count().agg(top_by("genre", "count")).scalar()
    )
    return inference_albums.join(predictions, list(ALBUM_KEY), "left").select(
        *ALBUM_KEY,
        col("genre").alias("actual_genre"),
        coalesce("predicted_genre", fallback_genre).alias("predicted_genre"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of holdout albums and the prediction accuracy on them."""
    is_correct = col("actual_genre").eqNullSafe(col("predicted_genre"))
    return predictions.where(col("actual_genre").isNotNull()).agg(
        count("*").alias("held_out"), avg(is_correct.cast("int")).alias("accuracy")
    )
