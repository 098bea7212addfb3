"""K-means clustering of artists by genre distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from tagcrate.plans.joins import lookup_join, salted_lookup_join
from tagcrate.plans.ordering import number_rows
from tagcrate.plans.staging import materialize


def genre_profiles(flat: DataFrame, min_songs: int = 5) -> DataFrame:
    """Return the `share` of `songs` per `genre` for each artist with at least `min_songs` songs."""
    counts = flat.dropna(subset=["artist", "genre"]).groupBy("artist", "genre").count()
    artist_totals = counts.groupBy("artist").agg(F.sum("count").alias("songs"))
    profiles = lookup_join(
        counts, artist_totals.where(col("songs") >= min_songs), ["artist"], "inner"
    )
    share = (col("count") / col("songs")).alias("share")
    return profiles.select("artist", "songs", "genre", share)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign a `cluster` to each artist in `genre_profiles`, running k-means to convergence.

    Each genre is a separate feature, so a centroid takes eight bytes per distinct genre.
    """
    genre_index = number_rows(profiles.select("genre").distinct(), "axis", "genre")
    num_genres = genre_index.count()
    if not num_genres:
        return profiles.select("artist", "songs", lit(0).alias("cluster"))
    vectors = materialize(
        _build_feature_vectors(profiles, materialize(genre_index), num_genres)
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-9, predictionCol="cluster"
    )
    return k_means.fit(vectors).transform(vectors).select("artist", "songs", "cluster")


def _build_feature_vectors(
    profiles: DataFrame, genre_index: DataFrame, size: int
) -> DataFrame:
    """Return one row per artist, with the genre profile as a sparse `features` vector."""
    entry = struct((col("axis") - 1).alias("axis"), "share")
    return (
        salted_lookup_join(profiles, genre_index, ["genre"], "inner")
        .groupBy("artist", "songs")
        .agg(sort_array(collect_list(entry)).alias("shares"))
        .withColumn(
            "features", _sparse_vector(size, col("shares.axis"), col("shares.share"))
        )
        .drop("shares")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def cluster_centres(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each cluster's number of `artists` and the mean `share` of each genre present in it."""
    clustered = lookup_join(
        profiles, assignments.select("artist", "cluster"), ["artist"], "inner"
    )
    totals = clustered.groupBy("cluster", "genre").agg(F.sum("share").alias("share"))
    sizes = assignments.groupBy("cluster").agg(count("*").alias("artists"))
    return lookup_join(totals, sizes, ["cluster"]).withColumn(
        "share", col("share") / col("artists")
    )
