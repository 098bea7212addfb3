"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed byte n-grams. Each language is clustered so
that its different scripts, registers and very short texts get separate centroids.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    percentile,
    row_number,
    xxhash64,
)

from tagcrate.llm.texts import byte_ngrams, map_texts, extract_words, mix64, text_bytes
from tagcrate.plans.staging import materialize
from tagcrate.sources.tables import local_table

UNDETERMINED = "und"

_GRAM_WIDTHS = (2, 3, 4)
_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_CLUSTERING_STEPS = 10

# Limits the broadcast size: every task needs all centroids, at 128 KB each.
_MAX_CENTROIDS = 2_048


def identify_languages(
    docs: DataFrame,
    centroids: int = 4,
    rows_per_language: int = 1_000,
    reject_quantile: float = 0.01,
) -> DataFrame:
    """Predict the language of each document (`doc_id`, `text`), training on rows with a `lang`.

    Document frequencies are computed over all labelled texts. Each language's `centroids` are
    fitted on at most `rows_per_language` distinct texts. Returns one row per input row with
    `doc_id`, the nearest language `lang_pred`, the cosine similarity `score`, and `rejected`. A
    text is rejected if it scores below the `reject_quantile` of that language's correct predictions.

    Null texts and texts without letters are predicted as `und`, score 0 and are rejected. The same
    applies to every text if there are no labels. Ties are broken by language name. Texts are never
    truncated. Ids may be null or duplicated. Empty input returns an empty result.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    training = labelled.select(col("lang").cast("string"), text_bytes().alias("text"))
    sample = _sample_per_language(
        training, rows_per_language, _MAX_CENTROIDS // centroids
    )
    idf = _compute_idf(training)

    def fit_language(group: pa.Table) -> pa.Table:
        lang_centroids = _fit_centroids(
            sorted(group["text"].to_pylist()), idf, centroids
        )
        return pa.table(
            {"lang": group["lang"][:1], "centroids": [lang_centroids.tobytes()]}
        )

    fitted = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit_language, "lang string, centroids binary")
        .collect()
    )
    centroid_langs = [lang for lang, _ in fitted for _ in range(centroids)]
    matrix = np.frombuffer(b"".join(blob for _, blob in fitted), np.float32).reshape(
        -1, _BUCKETS
    )
    broadcast_centroids = docs.sparkSession.sparkContext.broadcast(matrix.T.copy())

    def make_predictor() -> Callable[[bytes], tuple[str, float]]:
        return lambda text: _predict_language(
            text, idf, broadcast_centroids.value, centroid_langs
        )

    nearest = map_texts(make_predictor, "lang_pred string, score double").alias(
        "nearest"
    )
    predictions = materialize(
        docs.select("doc_id", "lang", nearest).select("doc_id", "lang", "nearest.*")
    )
    return _with_rejections(predictions, reject_quantile)


def _sample_per_language(
    training: DataFrame, rows_per_language: int, max_languages: int
) -> DataFrame:
    """Sample each language's distinct texts by lowest hash, pre-filtering to reduce the shuffle."""
    lang_counts = (
        training.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: ask for fewer centroids"
        )
    fractions = [
        (lang, 1.5 * rows_per_language / num_texts) for lang, num_texts in lang_counts
    ]
    fractions_df = local_table(
        training.sparkSession, fractions, "lang string, share double"
    )
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    candidates = (
        training.join(broadcast(fractions_df), "lang")
        .where(uniform_hash <= col("share"))
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
    return candidates.withColumn("place", rank).where(col("place") <= rows_per_language)


def _compute_idf(training: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hash bucket."""
    partial_counts = training.select("text").mapInArrow(
        _count_document_frequencies, "bucket long, documents long"
    )
    totals = partial_counts.groupBy("bucket").sum("documents").toArrow()
    doc_counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), _BUCKETS + 1)
    return 1 + np.log((1 + doc_counts[_BUCKETS]) / (1 + doc_counts[:_BUCKETS]))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per bucket. An extra final bucket holds the document total."""
    doc_counts = np.zeros(_BUCKETS + 1, np.int64)
    for batch in batches:
        doc_counts[_BUCKETS] += len(batch)
        for text in batch["text"]:
            doc_counts[_gram_buckets(text.as_py())] += 1
    nonzero_buckets = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"bucket": nonzero_buckets, "documents": doc_counts[nonzero_buckets]}
    )


def _gram_buckets(text: bytes) -> np.ndarray:
    padded = b" %s " % b" ".join(extract_words(text))
    ngrams = np.concatenate([byte_ngrams(padded, width) for width in _GRAM_WIDTHS])
    return (mix64(ngrams) >> 64 - _BUCKET_BITS).astype(np.int32)


def _tfidf_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse, L2-normalised TF-IDF vector as (buckets, weights)."""
    buckets, counts = np.unique(_gram_buckets(text), return_counts=True)
    weights = (1 + np.log(counts)) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


def _fit_centroids(
    texts: list[bytes], idf: np.ndarray, num_centroids: int
) -> np.ndarray:
    """Run spherical k-means, initialised from text-length quantiles. Unused centroids are zero."""
    vectors = [_tfidf_vector(text, idf) for text in sorted(texts, key=len)]
    assignments = [i * num_centroids // len(vectors) for i in range(len(vectors))]
    for _ in range(_CLUSTERING_STEPS):
        sums = np.zeros((num_centroids, _BUCKETS))
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[cluster, buckets] += weights
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1)
        new_assignments = [
            np.argmax(centroids[:, buckets] @ weights) for buckets, weights in vectors
        ]
        if new_assignments == assignments:
            break
        assignments = new_assignments
    return centroids.astype(np.float32)


def _predict_language(
    text: bytes,
    idf: np.ndarray,
    centroids_by_bucket: np.ndarray,
    centroid_langs: list[str],
) -> tuple[str, float]:
    if not centroid_langs or not any(map(str.isalpha, text.decode(errors="replace"))):
        return UNDETERMINED, 0.0
    buckets, weights = _tfidf_vector(text, idf)
    similarities = weights @ centroids_by_bucket.take(buckets, axis=0)
    return centroid_langs[similarities.argmax()], min(1.0, similarities.max())


def _with_rejections(predictions: DataFrame, reject_quantile: float) -> DataFrame:
    # Rounding limits the exact percentile's aggregation state to about 1,000 values. The result
    # has one row per trained language, so it is small enough to broadcast.
    threshold = percentile(floor(col("score") * 1_000) / 1_000, reject_quantile).alias(
        "lowest"
    )
    correct = predictions.where(col("lang").cast("string") == col("lang_pred"))
    thresholds = correct.groupBy("lang_pred").agg(threshold)
    is_accepted = coalesce(
        (col("score") > 0) & (col("score") >= col("lowest")), lit(False)
    )
    with_thresholds = predictions.join(broadcast(thresholds), "lang_pred", "left")
    return with_thresholds.select(
        "doc_id", "lang_pred", "score", (~is_accepted).alias("rejected")
    )
