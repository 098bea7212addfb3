"""Quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's *strength* is a weighted sum of its features, and the log odds that one document is
preferred to another equal the difference in their strengths. Features describe text structure
rather than vocabulary, so the model is language-agnostic. They are computed on the executors, and
the small weight vector is fitted on the driver from a bounded number of pairs.
"""

import math
import operator
import string
from collections.abc import Callable

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tagcrate.llm.labels import (
    Cuts,
    sigmoid,
    measure_labelled,
    sample_labels,
    usable_labels,
    with_texts,
)
from tagcrate.llm.texts import map_texts, row_key
from tagcrate.sources.tables import local_table

QUALITY_THRESHOLD = 0.3

# ASCII character classes. Non-ASCII bytes are treated as lowercase letters, and all remaining
# characters, mostly symbols, form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_LONG_WORD_LENGTH = 16

_RIDGE = 1e-6
_NEWTON_STEPS = 30
_PAIRS_PER_DOCUMENT = 4


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    keep_from: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `row_key`, the `score` from `fit_quality` and a `keep` flag for each row.

    Null, empty and blank texts are not kept. Texts are never truncated, and identical texts get
    the same score. Ids may be null or duplicated. Empty input returns an empty result.
    """
    score = fit_quality(docs, labels, rows_per_class, keep_from)
    scored = docs.select("doc_id", row_key(), score.alias("score"))
    return scored.withColumn("keep", col("score") >= keep_from)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    keep_from: float = QUALITY_THRESHOLD,
) -> Column:
    """Train on documents (`doc_id`, `text`) and labels (`doc_id`, `label`), where 1 means good.

    The ranking model is fitted on at most `rows_per_class` documents per class. The threshold is
    the strength quantile, over all labelled documents, equal to the fraction of negative labels.
    Returns an expression that scores the `text` of any DataFrame from 0 to 1, calibrated so that
    the threshold maps to `keep_from`.

    Null, empty and blank texts score 0. Null and conflicting labels are ignored. If either class
    is missing, every non-blank text scores 1.
    """
    labels = usable_labels(docs, labels)
    pairs = _pairs_from_labels(sample_labels(labels, rows_per_class))
    strength = fit_strength(docs, pairs, _PAIRS_PER_DOCUMENT * rows_per_class)
    if thresholds := Cuts.of(
        measure_labelled(docs, labels, strength.alias("strength")), "strength"
    ):
        score = sigmoid(
            strength
            - thresholds.at_share_of_zeros()
            + math.log(keep_from / (1 - keep_from))
        )
    else:
        score = when(strength.isNotNull(), 1.0)
    return coalesce(score, lit(0.0))


def rank_documents(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 16_000
) -> DataFrame:
    """Return `doc_id`, `row_key` and the `strength` from `fit_strength` for each document."""
    return docs.select(
        "doc_id", row_key(), fit_strength(docs, pairs, max_pairs).alias("strength")
    )


def fit_strength(docs: DataFrame, pairs: DataFrame, max_pairs: int) -> Column:
    """Fit the model and return an expression for the strength of `text`, null if it has no words.

    `pairs` holds preferences as `winner` and `loser` document ids. At most `max_pairs` are used.
    """
    valid_pairs = pairs.select("winner", "loser").dropna()
    sampled_pairs = valid_pairs.orderBy(
        xxhash64("winner", "loser"), "winner", "loser"
    ).take(max_pairs)
    ids = local_table(
        docs.sparkSession,
        {(doc_id,) for pair in sampled_pairs for doc_id in pair},
        "doc_id bigint",
    )
    sample = (
        with_texts(ids, docs)
        .select("doc_id", map_texts(_make_feature_extractor, "array<double>"))
        .toArrow()
    )
    sample = sample.drop_null()
    features = dict(zip(sample[0].to_pylist(), sample[1].to_numpy()))
    differences = [
        features[a] - features[b]
        for a, b in sampled_pairs
        if a in features and b in features
    ]
    weights = fit_weights(np.array(differences)) if differences else 0.0

    def make_scorer() -> Callable[[bytes], float | None]:
        extract_features = _make_feature_extractor()
        return lambda text: (
            None
            if (vector := extract_features(text)) is None
            else (vector * weights).sum()
        )

    return map_texts(make_scorer, "double")


def fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean logistic loss of winner-minus-loser feature rows using Newton's method."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE * weights - error_probs @ differences / num_pairs
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(num_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _pairs_from_labels(sample: DataFrame) -> DataFrame:
    """Pair each sampled document with several of the other class, with the positive as `winner`."""
    rows = sorted(sample.collect())
    negatives, positives = (
        [doc_id for doc_id, label in rows if label == target] for target in (0, 1)
    )
    num_pairs = (
        _PAIRS_PER_DOCUMENT * max(len(negatives), len(positives))
        if negatives and positives
        else 0
    )
    rng = np.random.default_rng(0)
    id_columns = (
        rng.permutation(np.resize(ids, num_pairs)).tolist()
        for ids in (positives, negatives)
    )
    return local_table(
        sample.sparkSession, zip(*id_columns), "winner bigint, loser bigint"
    )


def _make_feature_extractor() -> Callable[[bytes], np.ndarray | None]:
    """Build a function that returns a text's feature vector, or None if it has no words.

    The features are the relative frequencies of character-class bigrams and word lengths, three
    repetition measures, and the inverse word count. A square-root transform gives rare patterns
    more weight.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    ascii_classes = {
        ord(character): class_id
        for class_id, group in enumerate(_CHAR_CLASSES)
        for character in group
    }
    class_table = bytes(
        0 if code > 127 else ascii_classes.get(code, len(_CHAR_CLASSES))
        for code in range(256)
    )

    def extract_features(text: bytes) -> np.ndarray | None:
        words = text.split()
        if not words:
            return None
        classes = np.frombuffer((b"\n" + text).translate(class_table), np.uint8)
        bigram_counts = np.bincount(
            classes[:-1] * _CHAR_CLASS_COUNT + classes[1:],
            minlength=_CHAR_CLASS_COUNT**2,
        )
        lengths = np.minimum(
            np.fromiter(map(len, words), int, len(words)), _LONG_WORD_LENGTH
        )
        text_stats = (
            sum(map(operator.eq, words, words[1:])) / len(words),
            len(set(words)) / len(words),
            min(1, len(compressor.compress(text)) / len(text)),
            1 / len(words),
        )
        length_freqs = np.bincount(lengths - 1, minlength=_LONG_WORD_LENGTH) / len(
            words
        )
        return np.sqrt(
            np.concatenate([bigram_counts / len(text), length_freqs, text_stats])
        )

    return extract_features
