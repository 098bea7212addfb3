"""Sample labelled documents for model training and tune thresholds on the full labelled set."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize

# Raw scores are clipped to this magnitude and binned in steps of 1/16 to bound the histogram size.
_MAX_SCORE = 256
_STEPS = 16

# A broadcast hash table of this many IDs stays below 100 MB.
_MAX_BROADCAST_IDS = 1_000_000


def usable_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one binary `label` per `doc_id` in `docs`, dropping IDs whose 0/1 labels conflict."""
    binary_labels = labels.select("doc_id", "label").where(col("label").isin(0, 1))
    unanimous_label = (
        when(F.min("label") == F.max("label"), F.min("label"))
        .cast("int")
        .alias("label")
    )
    deduplicated = binary_labels.groupBy("doc_id").agg(unanimous_label).dropna()
    return materialize(deduplicated.join(docs.select("doc_id").distinct(), "doc_id"))


def sample_labels(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Sample up to `rows_per_class` usable labels per class, deterministically by ID hash."""
    sort_keys = xxhash64("doc_id"), "doc_id"
    negatives, positives = (
        labels.where(col("label") == label).orderBy(*sort_keys).limit(rows_per_class)
        for label in (0, 1)
    )
    return negatives.union(positives)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a bounded sample by `doc_id`, taking the minimum if an ID has several."""
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def measure_labelled(docs: DataFrame, labels: DataFrame, measure: Column) -> DataFrame:
    """Materialize the `label` and `measure` of every labelled row without shuffling text.

    Small label tables are broadcast, so `measure` is evaluated only on labelled documents.
    Otherwise it is evaluated on all documents before the join, and only its values are shuffled.
    """
    texts = docs.select("doc_id", "text")
    if labels.count() <= _MAX_BROADCAST_IDS:
        return materialize(
            texts.join(broadcast(labels), "doc_id").select("label", measure)
        )
    measurements = texts.select("doc_id", measure)
    return materialize(
        lookup_join(measurements, labels, ["doc_id"], "inner").drop("doc_id")
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class Cuts:
    """Candidate thresholds midway between labelled scores, with cumulative counts per label."""

    thresholds: np.ndarray
    zeros_below: np.ndarray
    ones_below: np.ndarray

    @classmethod
    def of(cls, scored_docs: DataFrame, score_col: str) -> "Cuts | None":
        """Build from a per-`label` histogram of non-null scores; return None if a class is absent."""
        labelled = scored_docs.select("label", score_col).dropna()
        clipped = greatest(least(score_col, lit(_MAX_SCORE)), lit(-_MAX_SCORE))
        histogram = labelled.groupBy(F.round(clipped * _STEPS) / _STEPS).agg(
            count_if(col("label") == 0), count_if(col("label") == 1)
        )
        bins, negatives, positives = (
            np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        )
        if not (negatives.any() and positives.any()):
            return None
        midpoints = (bins[:-1] + bins[1:]) / 2
        thresholds = np.r_[bins[0] - 1, midpoints, bins[-1] + 1]
        return cls(
            thresholds, np.r_[0, negatives.cumsum()], np.r_[0, positives.cumsum()]
        )

    def at_share_of_zeros(self) -> float:
        """Return the threshold at the score quantile matching the fraction of rows labelled 0."""
        total_below = self.zeros_below + self.ones_below
        return float(
            self.thresholds[np.abs(total_below - self.zeros_below[-1]).argmin()]
        )

    def with_fewest_errors(self) -> float:
        """Return the threshold that minimizes misclassifications, taking the highest on ties."""
        errors = self.ones_below + self.zeros_below[-1] - self.zeros_below
        return float(self.thresholds[errors == errors.min()][-1])
