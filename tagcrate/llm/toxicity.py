"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves.

Abuse is often a few words in otherwise ordinary prose. The default dictionary trainer fills both
dictionaries with that prose, so random differences between them mask the signal. Each dictionary
is instead built from the segments that are far more frequent in its class than in the other.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log, when

from tagcrate.llm.labels import (
    Cuts,
    sigmoid,
    measure_labelled,
    sample_labels,
    usable_labels,
    with_texts,
)
from tagcrate.llm.shingles import shingle_set
from tagcrate.llm.texts import (
    byte_ngrams,
    iter_blocks,
    map_texts,
    extract_words,
    row_key,
    text_bytes,
)
from tagcrate.plans.staging import materialize, materialize_with_metrics

TOXICITY_THRESHOLD = 0.5

# The segment length equals the compressor's minimum match length, so there are no partial matches.
# Padding words with spaces lets segments capture word boundaries.
_SEGMENT_BYTES = 7
_PADDED_WORD = b"   %s "
_MAX_SEGMENTS = 8_192
_MIN_LIFT = 16
_MIN_LOG_LIKELIHOOD = 12

# Each word in a window ends with a unique delimiter byte, so matches cannot span words. The
# repeated prefix makes every window compressible, since a window stored uncompressed shows no gain.
# The compressor does not search the last eight bytes.
_WINDOW_WORDS = 30
_WORD_SLOTS = b"".join(_PADDED_WORD + bytes([n + 1]) for n in range(_WINDOW_WORDS))
_WINDOW_TEMPLATE = b"=" * 32 + _WORD_SLOTS + b"12345678"

# A passage is this many consecutive windows. Long texts have many, so the maximum gain is penalized.
_PASSAGE_WINDOWS = 8
_PASSAGE_PENALTY = 8

# Evidence is measured in bytes. One discriminative word gains about five.
_BYTES_PER_LOG_ODDS = 2


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 3_000
) -> DataFrame:
    """Return `doc_id`, `row_key`, `score` (see `fit_toxicity`) and a `toxic` flag for each row.

    Null, empty or blank text is not toxic. Long texts are scored in full, and identical texts get
    the same score. Ids may be null or duplicated. Empty input returns an empty result.
    """
    score = fit_toxicity(docs, labels, rows_per_class)
    scored = docs.select("doc_id", row_key(), score.alias("score"))
    return scored.withColumn("toxic", col("score") >= TOXICITY_THRESHOLD)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 3_000
) -> Column:
    """Fit a scorer on documents (`doc_id`, `text`) and labels (`doc_id`, `label`; 1 is toxic).

    Dictionaries are trained on at most `rows_per_class` documents per label. A document's evidence
    is its gain above a per-window baseline, either overall or in its most toxic passage. The
    baseline and decision threshold are calibrated on all labelled documents. Returns an expression
    that scores any `text` column from 0 to 1, with the decision threshold at `TOXICITY_THRESHOLD`.

    Text that is null, empty or has no words scores 0. Null and conflicting labels are ignored. If
    either class is missing, every score is 0.
    """
    labels = usable_labels(docs, labels)
    nontoxic_dict, toxic_dict = train_dictionaries(
        with_texts(sample_labels(labels, rows_per_class), docs)
    )

    def make_summarizer() -> Callable[[bytes], tuple[int, int, int] | None]:
        compute_gains = make_gain_scorer(nontoxic_dict, toxic_dict)
        return lambda text: _summarize_gains(compute_gains(text))

    summary = map_texts(
        make_summarizer, "windows bigint, gain bigint, passage_gain bigint"
    )
    labelled = measure_labelled(docs, labels, summary.alias("summary"))
    baseline_gain = _compute_baseline_gain(
        labelled.select("label", "summary.*").dropna()
    )
    scored = labelled.withColumn(
        "evidence", _evidence_score(col("summary"), baseline_gain)
    )
    if thresholds := Cuts.of(scored, "evidence"):
        margin = (
            _evidence_score(summary, baseline_gain) - thresholds.with_fewest_errors()
        )
        return coalesce(sigmoid(margin / _BYTES_PER_LOG_ODDS), lit(0.0))
    return lit(0.0)


def train_dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Build the non-toxic and toxic dictionaries, at most 72 KB each, from (`text`, `label`).

    Near-duplicates are counted once. Otherwise every rare word in a heavily duplicated text would
    look discriminative.
    """
    dedup_key = map_texts(
        lambda: lambda text: shingle_set(text)[:1], "array<bigint>"
    ).alias("family")
    texts = sample.select("label", text_bytes().alias("text"), dedup_key)
    deduped = (
        texts.groupBy("label", "family").agg(F.min("text").alias("text")).drop("family")
    )
    partial_counts = materialize(deduped).mapInArrow(
        _count_segments, "segment long, label long, n long"
    )
    class_sums = (
        F.sum(when(col("label") == label, col("n")).otherwise(0)) for label in (0, 1)
    )
    counts, totals = materialize_with_metrics(
        partial_counts.groupBy("segment")
        .agg(*class_sums)
        .toDF("segment", "ordinary", "toxic"),
        ordinary=F.sum("ordinary"),
        toxic=F.sum("toxic"),
    )
    if not all(totals.values()):
        return b"", b""
    toxic_prior = totals["toxic"] / sum(totals.values())
    return (
        _select_discriminative_segments(counts, "ordinary", "toxic", 1 - toxic_prior),
        _select_discriminative_segments(counts, "toxic", "ordinary", toxic_prior),
    )


def make_gain_scorer(
    nontoxic_dict: bytes, toxic_dict: bytes
) -> Callable[[bytes], list[int]]:
    """Return a function that computes the compression gain of each window in a text."""
    compress_nontoxic = _make_compressor(nontoxic_dict).compress
    compress_toxic = _make_compressor(toxic_dict).compress

    def compute_gains(text: bytes) -> list[int]:
        words = iter(extract_words(text) + [b""] * (_WINDOW_WORDS - 1))
        windows = (_WINDOW_TEMPLATE % chunk for chunk in zip(*[words] * _WINDOW_WORDS))
        return [
            len(compress_nontoxic(window)) - len(compress_toxic(window))
            for window in windows
        ]

    return compute_gains


def _make_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    # These parameters disable literal compression, so output sizes differ only because of matches.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_SEGMENT_BYTES,
        window_log=17,
        hash_log=17,
        chain_log=6,
        search_log=1,
    )
    padding = bytes(8)
    dictionary = zstandard.ZstdCompressionDict(
        padding + dict_content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count segment occurrences per label, counting each word once per document."""
    for batch in batches:
        for label in (0, 1):
            for block in iter_blocks(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                words = (
                    word
                    for text in block.to_pylist()
                    for word in set(extract_words(text))
                )
                joined = b"\0".join(_PADDED_WORD % word for word in words)
                ngrams = byte_ngrams(joined, _SEGMENT_BYTES)
                within_word = (
                    ngrams.view(np.uint8).reshape(-1, 8)[:, :_SEGMENT_BYTES].all(axis=1)
                )
                segments, counts = np.unique(
                    ngrams[within_word].view(np.int64), return_counts=True
                )
                columns = [segments, np.full(len(segments), label), counts]
                yield pa.record_batch(columns, names=["segment", "label", "n"])


def _select_discriminative_segments(
    counts: DataFrame, target_col: str, other_col: str, target_prior: float
) -> bytes:
    """Pack the segments with a high, statistically significant lift in the target class."""
    a, b = col(target_col), col(other_col)
    log_likelihood = a * log(a / (a + b) / target_prior) + coalesce(
        b * log(b / (a + b) / (1 - target_prior)), lit(0.0)
    )
    has_min_lift = a / target_prior >= _MIN_LIFT * b / (1 - target_prior)
    candidates = counts.where(has_min_lift & (log_likelihood >= _MIN_LOG_LIKELIHOOD))
    top = (
        candidates.orderBy(log_likelihood.desc(), "segment")
        .select("segment")
        .take(_MAX_SEGMENTS)
    )
    # Only every third offset is guaranteed to be indexed, and later entries overwrite earlier ones.
    return b"".join(segment.to_bytes(9, "little") for (segment,) in reversed(top))


def _summarize_gains(gains: list[int]) -> tuple[int, int, int] | None:
    if not gains:
        return None
    return (
        len(gains),
        sum(gains),
        np.convolve(gains, np.ones(_PASSAGE_WINDOWS, int)).max(),
    )


def _evidence_score(summary: Column, baseline_gain: float) -> Column:
    doc_score = summary["gain"] - baseline_gain * summary["windows"]
    passage_score = (
        summary["passage_gain"] - baseline_gain * _PASSAGE_WINDOWS - _PASSAGE_PENALTY
    )
    return greatest(doc_score, passage_score)


def _compute_baseline_gain(labelled: DataFrame) -> float:
    """Return the per-window gain that favours neither class.

    Assuming discriminative words occur at random, this is the logarithmic mean of the two classes'
    gain rates.
    """
    rate = greatest(F.sum("gain"), lit(1)) / F.sum("windows")
    rates = dict(labelled.groupBy("label").agg(rate).collect())
    if len(rates) < 2 or rates[1] <= rates[0]:
        return 0.0
    return (rates[1] - rates[0]) / math.log(rates[1] / rates[0])
