"""Tests for the quality and toxicity classifiers. All junk text and insults are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from tagcrate.llm import queries
from tagcrate.llm.labels import Cuts, sample_labels, usable_labels
from tagcrate.llm.quality import (
    classify_quality,
    fit_quality,
    fit_weights,
    rank_documents,
)
from tagcrate.llm.toxicity import (
    classify_toxicity,
    fit_toxicity,
    make_gain_scorer,
    train_dictionaries,
)
from tests.helpers import collect_multiset, collect_rows, make_df
from tests.llm.corpus import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    random_text,
)

SCORES = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}
INSULTS = " you grumbleworm, you Snarfblat "


def junk(seed: int) -> str:
    return random_text(seed, 60).replace(" ", "$$$ ")


def insulting(seed: int) -> str:
    return random_text(seed, 30) + INSULTS + random_text(-seed, 30)


def make_training_set(make_text, label: int) -> tuple[list[tuple], list[tuple]]:
    """Return documents and labels: IDs 100-139 are plain text; 140-179 use `make_text` and `label`."""
    rows = [
        (n, random_text(n, 60) if n < 140 else make_text(n)) for n in range(100, 180)
    ]
    return rows, [(n, 1 - label if n < 140 else label) for n, _ in rows]


@pytest.mark.parametrize(("kind", "threshold"), [("quality", 0.3), ("toxic", 0.5)])
def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path, kind, threshold
):
    scores_df = SCORES[kind](spark, sample_dir)
    labels_df = queries.read_table(spark, sample_dir, "labels")
    confusion_matrix = collect_multiset(
        scores_df.where("held_out").join(labels_df, "doc_id").select(kind, "predicted")
    )
    for label in (0, 1):
        assert confusion_matrix[label, label] > 4 * confusion_matrix[label, 1 - label]
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.97 * confusion_matrix.total()
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
        for r in scores_df.collect()
    )

    flipped_label = when(queries.in_fold(0, 5), 1 - col(kind)).otherwise(col(kind))
    labels_df.withColumn(kind, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(SCORES[kind](spark, str(tmp_path))) == collect_multiset(
        scores_df
    )


def test_quality_handles_edge_case_rows():
    rows, labels = make_training_set(junk, 0)
    noisy_doc = (20, random_text(0, 100) + " " + LONG_TEXT.replace(" ", "$$$ "))
    scored_rows = classify_quality(
        make_edge_case_documents(*rows, noisy_doc),
        make_df([*labels, (1, 1), (2, 0)], LABELS_SCHEMA),
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in [*EDGE_CASE_ROWS, *rows, noisy_doc]
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[n].score for n in (1, 2, 3)] == [0, 0, 0]
    assert rows_by_id[4].score == rows_by_id[2**63 - 1].score
    assert rows_by_id[9].keep and not rows_by_id[20].keep
    assert all(rows_by_id[n].keep == label for n, label in labels)


def test_toxicity_handles_edge_case_rows_and_toxic_suffix_in_long_text():
    rows, labels = make_training_set(insulting, 1)
    rows += [
        (20, LONG_TEXT + insulting(1) + insulting(2) + insulting(3)),
        (21, INSULTS.upper()),
    ]
    scored_rows = classify_toxicity(
        make_edge_case_documents(*rows),
        make_df([*labels, (1, 1), (2, 0)], LABELS_SCHEMA),
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in [*EDGE_CASE_ROWS, *rows]
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.score for row in scored_rows if row.doc_id in (1, 2, 3, 8)] == [0] * 4
    assert {row.doc_id for row in scored_rows if row.toxic} == {
        20,
        21,
        *range(140, 180),
    }


@pytest.mark.parametrize(
    ("classify", "score"), [(classify_quality, 1.0), (classify_toxicity, 0.0)]
)
def test_single_class_rejects_nothing_and_empty_input_returns_no_rows(classify, score):
    labels_df = make_df([(1, 1), (3, 0)], LABELS_SCHEMA)
    scored_df = classify(
        make_documents_df([(1, "some words"), (2, "$$$ more")]), labels_df
    )
    assert collect_rows(scored_df.select("score")) == [(score,)] * 2
    assert classify(make_documents_df([]), make_df([], LABELS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("fit", "make_one", "label"), [(fit_quality, junk, 0), (fit_toxicity, insulting, 1)]
)
def test_fitted_score_filters_in_one_pass_and_is_independent_of_label_broadcast(
    monkeypatch, capsys, fit, make_one, label
):
    rows, labels = make_training_set(make_one, label)
    score = fit(make_documents_df(rows), make_df(labels, LABELS_SCHEMA))
    text_by_label = {label: make_one(7), 1 - label: random_text(8, 60)}
    unseen_df = make_df([(text,) for text in text_by_label.values()], "text string")
    assert collect_rows(unseen_df.where(score >= 0.5)) == [(text_by_label[1],)]

    unseen_df.where(score >= 0.5).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

    monkeypatch.setattr("tagcrate.llm.labels._MAX_BROADCAST_IDS", 0)
    score_without_broadcast = fit(
        make_documents_df(rows), make_df(labels, LABELS_SCHEMA)
    )
    assert collect_multiset(
        unseen_df.select(score_without_broadcast)
    ) == collect_multiset(unseen_df.select(score))


def test_pairwise_preferences_rank_unseen_documents():
    def make_noisy_doc(seed: int, num_noisy_words: int) -> tuple[int, str]:
        return seed, random_text(seed, 200).replace(" ", "### ", num_noisy_words)

    train_rows = [make_noisy_doc(n, 5 * n) for n in range(40)]
    unseen_rows = [make_noisy_doc(100 + n, 60 * n) for n in range(4)]
    pairs_df = make_df(
        [(n, n + 8) for n in range(32)] + [(None, 1), (1, 999)],
        "winner bigint, loser bigint",
    )
    ranked_df = rank_documents(
        make_documents_df(train_rows + unseen_rows), pairs_df
    ).where("doc_id >= 100")
    assert collect_rows(ranked_df.orderBy(desc("strength")).select("doc_id")) == [
        (100,),
        (101,),
        (102,),
        (103,),
    ]


def test_fit_weights_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_weights(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_gain_favours_matching_dictionary_at_any_word_offset():
    train_rows = [
        (f"{random_text(n, 30)} {'grumbleworm' if n % 2 else 'kindly'}", n % 2)
        for n in range(80)
    ]
    compute_gains = make_gain_scorer(
        *train_dictionaries(make_df(train_rows, "text string, label int"))
    )
    assert compute_gains(b"") == []
    for word_offset in range(0, 70):
        prefix = b"the " * word_offset
        assert (
            sum(compute_gains(prefix + b"kindly"))
            < sum(compute_gains(prefix))
            == 0
            < sum(compute_gains(prefix + b"grumbleworm"))
        )


def test_drops_invalid_labels_and_caps_sample_size_per_class():
    invalid_labels = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)]
    valid_labels = [(n, n % 2) for n in range(4, 20)]
    usable_df = usable_labels(
        make_documents_df((n,) for n in range(20)),
        make_df(invalid_labels + valid_labels * 2, LABELS_SCHEMA),
    )
    assert sorted(collect_rows(usable_df)) == valid_labels
    assert collect_multiset(sample_labels(usable_df, 3).select("label")) == {
        (0,): 3,
        (1,): 3,
    }


def test_thresholds_are_midpoints_between_labelled_scores():
    scores = [0.0, 1.0, 2.0, 4.0, 6.0, 1e9]
    labels = [0, 1, 0, 0, 1, 1]
    thresholds = Cuts.of(make_df(zip(scores, labels), "raw double, label int"), "raw")
    assert (thresholds.at_share_of_zeros(), thresholds.with_fewest_errors()) == (3, 5)
