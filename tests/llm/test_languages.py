"""Tests for language identification. The toy languages are generated from small alphabets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tagcrate.llm import queries
from tagcrate.llm.languages import identify_languages
from tests.helpers import collect_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    random_text,
)


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.language_id(spark, sample_dir)
    match_counts = collect_multiset(
        predictions_df.where("held_out")
        .join(docs_df, "doc_id")
        .selectExpr("lang = lang_pred")
    )
    assert match_counts[(True,)] >= 0.98 * match_counts.total() > 0

    mislabelled_df = docs_df.withColumn(
        "lang", when(queries.in_fold(2, 4), "xx").otherwise(col("lang"))
    )
    mislabelled_df.drop("source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_multiset(
        queries.language_id(spark, str(tmp_path))
    ) == collect_multiset(predictions_df)


def test_identifies_multi_script_language_and_rejects_unknown_language():
    scripts = [("abcd", "two"), ("абвг", "two"), ("wxyz", "one")]
    train_rows = [
        (n, random_text(n, 80, scripts[n % 3][0]), scripts[n % 3][1]) for n in range(90)
    ]
    mostly_cyrillic = random_text(1, 50, "wxyz") + " " + random_text(2, 5_000, "абвг")
    texts = [
        random_text(100, 200, "abcd"),
        mostly_cyrillic,
        random_text(102, 200, "WXYZ"),
        random_text(103, 200, "αβγδ"),
    ]
    predictions_df = identify_languages(
        make_documents_df([*train_rows, *enumerate(texts, start=100)]),
        rows_per_language=40,
    )
    *known_rows, unknown_row = (
        predictions_df.where("doc_id >= 100").orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.rejected) for row in known_rows] == [
        ("two", False),
        ("two", False),
        ("one", False),
    ]
    # A single centroid for both scripts would give a cosine similarity of at most 0.71.
    assert known_rows[0].score > 0.85
    assert unknown_row.rejected


def test_handles_edge_case_rows():
    predictions = identify_languages(make_edge_case_documents()).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.lang_pred for row in predictions} == {"de", "en", "fr", "und"}
    assert all(0 <= row.score <= 1 for row in predictions)
    undetermined = {tuple(row) for row in predictions if row.lang_pred == "und"}
    assert undetermined == {(doc_id, "und", 0, True) for doc_id in (1, 2, 3, 8, None)}


def test_breaks_ties_alphabetically():
    predictions_df = identify_languages(
        make_documents_df([(1, "same words", "b"), (2, "same words", "a")])
    )
    assert collect_rows(predictions_df.select("lang_pred")) == [("a",), ("a",)]


def test_handles_unlabelled_and_empty_input():
    assert collect_rows(identify_languages(make_documents_df([(1, "words")]))) == [
        (1, "und", 0, True)
    ]
    assert identify_languages(make_documents_df([])).collect() == []


def test_raises_when_model_is_too_large_to_broadcast():
    with pytest.raises(ValueError, match="more than 2 languages"):
        identify_languages(
            make_documents_df((n, "words", str(n)) for n in range(3)), centroids=1_024
        )
