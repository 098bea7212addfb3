"""Tests for boilerplate removal based on the number of distinct sites that share a line."""

from collections import Counter

from tagcrate.llm import queries, sql
from tagcrate.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.helpers import collect_multiset, collect_rows, make_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_corpus_sql,
    make_documents_df,
    make_edge_case_documents,
)


def test_line_dedup_matches_reference_sql(spark, sample_dir):
    result_df = queries.line_dedup(spark, sample_dir)
    assert collect_multiset(result_df) == collect_multiset(
        run_corpus_sql(sql.LINE_DEDUP_SQL, sample_dir)
    )
    assert not result_df.where("n_removed > 0").isEmpty()


def test_removal_depends_only_on_distinct_site_count():
    multiline_text = LONG_TEXT.replace(" ", "\n")[:100_000]
    rows = [
        (1, "Accept cookies\n\nown\nOn two sites", None, "a"),
        (1, "same id\n Accept cookies\r\n", None, "b"),
        (None, "Accept cookies\nAccept cookies", None, ""),
        *[(2, "On two sites\n\nAccept cookies", None, "b")] * 5,
        (3, "On two sites\n\nAccept cookies", None, None),
        (4, multiline_text + "\nAccept cookies", None, "a"),
    ]
    assert collect_multiset(
        remove_boilerplate(make_documents_df(rows), min_sites=3)
    ) == {
        (1, "\nown\nOn two sites", 4, 1): 1,
        (1, "same id\n", 3, 1): 1,
        (None, "", 2, 2): 1,
        (2, "On two sites\n", 3, 1): 5,
        (3, "On two sites\n", 3, 1): 1,
        (4, multiline_text, multiline_text.count("\n") + 2, 1): 1,
    }


def test_detection_is_exact_near_threshold_despite_sketch_error():
    site_counts = [1, 20, *range(180, 221), 2_000]
    lines_df = make_df(
        ((n, str((n, site))) for n in site_counts for site in range(n)),
        "line_hash int, site string",
    )
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=200, sketch_bits=7
    )
    assert sorted(collect_rows(boilerplate_df)) == [
        (n,) for n in site_counts if n >= 200
    ]


def test_edge_case_rows_without_boilerplate_are_unchanged():
    cleaned_df = remove_boilerplate(make_edge_case_documents())
    assert collect_multiset(cleaned_df.select("doc_id", "text")) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert (1, None, 0, 0) in collect_multiset(cleaned_df)


def test_empty_input_returns_no_rows():
    assert remove_boilerplate(make_documents_df([])).collect() == []
