"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tagcrate.llm import jaccard_join, queries, sql
from tagcrate.llm.group_matrix import link_nodes
from tagcrate.llm.jaccard_join import find_near_duplicates
from tests.helpers import collect_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    distinct_documents,
    make_documents_df,
    id_sort_key,
    make_edge_case_documents,
    random_text,
)


def brute_force_dedup(
    rows: list[tuple], percent: int = 80, shingle_size: int = 5
) -> Counter:
    docs = sorted(distinct_documents(rows), key=lambda doc: id_sort_key(doc[0]))
    shingle_sets = []
    for _, text in docs:
        words = text.encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(1, len(words) - shingle_size + 1))
                if words
            }
        )
    adjacency = [
        [
            m
            for m, b in enumerate(shingle_sets)
            if m != n and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for n, a in enumerate(shingle_sets)
    ]
    component_roots = {}
    for root in range(len(docs)):
        stack = [root]
        while stack:
            if (n := stack.pop()) not in component_roots:
                component_roots[n] = root
                stack += adjacency[n]
    return Counter(
        (
            doc_id,
            len(shingle_sets[n]),
            docs[component_roots[n]][0],
            len(adjacency[n]),
            component_roots[n] == n,
        )
        for n, (doc_id, _) in enumerate(docs)
    )


def make_near_duplicate_chains(seed: int) -> list[tuple]:
    """Generate documents by repeatedly editing earlier ones. Many share a common passage."""
    rng = random.Random(seed)
    shared_passage = random_text(seed, 25).split()
    texts = [
        random_text(seed * 100 + n, rng.randint(1, 120)).split()
        + shared_passage * (n % 2)
        for n in range(1, 13)
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        edit_pos = rng.randrange(len(words) + 1)
        words[edit_pos : edit_pos + rng.choice([0, 1, 1, 8])] = rng.choices(
            ["the", str(rng.random())], k=rng.randint(0, 2)
        )
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_near_dedup_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_dedup(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert collect_multiset(result_df) == collect_multiset(
        run_corpus_sql(sql.NEAR_DEDUP_SQL, sample_dir)
    )


@pytest.mark.parametrize(("percent", "width", "group_rows"), [(80, 5, 4), (55, 2, 512)])
def test_near_duplicate_chains_match_brute_force(percent, width, group_rows):
    rows = make_near_duplicate_chains(percent)
    result_df = find_near_duplicates(
        make_documents_df(rows), percent, width, group_rows
    )
    assert collect_multiset(result_df.drop("row_key")) == brute_force_dedup(
        rows, percent, width
    )


def test_handles_edge_case_rows_and_threshold_boundary():
    twelve_words = random_text(2, 12)
    thirteen_words = random_text(3, 13)
    rows = [
        (20, twelve_words),
        # Documents 21 and 22 each share 8 of 10 shingles with 20, but only 8 of 12 with each other.
        (21, f"{twelve_words} a b"),
        (22, f"{twelve_words} c d"),
        (23, f"{twelve_words} e f g"),
        (24, f"{thirteen_words} a b"),
        (25, f"{thirteen_words} c d"),
        (26, "é"),
        (27, "É"),
    ]
    actual = collect_multiset(
        find_near_duplicates(make_edge_case_documents(*rows)).drop("row_key")
    )
    assert actual == brute_force_dedup([*EDGE_CASE_ROWS, *rows])
    components = {doc_id: component for doc_id, _, component, *_ in actual}
    assert [components[n] for n in range(20, 28)] == [20, 20, 20, 23, 24, 25, 26, 27]


def test_pages_from_same_template_collapse_into_one_node(monkeypatch):
    weights = []

    def spy_link_nodes(nodes_df, *args):
        weights.extend(collect_rows(nodes_df.select("weight")))
        return link_nodes(nodes_df, *args)

    monkeypatch.setattr(jaccard_join, "link_nodes", spy_link_nodes)
    result_df = find_near_duplicates(
        make_documents_df((n, f"{random_text(0, 50)} visitor{n}") for n in range(2_000))
    )
    assert collect_multiset(result_df.select("component_id", "n_links")) == {
        (0, 1_999): 2_000
    }
    assert weights == [(2_000,)]


def test_links_dense_cluster_without_pairwise_group_comparison(monkeypatch):
    row_counts = []

    def spy_link_nodes(*args):
        links_df = link_nodes(*args)
        row_counts.append(links_df.count())
        return links_df

    def make_edited_doc(doc_id: int) -> tuple[int, str]:
        words = random_text(0, 300).split()
        words[doc_id % 300] = words[doc_id // 3] = str(doc_id)
        return doc_id, " ".join(words)

    monkeypatch.setattr(jaccard_join, "link_nodes", spy_link_nodes)
    result_df = find_near_duplicates(
        make_documents_df(map(make_edited_doc, range(900))), group_rows=8
    )
    assert collect_multiset(result_df.select("component_id", "n_links")) == {
        (0, 899): 900
    }
    # Comparing all groups would emit one row per text per group, and there are over 100 groups.
    assert row_counts[0] < 10 * 900


def test_empty_input_returns_no_rows():
    assert find_near_duplicates(make_documents_df([])).collect() == []
