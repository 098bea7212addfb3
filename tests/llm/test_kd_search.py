"""Tests for KD-tree search, checked against brute-force pairwise scoring."""

from collections import Counter

import numpy as np
import pytest

from tagcrate.llm import queries, sql
from tagcrate.llm.kd_search import (
    INNER_PRODUCT,
    NEGATED_SQUARED_DISTANCE,
    KdTree,
    TopKBuffer,
    nearest_neighbours,
)
from tests.helpers import collect_multiset, collect_rows, make_df
from tests.llm.corpus import run_corpus_sql, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_top_k_search_matches_reference_sql(spark, sample_dir):
    result_df = queries.top_k_search(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_multiset(result_df) == collect_multiset(
        run_corpus_sql(sql.TOP_K_SEARCH_SQL, sample_dir)
    )


@pytest.mark.parametrize(
    ("metric", "score"),
    [
        (INNER_PRODUCT, np.dot),
        (NEGATED_SQUARED_DISTANCE, lambda a, b: -((a - b) ** 2).sum()),
    ],
)
def test_three_round_sharded_search_with_ties_matches_brute_force(metric, score):
    points = np.random.default_rng(0).integers(-4, 5, (600, 3)).astype(float)
    points[::3] = points[0]
    expected = Counter()
    for query_id in range(0, 600, 10):
        candidates = sorted(
            (-score(points[query_id], x), n)
            for n, x in enumerate(points)
            if n != query_id
        )
        expected.update(
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(candidates[:4], start=1)
        )

    vectors_df = make_df(enumerate(points.tolist()), VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        4,
        metric,
        shard_rows=30,
        leaf_rows=3,
    )
    assert collect_multiset(result_df) == expected


def test_handles_edge_case_rows_and_fewer_than_k_candidates():
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [9.0]),
    ]
    rows = [
        (1, [2.0, 1.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, 1.0]),
        (4, [-1.0, 9.0]),
        *invalid_rows,
    ]
    vectors_df = with_clashing_columns(make_df(rows, VECTORS_SCHEMA))
    result_df = nearest_neighbours(
        vectors_df.where("vec_id IN (1, 5, 6, 7)"), vectors_df, 5
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 2, 6.0),
        (1, 2, 4, 1.0),
        (1, 3, 3, 0.0),
    ]


def test_empty_input_on_either_side_returns_no_rows():
    empty_df = make_df([], VECTORS_SCHEMA)
    single_row_df = make_df([(1, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, single_row_df, 5).collect() == []
    assert nearest_neighbours(single_row_df, empty_df, 5).collect() == []


def test_bounding_box_pruning_improves_with_known_kth_score():
    rng = np.random.default_rng(0)
    points = rng.random((4_096, 3))
    query_points = rng.random((50, 3)) * 2
    tree = KdTree(np.arange(len(points)), points, leaf_rows=16)

    def count_scored_pairs(kth_score: float) -> int:
        top_k = TopKBuffer(
            np.full(50, -1), np.full((50, 5), 10**9), np.full((50, 5), kth_score)
        )
        return tree.search(query_points, NEGATED_SQUARED_DISTANCE, top_k)

    assert (
        count_scored_pairs(-0.001)
        < count_scored_pairs(-np.inf)
        < 0.05 * len(points) * len(query_points)
    )
