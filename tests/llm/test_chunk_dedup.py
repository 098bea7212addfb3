"""Tests for exact deduplication, checked against a full-text comparison."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tagcrate.llm import queries, sql
from tagcrate.llm.chunk_dedup import Chunker, find_exact_duplicates
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    distinct_documents,
    make_documents_df,
    id_sort_key,
    make_edge_case_documents,
    random_text,
)

TINY_CHUNKS = Chunker(min_bytes=2, cut_one_in=4, max_bytes=9, fingerprint_bits=1)


def expected_exact_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in distinct_documents(rows):
        groups[re.sub(r"[ \t-\r]", "", text)].append((doc_id, text))
    expected = Counter()
    for normalized_text, group in groups.items():
        canonical = min(group, key=lambda doc: (-len(doc[1]), id_sort_key(doc[0])))
        checksum = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.update(
            (doc[0], canonical[0], len(group), doc == canonical, checksum)
            for doc in group
        )
    return expected


def test_exact_dedup_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_dedup(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert collect_multiset(result_df) == collect_multiset(
        run_corpus_sql(sql.EXACT_DEDUP_SQL, sample_dir)
    )


def test_handles_edge_case_rows():
    assert collect_multiset(
        find_exact_duplicates(make_edge_case_documents()).drop("row_key")
    ) == expected_exact_dedup(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows():
    assert find_exact_duplicates(make_documents_df([])).collect() == []


def test_fingerprint_collisions_do_not_merge_distinct_texts():
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["ab", "ba ", "abcdefghi"], k=rng.randrange(5))))
        for n in range(300)
    ]
    result_df = find_exact_duplicates(make_documents_df(rows), TINY_CHUNKS)
    assert collect_multiset(result_df.drop("row_key")) == expected_exact_dedup(rows)


@given(st.binary(max_size=200))
def test_chunks_concatenate_to_text_without_whitespace(text):
    contents = [content for _, content in TINY_CHUNKS.chunks(text)]
    assert b"".join(contents) == b"".join(text.split())
    assert all(2 <= len(content) <= 9 for content in contents[:-1])


def test_insertion_changes_only_nearby_chunks():
    text = random_text(0, 30_000).encode()
    before, after = (
        set(Chunker().chunks(version)) for version in (text, b"new" + text)
    )
    assert len(before) > 30
    assert len(before - after) <= 2
