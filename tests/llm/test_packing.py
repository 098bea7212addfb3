"""Tests for sequence packing: each token is packed once, windows are full and steps are balanced."""

import random
import weakref
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagcrate.llm import queries, tokens
from tagcrate.llm.packing import (
    Piece,
    assemble_sequences,
    fill_windows,
    pack_documents,
    schedule_steps,
)
from tagcrate.llm.word_memory import WordCache
from tests.helpers import collect_multiset, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_edge_case_documents

TIERS = (256, 512, 1_024, 2_048)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.tokenizer_file(queries.PACKING_TOKENIZER)


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def assert_contiguous(spans: list[tuple[int, int]], total_length: int) -> None:
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    assert end == total_length


def test_packs_entire_sample_corpus_without_padding(spark, sample_dir, tokenizer_path):
    docs = dict(
        collect_rows(
            queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_ids_by_doc = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in docs.items()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id, piece.tier].append(
            (piece.offset, piece.length)
        )

    for doc_id, token_ids in token_ids_by_doc.items():
        assert_contiguous(spans_by_doc[doc_id], len(token_ids))
    sequence_sizes = {
        key: sum(length for _, length in spans)
        for key, spans in spans_by_sequence.items()
    }
    for key, spans in spans_by_sequence.items():
        assert_contiguous(spans, sequence_sizes[key])
    assert {tier for _, tier in sequence_sizes} == set(TIERS)
    assert sum(size != tier for (_, tier), size in sequence_sizes.items()) <= 1
    assert max(sequence_sizes.values()) == 2_048


def test_packs_and_assembles_edge_case_rows_across_multiple_pools(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected.update(
            (doc_id, position, token) for position, token in enumerate(token_ids)
        )

    packed_df = pack_documents(
        make_edge_case_documents(), tokenizer_path, end_id=7, pool_bytes=500_000
    )
    actual, sequences = Counter(), defaultdict(bytes)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, position, token)
            for position, token in enumerate(token_ids, piece.start)
        )
        sequences[piece.sequence_id] += piece.ids
    assert actual == expected
    assert (
        dict(collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
        == sequences
    )


def test_heavily_duplicated_row_does_not_skew_pools(tokenizer_path):
    packed_df = pack_documents(
        make_documents_df([(1, None)] * 4_000), tokenizer_path, 1, pool_bytes=256_000
    )
    pool_sizes = collect_multiset(packed_df.selectExpr("shiftright(sequence_id, 32)"))
    assert pool_sizes.total() == 4_000 and max(pool_sizes.values()) < 1_200


def test_empty_input_returns_no_rows(tokenizer_path):
    assert pack_documents(make_documents_df([]), tokenizer_path, 1).collect() == []


def test_fills_long_windows_from_shorter_tiers_before_splitting():
    assert fill_windows([14, 2, 3, 1, 3, 3], tiers=(4, 8)) == {
        8: [[Piece(8, 0, 0)], [Piece(6, 0, 8), Piece(2, 1, 0)], [Piece(2, 2, 1)]],
        4: [[Piece(3, 5, 0), Piece(1, 3, 0)], [Piece(3, 4, 0), Piece(1, 2, 0)]],
    }


def test_steps_balance_tokens_and_compute_cost_across_devices():
    rng = random.Random(0)
    windows = fill_windows(
        [1 + int(rng.lognormvariate(6.3, 1)) for _ in range(5_000)], TIERS
    )
    token_counts = defaultdict(Counter)
    costs = defaultdict(Counter)
    for tier, step, device, window in schedule_steps(windows, devices=8):
        token_counts[step][tier, device] += tier
        costs[step][device] += sum(piece.length**2 for piece in window)
    incomplete_steps = [
        step
        for step, counts in token_counts.items()
        if list(counts.values()) != [2_048] * 8
    ]
    assert len(incomplete_steps) <= len(TIERS)
    assert sum(
        8 * max(device_costs.values()) for device_costs in costs.values()
    ) < 1.02 * sum(map(Counter.total, costs.values()))


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(queries.tokenizer_file(name)).read_text("utf-8")
    encoder = tokens.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"aS'1.,É \n\x1c\x85İΣ\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}",
        "<|endoftext|>",
        "'ll",
    ]

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(fragments)).map("".join), max_size=4
        )
    )
    def assert_matches_tokenizer(texts: list[str]) -> None:
        expected = [
            as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.binary())) == expected

    assert_matches_tokenizer()


def test_encoder_matches_reference_tokenizer_on_unicode_letters(tokenizer_path):
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    encoder = tokens.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    letters = list(filter(str.isalpha, map(chr, range(0x600))))
    texts = [
        f"{letter} {letter}{rng.choice(letters)}. a{rng.choice(letters)}{letter}{suffix} x{letter}y"
        for letter in letters
        for suffix in ("", ",", "?!", "'s")
    ]
    expected = [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.binary())) == expected


def test_matches_alphabetic_added_token_inside_words(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_tokens(["qzq"])
    (actual,) = tokens.TextEncoder(tokenizer.to_str()).encode(
        pa.array([b"one twoqzqthree."])
    )
    assert actual == as_bytes(
        tokenizer.encode("one twoqzqthree.", add_special_tokens=False).ids
    )


@pytest.mark.parametrize("slots", [1, 10_007])
def test_word_cache_handles_slot_collisions_and_oversized_entries(slots):
    ids_by_word = {
        b"": [],
        b"a": [0],
        b"a\0": [1, 2],
        b"\0": [3],
        b"many": list(range(11)),
    }
    ids_by_word |= {b"x" * length: [length] for length in (23, 24, 25, 26)}
    cache_misses = []

    def tokenize(words: list[bytes]) -> list[list[int]]:
        cache_misses[:] = words
        return [ids_by_word[word] for word in words]

    cache = WordCache(slots)
    words = [*ids_by_word, *ids_by_word]
    for _ in range(2):
        token_ids, counts = cache.ids_of(pa.array(words), tokenize)
        assert token_ids.tolist() == [
            token for word in words for token in ids_by_word[word]
        ]
        assert counts.tolist() == [len(ids_by_word[word]) for word in words]
    assert slots == 1 or cache_misses == [b"many", b"x" * 25, b"x" * 26]


def test_encoder_is_freed_as_soon_as_last_reference_is_deleted(tokenizer_path):
    encoder = tokens.TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
