"""Tests for subword sampling: segmentation distribution, round trips and reproducibility."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tagcrate.llm import pieces, queries
from tests.helpers import collect_multiset, final_plan, collect_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path) -> pieces.Vocabulary:
    return pieces.Vocabulary(*pieces.read_model(model_path))


def test_sentencepiece_decodes_encoded_sample_corpus(spark, sample_dir, model_path):
    encoded_df = queries.sampled_pieces(spark, sample_dir)
    plan = final_plan(encoded_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    decoded = Counter(
        (row.doc_id, model.decode(row.ids))
        for row in encoded_df.collect()
        if row.lossless
    )
    assert decoded == collect_multiset(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )


@pytest.mark.parametrize("text", ["there", "été", "a  b.", "in🎵"])
def test_segmentation_frequencies_are_proportional_to_weights(
    vocabulary, model_path, text
):
    vocab_pieces, scores, byte_ids = pieces.read_model(model_path)
    piece_to_id = {
        piece: n for n, piece in enumerate(vocab_pieces) if n > max(byte_ids)
    }

    def enumerate_paths(suffix: str) -> list[tuple]:
        prefixes = [
            (n, (piece_to_id[suffix[:n].encode()],))
            for n in range(1, len(suffix) + 1)
            if suffix[:n].encode() in piece_to_id
        ]
        if suffix and suffix[0].encode() not in piece_to_id:
            prefixes.append((1, tuple(byte_ids[list(suffix[0].encode())])))
        return (
            [
                head + tail
                for n, head in prefixes
                for tail in enumerate_paths(suffix[n:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: np.exp(0.2 * scores[list(path)].sum())
        for path in enumerate_paths(" " + text)
    }
    keys = np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)
    sample_counts = Counter(
        map(
            tuple, vocabulary.sample([text.encode()] * len(keys), keys, 0.2).to_pylist()
        )
    )
    assert 1 < len(sample_counts) and set(sample_counts) <= set(weights)
    for path, weight in weights.items():
        assert sample_counts[path] / len(keys) == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\ra<s>é"), min_size=1, max_size=5))
def test_encoding_round_trips_and_is_independent_of_batch(vocabulary, texts):
    utf8_texts = [text.encode() for text in texts]
    keys = np.arange(len(texts), dtype=np.uint64)
    ids = vocabulary.sample(utf8_texts, keys, 0.1)
    assert vocabulary.decode(ids).to_pylist() == utf8_texts
    assert vocabulary.sample(utf8_texts[-1:], keys[-1:], 0.1)[0] == ids[-1]


def test_edge_case_rows_round_trip(model_path):
    long_word_doc = (20, "a" * 20_000)
    encoded_df = pieces.encode_sampled(
        make_edge_case_documents(long_word_doc), model_path
    ).where("lossless")
    expected = Counter(
        (doc_id, text or "") for doc_id, text, *_ in [*EDGE_CASE_ROWS, long_word_doc]
    )
    assert collect_multiset(pieces.decode(encoded_df, model_path)) == expected


def test_sampling_depends_on_key_and_seed_but_not_partitioning(model_path):
    docs_df = make_documents_df((n, random_text(0, 100)) for n in range(20))
    baseline = collect_multiset(pieces.encode_sampled(docs_df.coalesce(1), model_path))
    assert len({ids for _, ids, _ in baseline}) == 20
    assert (
        collect_multiset(pieces.encode_sampled(docs_df.repartition(3), model_path))
        == baseline
    )
    assert (
        not collect_multiset(
            pieces.encode_sampled(docs_df.coalesce(1), model_path, seed=1)
        )
        & baseline
    )


def test_decode_skips_control_and_invalid_ids(model_path):
    word_id = sentencepiece.SentencePieceProcessor(model_file=model_path).piece_to_id(
        "▁word"
    )
    rows = [(1, None), (2, [1, word_id, None, -1, 10**6, word_id, 2])]
    decoded_df = pieces.decode(
        make_df(rows, "doc_id bigint, ids array<int>"), model_path
    )
    assert collect_rows(decoded_df) == [(1, ""), (2, "word word")]


def test_empty_input_returns_no_rows(model_path):
    encoded_df = pieces.encode_sampled(make_documents_df([]), model_path)
    assert pieces.decode(encoded_df, model_path).collect() == []
