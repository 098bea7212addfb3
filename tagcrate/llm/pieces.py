"""Sampled SentencePiece encoding and lossless decoding.

The possible segmentations of a text form a lattice. A forward pass sums the path weights up to each
position, and a backward pass samples one path in proportion to its weight (Kudo, "Subword
regularization", 2018). Each random draw depends only on the row key, the seed and the position, so
results are unaffected by partitioning or task retries. No shuffle is required.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    xxhash64,
)

from tagcrate.llm.texts import map_blocks, mix64, text_bytes

# Sentinel byte that never occurs in UTF-8 and therefore terminates every trie match.
_STOP = 0xFF
_KEY_DIGITS = 16
_SPANS_PER_BATCH = 2**18


def encode_sampled(
    docs: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample a segmentation of each document (`doc_id`, `text`) using a model with byte fallback.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to `alpha`. Use a new `seed` for each epoch. Returns one row per input row with `doc_id`, the
    piece `ids`, and `lossless`, which is true if the ids decode to the original text.

    Texts are neither normalised nor truncated. A null or empty text has no ids. Rows with the same
    `doc_id` (including null) and text get the same ids. Empty input returns an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        vocabulary = Vocabulary(*model.value)

        def encode(rows: pa.Array) -> pa.Array:
            keys = [
                int(key, 16)
                for key in pc.binary_slice(rows, 0, _KEY_DIGITS).to_pylist()
            ]
            texts = pc.binary_replace_slice(rows, 0, _KEY_DIGITS, b"")
            ids = vocabulary.sample(texts.to_pylist(), np.array(keys, np.uint64), alpha)
            lossless = pc.equal(vocabulary.decode(ids), texts)
            return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

        return encode

    key = lpad(F.hex(xxhash64(lit(seed), "doc_id")), _KEY_DIGITS, "0").cast("binary")
    encoded = map_blocks(
        make_encoder, "ids array<int>, lossless boolean", concat(key, text_bytes())
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of (`doc_id`, `ids`) into (`doc_id`, `text`).

    A null array decodes to an empty string. Null, control and out-of-vocabulary ids are skipped.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))
    ids = coalesce("ids", array())
    text = map_blocks(lambda: Vocabulary(*model.value).decode, "binary", ids)
    return encoded.select("doc_id", make_valid_utf8(text.cast("string")).alias("text"))


def read_model(path: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Load each piece's bytes and log probability, and the 256 byte-fallback ids.

    BPE models score pieces by rank only, so their probabilities are estimated with Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{path} has no byte fallback, so some texts could not be decoded"
        )
    ids = range(model.vocab_size())
    is_special = [
        model.is_control(n) or model.is_unknown(n) or model.is_unused(n) for n in ids
    ]
    # SentencePiece represents a space as U+2581, so a literal U+2581 has no piece and uses byte
    # fallback.
    piece_bytes = [
        b"" if is_special[n] else model.id_to_piece(n).replace("\u2581", " ").encode()
        for n in ids
    ]
    for byte, n in enumerate(byte_ids):
        piece_bytes[n] = bytes([byte])
    scores = np.array([model.get_score(n) for n in ids])
    if (scores == scores.round()).all():
        weights = 1 / (1.0 + np.array(ids))
        scores = np.log(weights / weights.sum())
    return piece_bytes, scores, np.array(byte_ids)


class Vocabulary:
    """A model's pieces stored as a byte trie, for batch encoding and decoding."""

    def __init__(
        self, piece_bytes: list[bytes], scores: np.ndarray, byte_ids: np.ndarray
    ) -> None:
        self.scores, self.byte_ids = scores, byte_ids
        self.spellings = pa.array([*piece_bytes, b""], pa.binary())
        self.lengths = np.array([len(piece) for piece in piece_bytes])
        self.is_character = np.array(
            [len(piece.decode(errors="ignore")) == 1 for piece in piece_bytes]
        )

        fallback_ids = set(byte_ids.tolist())
        piece_to_id = {
            piece: n
            for n, piece in enumerate(piece_bytes)
            if piece and n not in fallback_ids
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.piece_at = np.array([piece_to_id.get(prefix, -1) for prefix in prefixes])
        self.trie = np.zeros(len(prefixes) * 256, np.int32)
        transitions = [
            states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]
        ]
        self.trie[transitions] = np.arange(1, len(prefixes))

        # Two characters that are never adjacent within a piece are split in every segmentation.
        self.is_joined = np.zeros((256, 256), bool)
        self.is_joined[:, 0x80:0xC0] = True
        for prev_byte, next_byte in {
            prefix[-2:] for prefix in prefixes if len(prefix) > 1
        }:
            self.is_joined[prev_byte, next_byte] = True

    def sample(
        self, texts: list[bytes], keys: np.ndarray, alpha: float
    ) -> pa.ListArray:
        """Sample piece ids for each text, after adding SentencePiece's usual leading space.

        Texts are split into independent spans, mostly words. The forward pass runs once per
        distinct span, and backward sampling runs once per occurrence.
        """
        prefixed = [b" " + text if text else b"" for text in texts]
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_joined[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(span_offsets), pa.py_buffer(data)]
        spans = pa.Array.from_buffers(pa.large_binary(), len(span_offsets) - 1, buffers)
        # Each random draw is seeded by the row key plus the position within that row's text.
        base_seeds = np.repeat(
            keys - text_offsets[:-1].view(np.uint64),
            np.diff(np.searchsorted(span_offsets, text_offsets)),
        )

        ids_by_start = np.full(len(data), -1, np.int32)
        for batch_start in range(0, len(spans), _SPANS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
            dict_encoded = spans[batch].dictionary_encode()
            lattice = _Lattice(self, dict_encoded.dictionary.to_pylist(), alpha)
            lattice.draw(
                dict_encoded.indices.to_numpy(),
                span_offsets[1:][batch],
                base_seeds[batch],
                ids_by_start,
            )
        starts = np.flatnonzero(ids_by_start >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_offsets), ids_by_start[starts]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes and strip the leading space."""
        empty_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        piece_bytes = self.spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
        )
        offsets = ids.offsets.to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], piece_bytes), b""
        )
        return pa.array(
            [text.removeprefix(b" ") for text in joined.to_pylist()], pa.binary()
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and id of every piece that matches `data` at one of `starts`."""
        ends, piece_ids = [], []
        is_covered = np.zeros(len(data), bool)
        positions = starts
        states = np.zeros(len(starts), np.int32)
        while len(positions):
            states = self.trie[states * 256 + data[positions]]
            active = np.flatnonzero(states)
            positions = positions[active] + 1
            states = states[active]
            candidate_ids = self.piece_at[states]
            matched = np.flatnonzero(candidate_ids >= 0)
            ends.append(positions[matched])
            piece_ids.append(candidate_ids[matched])
            character_ends = ends[-1][self.is_character[piece_ids[-1]]]
            is_covered[character_ends[:, None] - np.arange(1, len(ends) + 1)] = True
        uncovered = starts[~is_covered[starts]]
        fallback_ids = self.byte_ids[data[uncovered]]
        return np.concatenate([*ends, uncovered + 1]), np.concatenate(
            [*piece_ids, fallback_ids]
        )


class _Lattice:
    """Forward-filtered segmentation lattices for a batch of distinct spans.

    Nodes are byte positions, ordered by depth within their span, so each forward step processes one
    depth across all spans. A node's incoming edges are contiguous, starting at `first_edge`.
    """

    def __init__(
        self, vocabulary: Vocabulary, spans: list[bytes], alpha: float
    ) -> None:
        data = np.frombuffer(bytes([_STOP]).join([*spans, b""]), np.uint8)
        sizes = np.fromiter(map(len, spans), int, len(spans)) + 1
        span_ends = np.cumsum(sizes) - 1
        all_positions = np.arange(len(data))
        depths = all_positions - np.repeat(span_ends - sizes + 1, sizes)
        ends, piece_ids = vocabulary.matches(data, np.delete(all_positions, span_ends))

        is_node = depths == 0
        is_node[ends] = True
        node_depths, positions = _sorted_pairs(depths[is_node], all_positions[is_node])
        position_to_node = np.empty(len(data), int)
        position_to_node[positions] = np.arange(len(positions))
        targets, self.pieces = _sorted_pairs(position_to_node[ends], piece_ids)
        self.lengths = vocabulary.lengths[self.pieces]
        self.sources = position_to_node[positions[targets] - self.lengths]
        self.first_edge = np.r_[0, np.bincount(targets).cumsum()]
        self.last_nodes = position_to_node[span_ends]

        log_weights = alpha * vocabulary.scores[self.pieces]
        forward_scores = np.zeros(len(positions))
        for low, high in pairwise(
            np.r_[np.flatnonzero(np.diff(node_depths)) + 1, len(positions)]
        ):
            edges = slice(self.first_edge[low], self.first_edge[high])
            log_weights[edges] += forward_scores[self.sources[edges]]
            forward_scores[low:high] = np.logaddexp.reduceat(
                log_weights[edges], self.first_edge[low:high] - edges.start
            )
        self.chances = np.exp(log_weights - forward_scores[targets])
        # Each node's last edge absorbs any probability mass lost to rounding.
        self.chances[self.first_edge[len(spans) + 1 :] - 1] = np.inf

    def draw(
        self,
        span_indices: np.ndarray,
        ends: np.ndarray,
        base_seeds: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Sample paths backward from `ends`, writing each piece id to `out` at its start offset."""
        nodes = self.last_nodes[span_indices]
        while len(nodes):
            draws = (mix64(base_seeds + ends.view(np.uint64)) >> 11) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.chances[edges])
            while len(pending):
                draws[pending] -= self.chances[edges[pending]]
                edges[pending] += 1
                pending = pending[draws[pending] >= self.chances[edges[pending]]]
            ends = ends - self.lengths[edges]
            nodes = self.sources[edges]
            out[ends] = self.pieces[edges]
            active = np.flatnonzero(nodes >= len(self.last_nodes))
            nodes = nodes[active]
            ends = ends[active]
            base_seeds = base_seeds[active]


def _sorted_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(major << 32 | minor)
    return packed >> 32, packed & 0xFFFFFFFF
