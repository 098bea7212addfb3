"""A fixed-size cache that maps words to token ids."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tagcrate.llm.texts import mix64

ID_TYPE = np.dtype("<u4")

Tokenize = Callable[[list[bytes]], list[list[int]]]

# An entry fills one CPU cache line: a word and its token ids (stored as id + 1), both zero-padded.
_WORD_BYTES = 24
_WORD_IDS = 10
_ENTRY = np.dtype([("key", "<u8", _WORD_BYTES // 8), ("ids", ID_TYPE, _WORD_IDS)])
_RAW_ENTRY = np.dtype((np.void, _ENTRY.itemsize))
_FIRST_BYTES = (np.tri(_WORD_BYTES + 1, _WORD_BYTES, -1, np.uint8) * 255).view("<u8")


class WordCache:
    """A direct-mapped cache with vectorized lookups that calls `tokenize` for cache misses.

    Each word hashes to one 64-byte slot and evicts any existing entry. Keys are compared byte for
    byte, so a hash collision costs time but never produces a wrong id.
    """

    def __init__(self, num_slots: int) -> None:
        self._entries = np.zeros(num_slots, _RAW_ENTRY)

    def ids_of(
        self, words: pa.BinaryArray, tokenize: Tokenize
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the count per word. Words must not contain spaces."""
        keys, is_cacheable = _build_cache_keys(words)
        entries = self._entries.take(self._slots(keys)).view(_ENTRY)
        diff0, diff1, diff2 = (entries["key"] ^ keys).T
        is_miss = (diff0 | diff1 | diff2 != 0) | ~is_cacheable

        cached_ids = np.ascontiguousarray(entries["ids"])
        cached_ids[is_miss] = 0
        id_mask = cached_ids != 0
        counts = (id_mask.view(np.uint8) @ np.ones(_WORD_IDS, np.uint8)).astype(
            np.int64
        )
        new_ids = self._learn(words.filter(is_miss), tokenize)
        counts[is_miss] = new_ids.value_lengths().to_numpy()

        token_miss_mask = is_miss.repeat(counts)
        ids = np.empty(len(token_miss_mask), ID_TYPE)
        ids[token_miss_mask] = new_ids.flatten().to_numpy()
        ids[~token_miss_mask] = cached_ids.compress(id_mask.ravel()) - 1
        return ids, counts

    def _learn(self, words: pa.BinaryArray, tokenize: Tokenize) -> pa.ListArray:
        """Return the token ids of each word, caching those that fit in an entry."""
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(tokenize(unique_words), pa.list_(pa.uint32()))
        keys, is_cacheable = _build_cache_keys(encoded.dictionary)
        counts = ids.value_lengths().to_numpy()
        is_cacheable &= counts <= _WORD_IDS

        entries = np.zeros(is_cacheable.sum(), _ENTRY)
        entries["key"] = keys[is_cacheable]
        id_mask = np.arange(_WORD_IDS) < counts[is_cacheable, None]
        entries["ids"][id_mask] = ids.filter(is_cacheable).flatten().to_numpy() + 1
        self._entries[self._slots(keys[is_cacheable])] = entries.view(_RAW_ENTRY)
        return ids.take(encoded.indices)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        part0, part1, part2 = keys.T
        return (mix64(mix64(part0) ^ part1 + part2) % len(self._entries)).view(np.int64)


def _build_cache_keys(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's fixed-width key and whether the word fits without truncation.

    Bytes are XORed with the space character, which swaps spaces and zero bytes, so that zero
    padding never matches a byte of a word.
    """
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    padded = np.zeros(bounds[-1] + _WORD_BYTES, np.uint8)
    padded[:-_WORD_BYTES] = np.frombuffer(data or b"", np.uint8, bounds[-1]) ^ ord(" ")
    windows = np.ndarray(
        (bounds[-1] + 1,), (np.void, _WORD_BYTES), padded, strides=(1,)
    )
    lengths = np.diff(bounds)
    masks = _FIRST_BYTES.take(lengths, axis=0, mode="clip")
    keys = windows[bounds[:-1]].view("<u8").reshape(masks.shape) & masks
    return keys, lengths <= _WORD_BYTES
