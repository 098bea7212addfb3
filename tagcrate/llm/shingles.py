"""Convert texts to sets of hashed word shingles."""

import numpy as np
import xxhash

from tagcrate.llm.texts import mix64


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `width` words.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces a single shingle, and a text with no words produces an empty array.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = mix64(shingles) + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
