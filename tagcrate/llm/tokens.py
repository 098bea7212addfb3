"""Encode text as token ids using the `tokenizers` library."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from tagcrate.llm.texts import iter_blocks
from tagcrate.llm.word_memory import ID_TYPE, WordCache

# Small enough for the intermediate arrays to fit in the CPU cache.
_BATCH_BYTES = 2**17

# Word cache capacity. Uses 64 MB per Python worker.
_REMEMBERED_WORDS = 2**20

# Latin, Greek and Cyrillic are below this code point. Their letters never combine with neighbours.
_PLAIN_LETTERS_END = 0x530
_PUNCTUATION = ".,;:!?"

# Synthetic text with every kind of ASCII whitespace next to letters, digits and punctuation.
_PROBE_TEXT = (
    "One  two's\tthree,\n\n4 5\r\n(six) -\v\u0301 \u00c9\f. Größe; a: b! ΟΔΟΣ? ёж. "
)


class TextEncoder:
    """Encodes whole texts as little-endian 32-bit ids, without adding special tokens.

    If the tokenizer drops whitespace and splits on punctuation, text can be encoded word by word.
    Most words repeat, so their ids are cached. On a cache miss, a plain alphabetic word is passed
    directly to the tokenizer's model, at a quarter of the cost of the full pipeline. If this
    changes any id in a probe text, the encoder falls back to tokenizing each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._memory = WordCache(_REMEMBERED_WORDS)
        self._spellings = _build_letter_normalization_map(self._tokenizer)
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"([{letters}]+)([{_PUNCTUATION}]?)" if letters else "(?!)"
        )
        self._stop_ids = {
            punct: self._encoding(punct).ids for punct in ("", *_PUNCTUATION)
        }

        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [(_PROBE_TEXT + " ".join(f"{token} a{token}a" for token in added)).encode()]
        )
        self._goes_by_words = self._by_words(probe) == self._as_wholes(probe)

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the token ids of each UTF-8 text."""
        encode = self._by_words if self._goes_by_words else self._as_wholes
        return [
            ids for block in iter_blocks(texts, _BATCH_BYTES) for ids in encode(block)
        ]

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _as_wholes(self, texts: pa.BinaryArray) -> list[bytes]:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return [
            np.array(self._encoding(text).ids, ID_TYPE).tobytes() for text in decoded
        ]

    def _by_words(self, texts: pa.BinaryArray) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        ids, counts = self._memory.ids_of(
            word_lists.flatten().view(pa.binary()), self._tokenize
        )
        bounds = np.append(0, counts.cumsum())[word_lists.offsets.to_numpy()]
        return [ids[start:end].tobytes() for start, end in pairwise(bounds.tolist())]

    def _tokenize(self, words: list[bytes]) -> list[list[int]]:
        decoded = [word.decode(errors="replace") for word in words]
        matches = list(map(self._plain_word.fullmatch, decoded))
        fallback_ids = iter(
            self._together([word for word, m in zip(decoded, matches) if not m])
        )
        return [self._plain(*m.groups()) if m else next(fallback_ids) for m in matches]

    def _plain(self, letters: str, punct: str) -> list[int]:
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return [token.id for token in tokens] + self._stop_ids[punct]

    def _together(self, words: list[str]) -> list[list[int]]:
        """Tokenize the words as one string, which is twice as fast, and split the ids by word."""
        encoding = self._encoding(" ".join(words))
        ids = encoding.ids
        space_offsets = np.cumsum([-1, *(len(word) + 1 for word in words)])
        bounds = np.searchsorted(
            [start for start, _ in encoding.offsets], space_offsets
        )
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters to their normalized form, skipping those the pre-tokenizer splits on."""
    if tokenizer.pre_tokenizer is None:
        return {}
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    normalization_map = {}
    for letter in filter(str.isalpha, map(chr, range(_PLAIN_LETTERS_END))):
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(f"a{letter}a"))
        if len(pre_tokens) == 1 and (match := re.fullmatch("a(.+)a", pre_tokens[0][0])):
            normalization_map[ord(letter)] = match[1]
    return normalization_map
