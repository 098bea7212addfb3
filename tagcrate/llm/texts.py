"""Document keys and helpers for processing text in Python UDFs in small blocks."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the input, so split Spark's batches to this size.
_BLOCK_SIZE = 2**20
_ROW_OVERHEAD = 256

# Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
_ASCII_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as an empty string."""
    return coalesce("text", lit("")).cast("binary")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256. Collisions are negligible at a trillion values."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Return a (`doc_id`, `text_id`) key that identifies documents with null or duplicate ids."""
    return struct("doc_id", digest(text_bytes()).alias("text_id")).alias("row_key")


def iter_blocks(values: pa.Array, block_size: int = _BLOCK_SIZE) -> Iterator[pa.Array]:
    """Split non-null texts or lists into consecutive blocks. A single value is never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    block_ids = np.cumsum(length_func(values).to_numpy() + _ROW_OVERHEAD) // block_size
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def map_blocks(
    func_factory: Callable[[], Callable], return_type: str, values: Column
) -> Column:
    """Apply a function to `values` block by block. Each task builds it once via `func_factory`."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for block in iter_blocks(batch):
                yield pa.array(func(block), arrow_type)
        # Release memory, since the idle Python worker stays alive during later JVM stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(compute, return_type)(values)


def map_texts(
    func_factory: Callable[[], Callable[[bytes], Any]], return_type: str
) -> Column:
    """Apply a function to the bytes of each value in the `text` column using `map_blocks`."""

    def make_block_func() -> Callable[[pa.Array], list]:
        func = func_factory()
        return lambda block: [func(text) for text in block.to_pylist()]

    return map_blocks(make_block_func, return_type, text_bytes())


def extract_words(text: bytes) -> list[bytes]:
    """Split text into lowercase words, dropping digits and punctuation."""
    if not text.isascii():
        text = _UNICODE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return text.lower().translate(_ASCII_TO_SPACE).split()


def byte_ngrams(data: bytes, width: int) -> np.ndarray:
    """Return every n-gram of `width` bytes (at most eight) as a little-endian integer."""
    count = max(0, len(data) - width + 1)
    windows = np.ndarray((count,), "<u8", data + bytes(8), strides=(1,))
    return windows & np.uint64(256**width - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
