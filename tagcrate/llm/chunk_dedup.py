"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by a *recipe*, its ordered list of
chunk IDs. Chunk bytes are shuffled once, after map-side deduplication, to check for fingerprint
collisions. Later stages shuffle only the recipes, which are a few hundred times smaller than the
texts.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tagcrate.llm.shuffles import with_group_aggregates
from tagcrate.llm.texts import byte_ngrams, map_texts, row_key, mix64
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize

_WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that ignores whitespace.

    The hash of each 8-byte window marks a candidate boundary with probability 1 / `cut_one_in`.
    """

    min_bytes: int = 1_024
    cut_one_in: int = 2_048
    max_bytes: int = 16_384
    fingerprint_bits: int = 63

    def chunks(self, text: bytes) -> list[tuple[int, bytes]]:
        """Return the fingerprint and content of each chunk, in order."""
        data = text.translate(None, _WHITE_SPACE)
        is_boundary = mix64(byte_ngrams(data, 8)) < 2**64 // self.cut_one_in
        boundaries = np.append(np.flatnonzero(is_boundary) + 8, len(data))
        chunks, start = [], 0
        while start < len(data):
            end = boundaries[
                np.searchsorted(boundaries, min(start + self.min_bytes, len(data)))
            ]
            content = data[start : min(end, start + self.max_bytes)]
            chunks.append(
                (
                    xxhash.xxh3_64_intdigest(content) >> 64 - self.fingerprint_bits,
                    content,
                )
            )
            start += len(content)
        return chunks

    def summary(self, text: bytes) -> tuple[list[int], str]:
        """Return the chunk fingerprints and the SHA-256 of the concatenated chunks."""
        chunks = self.chunks(text)
        text_hash = hashlib.sha256(b"".join(content for _, content in chunks))
        return [fingerprint for fingerprint, _ in chunks], text_hash.hexdigest()


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose texts are identical, ignoring ASCII whitespace.

    Each group keeps the document with the most code points, breaking ties by smallest ID with nulls
    last. Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`
    (computed with whitespace removed) and `row_key`.

    Null, empty and blank texts compare equal. Texts are compared in full regardless of length. Rows
    with the same ID and text count as one document; rows that share only an ID are separate
    documents. Empty input returns an empty result.
    """
    summary = map_texts(
        lambda: chunker.summary, "fingerprints array<bigint>, text_sha256 string"
    )
    code_points = coalesce(length("text"), lit(0)).alias("code_points")
    summarized = docs.select(row_key(), code_points, summary.alias("summary"))
    summaries = materialize(
        summarized.select("row_key", "code_points", "summary.*").distinct()
    )

    doc_id = col("row_key.doc_id")
    sort_key = struct(-col("code_points"), doc_id.isNull(), "row_key")
    grouped = with_group_aggregates(
        _with_verified_chunk_ids(summaries, docs, chunker),
        ["recipe"],
        "row_key",
        keeper=F.min(sort_key)["row_key"],
        group_size=count("*"),
    )
    return grouped.select(
        doc_id,
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper") == col("row_key")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _with_verified_chunk_ids(
    summaries: DataFrame, docs: DataFrame, chunker: Chunker
) -> DataFrame:
    """Convert `fingerprints` to a `recipe` of chunk IDs verified against the chunk bytes.

    A collision-free fingerprint is used as the ID. On a collision, the ID also includes the chunk's
    rank among the colliding contents, so different texts are never merged.
    """
    chunks_col = map_texts(
        lambda: chunker.chunks, "array<struct<fingerprint bigint, content binary>>"
    )
    contents = (
        docs.select(inline(chunks_col))
        .groupBy("fingerprint")
        .agg(sort_array(collect_set("content")).alias("contents"))
    )
    collisions = materialize(contents.where(size("contents") > 1))
    if collisions.isEmpty():
        return summaries.withColumnRenamed("fingerprints", "recipe")

    chunks = docs.select(row_key(), "text").select("row_key", posexplode(chunks_col))
    colliding = lookup_join(
        chunks.select("row_key", "pos", "col.*"), collisions, ["fingerprint"], "inner"
    )
    rank = struct("pos", array_position("contents", col("content")).alias("place"))
    ranks = colliding.groupBy("row_key").agg(
        sort_array(collect_set(rank)).alias("places")
    )
    with_ranks = summaries.join(ranks, "row_key", "left")
    return materialize(
        with_ranks.withColumn("recipe", struct("fingerprints", "places"))
    )
