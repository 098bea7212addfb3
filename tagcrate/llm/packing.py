"""Pack documents into training sequences of several lengths and schedule load-balanced steps.

Each document is assigned to the shortest tier that fits it. Tiers are packed longest first, and a
window's remaining capacity is filled from shorter tiers (Yao et al., "Hierarchical balance
packing", 2025). Documents are first hash-partitioned into pools of a few million tokens. This is
the only shuffle of the texts: it mixes the sources, and one task then tokenizes and packs each pool.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagcrate.llm.texts import text_bytes
from tagcrate.llm.tokens import TextEncoder
from tagcrate.llm.word_memory import ID_TYPE
from tagcrate.plans.staging import materialize

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_id long, device int"
)

# Per-row overhead added to the size estimate, so pools of very short texts also stay small.
_ROW_BYTES = 256

# Number of low bits in a sequence or step id that hold its index within the pool.
_POOL_BITS = 32

# An id with more rows than this is treated as a hot key and salted.
_HOT_ID_ROWS = 1_000


class Piece(NamedTuple):
    """A span of `length` tokens from a document, beginning at `start`."""

    length: int
    doc: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (256, 512, 1_024, 2_048),
    devices: int = 8,
    pool_bytes: int = 2**24,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` in the document, its `ids` as
    little-endian 32-bit integers, `doc_tokens`, `sequence_id`, its `offset` in the sequence, and
    the sequence's `tier`, `step_id` and `device`. Every sequence fills its tier exactly, except the
    last one packed in each pool. Sequence and step ids are unique but not consecutive.

    A null or empty text encodes to just `end_id`. Texts exceeding the longest tier are split into
    windows. All rows are packed, including duplicates and rows with a null id. Ties are broken by
    id and text, so packing is reproducible. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_cache = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    end_id_bytes = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def pack_pool(pool: pa.Table) -> pa.Table:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = TextEncoder(
                worker_cache.value["definition"]
            )
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = pool["text"].combine_chunks()
        encoded_docs = [
            encoded + end_id_bytes
            for encoded in worker_cache.value["encoder"].encode(texts)
        ]
        pa.default_memory_pool().release_unused()
        pool_id = pool["pool"][0].as_py()
        doc_ids = pool["doc_id"].to_pylist()
        pieces = _piece_rows(pool_id, doc_ids, encoded_docs, tiers, devices)
        return pa.table([list(column) for column in zip(*pieces)], schema=schema)

    return (
        _partition_into_pools(rows, pool_bytes)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and the piece `lengths` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    keys = ["step_id", "device", "sequence_id", "tier"]
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = pieces.groupBy(*keys).agg(sorted_pieces)
    return sequences.select(
        *keys, ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents of the given lengths into windows, grouped by tier.

    The longest pending piece opens a window of its tier, which is filled greedily with the longest
    pieces that fit. A piece is split only when none fits, and its remainder is requeued.
    """
    tiers = sorted(tiers)
    max_tier = tiers[-1]
    windows = {tier: [] for tier in tiers}
    pending = []
    for doc, length in enumerate(lengths):
        num_full_windows, remainder = divmod(length, max_tier)
        windows[max_tier] += (
            [Piece(max_tier, doc, n * max_tier)] for n in range(num_full_windows)
        )
        if remainder:
            pending.append(Piece(remainder, doc, num_full_windows * max_tier))
    pending.sort()

    while pending:
        tier = capacity = tiers[bisect_left(tiers, pending[-1].length)]
        window = []
        while capacity and pending:
            # If no piece fits, the index is -1, which selects the longest piece.
            piece = pending.pop(bisect_left(pending, (capacity + 1,)) - 1)
            if piece.length > capacity:
                insort(
                    pending,
                    Piece(piece.length - capacity, piece.doc, piece.start + capacity),
                )
                piece = Piece(capacity, piece.doc, piece.start)
            window.append(piece)
            capacity -= piece.length
        windows[max_tier if capacity else tier].append(window)
    return windows


def schedule_steps(
    windows: dict[int, list[list[Piece]]], devices: int
) -> Iterator[tuple[int, int, int, list[Piece]]]:
    """Assign each window to a step and device, yielding (tier, step, device, window).

    Each step holds windows of one tier, with a per-device token budget equal to the longest tier.
    Windows with similar attention cost share a step and are assigned in snake order, so devices
    finish at about the same time.
    """
    step = 0
    snake_order = [*range(devices), *reversed(range(devices))]
    for tier, tier_windows in windows.items():
        by_cost = sorted(
            tier_windows, key=lambda window: -sum(piece.length**2 for piece in window)
        )
        windows_per_step = devices * (max(windows) // tier)
        for start in range(0, len(by_cost), windows_per_step):
            for i, window in enumerate(by_cost[start : start + windows_per_step]):
                yield tier, step, snake_order[i % len(snake_order)], window
            step += 1


def _partition_into_pools(rows: DataFrame, pool_bytes: int) -> DataFrame:
    """Hash-partition rows by id and text into pools of about `pool_bytes`, one per task.

    A hot id may consist of identical rows, which would all hash to the same pool, so its rows are
    salted with their input position. Only the 1,000 most frequent ids are salted; any other id
    accounts for less than 0.1% of the rows.
    """
    (total_bytes,) = rows.agg(F.sum(F.length("text") + _ROW_BYTES)).first()
    hot_key_counts = (
        rows.groupBy(xxhash64("doc_id")).count().where(col("count") > _HOT_ID_ROWS)
    )
    if hot_keys := [
        key for key, _ in hot_key_counts.orderBy(desc("count")).take(1_000)
    ]:
        salt = when(xxhash64("doc_id").isin(hot_keys), monotonically_increasing_id())
        # Materialize the salt, because a retried task may read its rows in a different order.
        rows = materialize(rows.withColumn("place", salt))
    row_hash = xxhash64(*rows.columns)
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)
    pooled = rows.withColumn("pool", pmod(row_hash, lit(num_pools)).cast("int"))
    return pooled.repartitionById(num_pools, "pool")


def _piece_rows(
    pool_id: int,
    doc_ids: list,
    encoded_docs: list[bytes],
    tiers: Sequence[int],
    devices: int,
) -> Iterator[tuple]:
    itemsize = ID_TYPE.itemsize
    base_id = pool_id << _POOL_BITS
    lengths = [len(encoded) // itemsize for encoded in encoded_docs]
    scheduled = schedule_steps(fill_windows(lengths, tiers), devices)
    for sequence_id, (tier, step, device, window) in enumerate(scheduled, base_id):
        offset = 0
        for length, doc, start in window:
            token_ids = encoded_docs[doc][
                start * itemsize : (start + length) * itemsize
            ]
            placement = sequence_id, offset, tier, base_id + step, device
            yield doc_ids[doc], start, length, token_ids, lengths[doc], *placement
            offset += length
