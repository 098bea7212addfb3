"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. Every stage except the last only filters `docs`, without modifying rows.
Each result is materialized to shared storage, so losing an executor never recomputes an earlier
stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tagcrate.llm.chunk_dedup import find_exact_duplicates
from tagcrate.llm.jaccard_join import find_near_duplicates
from tagcrate.llm.packing import pack_documents
from tagcrate.llm.quality import QUALITY_THRESHOLD, fit_quality
from tagcrate.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_table,
    tokenizer_file,
    training_labels,
)
from tagcrate.llm.shuffles import drop_rejected_rows
from tagcrate.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tagcrate.plans.staging import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, scoring each full text independently.

    Null and blank texts are dropped, and duplicate rows are kept or dropped together. If there are
    no training labels, only null and blank texts are dropped.
    """
    return docs.where(
        fit_quality(docs, training_labels(spark, sf_dir, "quality"))
        >= QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the toxicity classifier, scoring each full text independently.

    Null and blank texts are kept, and duplicate rows are kept or dropped together. If there are no
    training labels, all rows are kept.
    """
    return docs.where(
        fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")) < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest.

    Ties are broken by smallest id. Null and blank texts count as duplicates of each other, and
    identical rows are kept at most once.
    """
    return drop_rejected_rows(
        docs, find_exact_duplicates(docs).where(~col("kept")), distinct=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id (nulls last) in each connected component.

    Null and blank texts never match and are kept. Identical rows are kept at most once.
    """
    return drop_rejected_rows(
        docs, find_near_duplicates(docs).where(~col("kept")), distinct=True
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 2048 tokens.

    Returns document chunks with their token ids and a checksum. A null or empty text yields only
    the end-of-document token, and a long text is split into multiple chunks.
    """
    chunks_df = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
