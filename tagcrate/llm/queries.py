"""Queries that run each corpus operator on full tables with its production settings.

The data directory contains `documents`, `labels`, `embeddings` and `pages` as `<table>.parquet`.
Tokenizer files are read from `TOKENIZER_DIR` unless another directory is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, size, transform, when

from tagcrate.functions.values import is_finite
from tagcrate.llm.boilerplate import remove_boilerplate
from tagcrate.llm.chunk_dedup import find_exact_duplicates
from tagcrate.llm.jaccard_join import find_near_duplicates
from tagcrate.llm.kd_search import nearest_neighbours
from tagcrate.llm.languages import identify_languages
from tagcrate.llm.packing import pack_documents
from tagcrate.llm.pieces import encode_sampled
from tagcrate.llm.quality import classify_quality
from tagcrate.llm.toxicity import classify_toxicity
from tagcrate.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, is_likely_spam

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for nulls."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `label_col` from `labels` as `label`, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    return labels.select("doc_id", col(label_col).alias("label"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each vector whose id is a multiple of 50.

    Components are first quantised to floor(256 x), so that scores are integers and ties are exact.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    quantised_embedding = transform(
        "embedding", lambda x: when(is_finite(x), floor(256 * x.cast("double")))
    )
    quantised = vectors.select("vec_id", quantised_embedding.alias("embedding"))
    neighbours = nearest_neighbours(
        quantised.where(col("vec_id") % 50 == 0), quantised, k=5
    )
    return neighbours.withColumn("score", col("score").try_cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the purity of its template."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, is_likely_spam(col("url"), col("html")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from 0 to 1, with `predicted` (score >= 0.3) and `held_out` flags."""
    docs = read_table(spark, data_dir, "documents")
    return _format_predictions(
        classify_quality(docs, training_labels(spark, data_dir, "quality")), "keep"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    held_out = in_fold(2, 4)
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.withColumn("lang", when(~held_out, col("lang")))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in five or more sources from each document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece encoding of each document and flag whether it round-trips."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_sampled(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encoded.withColumn("n_pieces", size("ids").cast("bigint"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (5-word shingles, Jaccard >= 0.8)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "kept", "row_key"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack sequences of up to 2048 tokens and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity from 0 to 1, with `predicted` (score >= 0.5) and `held_out` flags."""
    docs = read_table(spark, data_dir, "documents")
    return _format_predictions(
        classify_toxicity(docs, training_labels(spark, data_dir, "toxic")), "toxic"
    )


def _format_predictions(scored: DataFrame, prediction_col: str) -> DataFrame:
    predicted = col(prediction_col).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)
