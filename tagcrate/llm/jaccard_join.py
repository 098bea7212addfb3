"""Exact self-join of documents on the Jaccard similarity of their word shingles.

`group_matrix` finds the links using a token-group matrix. This module reduces its input without
losing any matches, then computes connected components from the links:

1. Deduplicate identical texts into one row with a count.
2. Prune texts that have too many unique shingles to be similar to any other text.
3. Replace unique shingles with their count. Texts that become identical, such as pages generated
   from one template, are merged into a single *node*.

Each step is materialized to shared storage, so losing an executor reruns at most the current step.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagcrate.llm.group_matrix import prefix_length, link_nodes, max_missing_tokens
from tagcrate.llm.shingles import shingle_set
from tagcrate.llm.shuffles import select_row_keys, lean_steps, with_group_aggregates
from tagcrate.llm.texts import digest, map_texts, row_key
from tagcrate.plans.graphs import connected_components
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize

# Step 2 samples a fixed fraction of the hash space: this factor times the allowed fraction of
# missing tokens. Texts with too few unique shingles in that range pass through to the next step.
_SCREEN_MARGIN = 1.5


def find_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, group_rows: int = 512
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose shingle sets have Jaccard similarity >= `percent`.

    Shingles come from `shingle_set` and are compared by 64-bit hash. Returns one row per document:
    `doc_id`, `n_shingles`, `component_id` (the smallest ID in its connected component), `n_links`
    (the number of other similar documents), `kept` (true once per component) and `row_key`.

    Null, empty and blank texts have no shingles or links. Texts are compared in full regardless of
    length. Rows with the same ID and text count as one document; rows that share only an ID are
    separate documents. Null IDs sort last. Empty input returns an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    keyed_docs = docs.select(row_key(), "text")
    with lean_steps(docs.sparkSession):
        profiles = materialize(
            _build_shingle_profiles(keyed_docs, percent, shingle_words)
        )
        documents = profiles.select("row_key", "row_key.text_id", "size").distinct()
        texts = materialize(_distinct_texts(documents))
        shingle_sets = materialize(
            _build_shingle_sets(
                keyed_docs,
                _filter_candidate_texts(texts, profiles, percent),
                shingle_words,
            )
        )
        text_nodes = materialize(_build_nodes(shingle_sets, texts, percent))
        nodes = text_nodes.groupBy("node").agg(
            F.sum("copies").alias("weight"),
            *(first(name).alias(name) for name in ("size", "shared", "anchor")),
        )
        links = materialize(link_nodes(materialize(nodes), percent, group_rows))
        components = materialize(_assign_components(texts, text_nodes, links, percent))

    has_shingles = col("size") > 0
    canonical_key = when(has_shingles, col("first.row_key")).otherwise(col("row_key"))
    return lookup_join(documents, components, ["text_id"]).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        when(has_shingles, col("n_links")).otherwise(0).alias("n_links"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def _build_shingle_profiles(
    keyed_docs: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return each row's shingle set `size` and its tokens in the sampled hash range (`screened`)."""
    sample_fraction = min(1.0, _SCREEN_MARGIN * (100 - percent) / 100)
    max_sampled_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def build_profile(text: bytes) -> tuple[int, np.ndarray]:
        tokens = shingle_set(text, shingle_words)
        return len(tokens), tokens[tokens <= max_sampled_hash]

    profile_col = map_texts(
        lambda: build_profile, "size bigint, screened array<bigint>"
    )
    return keyed_docs.select("row_key", profile_col.alias("profile")).select(
        "row_key", "profile.*"
    )


def _distinct_texts(documents: DataFrame) -> DataFrame:
    """Return one row per `text_id` with its `size`, number of `copies` and `first` document."""
    sort_key = struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    return documents.groupBy("text_id", "size").agg(
        count("*").alias("copies"), F.min(sort_key).alias("first")
    )


def _filter_candidate_texts(
    texts: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Return one `row_key` per text with at most `max_missing_tokens` sampled unique tokens."""
    postings = profiles.select(
        xxhash64("row_key.text_id").alias("owner"), explode("screened").alias("token")
    )
    token_owners = postings.groupBy("token").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    unique_counts = token_owners.where("owner = last").groupBy("owner").count()
    with_counts = texts.withColumn("owner", xxhash64("text_id")).join(
        unique_counts, "owner", "left"
    )
    is_candidate = (col("size") > 0) & (
        coalesce("count", lit(0)) <= max_missing_tokens(percent)
    )
    return with_counts.where(is_candidate).select("first.row_key")


def _build_shingle_sets(
    keyed_docs: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return all `tokens` of each given text, with a compact surrogate key (`slot`) per text."""
    candidates = keyed_docs.join(
        select_row_keys(texts), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    tokens = map_texts(
        lambda: lambda text: shingle_set(text, shingle_words), "array<bigint>"
    )
    shingle_sets = candidates.select("row_key.text_id", tokens.alias("tokens"))
    return shingle_sets.withColumn("slot", monotonically_increasing_id())


def _build_nodes(shingle_sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compute `shared`, `anchor` and `node` for each text with enough shared tokens to match."""
    postings = shingle_sets.select("slot", explode("tokens").alias("token"))
    doc_freqs = (
        postings.groupBy("token").agg(count("*").alias("holders")).where("holders > 1")
    )
    ranked_tokens = (
        postings.join(materialize(doc_freqs), "token")
        .groupBy("slot")
        .agg(sort_array(collect_list(struct("holders", "token"))).alias("ranked"))
        .withColumn("usual", expr("ranked[size(ranked) DIV 2].holders"))
    )
    # The anchor is a MinHash of the tokens whose document frequency is near the text's median. This
    # excludes both text-specific edits and boilerplate.
    median_freq = col("usual")
    typical_tokens = F.filter(
        "ranked", lambda x: x["holders"].between(median_freq / 2, median_freq * 2)
    )
    text_slots = shingle_sets.select("text_id", "slot").join(texts, "text_id")
    text_features = text_slots.join(ranked_tokens, "slot").select(
        "text_id",
        "size",
        "copies",
        col("ranked.token").alias("shared"),
        array_min(typical_tokens["token"]).alias("anchor"),
    )
    node_id = digest(struct("size", "shared").cast("string"))
    return text_features.where(prefix_length(percent) > 0).withColumn("node", node_id)


def _assign_components(
    texts: DataFrame, text_nodes: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return each `text_id` with its component's `first` document and per-document `n_links`."""
    edges = (
        links.where("node != partner")
        .selectExpr("node AS a", "partner AS b")
        .distinct()
    )
    components = connected_components(edges).join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    # Texts in the same node overlap on exactly its shared tokens, which may be below the threshold.
    overlap = size("shared").cast("bigint")
    is_similar = 100 * overlap >= percent * (2 * col("size") - overlap)
    members = text_nodes.select(
        "text_id", "node", "copies", is_similar.alias("is_alike")
    )
    weighted = with_group_aggregates(
        members, ["node"], "text_id", weight=F.sum("copies")
    ).drop("copies")
    assignments = texts.join(
        lookup_join(weighted, components, ["node"]), "text_id", "left"
    ).selectExpr(
        "text_id",
        "first AS own_first",
        "coalesce(component, if(is_alike, node, text_id)) AS component",
        "coalesce(links, 0) + if(is_alike, weight, copies) - 1 AS n_links",
    )
    with_canonical = with_group_aggregates(
        materialize(assignments), ["component"], "text_id", first=F.min("own_first")
    )
    return with_canonical.select("text_id", "first", "n_links")
