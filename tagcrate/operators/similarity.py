"""Exact similarity join of albums by song titles, without an all-pairs comparison.

Albums with identical titles are deduplicated into one *title set*. Prefix filtering then limits
comparisons to sets that share some of their rarest titles, as all similar sets must (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008). Titles are kept one per row
throughout, so there is no limit on the number of titles per album.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tagcrate.functions.tags import has_album
from tagcrate.functions.text import lower_trim
from tagcrate.plans.graphs import connected_components
from tagcrate.plans.joins import lookup_join, salted_lookup_join, tiled_join
from tagcrate.plans.staging import materialize
from tagcrate.plans.windows import ordered_groups, running_sum
from tagcrate.schema import ALBUM_KEY

# Maximum size of a set whose signatures are built from pairs of its rarest titles.
_SMALL_SET_SIZE = 40


def similar_albums(
    flat_df: DataFrame, min_percent: int = 70, min_titles: int = 5
) -> DataFrame:
    """Return all album pairs whose titles have a Jaccard similarity of at least `min_percent`.

    Titles are lowercased and trimmed. Albums with fewer than `min_titles` titles are excluded.
    """
    _, albums, similar_pairs = _find_similar_sets(flat_df, min_percent, min_titles)
    return _expand_to_album_pairs(similar_pairs, albums)


def album_groups(
    flat_df: DataFrame, min_percent: int = 70, min_titles: int = 5
) -> DataFrame:
    """Cluster `similar_albums` into connected components, returning one row per matched album.

    The graph is built on title sets, so identical albums add one row each and generate no pairs.
    """
    titles, albums, similar_pairs = _find_similar_sets(flat_df, min_percent, min_titles)
    components = connected_components(
        similar_pairs.select("set_a", "set_b").toDF("a", "b")
    )
    labeled = salted_lookup_join(
        albums, materialize(components.toDF("set", "group")), ["set"]
    )
    grouped = materialize(
        labeled.withColumn("group", coalesce("group", "set")).drop("set")
    )
    groups = grouped.groupBy("group").agg(
        F.min(struct(*ALBUM_KEY)).alias("first"), count("*").alias("group_size")
    )
    multi_album_groups = materialize(groups.where("group_size > 1"))
    members = materialize(
        salted_lookup_join(grouped, multi_album_groups, ["group"], "inner")
    )
    title_counts = (
        salted_lookup_join(
            titles, members.select(*ALBUM_KEY, "group"), ALBUM_KEY, "inner"
        )
        .groupBy("group")
        .agg(count_distinct("title").alias("group_titles"))
    )
    return salted_lookup_join(members, materialize(title_counts), ["group"]).select(
        *ALBUM_KEY,
        col("size").alias("titles"),
        *(col("first")[name].alias(f"first_{name}") for name in ALBUM_KEY),
        "group_size",
        "group_titles",
    )


def _find_similar_sets(
    flat_df: DataFrame, min_percent: int, min_titles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the titles per album, the title set of each album, and the pairs of similar sets."""
    titles = flat_df.where(has_album()).select(
        *ALBUM_KEY, lower_trim("title").alias("title")
    )
    titles = materialize(titles.where("title != ''").distinct())
    albums = materialize(_title_sets(titles).where(col("size") >= min_titles))
    members = materialize(_shared_titles(titles, albums))

    signatures = materialize(_build_signatures(members, min_percent))
    overlaps = _compute_overlaps(_candidate_pairs(signatures, min_percent), members)
    return (
        titles,
        albums,
        overlaps.where(col("shared") * 100 >= col("either") * min_percent),
    )


def _title_sets(titles: DataFrame) -> DataFrame:
    """Compute each album's `size` and `set`, an order-independent 128-bit hash of its titles."""
    hash_halves = (F.hex(bit_xor(xxhash64(lit(seed), "title"))) for seed in (0, 1))
    return titles.groupBy(*ALBUM_KEY).agg(
        concat_ws("-", *hash_halves).alias("set"), count("*").alias("size")
    )


def _shared_titles(titles: DataFrame, albums: DataFrame) -> DataFrame:
    """Return (`set`, `size`, `title`, `uses`) for titles that appear on more than one album.

    A title unique to one album counts toward the set size but is not needed otherwise.
    """
    title_counts = (
        titles.groupBy("title").agg(count("*").alias("uses")).where("uses > 1")
    )
    shared = salted_lookup_join(titles, title_counts, ["title"], "inner")
    members = salted_lookup_join(shared, albums, ALBUM_KEY, "inner", keys_like=titles)
    return members.select("set", "size", "title", "uses").distinct()


def _is_similar(overlap: Column, size_sum: Column, min_percent: int) -> Column:
    return overlap * 100 >= (size_sum - overlap) * min_percent


def _build_signatures(members: DataFrame, min_percent: int) -> DataFrame:
    """Build prefix-filter signatures per `set`, so that any two similar sets share at least one.

    A title's `reach` is its rank within the set, most frequent first. The overlap of two sets is
    bounded by the rank of their rarest shared title; `most_shared` holds that bound for a
    signature. Frequent titles such as `Intro` have too small a `reach` to produce a signature.

    Large sets use single titles as signatures, and small sets use title pairs. Pairs stay selective
    for the many compilations drawn from the same pool of songs, where no single title is rare.
    """
    by_frequency = ordered_groups(members, ["set"], [-col("uses"), xxhash64("title")])
    ranked = by_frequency.add(reach=running_sum(lit(1))).rows()
    rank, size = col("reach"), col("size")

    def can_meet_threshold(overlap: Column) -> Column:
        """Check whether this overlap is enough in the best case, when the other set is a subset."""
        return _is_similar(overlap, size + overlap, min_percent)

    uses_single_titles = (size > _SMALL_SET_SIZE) | can_meet_threshold(lit(1))
    single_titles = ranked.where(uses_single_titles & can_meet_threshold(rank))

    may_match_small_set = size * min_percent <= _SMALL_SET_SIZE * 100
    rarer_window = (
        Window.partitionBy("set")
        .orderBy("reach")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    title_pairs = (
        ranked.where(may_match_small_set & can_meet_threshold(rank + 1))
        .withColumn("rarer_titles", collect_list("title").over(rarer_window))
        .withColumn("rarer_title", explode("rarer_titles"))
    )
    signatures = single_titles.select("set", "size", xxhash64("title"), rank).union(
        title_pairs.select("set", "size", xxhash64("title", "rarer_title"), rank + 1)
    )
    return signatures.toDF("set", "size", "signature", "most_shared")


def _candidate_pairs(signatures: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs of distinct sets that may meet the threshold, with the smaller set as `a`."""
    signature_counts = signatures.groupBy("signature").agg(count("*").alias("signers"))
    shared = lookup_join(
        signatures, signature_counts.where("signers > 1"), ["signature"], "inner"
    )
    # Matching a set of equal or greater size requires a larger overlap.
    smaller = shared.where(
        _is_similar(col("most_shared"), col("size") * 2, min_percent)
    )
    side_columns = ("set", "size", "most_shared")
    pairs = tiled_join(
        _with_side_suffix(shared, "b", *side_columns),
        _with_side_suffix(smaller, "a", *side_columns),
        "signature",
        "signers",
    )
    size_sum = col("size_a") + col("size_b")
    return (
        pairs.where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .where(
            _is_similar(least("most_shared_a", "most_shared_b"), size_sum, min_percent)
        )
        .select("set_a", "set_b", size_sum.alias("both_sizes"))
        .distinct()
    )


def _compute_overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact intersection size (`shared`) and union size (`either`) of each set pair."""
    titles = members.select("set", "title")
    titles_a = pairs.join(_with_side_suffix(titles, "a", "set"), "set_a")
    intersection = lookup_join(
        titles_a, _with_side_suffix(titles, "b", "set"), ["set_b", "title"], "left_semi"
    )
    overlaps = intersection.groupBy("set_a", "set_b", "both_sizes").agg(
        count("*").alias("shared")
    )
    return overlaps.withColumn("either", col("both_sizes") - col("shared")).drop(
        "both_sizes"
    )


def _expand_to_album_pairs(similar_pairs: DataFrame, albums: DataFrame) -> DataFrame:
    """Expand similar set pairs to album pairs, including albums with identical title sets."""
    sets = albums.groupBy("set", "size").agg(count("*").alias("copies"))
    identical_pairs = sets.where("copies > 1").selectExpr(
        "set AS set_a", "set AS set_b", "size AS shared", "size AS either"
    )
    albums_a, albums_b = (
        _with_side_suffix(albums.drop("size"), side, "set", *ALBUM_KEY) for side in "ab"
    )
    with_album_a = similar_pairs.unionByName(identical_pairs).join(albums_a, "set_a")

    album_counts = _with_side_suffix(sets.drop("size"), "b", "set")
    album_pairs = tiled_join(
        lookup_join(with_album_a, album_counts, ["set_b"]),
        lookup_join(albums_b, album_counts, ["set_b"]),
        "set_b",
        key_rows="copies",
    )

    key_a = _album_key_struct("a")
    key_b = _album_key_struct("b")
    first = least(key_a, key_b)
    second = greatest(key_a, key_b)
    return album_pairs.where((col("set_a") != col("set_b")) | (key_a < key_b)).select(
        *(first[name].alias(f"{name}_a") for name in ALBUM_KEY),
        *(second[name].alias(f"{name}_b") for name in ALBUM_KEY),
        "shared",
        (col("shared") / col("either")).alias("similarity"),
    )


def _with_side_suffix(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Suffix the given column names with their side of the pair."""
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in columns})


def _album_key_struct(side: str) -> Column:
    return struct(*(col(f"{name}_{side}").alias(name) for name in ALBUM_KEY))
