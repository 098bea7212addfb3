"""Traverse folder trees stored as an adjacency list of entries with parent IDs.

An entry is reachable if it is a root or its parent is a reachable folder. Entries under a missing
parent, under a file or in a cycle are unreachable. Only folders are traversed; files are joined to
the result once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit

from tagcrate.functions.paths import audio_extension
from tagcrate.functions.text import garbled, has_non_ascii
from tagcrate.plans.graphs import FoldFunction, Forest, traverse_to_roots
from tagcrate.plans.joins import salted_lookup_join


def audio_files(entries: DataFrame) -> DataFrame:
    """Return all audio file entries, reachable or not, with their `extension`."""
    files = entries.where(~col("is_dir")).withColumn(
        "extension", audio_extension("entry_name")
    )
    return files.where(col("extension").isNotNull())


def walk_audio_files(entries: DataFrame) -> DataFrame:
    """Return every reachable audio file with its full `path`."""
    segment = concat(lit("/"), "entry_name")
    folders = _resolve_ancestors(
        entries, segment, lambda suffix, prefix: concat(prefix, suffix)
    )
    parents = folders.reached.toDF("parent_id", "folder")
    files = salted_lookup_join(
        audio_files(entries), parents, ["parent_id"], keys_like=entries
    )
    reachable = files.where(col("parent_id").isNull() | col("folder").isNotNull())
    path = concat_ws("", "folder", segment).alias("path")
    return reachable.select("entry_id", path, "extension", "size_bytes", "modified_at")


def folder_rollup(entries: DataFrame) -> DataFrame:
    """Return each reachable folder's depth and recursive file counts, size and latest mtime."""
    depth_increment = col("parent_id").isNotNull().cast("int")
    folders = _resolve_ancestors(entries, depth_increment, lambda acc, x: acc + x)
    file_stats = (
        entries.where(~col("is_dir"))
        .groupBy(col("parent_id").alias("node"))
        .agg(
            count("*").alias("files"),
            count(audio_extension("entry_name")).alias("audio_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("newest"),
        )
    )
    agg_funcs = {
        "files": F.sum,
        "audio_files": F.sum,
        "total_bytes": F.sum,
        "newest": F.max,
    }
    rolled_up = folders.reached.join(
        folders.subtree_totals(file_stats, agg_funcs), "node", "left"
    )
    return rolled_up.withColumnsRenamed({"node": "entry_id", "value": "depth"}).fillna(
        0
    )


def _resolve_ancestors(
    entries: DataFrame, value: Column, fold_func: FoldFunction
) -> Forest:
    folders = entries.where("is_dir").select("entry_id", "parent_id", value)
    return traverse_to_roots(folders.toDF("node", "next", "value"), fold_func)


def non_ascii_names(entries: DataFrame) -> DataFrame:
    """Return entries with non-ASCII names and the garbled `recorded_name` a scrape will store."""
    return entries.where(has_non_ascii("entry_name")).select(
        "entry_id", "entry_name", garbled(col("entry_name")).alias("recorded_name")
    )
