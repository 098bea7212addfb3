"""Tests that skew-resistant plans match naive results and distribute hot keys across tasks."""

import random
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lag,
    lead,
    spark_partition_id,
    when,
)

from tagcrate.plans import staging, windows
from tagcrate.plans.graphs import connected_components, traverse_to_roots
from tagcrate.plans.groups import (
    coalesce_for_sketches,
    hot_group_predicate,
    latest_per_key,
    most_frequent,
)
from tagcrate.plans.joins import lookup_join, salted_lookup_join, tiled_join
from tagcrate.session import HOT_GROUP_ROWS
from tests.helpers import (
    collect_multiset,
    data_files,
    final_plan,
    collect_rows,
    make_df,
)

ROWS = 30_000
FIXED_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 20% of values are null."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 3001) AS key",
        "pmod(hash(id), 50) AS time",
        "if(id % 5 = 0, NULL, hash(id, 1) % 1000) AS value",
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_sliced_window_matches_native_window_and_distributes_hot_key(configure, skewed):
    configure({HOT_GROUP_ROWS: 500, **FIXED_PARTITIONS})
    groups = windows.ordered_groups(skewed, ["key"], ["time", "id"])
    sliced_df = groups.add(
        total=windows.running_sum("value"),
        least=windows.running_min("value"),
        most=windows.running_max("value"),
        before=windows.lag_value("id"),
        after=windows.lead_value("id"),
    ).rows()
    window = Window.partitionBy("key").orderBy("time", "id")
    functions = [F.sum("value"), F.min("value"), F.max("value"), lag("id"), lead("id")]
    baseline_df = skewed.select("*", *(function.over(window) for function in functions))

    assert collect_multiset(sliced_df) == collect_multiset(baseline_df)
    assert largest_partition_fraction(staging.checkpoint(baseline_df)) > 0.5
    assert largest_partition_fraction(staging.checkpoint(sliced_df)) < 0.25


def test_chained_window_functions_respect_preceding_filter(configure, skewed):
    configure({HOT_GROUP_ROWS: 500})
    predicate = (col("time") != col("before")) & ~col("time").between(10, 40)
    groups = windows.ordered_groups(skewed, ["key"], ["time", "id"])
    chained = (
        groups.add(before=windows.lag_value("time"))
        .where(predicate)
        .add(after=windows.lead_value("id"))
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    baseline_df = (
        skewed.withColumn("before", lag("time").over(window))
        .where(predicate)
        .withColumn("after", lead("id").over(window))
    )
    assert collect_multiset(chained.rows()) == collect_multiset(baseline_df)
    assert final_plan(chained.whole).count("Exchange") == 1


def test_deduplication_is_opt_in_and_limited_to_hot_groups(configure):
    configure({HOT_GROUP_ROWS: 5})
    df = make_df([(1, 7)] * 9 + [(2, 7)] * 2, "key int, time int")
    assert collect_multiset(
        windows.ordered_groups(df, ["key"], ["time"]).rows()
    ) == collect_multiset(df)
    deduplicated = windows.ordered_groups(df, ["key"], ["time"], copies_matter=False)
    assert collect_multiset(deduplicated.rows()) == {(1, 7): 1, (2, 7): 2}


def test_coalesce_for_sketches_caps_partition_count(spark):
    df = coalesce_for_sketches(spark.range(10, numPartitions=50_000))
    assert df.rdd.getNumPartitions() == 4_096


def test_hot_group_predicate_matches_only_groups_above_threshold(configure, skewed):
    configure({HOT_GROUP_ROWS: 50_000})
    assert hot_group_predicate(skewed, ["key"]) is None
    configure({HOT_GROUP_ROWS: 500})
    assert collect_multiset(
        skewed.where(hot_group_predicate(skewed, ["key"]))
    ) == collect_multiset(skewed.where("key = 0"))


def test_default_hot_group_threshold_scales_with_rows_per_task(spark, configure):
    def find_hot_keys(num_rows: int) -> list[int]:
        """Return the hot keys when key 0 has 1/3 of the rows and key 1 has 1/15."""
        df = spark.range(num_rows).selectExpr(
            "if(id % 3 = 0, 0, if(id % 15 = 1, 1, id)) AS key"
        )
        is_hot = hot_group_predicate(df, ["key"])
        return (
            []
            if is_hot is None
            else sorted(k for (k,) in collect_multiset(df.where(is_hot).distinct()))
        )

    assert find_hot_keys(15_000) == []
    assert find_hot_keys(900_000) == find_hot_keys(18_000_000) == [0]
    configure({"spark.sql.shuffle.partitions": 100})
    assert find_hot_keys(900_000) == [0]
    assert find_hot_keys(18_000_000) == [0, 1]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_allows_aqe_skew_handling_between_aggregations(
    configure, skewed, how
):
    configure(
        {
            **FIXED_PARTITIONS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = skewed.groupBy("key").count().where("key < 2000")
    baseline_df, optimized_df = (
        joined_df.groupBy("key").agg(
            F.sum("id"), F.sum("value"), F.max(joined_df.columns[-1])
        )
        for joined_df in (
            skewed.join(counts_df, "key", how),
            lookup_join(skewed, counts_df, ["key"], how),
        )
    )
    assert collect_multiset(optimized_df) == collect_multiset(baseline_df)
    assert "skew=true" in final_plan(optimized_df)
    assert "skew=true" not in final_plan(baseline_df)


def test_lookup_join_matches_null_keys_only_when_null_safe():
    df = make_df([(None,), (1,)], "key int")
    lookup_df = make_df([(None, "nothing"), (1, "one")], "key bigint, name string")
    assert set(collect_multiset(lookup_join(df, lookup_df, ["key"]))) == {
        (None, None),
        (1, "one"),
    }
    assert set(
        collect_multiset(lookup_join(df, lookup_df, ["key"], null_safe=True))
    ) == {(None, "nothing"), (1, "one")}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("copied_key", [0, 2_500, None])
def test_salted_lookup_join_distributes_matched_unmatched_and_null_hot_keys(
    spark, configure, skewed, how, copied_key
):
    configure(
        {HOT_GROUP_ROWS: 500, **FIXED_PARTITIONS, "spark.sql.shuffle.partitions": 16}
    )
    df = skewed.select(
        when(col("key") > 0, col("key")).otherwise(copied_key).alias("key")
    )
    lookup_df = spark.range(2_000).selectExpr("int(id) AS key", "hex(id) AS name")
    salted_df = staging.checkpoint(salted_lookup_join(df, lookup_df, ["key"], how))
    assert collect_multiset(salted_df) == collect_multiset(
        df.join(lookup_df, "key", how)
    )
    assert largest_partition_fraction(salted_df) < 0.3


def test_salted_lookup_join_is_lazy_when_lookup_is_broadcastable(spark):
    failing_df = spark.range(10**9).selectExpr(
        "if(id < 0, id, raise_error('was read')) AS key"
    )
    assert salted_lookup_join(
        failing_df, make_df([(1,)], "key bigint"), ["key"]
    ).columns == ["key"]


def test_tiled_join_distributes_cross_product_of_hot_key(spark, configure):
    configure(FIXED_PARTITIONS)
    left_df = spark.range(ROWS).selectExpr("id AS a", "0 AS key", f"{ROWS} AS size")
    right_df = spark.range(3).selectExpr("id AS b", "0 AS key", f"{ROWS} AS size")
    pairs_df = staging.checkpoint(tiled_join(left_df, right_df, "key", key_rows="size"))
    assert pairs_df.count() == pairs_df.distinct().count() == 3 * ROWS
    assert largest_partition_fraction(pairs_df) < 0.3


def test_most_frequent_skips_nulls_and_breaks_ties_by_value():
    rows = [
        (1, "b", None),
        (1, "a", None),
        (1, None, 7),
        (1, None, None),
        (2, None, None),
    ]
    df = make_df(rows, "key int, text string, number int")
    modes_df = most_frequent(df, ["key"], "text", "number")
    assert set(collect_multiset(modes_df)) == {(1, "a", 7), (2, None, None)}


def test_latest_per_key_returns_full_row_including_nulls():
    df = make_df(
        [("old", 1, 1), (None, 1, 2), ("only", 2, 1)], "value string, key int, time int"
    )
    assert set(collect_multiset(latest_per_key(df, ["key"], ["time"]))) == {
        (None, 1, 2),
        ("only", 2, 1),
    }


def test_deep_chain_traversal_takes_few_passes_and_aggregates_subtrees(spark):
    depth = 3_000
    chain_df = spark.range(depth).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS next", "1 AS value"
    )
    forest = traverse_to_roots(chain_df, lambda acc, x: acc + x)
    totals_df = forest.subtree_totals(
        chain_df.select("node", "value"), {"value": F.sum}
    )

    assert len(forest.passes) == 5
    assert dict(collect_rows(forest.reached)) == {
        node: node + 1 for node in range(depth)
    }
    assert dict(collect_rows(totals_df)) == {
        node: depth - node for node in range(depth)
    }


def test_traversal_excludes_nodes_leading_to_cycles_or_missing_parents():
    edges = [(1, None, "a"), (2, 1, "b")]
    edges += [(3, 4, "c"), (4, 3, "d"), (5, 4, "e"), (6, 6, "f"), (7, 9, "g")]
    forest = traverse_to_roots(
        make_df(edges, "node int, next int, value string"), concat
    )
    assert set(collect_multiset(forest.reached)) == {(1, "a"), (2, "ba")}


def test_connected_components_match_naive_set_merging():
    rng = random.Random(1)
    path = [(n, n + 1) for n in range(300)]
    star = [(1_000, n) for n in range(1_001, 1_200)]
    edges = (
        path + star + [tuple(rng.sample(range(2_000, 2_400), 2)) for _ in range(200)]
    )
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )

    labels_df = connected_components(make_df(edges, "a int, b int"))
    actual = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert Counter(frozenset(nodes) for _, nodes in actual) == Counter(
        set(components.values())
    )


def test_materialize_writes_to_shared_folder(spark):
    (path,) = staging.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert staging.shared_folder(spark).removeprefix("file:") in path


def test_temporary_table_is_cleaned_up_on_exception(spark):
    with pytest.raises(InterruptedError), staging.temporary_table(
        spark.range(3)
    ) as temp_df:
        folder = temp_df.inputFiles()[0].rpartition("/")[0]
        assert data_files(folder)
        raise InterruptedError
    assert not data_files(folder)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_write_table_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        staging.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"
