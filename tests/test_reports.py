"""Tests for report results, sort order, query plans and approximation error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import spark_partition_id

from tagcrate.jobs import reports as jobs
from tagcrate.operators import profiling
from tagcrate.operators.running_times import album_running_times
from tagcrate.operators.star import normalize
from tagcrate.plans.staging import checkpoint
from tagcrate.session import HOT_GROUP_ROWS
from tagcrate.sources.tables import read_table
from tests.helpers import final_plan, make_flat_df, collect_rows, run_sql, make_song


def test_tied_tracks_share_running_time_and_total_sums_track_numbers():
    songs_df = make_flat_df(
        make_song(title="c", track=2, length=5_000),
        make_song(title="a", track=1, length=10_000),
        make_song(title="b", track=1, length=20_000),
        make_song(title="silent", track=0, length=None),
        make_song(title="unnumbered", track=None),
        make_song(title="single", album=None),
    )
    assert sorted(
        collect_rows(album_running_times(normalize(songs_df)).drop("ALBUM_ID"))
    ) == [
        ("a", "1/4", "00:10", "00:30"),
        ("b", "1/4", "00:20", "00:30"),
        ("c", "2/4", "00:05", "00:35"),
        ("silent", "0/4", "null:null", "null:null"),
    ]


def test_running_times_use_one_shuffle(spark, sample_dir):
    assert (
        final_plan(jobs.album_running_times(spark, sample_dir)).count("Exchange") == 1
    )


def test_hot_album_with_duplicate_rows_is_distributed_and_stays_sorted(
    spark, configure
):
    configure(
        {HOT_GROUP_ROWS: 500, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    songs_df = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(if(id % 2 = 0, 0, id % 997))) AS ALBUM_ID",
        "'Title' AS title",
        "int(if(id % 2 = 0, 5, id % 13)) AS track",
        "1000L AS length",
    )
    report_df = checkpoint(album_running_times(songs_df))
    sort_keys = [
        (row.ALBUM_ID, int(row.fmtTrack.split("/")[0])) for row in report_df.collect()
    ]
    assert len(sort_keys) == 20_000
    assert sort_keys == sorted(sort_keys)
    assert (
        max(
            size
            for _, size in report_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5_000
    )


def test_album_track_counts_and_histogram_are_sorted_by_count_descending(
    spark, sample_dir
):
    counts = [
        count for *_, count in collect_rows(jobs.album_track_counts(spark, sample_dir))
    ]
    histogram = collect_rows(jobs.album_size_histogram(spark, sample_dir))
    assert counts == sorted(counts, reverse=True)
    assert histogram == sorted(histogram, key=lambda row: (-row[1], row[0]))
    assert sum(size * album_count for size, album_count in histogram) == sum(counts)


def test_stats_scan_two_columns_once(spark, sample_dir):
    plan = final_plan(jobs.collection_stats(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<album:string,artist:string>" in plan


def test_longest_albums_apply_partial_top_n_before_genre_shuffle(spark, sample_dir):
    plan = final_plan(jobs.longest_albums_per_genre(spark, sample_dir))
    assert "row_number(), 5, Partial" in plan


def test_approximate_counts_are_within_tolerance(spark, sample_dir, odd_dir, empty_dir):
    exact_counts_sql = """
        SELECT regexp_extract(filename, '/([^/]*)/', 1) AS root, count(*), count(DISTINCT artist),
               count(DISTINCT (artist, album)) FILTER (artist || album IS NOT NULL),
               count(DISTINCT filename)
        FROM flat_tags GROUP BY ROLLUP (root)"""
    for data_dir in (sample_dir, odd_dir, empty_dir):
        exact_by_root = {
            row.pop("root"): row
            for row in run_sql(exact_counts_sql, data_dir).to_pylist()
        }
        approx_rows = collect_rows(jobs.approx_collection_stats(spark, data_dir))
        assert len(approx_rows) == len(exact_by_root)
        for root, record_count, *estimates in approx_rows:
            exact_record_count, *exact_counts = exact_by_root[root].values()
            assert record_count == exact_record_count
            assert all(
                abs(approx - exact) <= max(2, 0.05 * exact)
                for approx, exact in zip(estimates, exact_counts)
            )


def test_merging_overlapping_summaries_preserves_distinct_counts(spark, odd_dir):
    summaries_df = profiling.root_summaries(read_table(spark, odd_dir, "flat_tags"))
    original_stats, merged_stats = (
        profiling.estimate_stats(df).where("root IS NULL").first()
        for df in (summaries_df, summaries_df.union(summaries_df))
    )
    assert merged_stats.raw_records == 2 * original_stats.raw_records
    assert merged_stats[2:] == original_stats[2:]


def test_length_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, odd_dir
):
    sorted_lengths_sql = """
        SELECT genre, list(length ORDER BY length) AS lengths
        FROM flat_tags WHERE length IS NOT NULL GROUP BY genre"""
    for data_dir in (sample_dir, odd_dir):
        lengths_by_genre = {
            r["genre"]: r["lengths"]
            for r in run_sql(sorted_lengths_sql, data_dir).to_pylist()
        }
        quantiles = collect_rows(jobs.approx_length_quantiles(spark, data_dir))
        assert len(quantiles) == 5 * len(lengths_by_genre)
        for genre, percentile, song_count, length in quantiles:
            lengths = lengths_by_genre[genre]
            assert song_count == len(lengths)
            assert length in lengths
            assert 100 * bisect_left(lengths, length) <= (percentile + 0.5) * song_count
            assert (
                100 * bisect_right(lengths, length) >= (percentile - 0.5) * song_count
            )


def test_frequent_values_detects_value_at_frequency_threshold(spark):
    titles_df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 = 1 THEN 'just' WHEN id % 1020 = 2 THEN 'not quite' "
        "ELSE string(id) END AS title"
    )
    assert collect_rows(profiling.frequent_values(titles_df, ["title"])) == [
        ("title", "just", 100)
    ]
