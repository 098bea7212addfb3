"""Tests for tag repair and for fuzzy matching of artists, songs and albums."""

import random
from itertools import combinations

import pytest

from tagcrate.operators import aliases, duplicates, repair, similarity
from tagcrate.schema import FLAT_COLUMNS
from tagcrate.sources.tables import read_table
from tests.helpers import collect_multiset, make_flat_df, collect_rows, make_song


def test_fill_from_album_is_idempotent(spark, odd_dir):
    filled_df = repair.fill_from_album(read_table(spark, odd_dir, "flat_tags"))
    refilled_df = repair.fill_from_album(filled_df.select(*FLAT_COLUMNS))
    assert not filled_df.where("genre_changed AND year_changed").isEmpty()
    assert refilled_df.where("genre_changed OR year_changed").isEmpty()
    assert collect_multiset(refilled_df.select(*FLAT_COLUMNS)) == collect_multiset(
        filled_df.select(*FLAT_COLUMNS)
    )


def test_duplicate_rows_are_not_reported_as_duplicate_track_numbers():
    songs_df = make_flat_df(
        make_song(),
        make_song(),
        make_song(track=4, filename="a"),
        make_song(track=4, filename="b"),
    )
    assert collect_rows(repair.find_track_number_issues(songs_df)) == [
        ("Artist", "Album", 4, (2, 3), (4,))
    ]


def test_typo_clusters_are_transitive_and_exclude_transpositions_and_short_names():
    variants = [
        "Marigold Trio",
        "marigold trio ",
        "Marigld Trio",
        "Marigld Tria",
        "XMarigld Tria",
    ]
    non_matches = ["Marigold Tiro", "Abcdefg", "Abcdefh"]
    clusters_df = aliases.typo_clusters(
        make_flat_df(*(make_song(artist=name) for name in variants + non_matches))
    )
    assert sorted(collect_rows(clusters_df)) == [
        ("marigld tria", "marigold trio", 1, 4),
        ("marigld trio", "marigold trio", 1, 4),
        ("marigold trio", "marigold trio", 2, 4),
        ("xmarigld tria", "marigold trio", 1, 4),
    ]


def test_duplicates_match_transitively_by_length_and_list_each_file_once():
    lengths = [
        ("a", 1_000),
        ("b", 3_000),
        ("b", 5_000),
        ("c", 7_000),
        ("d", 9_001),
        ("d", 9_002),
    ]
    files_df = duplicates.duplicate_files(
        make_flat_df(*(make_song(filename=f, length=ms) for f, ms in lengths))
    )
    assert sorted(collect_rows(files_df.select("filename"))) == [("a",), ("b",), ("c",)]
    groups_df = duplicates.duplicate_groups(files_df)
    assert collect_rows(groups_df) == [("artist", "title", 1_000, 7_000, 3, "a")]


def test_similar_albums_match_brute_force_comparison():
    rng = random.Random(2)
    base_albums = [rng.sample(range(40), rng.randint(4, 20)) for _ in range(12)]
    albums = {}
    for album_index in range(150):
        titles = {title for title in rng.choice(base_albums) if rng.random() < 0.9}
        albums[f"{album_index:03}"] = titles | set(
            rng.sample(range(400), rng.choice([0, 0, 1, 3]))
        )
    expected = [
        (a, b, len(albums[a] & albums[b]))
        for a, b in combinations(albums, 2)
        if min(len(albums[a]), len(albums[b])) >= 5
        and 10 * len(albums[a] & albums[b]) >= 7 * len(albums[a] | albums[b])
    ]
    songs_df = make_flat_df(
        *(make_song(album=name, title=f"T{n}") for name in albums for n in albums[name])
    )
    actual_df = similarity.similar_albums(songs_df).select(
        "album_a", "album_b", "shared"
    )
    assert len(expected) > 300
    assert sorted(collect_rows(actual_df)) == expected


@pytest.mark.parametrize("percent", [30, 70, 100])
def test_similar_albums_match_brute_force_across_sizes_and_thresholds(percent):
    rng = random.Random(percent)
    albums = {}
    for size in range(1, 90):
        titles = rng.sample(range(300), size)
        # Compared with the first album, the second just meets the Jaccard threshold
        # and the third falls just below it.
        min_overlap = -(-size * percent // 100)
        for version, subset in enumerate(
            filter(None, [titles, titles[:min_overlap], titles[: min_overlap - 1]])
        ):
            albums[f"{size:02}-{version}"] = set(subset)
    expected = [
        (a, b)
        for a, b in combinations(albums, 2)
        if 100 * len(albums[a] & albums[b]) >= percent * len(albums[a] | albums[b])
    ]
    songs_df = make_flat_df(
        *(make_song(album=name, title=f"T{n}") for name in albums for n in albums[name])
    )
    actual_df = similarity.similar_albums(songs_df, min_percent=percent, min_titles=1)
    assert sorted(collect_rows(actual_df.select("album_a", "album_b"))) == expected
