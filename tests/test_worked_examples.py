"""Test jobs on small inputs against hand-computed results, covering ties, nulls and boundaries."""

from collections import Counter
from datetime import date, timedelta
from hashlib import md5

import pytest

from tagcrate.jobs.catalog import JOBS
from tagcrate.schema import FLAT_COLUMNS
from tests.helpers import collect_multiset, make_change, collect_rows, make_song
from tests.odd_tables import START, write_tables

HOUR = 3_600
DAY = 24 * HOUR


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named job on the given tables and collects a row multiset."""
    return lambda job_name, **tables: collect_multiset(
        JOBS[job_name](spark, write_tables(tmp_path, tables, files=1))
    )


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def md5_hex(text: str) -> str:
    return md5(text.encode()).hexdigest()


def read(
    read_id: int, entry_id: int, second: float = 0, seconds=None, **frame_texts
) -> dict:
    """Build a tag_reads row with one text per frame. Omit all frames for an untagged file."""
    frames = [
        {"frame_id": frame_id, "texts": [text]}
        for frame_id, text in frame_texts.items()
    ]
    metadata = {
        "read_id": read_id,
        "entry_id": entry_id,
        "read_at": START + timedelta(seconds=second),
    }
    return metadata | {"frames": frames or None, "audio_seconds": seconds}


def make_album(name: str, titles: str, artist: str = "A") -> list[dict]:
    return [make_song(artist=artist, album=name, title=title) for title in titles]


def test_star_preview(run):
    songs = [make_song(artist=None, album="B", genre=None, title=None, filename="z")]
    songs += [
        make_song(artist="A", album="B", genre="", title=title, filename=filename)
        for title, filename in "a1 B3 B2 B2 b0".split()
    ]
    assert run("star_preview", flat_tags=songs) == rows(
        ("artists", 1, md5_hex("A"), "A"),
        ("genres", 1, md5_hex(""), ""),
        ("albums", 1, None, "B"),
        ("albums", 2, md5_hex("AB"), "B"),
        ("songs", 1, "z", None),
        ("songs", 2, "2", "B"),
        ("songs", 3, "2", "B"),
        ("songs", 4, "3", "B"),
        ("songs", 5, "1", "a"),
    )


def test_artist_summary(run):
    songs = [
        make_song(artist="A", album="X", genre="rock", year=1920, length=5),
        make_song(artist="A", album="x", genre="Soul", year=10_000, length=-2),
        make_song(artist="A", album=None, genre=None, year=1919, length=None),
        make_song(artist="", album=None, genre=None, year=10_001, length=None),
        make_song(artist=None),
    ]
    assert run("artist_summary", flat_tags=songs) == rows(
        ("A", 3, 2, 1, 1920, 10_000, 3, "Soul"), ("", 1, 0, 1, None, None, None, None)
    )


def test_column_profile(run):
    first = make_song(
        album="",
        artist="🎵",
        genre=None,
        title="\t",
        track=-1,
        year=None,
        filename="ab",
    )
    second = first | {"album": "  ", "artist": None, "track": 7}
    assert run("column_profile", flat_tags=[first, first, second]) == rows(
        ("album", 0, 3, 2, 0, 2),
        ("artist", 1, 0, 1, 1, 1),
        ("genre", 3, 0, 0, None, None),
        ("title", 0, 0, 1, 1, 1),
        ("track", 0, 0, 2, -1, 7),
        ("year", 3, 0, 0, None, None),
        ("length", 0, 0, 1, 1_000, 1_000),
        ("filename", 0, 0, 1, 2, 2),
    )


def test_frequent_tag_values(run):
    songs = [
        make_song(artist=None, album=str(n), genre=str(n), title=str(n))
        for n in range(2_997)
    ]
    songs += [
        make_song(artist=None, album="", genre=genre, title="Intro")
        for genre in ("a", "A", "a ")
    ]
    assert run("frequent_tag_values", flat_tags=songs) == rows(
        ("album", "", 3), ("title", "Intro", 3)
    )


def test_cleanup_worklist(run):
    songs = [
        make_song(filename="/b/1", genre=None),
        make_song(filename="/b/1", genre=None, track=1_001),
        make_song(filename="/b/2", genre=" ", track=1_000),
        make_song(filename="/B/1", album=None),
        make_song(filename="loose", year=1919),
        make_song(filename="/clean/1", year=1920),
    ]
    assert run("cleanup_worklist", flat_tags=songs) == rows(
        ("/b", 2, 1, 2, 1), ("", 1, 1, 1, 2), ("/B", 1, 1, 1, 3)
    )


def test_validation_progress(run):
    songs = [
        make_song(filename=name, genre=None)
        for name in ("stays", "stays", "mended", "deleted")
    ]
    changes = [
        make_change(2, 5, filename="mended"),
        make_change(1, 5, filename="mended", genre=None),
        make_change(3, 0, filename="deleted", removed=True, title=None),
        make_change(4, 9, filename="new", genre=None, track=0),
        make_change(5, 8, filename="new"),
    ]
    result = run("validation_progress", flat_tags=songs, tag_changes=changes)
    assert result.total() == 8
    assert {row for row in result if any(row[1:])} == {
        ("genre_missing", 1, 1, 1, 1),
        ("track_range", 0, 0, 0, 1),
    }


def test_folder_tag_conflicts(run):
    songs = [
        *[make_song(filename="/a/1", year=999, genre="rock")] * 3,
        make_song(filename="/a/2", year=1999, genre="Rock"),
        make_song(filename="/a/3", year=None, genre="rock", album=None),
        make_song(filename="/a/b/4", artist="Other"),
    ]
    assert run("folder_tag_conflicts", flat_tags=songs) == rows(
        ("/a", "year", 2, "1999", 1, 1), ("/a", "genre", 2, "rock", 2, 1)
    )


def test_tags_from_filename(run):
    expected = rows(
        ("/a.b/007 -_.Gold.en.mp3", "Gold.en", 7),
        ("1234 Year", "1234 Year", None),
        ("/0_Zero.mp3", "Zero", None),
        ("/7.mp3", "7", None),
        ("/03 .mp3", None, 3),
    )
    songs = [make_song(filename=name, title=" ", track=None) for name, _, _ in expected]
    songs += [
        make_song(filename="/1 Single.mp3", album=None, track=None),
        make_song(filename="/2 B.mp3", track=None),
    ]
    assert run("tags_from_filename", flat_tags=songs) == expected + rows(
        ("/2 B.mp3", None, 2)
    )


def test_scrape_outcomes(run):
    filenames = ["a.mp3", "b.MP3", "c.flac", ".d.m4a", "e.mp3", ".mp3"]
    entries = [
        {
            "entry_id": entry_id,
            "entry_name": name,
            "is_dir": False,
            "modified_at": START,
        }
        for entry_id, name in enumerate(filenames)
    ]
    reads = [
        read(10, 1, second=-1, TLEN="5"),
        read(12, 2, seconds=3.0),
        read(11, 2, TLEN="5"),
        read(13, 3, seconds=float("inf"), TLEN=""),
        read(14, 4, seconds=0.0, TIT2="x"),
        read(15, 5, TLEN="5"),
    ]
    assert run("scrape_outcomes", dir_entries=entries, tag_reads=reads) == rows(
        (0, 0, None, "unread"),
        (1, 1, 10, "stale"),
        (2, 2, 12, "no_tags"),
        (3, 1, 13, "no_length"),
        (4, 1, 14, "scraped"),
    )


def test_album_completeness(run):
    disc_track_pairs = [
        ("", "1/2"),
        ("", "02/02"),
        ("", "2/2"),
        ("2", "1/2"),
        ("2", "2/3"),
        ("2", "4/3"),
        ("3", "0/1"),
    ]
    reads = [
        read(n, n, TPE1="A", TALB="B", TPOS=disc, TRCK=track)
        for n, (disc, track) in enumerate(disc_track_pairs)
    ]
    reads.append(read(99, 0, second=-1, TPE1="A", TALB="B", TRCK="1/9"))
    assert run("album_completeness", tag_reads=reads) == rows(
        ("A", "B", None, 2, 2, True), ("A", "B", "2", 3, 2, False)
    )


def test_cross_check_sources(run):
    old_songs = [
        make_song(filename=name, genre="")
        for name in ("/r/same", "/r/edited", "/r/lost", "/other/x")
    ]
    new_songs = [
        old_songs[0],
        old_songs[0],
        old_songs[1],
        old_songs[1] | {"year": "199x"},
        make_song(filename="/r/new"),
        make_song(filename=""),
    ]
    line_texts = [
        "\t".join(map(str, fields))
        for fields in [FLAT_COLUMNS, *map(dict.values, new_songs)]
    ]
    lines = [
        {"line_id": n, "scrape_file": "s", "line_text": text}
        for n, text in enumerate(line_texts)
    ]
    assert run("cross_check_sources", flat_tags=old_songs, tsv_lines=lines) == rows(
        ("/r/edited", "changed", 1, 2),
        ("/r/lost", "missing", 1, 0),
        ("/r/new", "added", 0, 1),
    )


def test_compare_collections(run):
    songs = make_album("B", "xxy") + [make_song(artist=None), make_song(title=None)]
    albums = [
        {"album": "B", "year": 1, "songs": [{"title": "x"}, {"title": "Y"}, None]},
        {"album": "B", "year": 2, "songs": [{"title": "x"}, {"title": ""}]},
        {"album": "b", "songs": [{"title": "x"}]},
    ]
    artist_docs = [{"artist": "A", "albums": albums}]
    assert run("compare_collections", flat_tags=songs, artist_docs=artist_docs) == rows(
        ("A", "B", 1, 1, 2), ("A", "b", 0, 0, 1)
    )


def test_nested_track_numbers(run):
    albums = [
        {
            "album": "tied",
            "songs": [{"track": 2, "length": 5}, None, {"track": 2, "length": -1}],
        },
        {"album": "falls", "songs": [{"track": 2}, {}, {"track": 1}]},
        {"songs": [None]},
        {"album": "empty", "songs": []},
    ]
    assert run("nested_track_numbers", artist_docs=[{"albums": albums}]) == rows(
        (None, "tied", None, (2, None, 2), True, 4),
        (None, "falls", None, (2, None, 1), False, None),
        (None, None, None, (None,), True, None),
    )


def test_stream_album_totals(run):
    songs = [
        *[make_song(filename="moves", album="Old")] * 2,
        *[make_song(filename="stays", album="Kept")] * 2,
    ]
    changes = [
        *[make_change(2, 5, filename="moves", album="New", length=None)] * 2,
        make_change(1, 5, filename="moves", album="Tie"),
        make_change(3, 9, filename="brief", removed=True),
        make_change(4, 0, filename="brief", album="Late"),
    ]
    assert run("stream_album_totals", flat_tags=songs, tag_changes=changes) == rows(
        ("Artist", "Kept", 2, 2_000), ("Artist", "New", 1, None)
    )


def test_stream_new_albums(run):
    changes = [
        make_change(1, 9, album="album", filename="a"),
        make_change(2, 0, album="album", filename="a"),
        make_change(3, 5, artist="Singles", filename="b"),
        make_change(4, 0, artist="", filename="c"),
        make_change(5, 1, artist="", filename="d", removed=True),
        make_change(6, 0),
        make_change(7, 0, artist="No album", album=None),
    ]
    songs = [make_song(), make_song(artist="Singles", album=None)]
    assert run("stream_new_albums", flat_tags=songs, tag_changes=changes) == rows(
        ("Artist", "album", START, 1, False),
        ("Singles", "Album", START + timedelta(seconds=5), 1, False),
        ("", "Album", START, 1, True),
    )


def test_stream_scrape_progress(run):
    reads = [
        read(1, 1, seconds=1.0),
        read(2, 1, TLEN="x"),
        read(3, 1, second=HOUR - 1e-6, seconds=0.0, TLEN=""),
        read(4, 1, second=HOUR, seconds=float("nan"), TIT2="x"),
    ]
    assert run("stream_scrape_progress", tag_reads=reads) == rows(
        (START, 3, 1, 1, 1, 0), (START + timedelta(hours=1), 1, 0, 0, 0, 1)
    )


def test_collection_timeline(run):
    midnight = (24 - START.hour) * HOUR
    changes = [
        make_change(1, midnight - 1e-6, filename="other", artist=None, length=None),
        make_change(2, midnight, removed=True),
        make_change(4, midnight + 2 * DAY, album=None, length=-5),
        make_change(3, midnight + 2 * DAY),
    ]
    assert run(
        "collection_timeline", flat_tags=[make_song(), make_song()], tag_changes=changes
    ) == rows(
        (date(2024, 3, 10), 3, 1, 1, 2_000),
        (date(2024, 3, 11), 1, 0, 0, None),
        (date(2024, 3, 12), 1, 0, 0, None),
        (date(2024, 3, 13), 2, 1, 0, -5),
    )


def test_identify_compilation_artists(run):
    compilation_songs = [
        make_song(artist=" VARIOUS artists", filename="c", length=length)
        for length in (0, 10_000, 10_001, 14_001)
    ]
    candidates = [
        ("b", 8_000),
        ("B", 12_000),
        ("b ", 12_000),
        ("a", 8_000),
        (" ", 10_000),
    ]
    songs = compilation_songs * 2 + [
        make_song(artist=artist, title="title ", length=length)
        for artist, length in candidates
    ]
    assert run("identify_compilation_artists", flat_tags=songs) == rows(
        ("c", "Title", 10_000, 2, 2_000, "B"),
        ("c", "Title", 10_001, 1, 1_999, "B"),
        ("c", "Title", 14_001, 0, None, None),
    )


def test_similar_album_groups(run):
    # Album "y" shares exactly 7 of its 10 titles with each of "z" and "x", linking them transitively.
    linked_songs = (
        make_album("z", "abcdefg")
        + make_album("y", "ABCDEFGHIJ", "B")
        + make_album("x", "defghij", "C")
    )
    unmatched_songs = (
        make_album("near miss", "abcdeuv")
        + make_album("short", "abcd")
        + make_album("short too", "abcd")
    )
    duplicate_songs = [
        row for n in range(2_000) for row in make_album(f"{n:04}", "klmno")
    ]
    assert run(
        "similar_album_groups",
        flat_tags=linked_songs + unmatched_songs + duplicate_songs,
    ) == rows(
        ("A", "z", 7, "A", "z", 3, 10),
        ("B", "y", 10, "A", "z", 3, 10),
        ("C", "x", 7, "A", "z", 3, 10),
        *(("A", f"{n:04}", 5, "A", "0000", 2_000, 5) for n in range(2_000)),
    )


def test_plan_tag_edits(spark, tmp_path):
    mojibake_path = "/02 cafÃ©.mp3"
    songs = [
        make_song(filename="/1"),
        *[
            make_song(
                filename=mojibake_path,
                artist="artist ",
                genre=None,
                year=0,
                title="",
                track=None,
            )
        ]
        * 3,
        make_song(filename="/single", album=None, genre=None, track=None),
        *(
            make_song(filename="/disputed", artist="ARTIST", year=year)
            for year in (1, 2)
        ),
    ]
    edits_df = JOBS["plan_tag_edits"](
        spark, write_tables(tmp_path, {"flat_tags": songs}), f"{tmp_path}/out"
    )
    assert collect_multiset(edits_df) == rows(
        (mojibake_path, "artist", "artist ", "Artist"),
        (mojibake_path, "genre", None, "Rock"),
        (mojibake_path, "year", "0", "2000"),
        (mojibake_path, "title", "", "café"),
        (mojibake_path, "track", None, "2"),
    )
    conflicts_df, repaired_df, violations_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in (
            "conflicts",
            "repaired",
            "violations",
        )
    )
    assert (conflicts_df.count(), repaired_df.count(), tuple(repaired_df.columns)) == (
        2,
        3,
        FLAT_COLUMNS,
    )
    assert collect_rows(violations_df) == [("genre_missing", "/single", None)]
