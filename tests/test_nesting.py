"""Tests for nested documents and JSON I/O. The malformed lines are synthetic test data."""

import json
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, size, spark_partition_id

from tagcrate.jobs import nested
from tagcrate.operators import nesting
from tagcrate.operators.json_schema import scan_line, schema_report
from tagcrate.sources import documents
from tagcrate.sources.tables import read_table
from tests.helpers import (
    collect_multiset,
    data_files,
    final_plan,
    make_flat_df,
    collect_rows,
    make_song,
    make_df,
    read_output_lines,
)
from tests.odd_tables import write_tables


def test_document_is_sorted_and_omits_null_fields(tmp_path):
    songs_df = make_flat_df(
        make_song(album="B", track=2, genre=None, filename="b2"),
        make_song(album="B", track=1, genre=None, filename="b1"),
        make_song(album="A", year=None, title="", genre=None, filename="a"),
    )
    documents.write_documents(songs_df, f"{tmp_path}/out")
    (line,) = read_output_lines(tmp_path)
    first_album, second_album = json.loads(line)["albums"]
    assert first_album == {
        "album": "A",
        "songs": [{"track": 1, "title": "", "filename": "a", "length": 1_000}],
    }
    assert [song["filename"] for song in second_album["songs"]] == ["b1", "b2"]


def test_single_file_export_writes_one_line_per_artist(spark, odd_dir, tmp_path):
    nested.export_nested_json(spark, odd_dir, f"{tmp_path}/out", single_file=True)
    artists = [
        (json.loads(line).get("artist"),) for line in read_output_lines(tmp_path)
    ]
    expected_df = read_table(spark, odd_dir, "flat_tags").select("artist").distinct()
    assert len(data_files(tmp_path)) == 1
    assert collect_multiset(make_df(artists, "artist string")) == collect_multiset(
        expected_df
    )


def test_export_raises_if_output_path_exists(spark, odd_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        nested.export_nested_json(spark, odd_dir, str(tmp_path))


def test_albums_of_one_artist_are_rendered_across_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    songs_df = make_flat_df(
        *(make_song(album=str(n)) for n in range(100)),
        *[make_song(album="Huge")] * 2_500,
    )
    fragments_df = documents.render_fragments(songs_df).withColumn(
        "task", spark_partition_id()
    )
    assert final_plan(fragments_df).count("Exchange") == 1
    assert len(collect_multiset(fragments_df.select("task"))) == 8
    large_album_fragments = sorted(
        collect_rows(fragments_df.where("album = 'Huge'").select("fragment", "text"))
    )
    assert [text.count("filename") for _, text in large_album_fragments] == [
        1_000,
        1_000,
        500,
    ]


def test_album_totals_prune_nested_song_schema_to_length(spark, sample_dir):
    plan = final_plan(nested.nested_album_totals(spark, sample_dir))
    assert "songs:array<struct<length:bigint>>" in plan


def test_million_songs_under_one_key_produce_one_row_and_one_line(spark, tmp_path):
    song_count = 1_000_001
    null_columns = {
        name: lit(None).cast("string") for name in ("genre", "title", "filename")
    }
    songs_df = (
        spark.range(song_count)
        .selectExpr(
            "'A' AS artist",
            "'B' AS album",
            "0 AS year",
            "int(-id) AS track",
            "bigint(null) AS length",
        )
        .withColumns(null_columns)
    )

    assert collect_rows(nesting.nest_albums(songs_df).select(size("songs"))) == [
        (song_count,)
    ]
    assert documents.write_documents(songs_df, f"{tmp_path}/out") == 1
    (line,) = read_output_lines(tmp_path)
    (album,) = json.loads(line)["albums"]
    assert [song["track"] for song in album["songs"]] == list(range(1 - song_count, 1))


def test_oversized_row_raises_with_group_key(monkeypatch, tmp_path):
    monkeypatch.setattr(nesting, "MAX_ROW_BYTES", 1_000)
    monkeypatch.setattr(documents, "MAX_ROW_BYTES", 1_000)
    songs_df = make_flat_df(
        *[make_song(artist="Prolific")] * 20,
        *(make_song(artist=str(n)) for n in range(50)),
    )
    for nest in (nesting.nest_albums, nesting.nest_artists):
        with pytest.raises(ValueError, match="too many songs.*Prolific"):
            nest(songs_df)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="too many songs.*Prolific"
    ):
        documents.write_documents(songs_df, f"{tmp_path}/out")


def test_merge_artist_docs_is_idempotent(spark, odd_dir, tmp_path):
    nested.merge_artist_docs(spark, odd_dir, f"{tmp_path}/artist_docs.parquet")
    report_df = nested.merge_artist_docs(spark, str(tmp_path), f"{tmp_path}/again")
    merged_df, remerged_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in ("artist_docs.parquet", "again")
    )
    assert collect_multiset(remerged_df) == collect_multiset(merged_df)
    assert merged_df.count() == merged_df.select("artist").distinct().count()
    assert report_df.where("dropped > 0").isEmpty()


def test_quarantines_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    document = (
        '{"albums":[{"year":"07","songs":[{"track":"x","length":5},null]}],"extra":1}'
    )
    malformed = [
        document[:-1],
        document * 2,
        f"{document}]",
        f"[{document}]",
        "null",
        '{"a":NaN}',
    ]
    lines = [
        {"line_id": line_id, "export_file": "export.json", "line_text": text}
        for line_id, text in enumerate([document, "{}", "", " \t", *malformed])
    ]
    data_dir = write_tables(tmp_path / "in", {"json_lines": lines})
    songs_df = nested.load_json_flat(spark, data_dir, f"{tmp_path}/out")

    assert set(
        collect_multiset(songs_df.select("line_id", "year", "track", "length"))
    ) == {
        (0, 7, None, 5),
        (0, 7, None, None),
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_id", "line_text"
    )
    assert sorted(collect_rows(quarantine_df)) == list(enumerate(malformed, start=4))


@pytest.mark.parametrize("depth", [6, 7, 200, 12_000])
def test_schema_report_handles_arbitrary_nesting_depth(depth):
    line = '{"a":' + '{"":' * (depth - 1) + "[1,null]" + "}" * depth
    report = collect_multiset(
        schema_report(make_df([(line,), (line,), (line[:-1],)], "line_text string"))
    )
    assert report.total() == depth + 2
    assert ("a" + "." * (depth - 1) + "[]", "null", 2, 2) in report


def test_schema_report_keeps_lines_with_numeric_overflow_or_duplicate_keys():
    lines = [
        '{"n":1e999}',
        '{"n":' + "9" * 2_000 + "}",
        '{"n":1,"k":null,"k":null}',
        '{"n":"1"}',
    ]
    report_df = schema_report(make_df(zip(lines), "line_text string")).where(
        "path = 'n'"
    )
    assert sorted(collect_rows(report_df)) == [
        ("n", "number", 3, 3),
        ("n", "string", 1, 1),
    ]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.floats(-1e30, 1e30) | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children, max_size=3),
)


@given(st.dictionaries(st.text(max_size=2), JSON_VALUES, max_size=3), st.data())
def test_scan_line_matches_json_module(document, data):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        float: "number",
    }

    def count_path_types(path: str, value) -> Counter:
        counts = Counter([(path, type_names.get(type(value), "null"))])
        if isinstance(value, dict):
            return sum(
                (
                    count_path_types(f"{path}.{key}", item)
                    for key, item in value.items()
                ),
                counts,
            )
        return (
            sum((count_path_types(f"{path}[]", item) for item in value), counts)
            if isinstance(value, list)
            else counts
        )

    line = json.dumps({"top": document})
    assert scan_line(line) == count_path_types("top", document)

    position = data.draw(st.integers(1, len(line)))
    mutated_line = (
        line[:position]
        + data.draw(st.sampled_from(["", *',:[]{}"0 ']))
        + line[position + 1 :]
    )
    try:
        is_valid = bool(json.loads(mutated_line))
    except ValueError:
        is_valid = False
    assert bool(scan_line(mutated_line)) == is_valid
