"""Example-based tests for column expressions."""

import os

import pytest
from pyspark.sql.functions import col

from tagcrate.functions import durations, genres, paths, text, values
from tests.helpers import collect_rows, make_df


def assert_maps(expression, sql_type: str, expected: dict):
    input_df = make_df([(value,) for value in expected], f"value {sql_type}")
    results = [
        result for (result,) in collect_rows(input_df.select(expression(col("value"))))
    ]
    assert dict(zip(expected, results)) == expected


def test_time_text_truncates_toward_zero_and_does_not_wrap():
    expected = {
        0: "00:00",
        218_000: "03:38",
        59_999: "00:59",
        7_200_000: "120:00",
        -61_000: "-1:-1",
        -999: "00:00",
        2**62: "76861433640456:27",
        None: "null:null",
    }
    assert_maps(durations.time_text, "bigint", expected)


def test_seconds_to_ms_truncates_to_whole_milliseconds():
    expected = {
        1.9999: 1_999,
        -1.9999: -1_999,
        1e17: None,
        float("inf"): None,
        float("nan"): None,
    }
    assert_maps(durations.seconds_to_ms, "double", expected)


def test_seconds_to_ms_text_supports_values_beyond_bigint_range():
    expected = {
        1.5: "1500",
        -0.0001: "0",
        1e17: "1" + "0" * 20,
        float("-inf"): None,
        None: None,
    }
    assert_maps(durations.seconds_to_ms_text, "double", expected)


def test_parse_integer_accepts_only_plain_in_range_integers():
    invalid_inputs = [
        "",
        " 7",
        "7\n",
        "2/9",
        "2004.0",
        "1e3",
        "٣",
        "+",
        "2147483648",
        None,
    ]
    expected = {
        "007": 7,
        "+4": 4,
        "-2147483648": -(2**31),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(lambda value: text.parse_integer(value, "int"), "string", expected)


def test_text_before_truncates_at_first_separator():
    expected = {
        "2001-05-04": "2001",
        "2001": "2001",
        " ": " ",
        "-5": None,
        "": None,
        None: None,
    }
    assert_maps(lambda value: text.text_before(value, "-"), "string", expected)


def test_is_blank_matches_only_empty_or_all_space_strings():
    assert_maps(
        text.is_blank, "string", {"": True, "  ": True, "\t": False, "\xa0": False}
    )


def test_mojibake_decodes_utf8_as_latin1_and_round_trips():
    mojibake = {
        name: name.encode().decode("latin-1")
        for name in ["a.mp3", "café", "🎵", "Ā", ""]
    }
    assert_maps(text.garbled, "string", mojibake)
    assert_maps(
        text.ungarbled, "string", {after: before for before, after in mojibake.items()}
    )


def test_mojibake_repair_returns_null_for_invalid_utf8():
    assert_maps(
        text.ungarbled,
        "string",
        dict.fromkeys(["caf\xe9", "Ω", "\xc3", "\xed\xa0\x80"]),
    )


def test_spelling_key_normalizes_case_spacing_and_unicode_but_keeps_accents():
    expected = {" CAFÉ   Noir": "caf\xe9 noir", "Cafe Noir": "cafe noir", None: None}
    assert_maps(text.spelling_key, "string", expected)


def test_genre_name_resolves_numeric_id3_codes():
    names_by_code = {
        "0": "Blues",
        "(17)": "Rock",
        "(4)Eurodisco": "Disco",
        "79": "Hard Rock",
    }
    unchanged = ["(80)", "170", "80s", "(17", "Top (17)", "17\n", "", None]
    assert_maps(
        genres.genre_name,
        "string",
        names_by_code | {genre: genre for genre in unchanged},
    )


def test_round_down_rounds_toward_negative_infinity():
    expected = {19: 10, 10: 10, 0: 0, -1: -10, -10: -10, None: None}
    assert_maps(lambda value: values.round_down(value, 10), "int", expected)


def test_audio_extension_matches_splitext():
    names = [
        "x.MP3",
        "y.flac",
        "z.m4a",
        ".a.mp3",
        ".mp3",
        "...mp3",
        "a..mp3",
        "a.mp3.bak",
    ]
    extensions = {
        name: os.path.splitext(name)[1].lower()
        for name in [*names, "amp3", "", "a.mp3\n"]
    }
    expected = {
        name: ext if ext in paths.AUDIO_EXTENSIONS else None
        for name, ext in extensions.items()
    }
    assert_maps(paths.audio_extension, "string", expected)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (paths.folder_of, {"/a/é/c.mp3": "/a/é", "/c": "", "c": "", "a/": "a", "": ""}),
        (paths.root_of, {"/a/b/c": "a", "x/a/b": "a", "/c": "", "//c": "", "c": ""}),
        (
            paths.stem_of,
            {"/a.b/c.d.mp3": "c.d", "/a.b/c": "c", "/a/.mp3": "", "c.": "c"},
        ),
    ],
)
def test_extracts_path_components(expression, expected):
    assert_maps(expression, "string", expected)
