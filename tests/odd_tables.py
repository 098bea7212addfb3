"""Small input tables of edge-case values. All names and malformed lines are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagcrate.schema import FLAT_COLUMNS, SONG_FIELDS, TABLE_SCHEMAS

START = datetime(2024, 3, 10, 6, tzinfo=UTC)

EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "  ",
    "null",
    "\t",
    'say "hi"',
    '"',
    "a,b",
    "a\\",
    '\\"',
    "#1",
    "🎵",
    "￮",
]
LINE_BREAKS = ["a\nb", "a\r\nb", "end\n", "\r"]
ARTISTS = [
    *("AB", "A", "ABC", "Caf\u00e9 Noir", "Cafe\u0301 Noir", "CAFÉ  NOIR "),
    *("The Walnuts", "The Walnut"),
    *(
        "The Wallnut",
        "the walnuts",
        "The Walnats",
        "The Wanluts",
        "🎵🎵 Singers",
        "🎵 Singers",
    ),
    *(None, None, "", " ", "null"),
    *["Various Artists"] * 9,
]
ALBUMS = [
    "C",
    "BC",
    "",
    " ",
    None,
    None,
    "Live",
    "Live",
    "live",
    "Best Of",
    '"Hits", Vol. 1',
]
GENRES = ["Rock", "Rock", "rock", "Jazz", "Folk", None, None, "", " "]
TITLES = [
    "Intro",
    "intro ",
    "Outro",
    "One",
    "Two",
    "Three",
    "Four",
    "Five",
    "ÉTÉ",
    "été",
]
TRACK_NUMBERS = [None, None, -1, 0, 1, 1, 2, 3, 4, 5, 7, 1000, 1001, 2**31 - 1]
YEARS = [None, None, 0, 1919, 1920, 1987, 1999, 1999, 2000, 10_000, 10_001]
LENGTHS = [None, -61_000, -1, 0, 1, 59_999, 180_000, 182_000, 184_001, 7_200_000, 2**32]
NUMBER_TEXT = [
    *("", "3", "03", "+4", "-5"),
    *(" 7", "7 ", "A1", "2/9", "2004.0", "٣", "99999999999", "1" * 20),
]
FOLDERS = ["/d1/a/", "/d1/a/", "/d1/b.c/", "/d2/", "/d3/x/y/", "/", "", "rel/in/", "//"]
NAMES = [
    *(
        "01 One.mp3",
        "002 - Two.flac",
        "1234 Year.mp3",
        "0_Zero.m4a",
        "7.mp3",
        "03 ._-",
        ".mp3",
    ),
    *(
        "plain",
        "a.b.c",
        "cafÃ©.mp3",
        "caf\xe9.mp3",
        "Ω.mp3",
        "\xed\xa0\x80.mp3",
        "\xc0\xaf.mp3",
    ),
]
ENTRY_NAMES = [
    *(
        "a.mp3",
        "x.MP3",
        "y.Flac",
        "z.m4a",
        ".a.mp3",
        ".mp3",
        "..mp3",
        "._01.mp3",
        "a.mp3.bak",
    ),
    *("a.mp3\n", "notes.txt", "", "mp3", "café.mp3", '🎵, "x".mp3', " lead.mp3"),
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 3) -> str:
    """Write each table as `files` Parquet files and return `data_dir`. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            write_file(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                rows[part::files],
                schema,
            )
    return str(data_dir)


def write_file(path: Path, rows: list[dict], schema: str) -> None:
    """Write one Parquet file. Columns missing from a row are written as null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality values to force duplicates and key collisions."""
    rng = random.Random(seed)
    entries = _entries(rng)
    return {
        "flat_tags": _with_duplicates(rng, [_random_song(rng) for _ in range(700)]),
        "tsv_lines": _random_line_rows(
            rng, "scrape_file", [_random_tsv_line(rng) for _ in range(400)]
        ),
        "tag_changes": _with_duplicates(rng, _random_changes(rng)),
        "dir_entries": entries,
        "tag_reads": [
            _random_read(rng, read_id, len(entries)) for read_id in range(400)
        ],
        "artist_docs": _with_duplicates(
            rng, [_random_document(rng) for _ in range(80)]
        ),
        "json_lines": _random_line_rows(
            rng, "export_file", [_random_json_line(rng) for _ in range(150)]
        ),
        "check_rules": [_random_rule(rng, rule_id) for rule_id in range(-2, 40)],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_list(rng: random.Random, make_item, max_size: int) -> list | None:
    """Generate a list that may be null, be empty or contain nulls."""
    if rng.random() < 0.1:
        return None
    return [
        make_item() if rng.random() < 0.92 else None
        for _ in range(rng.randint(0, max_size))
    ]


def _random_filename(rng: random.Random) -> str:
    return rng.choice(FOLDERS) + rng.choice([*NAMES, *(f"{n}x.mp3" for n in range(20))])


def _random_song(rng: random.Random) -> dict:
    titles = (
        TITLES
        if rng.random() < 0.85
        else [*EDGE_CASE_TEXT, *LINE_BREAKS, "long " * 8_000]
    )
    value_pools = (
        ALBUMS,
        ARTISTS,
        GENRES,
        titles,
        TRACK_NUMBERS,
        YEARS,
        LENGTHS,
        [_random_filename(rng)],
    )
    return dict(zip(FLAT_COLUMNS, map(rng.choice, value_pools)))


def _random_line_rows(
    rng: random.Random, file_column: str, lines: list[str]
) -> list[dict]:
    filenames = ["one.txt", "007", "", "_hidden", "a b+c%20/é=1:*.txt"]
    return [
        {"line_id": line_id, file_column: rng.choice(filenames), "line_text": text}
        for line_id, text in enumerate(lines)
    ]


def _random_tsv_line(rng: random.Random) -> str:
    if rng.random() < 0.1:
        non_data_lines = ["\t".join(FLAT_COLUMNS), "", " \t ", "\t" * 7]
        return rng.choice(
            [*non_data_lines, '""', "album", '12" mix', "nameless" + "\t" * 7]
        )
    fields = []
    for name, value in _random_song(rng).items():
        text = "" if value is None or value in LINE_BREAKS else str(value)
        if name in ("track", "year", "length") and rng.random() < 0.15:
            text = rng.choice(NUMBER_TEXT)
        needs_quoting = "\t" in text or text.startswith('"')
        quoted = '"' + text.replace('"', '""') + '"'
        fields.append(quoted if needs_quoting or rng.random() < 0.1 else text)
    return "\t".join((fields + ["surplus", ""])[: rng.choice([8] * 12 + [2, 7, 9, 10])])


def _random_changes(rng: random.Random) -> list[dict]:
    hot_filenames = [_random_filename(rng) for _ in range(6)]
    changes = []
    for change_id in rng.sample(range(-50, 5_000), 500):
        song = _random_song(rng) if rng.random() < 0.7 or not changes else changes[-1]
        # Most timestamps fall on or near the session gap and move window boundaries.
        offset = timedelta(
            minutes=10 * rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1])
        )
        delay = timedelta(hours=rng.choice([0, 1, 90]), microseconds=rng.choice([0, 1]))
        changes.append(
            song
            | {
                "change_id": change_id,
                "scanner_id": rng.choice([1, 1, 2, 3, 4, -5]),
                "scanned_at": START + offset,
                "logged_at": START + offset + delay,
                "removed": rng.random() < 0.3,
                "moved_from": rng.choice(
                    [*hot_filenames, None, None, None, "/nowhere"]
                ),
                "filename": (
                    rng.choice(hot_filenames)
                    if rng.random() < 0.6
                    else song["filename"]
                ),
            }
        )
    return changes


def _entries(rng: random.Random) -> list[dict]:
    deep_chain = {0: None, **{entry_id: entry_id - 1 for entry_id in range(1, 40)}}
    disconnected = {40: None, 41: 42, 42: 43, 43: 41, 44: 44, 45: 9_999}
    parent_ids = deep_chain | disconnected
    dir_ids = set(parent_ids)
    for entry_id in range(len(parent_ids), 300):
        parent_ids[entry_id] = rng.choice(
            [None, 3, 3, 3, 9_999, *rng.sample(range(entry_id), 12)]
        )
        dir_ids |= {entry_id} if rng.random() < 0.3 else set()
    return [
        {
            "entry_id": entry_id,
            "parent_id": parent_id,
            "entry_name": rng.choice(ENTRY_NAMES),
            "is_dir": entry_id in dir_ids,
            "size_bytes": rng.choice([None, 0, 5, 2**40]),
            "modified_at": rng.choice(
                [None, START + timedelta(hours=rng.randrange(4))]
            ),
        }
        for entry_id, parent_id in parent_ids.items()
    ]


def _random_read(rng: random.Random, read_id: int, entry_count: int) -> dict:
    invalid_positions = ["0/3", "4/3", "/5", "1/2\n", "1/12345"]
    frame_values = {
        "TALB": ["Live", "Live", "Live", " ", ""],
        "TPE1": ["AB", "AB", "A"],
        "TCON": GENRES,
        "TIT2": [*EDGE_CASE_TEXT, *LINE_BREAKS],
        "TRCK": [*NUMBER_TEXT, *["1/2", "02/02", "3/3"] * 5, *invalid_positions],
        "TDRC": ["1999", "1999-05-04", "-5", "199x", ""],
        "TLEN": NUMBER_TEXT,
        "TPOS": ["1", "1/2", ""],
        None: ["nameless"],
    }
    frames = [
        {
            "frame_id": name,
            "texts": _random_list(
                rng, lambda name=name: rng.choice(frame_values[name]), 4
            ),
        }
        for name in rng.choices(list(frame_values), k=rng.choice([0, 6, 20, 20]))
    ]
    seconds = [
        None,
        0.0,
        1.0005,
        218.9999,
        -0.0005,
        -3.5,
        1e17,
        float("nan"),
        float("inf"),
    ]
    return {
        "read_id": read_id,
        "entry_id": rng.randrange(entry_count + 10),
        "read_at": START + timedelta(minutes=30 * rng.randrange(8)),
        "frames": rng.choice([None, [None, *frames], *[frames] * 8]),
        "audio_seconds": rng.choice(seconds),
    }


def _random_document(rng: random.Random, convert_number=lambda value: value) -> dict:
    def make_song() -> dict:
        values = _random_song(rng)
        numeric_fields = {
            name: convert_number(values[name]) for name in ("track", "length")
        }
        return {name: values[name] for name in SONG_FIELDS} | numeric_fields

    def make_album() -> dict:
        year = convert_number(rng.choice(YEARS))
        return {
            "album": rng.choice(ALBUMS),
            "year": year,
            "songs": _random_list(rng, make_song, 5),
        }

    return {"artist": rng.choice(ARTISTS), "albums": _random_list(rng, make_album, 4)}


def _random_json_line(rng: random.Random) -> str:
    def randomize_type(number: int | None):
        return rng.choice(
            [number, number, str(number), rng.choice(NUMBER_TEXT), 2.5, True]
        )

    document = _random_document(rng, randomize_type)
    if rng.random() < 0.3:
        document |= {
            "Artist": 1,
            "a.b": {"": [[1, None], {"deep": [False, {}]}], "[]": []},
        }
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    )
    malformed = [
        text[:-1],
        text[: len(text) // 2],
        f"{text} x",
        text + text,
        f"[{text}]",
        f"{text}]",
    ]
    edge_cases = [
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "{}",
        "{'artist': 'A'}",
        "no JSON",
        f"{text},{text}",
    ]
    return rng.choice(
        [text, f" {text}\t"] if rng.random() < 0.7 else malformed + edge_cases
    )


def _random_rule(rng: random.Random, rule_id: int) -> dict:
    columns = [*FLAT_COLUMNS, "YEAR", "Track", "LENGTH", "bitrate", "", "a`b"]
    bounds = [None, 0, 3, 1999, 2**40, -(2**63)]
    return {
        "rule_id": rule_id,
        "rule_kind": rng.choice([*["range", "not_null"] * 4, "RANGE", "pattern"]),
        "tag_name": rng.choice(columns),
        "min_value": rng.choice(bounds),
        "max_value": rng.choice(bounds),
        "conditional_on": rng.choice([None, rng.choice(columns)]),
        "anti_conditional_on": rng.choice([None, rng.choice(columns)]),
    }
