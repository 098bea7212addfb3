"""Tests for directory listing and audio file decoding. All files are synthetic test data."""

import csv
import io
import os
import random

import pytest

from tagcrate import cli
from tagcrate.sources import audio
from tagcrate.sources.id3 import read_tags
from tests.helpers import collect_rows, read_output_lines

# An MPEG-1 Layer III frame at 128 kbit/s and 44.1 kHz, and a Xing header declaring 1,225 frames.
FRAME = b"\xff\xfb\x90\x00".ljust(417, b"\0")
XING_FRAME = FRAME[:36] + b"Xing\0\0\0\x0f" + (1_225).to_bytes(4)


def encode_synchsafe(size: int) -> bytes:
    return bytes(size >> shift & 0x7F for shift in (21, 14, 7, 0))


def tag(version: int, frames: bytes, flags: int = 0) -> bytes:
    return b"ID3" + bytes([version, 0, flags]) + encode_synchsafe(len(frames)) + frames


def v4_frame(frame_id: bytes, body: bytes, layout: int = 0) -> bytes:
    return frame_id + encode_synchsafe(len(body)) + bytes([0, layout]) + body


def v3_frame(frame_id: bytes, body: bytes) -> bytes:
    return frame_id + len(body).to_bytes(4) + b"\0\0" + body


def decode(content: bytes):
    return read_tags(io.BytesIO(content))


SONG = (
    tag(4, v4_frame(b"TIT2", b"\3One") + v4_frame(b"TRCK", b"\x0003/12")) + XING_FRAME
)


def test_decodes_id3v24_frames_in_every_encoding():
    frames = [
        v4_frame(b"TALB", b"\0Caf\xe9\0"),
        v4_frame(b"APIC", b"\0" + b"\xff" * 300),
        v4_frame(b"TPE1", b"\1" + "A\0".encode("utf-16") + "🎵".encode("utf-16")),
        v4_frame(b"TCON", b"\2" + "Ska".encode("utf-16-be")),
        v4_frame(b"TPOS", b"\0zipped", layout=8),
        v4_frame(b"TIT2", encode_synchsafe(3) + b"\0\xff\0\xe9", layout=3),
    ]
    assert decode(tag(4, b"".join(frames) + bytes(40))) == (
        [
            ("TALB", ["Café"]),
            ("TPE1", ["A", "🎵"]),
            ("TCON", ["Ska"]),
            ("TIT2", ["ÿé"]),
        ],
        None,
    )


def test_decodes_id3v23_with_extended_header_and_unsynchronization():
    title = ("x" * 100).encode("utf-16")
    frames = v3_frame(b"TIT2", b"\1" + title) + v3_frame(b"TYER", b"\x001999")
    unsynchronized = ((6).to_bytes(4) + bytes(6) + frames).replace(b"\xff", b"\xff\0")
    assert decode(tag(3, unsynchronized, flags=0xC0))[0] == [
        ("TIT2", ["x" * 100]),
        ("TDRC", ["1999"]),
    ]


def test_maps_id3v22_frame_ids_to_id3v24():
    assert decode(tag(2, b"TT2\0\0\4\0OneTP1\0\0\2\0A"))[0] == [
        ("TIT2", ["One"]),
        ("TPE1", ["A"]),
    ]


def test_decodes_id3v1_trailer_and_constant_bitrate_duration():
    text_fields = b"".join(text.ljust(30, b"\0") for text in (b"One", b"A  ", b""))
    frames, seconds = decode(
        FRAME * 1_000 + b"TAG" + text_fields + b"1999" + bytes(29) + b"\7\xff"
    )
    assert frames == [
        ("TIT2", ["One"]),
        ("TPE1", ["A"]),
        ("TDRC", ["1999"]),
        ("TRCK", ["7"]),
    ]
    assert seconds == pytest.approx(1_000 * 1_152 / 44_100, rel=0.01)


def test_computes_duration_from_xing_frame_count():
    assert decode(SONG)[1] == 32.0


def test_corrupt_files_do_not_raise():
    rng = random.Random(3)
    for length in range(len(SONG)):
        decode(SONG[:length])
    for _ in range(3_000):
        decode(
            bytes(byte if rng.random() < 0.95 else rng.randrange(256) for byte in SONG)
        )


@pytest.fixture
def disk(tmp_path):
    root = tmp_path / "disk"
    (root / "deep/er.mp3").mkdir(parents=True)
    for name in [
        b"a.MP3",
        b"._b.mp3",
        b"deep/er.mp3/caf\xe9.mp3",
        b".mp3",
        b"notes.txt",
    ]:
        (root / os.fsdecode(name)).write_bytes(SONG)
    (root / "deep/untagged.flac").write_bytes(b"fLaC")
    (root / "deep/loop").symlink_to(root)
    return root


@pytest.mark.parametrize("entries_per_task", [1, 100_000])
def test_lists_each_file_once_regardless_of_task_size(
    spark, monkeypatch, disk, entries_per_task
):
    monkeypatch.setattr(audio, "_ENTRIES_PER_TASK", entries_per_task)
    directories = os.walk(bytes(disk))
    expected = [
        (os.path.join(dirpath, name),)
        for dirpath, _, names in directories
        for name in names
    ]
    files_df = audio.list_files(spark, [str(disk), f"{disk}/missing"])
    assert sorted(collect_rows(files_df)) == sorted(expected)


def test_scrape_writes_one_row_per_tagged_audio_file(disk, tmp_path):
    cli.scrape_main([str(disk), "-o", f"{tmp_path}/out"])
    rows = [
        row
        for row in csv.reader(read_output_lines(tmp_path / "out"))
        if row[0] != "album"
    ]
    assert sorted(rows) == [
        ["", "", "", "One", "03", "", "32000", f"{disk}/{name}"]
        for name in ["._b.mp3", "a.MP3", "deep/er.mp3/caf\xe9.mp3"]
    ]


def test_reads_audio_from_uri_with_spark(spark, tmp_path):
    (tmp_path / "below").mkdir()
    for name in ["below/a.MP3", "cover.jpg"]:
        (tmp_path / name).write_bytes(SONG)
    ((path, frames, seconds),) = collect_rows(
        audio.read_audio_objects(spark, [tmp_path.as_uri()])
    )
    assert path.endswith(b"/below/a.MP3")
    assert (frames, seconds) == ((("TIT2", ("One",)), ("TRCK", ("03/12",))), 32.0)
