"""Decode the text frames and duration of an MP3 file by reading only its headers."""

import io
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

Frame = tuple[str, list[str]]

_V1_TAG_BYTES = 128
_V2_HEADER_BYTES = 10

# ID3v2 tag flags and ID3v2.4 frame flags. Unsynchronized data has a zero byte after each 0xFF.
_TAG_IS_UNSYNCHRONIZED = 0x80
_TAG_HAS_EXTENDED_HEADER = 0x40
_FRAME_IS_UNSYNCHRONIZED = 0x02
_FRAME_HAS_LENGTH = 0x01

# ID3v2 text encodings, keyed by the first byte of a text frame's body.
_ENCODINGS = {0: "latin-1", 1: "utf-16", 2: "utf-16-be", 3: "utf-8"}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Maps ID3v2.2 and ID3v2.3 frame IDs to their ID3v2.4 equivalents.
_FRAME_ID_ALIASES = {
    "TAL": "TALB",
    "TCO": "TCON",
    "TLE": "TLEN",
    "TP1": "TPE1",
    "TPA": "TPOS",
    "TRK": "TRCK",
    "TT2": "TIT2",
    "TYE": "TDRC",
    "TYER": "TDRC",
}

# MPEG Layer III lookup tables: bitrates (kbps) by bitrate index for MPEG-1 and later versions,
# and sample rates (Hz) by version ID and sample rate index.
_MPEG1 = 3
_MPEG1_KBPS = (
    None,
    32,
    40,
    48,
    56,
    64,
    80,
    96,
    112,
    128,
    160,
    192,
    224,
    256,
    320,
    None,
)
_MPEG2_KBPS = (None, 8, 16, 24, 32, 40, 48, 56, 64, 80, 96, 112, 128, 144, 160, None)
_SAMPLE_RATES = {
    3: (44100, 48000, 32000),
    2: (22050, 24000, 16000),
    0: (11025, 12000, 8000),
}

_LAYER3_HEADER = re.compile(rb"\xff(?=[\xe2\xe3\xf2\xf3\xfa\xfb]..)", re.DOTALL)
# Matches the Xing/Info and VBRI headers, where encoders record the audio frame count.
_FRAME_COUNT = re.compile(
    rb"(?:(?:Xing|Info)\0\0\0[\1\3\5\7\x09\x0b\x0d\x0f]|VBRI.{10})(.{4})", re.DOTALL
)
_MAX_SEARCH_BYTES = 65_536


def read_tags(file: BinaryIO) -> tuple[list[Frame] | None, float | None]:
    """Return the file's text frames and duration in seconds. Either is None if unreadable."""
    header = file.read(_V2_HEADER_BYTES)
    if len(header) < _V2_HEADER_BYTES or header[:4] not in (
        b"ID3\2",
        b"ID3\3",
        b"ID3\4",
    ):
        return _read_v1_frames(file), _read_duration_seconds(file, audio_start=0)
    version = header[3]
    flags = header[5]
    size = _decode_synchsafe(header[6:])
    frames = list(_parse_v2_frames(file.read(size), version, flags))
    return frames, _read_duration_seconds(file, audio_start=_V2_HEADER_BYTES + size)


def _parse_v2_frames(tag: bytes, version: int, tag_flags: int) -> Iterator[Frame]:
    """Yield the text frames of an ID3v2 tag, skipping compressed, encrypted and grouped frames."""
    for frame_id, flags, body in _iter_raw_frames(tag, version, tag_flags):
        if version == 4:
            if tag_flags & _TAG_IS_UNSYNCHRONIZED or flags & _FRAME_IS_UNSYNCHRONIZED:
                body = _remove_unsynchronization(body)
            if flags & _FRAME_HAS_LENGTH:
                body = body[4:]
            flags &= ~(_FRAME_IS_UNSYNCHRONIZED | _FRAME_HAS_LENGTH)
        if frame_id.startswith("T") and not flags and body and body[0] in _ENCODINGS:
            texts = (
                body[1:]
                .decode(_ENCODINGS[body[0]], "replace")
                .removesuffix("\0")
                .split("\0")
            )
            yield _FRAME_ID_ALIASES.get(frame_id, frame_id), [
                text.removeprefix(_BYTE_ORDER_MARK) for text in texts
            ]


def _iter_raw_frames(
    tag: bytes, version: int, tag_flags: int
) -> Iterator[tuple[str, int, bytes]]:
    """Yield each frame's ID, format flags and body, stopping at padding or a corrupt frame."""
    if tag_flags & _TAG_IS_UNSYNCHRONIZED and version < 4:
        tag = _remove_unsynchronization(tag)
    decode_size = _decode_synchsafe if version == 4 else int.from_bytes
    field_bytes, header_bytes = (3, 6) if version == 2 else (4, 10)
    pos = 0
    if tag_flags & _TAG_HAS_EXTENDED_HEADER:
        # Only ID3v2.4 includes the size field itself in the extended header size.
        pos = decode_size(tag[:4]) + (0 if version == 4 else 4)
    while (
        pos + header_bytes <= len(tag)
        and (frame_id := tag[pos : pos + field_bytes]).isalnum()
    ):
        start = pos + header_bytes
        end = start + decode_size(tag[pos + field_bytes : pos + 2 * field_bytes])
        yield frame_id.decode(), 0 if version == 2 else tag[start - 1], tag[start:end]
        pos = end


def _decode_synchsafe(data: bytes) -> int:
    """Decode a big-endian integer that uses only the low seven bits of each byte."""
    return sum((byte & 0x7F) << (7 * i) for i, byte in enumerate(reversed(data)))


def _remove_unsynchronization(data: bytes) -> bytes:
    return data.replace(b"\xff\x00", b"\xff")


def _read_v1_frames(file: BinaryIO) -> list[Frame] | None:
    """Return the fixed-width fields of a trailing ID3v1 tag as frames, or None if it is missing."""
    file.seek(max(0, file.seek(0, io.SEEK_END) - _V1_TAG_BYTES))
    tag = file.read()
    if len(tag) != _V1_TAG_BYTES or not tag.startswith(b"TAG"):
        return None
    *fields, comment_end, track, genre = struct.unpack("3x30s30s30s4s28xBBB", tag)
    texts = {
        frame_id: field.partition(b"\0")[0].decode("latin-1").strip()
        for frame_id, field in zip(("TIT2", "TPE1", "TALB", "TDRC"), fields)
    }
    if track and not comment_end:
        texts["TRCK"] = str(track)
    if genre != 0xFF:
        texts["TCON"] = f"({genre})"
    return [(frame_id, [text]) for frame_id, text in texts.items() if text]


def _read_duration_seconds(file: BinaryIO, audio_start: int) -> float | None:
    """Compute the duration from the Xing/VBRI frame count, falling back to size and bitrate."""
    audio_bytes = file.seek(0, io.SEEK_END) - audio_start
    file.seek(audio_start)
    audio = file.read(_MAX_SEARCH_BYTES)
    for match in _LAYER3_HEADER.finditer(audio):
        pos = match.start()
        version = audio[pos + 1] >> 3 & 3
        rate_byte = audio[pos + 2]
        bitrate_index = rate_byte >> 4
        rate_index = rate_byte >> 2 & 3
        padding = rate_byte >> 1 & 1
        kbps = (_MPEG1_KBPS if version == _MPEG1 else _MPEG2_KBPS)[bitrate_index]
        if kbps is None or rate_index == 3:
            continue
        rate = _SAMPLE_RATES[version][rate_index]
        samples = 1152 if version == _MPEG1 else 576
        if frame_count_match := _FRAME_COUNT.search(audio, pos + 4, pos + 56):
            return int.from_bytes(frame_count_match[1]) * samples / rate
        # Arbitrary bytes can look like a frame header, so require another one after this frame.
        bytes_per_second = kbps * 1_000 // 8
        if _LAYER3_HEADER.match(
            audio, pos + samples * bytes_per_second // rate + padding
        ):
            return (audio_bytes - pos) / bytes_per_second
    return None
