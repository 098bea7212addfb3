"""Column expressions for the `frames` column of raw tag data."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get

from tagcrate.functions.text import empty_to_null, text_before

# ID3v2 text frame id for each tag.
TAG_FRAMES = {
    "album": "TALB",
    "artist": "TPE1",
    "genre": "TCON",
    "title": "TIT2",
    "track": "TRCK",
    "year": "TDRC",
    "length": "TLEN",
}
DISC_FRAME = "TPOS"

# Delimiter at which to truncate each tag: `03/12` is track 3 of 12, `1999-05-04` is year 1999.
_TRUNCATION_DELIMITERS = {"track": "/", "year": "-"}


def frame_text(frame_id: str) -> Column:
    """Return the first text value of the first frame with this id, or null if missing or empty."""
    index = array_position("frames.frame_id", frame_id).cast("int") - 1
    return empty_to_null(get(get("frames", index)["texts"], 0))


def tag_text(tag: str) -> Column:
    """Return a tag's unparsed text, stripping the track total or a date's month and day."""
    text = frame_text(TAG_FRAMES[tag])
    return (
        text_before(text, _TRUNCATION_DELIMITERS[tag])
        if tag in _TRUNCATION_DELIMITERS
        else text
    )
