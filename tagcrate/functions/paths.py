"""Column expressions for parsing file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    regexp_substr,
    substring_index,
    when,
)

# File extensions included in a scrape, matched case-insensitively.
AUDIO_EXTENSIONS = (".mp3", ".flac", ".m4a")


def audio_extension(name: Column | str) -> Column:
    """Return the lowercase audio extension of a basename, or null if it has none.

    Leading dots are part of the name, so `.mp3` has no extension while `.a.mp3` does.
    """
    extension_pattern = "|".join(rf"\{extension}" for extension in AUDIO_EXTENSIONS)
    return lower(
        regexp_substr(ltrim(name, lit(".")), lit(rf"(?i)(?:{extension_pattern})\z"))
    )


def base_name(path: Column | str) -> Column:
    """Return the path component after the last `/`."""
    return substring_index(path, "/", -1)


def folder_of(path: Column | str) -> Column:
    """Return the directory path before the last `/`, or an empty string if there is no `/`."""
    return left(path, length(path) - length(base_name(path)) - 1)


def root_of(path: Column | str) -> Column:
    """Return the component between the first two slashes, or an empty string if there are fewer."""
    prefix = substring_index(path, "/", 2)
    has_no_root = octet_length(prefix) == octet_length(path)
    return when(has_no_root, "").otherwise(base_name(prefix))


def stem_of(path: Column | str) -> Column:
    """Return the basename with its last `.` and everything after it removed."""
    return regexp_replace(base_name(path), r"\.[^.]*+\z", "")
