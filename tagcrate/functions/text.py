"""String expressions for blank checks, strict integer parsing, match keys and mojibake repair."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    encode,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    regexp_substr,
    substring_index,
    trim,
    try_validate_utf8,
    when,
)

# Scrapes decode path bytes with this charset because it can represent any byte sequence.
_RECORDED_CHARSET = "ISO-8859-1"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only spaces. Tabs and other whitespace are not blank."""
    return trim(text) == ""


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return nullif(text, lit(""))


def text_before(text: Column | str, separator: str) -> Column:
    """Return the text before the first separator (all of it if there is none), or null if empty."""
    return empty_to_null(substring_index(text, separator, 1))


def parse_integer(text: Column | str, sql_type: str) -> Column:
    """Parse an optional sign and ASCII digits as `sql_type`; null if invalid or out of range.

    Stricter than a cast, which also accepts surrounding whitespace.
    """
    return regexp_substr(text, lit(r"\A[+-]?[0-9]+\z")).try_cast(sql_type)


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces, for case-insensitive name matching."""
    return lower(trim(text))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so use its bundled ICU."""
    compose_method = (lit("com.ibm.icu.text.Normalizer"), lit("compose"))
    use_compatibility_forms = lit(False)
    normalized = java_method(*compose_method, text, use_compatibility_forms)
    return coalesce(when(has_non_ascii(text), normalized), text)


def spelling_key(text: Column | str) -> Column:
    """Build a match key by normalizing case, spacing and Unicode form."""
    return regexp_replace(lower_trim(normalize_nfc(text)), " {2,}", " ")


def has_non_ascii(text: Column | str) -> Column:
    """Check whether the text contains any character above U+007F."""
    return octet_length(text) != length(text)


def garbled(text: Column) -> Column:
    """Decode the text's UTF-8 bytes as ISO-8859-1, reproducing the mojibake in scraped paths."""
    return decode(text.cast("binary"), _RECORDED_CHARSET)


def ungarbled(text: Column) -> Column:
    """Repair mojibake by inverting `garbled`; null if the text does not map back to valid UTF-8."""
    raw_bytes = encode(when(~text.rlike(r"[^\x00-\xFF]"), text), _RECORDED_CHARSET)
    return try_validate_utf8(raw_bytes.cast("string"))
