"""Expressions over the flat columns that several jobs must agree on."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, md5, when

from tagcrate.functions.text import parse_integer
from tagcrate.schema import ALBUM_KEY, NUMBER_TYPES, VALID_YEAR


def all_not_null(columns: Sequence[str]) -> Column:
    """Whether none of the columns is null."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def surrogate_key(columns: Sequence[str], separator: str = "") -> Column:
    """The hex MD5 of the columns' joined text; null if any of them is null.

    Without a separator, (`AB`, `C`) and (`A`, `BC`) share a key.
    """
    # With the null case spelt out, a null test on the key reaches the scan and hashes nothing.
    return when(all_not_null(columns), md5(concat_ws(separator, *columns)))


def has_album() -> Column:
    """Whether the row names an album, which takes both an artist and a title."""
    return all_not_null(ALBUM_KEY)


def album_if_has_artist() -> Column:
    """The album, or null where there is no artist to give it an identity."""
    return when(col("artist").isNotNull(), col("album"))


def valid_year() -> Column:
    """The year, or null where it is out of range."""
    return when(col("year").between(*VALID_YEAR), col("year"))


def parse_numeric_tags() -> dict[str, Column]:
    """For `withColumns`: track, year and length parsed from text, null where unreadable."""
    return {
        name: parse_integer(name, sql_type) for name, sql_type in NUMBER_TYPES.items()
    }
