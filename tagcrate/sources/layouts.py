"""Read delimited files, inferring the delimiter and columns from each file's header.

Only one line per file is collected to the driver, comparable to the file listing of any Spark read.
Files that share a header are then read in a single scan.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit

from tagcrate.functions.tags import parse_numeric_tags
from tagcrate.schema import FLAT_COLUMNS, FLAT_SCHEMA
from tagcrate.sources.delimited import COMMA, TAB, read_fields, read_first_lines
from tagcrate.sources.tables import local_table

_REPORT_SCHEMA = (
    "file string, separator string, unknown array<string>, absent array<string>"
)


class HeaderError(ValueError):
    """Raised when a file does not start with a header containing any flat schema column."""


@dataclass(frozen=True)
class Layout:
    """A delimiter and header fields. Names are case-insensitive; duplicates use the first match."""

    separator: str
    header: tuple[str, ...]

    @classmethod
    def of(cls, line: str) -> "Layout":
        """Parse a header as tab- or comma-delimited, whichever matches more flat schema columns."""
        text = line.splitlines()[0][: csv.field_size_limit()]
        candidates = (
            cls(s, tuple(next(csv.reader([text], delimiter=s)))) for s in (TAB, COMMA)
        )
        return max(candidates, key=lambda layout: len(layout.places))

    @property
    def places(self) -> dict[str, int]:
        """The field index of each flat schema column present in the header."""
        names = [name.strip().lower() for name in self.header]
        return {name: names.index(name) for name in FLAT_COLUMNS if name in names}

    @property
    def unknown(self) -> list[str]:
        """Unrecognized or duplicate header fields, which are ignored."""
        return [
            name
            for index, name in enumerate(self.header)
            if index not in self.places.values()
        ]

    @property
    def absent(self) -> list[str]:
        """Flat schema columns missing from the header, which are read as null."""
        return [name for name in FLAT_COLUMNS if name not in self.places]


def find_layouts(spark: SparkSession, path: str) -> dict[Layout, list[str]]:
    """Group the files at or under `path` by layout, skipping empty files."""
    files_by_layout = defaultdict(list)
    for uri, line in sorted(read_first_lines(spark, path).collect()):
        layout = Layout.of(line)
        if not layout.places:
            raise HeaderError(
                f"{unquote(uri)} starts with {line[:80]!r}, not with a tab- or comma-separated "
                f"header that names any of {', '.join(FLAT_COLUMNS)}"
            )
        files_by_layout[layout].append(unquote(uri))
    return dict(files_by_layout)


def layout_report(
    spark: SparkSession, files: Mapping[Layout, Sequence[str]]
) -> DataFrame:
    """Return one row per `file` with its `separator` and its `unknown` and `absent` columns."""
    rows = (
        (path, layout.separator, layout.unknown, layout.absent)
        for layout, paths in files.items()
        for path in paths
    )
    return local_table(spark, rows, _REPORT_SCHEMA)


def read_layouts(
    spark: SparkSession,
    files: Mapping[Layout, Sequence[str]],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read files into the typed flat schema, dropping header rows. Invalid numbers become null."""
    if not files:
        return local_table(spark, [], FLAT_SCHEMA)
    dfs = (
        _read_layout(spark, layout, paths, multiline) for layout, paths in files.items()
    )
    return reduce(DataFrame.union, dfs).withColumns(parse_numeric_tags())


def _read_layout(
    spark: SparkSession, layout: Layout, paths: Sequence[str], multiline: bool
) -> DataFrame:
    # Escape the characters that Spark would interpret as a glob pattern.
    escaped = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    records = read_fields(
        spark, escaped, layout.separator, len(layout.header), multiline=multiline
    )
    header = array(*(lit(name or None) for name in layout.header))
    columns = (
        get("fields", layout.places.get(name, -1)).alias(name) for name in FLAT_COLUMNS
    )
    return records.where(col("fields") != header).select(*columns)
