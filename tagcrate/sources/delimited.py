"""Read and write scrapes as CSV or TSV.

Fields may be double-quoted, with embedded quotes doubled. Backslashes are literal, and empty
fields represent nulls. A scrape of multiple roots repeats its header for each root. A *standard*
scrape is tab-separated and contains the flat columns in order; use `tagcrate.sources.layouts` to
read other layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)

from tagcrate.functions.paths import base_name
from tagcrate.functions.tags import parse_numeric_tags
from tagcrate.functions.text import empty_to_null
from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import materialize
from tagcrate.schema import FLAT_COLUMNS, FLAT_SCHEMA, FLAT_TEXT_SCHEMA
from tagcrate.sources.tables import BYTES_PER_BATCH

COMMA = ","
TAB = "\t"

# Possessive quantifiers let fields of any length match without backtracking.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_VALID_FIELD = rf'(?:{_QUOTED_FIELD}|[^"\t]*+)'
_VALID_LINE = rf"\A{_VALID_FIELD}(?:\t{_VALID_FIELD})*+\z"
_HEADER = TAB.join(FLAT_COLUMNS)

# A multipart scrape is stored in a directory named `scrape=x<hash of its name>`, which is valid on
# any file system.
_PARTS_FOLDER = "scrape=x"

# By default, a lone carriage return inside a tag would also be treated as a line separator.
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# By default, the trailing NUL character in some tags would escape a quote and be dropped.
_FIELD_OPTIONS = {"multiLine": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_delimited(df: DataFrame, path: str, separator: str) -> None:
    """Write UTF-8 files with a header, quoting only where needed and preserving whitespace."""
    df.write.csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_delimited(
    spark: SparkSession, path: str, separator: str, schema: str = FLAT_SCHEMA
) -> DataFrame:
    """Read well-formed files that may have multiline fields. Each file is read by a single task."""
    return spark.read.csv(path, schema, sep=separator, header=True, **_FIELD_OPTIONS)


def convert_delimited(spark: SparkSession, csv_path: str, tsv_path: str) -> None:
    """Convert a CSV scrape to TSV without changing any field values."""
    write_delimited(
        read_delimited(spark, csv_path, COMMA, FLAT_TEXT_SCHEMA), tsv_path, TAB
    )


def read_scrape(spark: SparkSession, path: str) -> DataFrame:
    """Read the standard scrapes at `path` into a typed flat table. Headers are optional."""
    return parse_records(read_scrape_lines(spark, path)).select(*FLAT_COLUMNS)


def read_fields(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str,
    num_fields: int,
    *,
    multiline: bool,
) -> DataFrame:
    """Read each record's first `num_fields` values into `fields`, converting empty ones to null.

    TSV files are read line by line, so they are splittable and an unmatched quote corrupts only
    its own line. Set `multiline` if their fields contain line breaks.
    """
    names = [f"field_{i}" for i in range(num_fields)]
    if separator == TAB and not multiline:
        lines = _with_fields(
            _to_scrape_lines(spark.read.text(list(paths), **_LINE_OPTIONS))
        )
        records = lines.select(*(get("_fields", i) for i in range(num_fields))).toDF(
            *names
        )
    else:
        schema = ", ".join(f"{name} string" for name in [*names, "misfit"])
        reader = spark.read.options(sep=separator, columnNameOfCorruptRecord="misfit")
        parsed_df = reader.csv(list(paths), schema, **_FIELD_OPTIONS)
        # Drop whitespace-only lines, which have too few fields, but keep records of blank fields.
        records = parsed_df.where(isnull("misfit") | concat_ws("", *names).rlike(r"\S"))
    # Unlike a projection, a generator is not inlined into later filters, so a line is split once.
    return records.select(
        explode(array(array(*map(empty_to_null, names)))).alias("fields")
    )


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the `uri` and first non-blank `line_text` of each non-blank file under `path`."""
    lines = spark.read.text(path, **_LINE_OPTIONS).where(col("value").rlike(r"\S"))
    numbered_df = lines.where("_metadata.file_block_start = 0").select(
        col("_metadata.file_path").alias("uri"),
        "value",
        monotonically_increasing_id().alias("n"),
    )
    return numbered_df.groupBy("uri").agg(min_by("value", "n").alias("line_text"))


def read_scrape_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `scrape_file` and `line_text` for every line of the files at or under `path`."""
    return _to_scrape_lines(spark.read.text(path, **_LINE_OPTIONS))


def stream_scrape_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_scrape_lines`, but stream files as they arrive in `folder`."""
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return _to_scrape_lines(reader.text(folder, **_LINE_OPTIONS))


def _to_scrape_lines(text_df: DataFrame) -> DataFrame:
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    name = _scrape_name(col("_metadata.file_path"))
    return text_df.select(name.alias("scrape_file"), stripped_line.alias("line_text"))


def _scrape_name(uri: Column) -> Column:
    """Return the file name, or the `_scrape_alias` if the file is part of a multipart scrape."""
    folder = substring_index(substring_index(uri, "/", -2), "/", 1)
    alias = substring_index(folder, "=", -1)
    # A plus sign in a URI path is literal and must not be decoded as a space.
    file_name = url_decode(replace(base_name(uri), lit("+"), lit("%2B")))
    return when(folder.startswith(_PARTS_FOLDER), alias).otherwise(file_name)


def _scrape_alias() -> Column:
    return concat(lit("x"), sha2("scrape_file", 256)).alias("scrape")


def scrape_names(lines: DataFrame) -> DataFrame:
    """Build a lookup table of each archived `scrape_file` and its hashed `scrape` alias."""
    return materialize(
        lines.select("scrape_file").distinct().select("scrape_file", _scrape_alias())
    )


def with_scrape_names(restored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Replace aliases with the original `scrape_file` in rows read from restored scrapes."""
    aliased_df = restored_df.withColumnRenamed("scrape_file", "scrape")
    name = coalesce("scrape_file", "scrape")
    resolved_df = lookup_join(aliased_df, lookup_df, ["scrape"]).withColumn(
        "scrape_file", name
    )
    return resolved_df.select(*restored_df.columns)


def scrape_files_writer(lines: DataFrame) -> DataFrameWriter:
    """Return a writer that restores scrape files from archived lines without a shuffle.

    A scrape that spans multiple partitions is written as multiple part files. Its name may be too
    long for a directory, so a hashed alias is used instead; see `with_scrape_names`.
    """
    # A byte order mark is dropped at the start of a file, so prepend a blank line to preserve it.
    line = col("line_text")
    prefix = when(line.startswith("\N{BYTE ORDER MARK}"), "\n")
    writer = lines.select(
        _scrape_alias(), concat_ws("", prefix, line)
    ).write.partitionBy("scrape")
    return writer.format("text").option("lineSep", "\r\n")


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the typed flat columns, skipping headers and blank lines.

    Parsing is permissive: missing fields and invalid numbers become null; extra fields are ignored.
    """
    return (
        _with_fields(lines)
        .withColumns(parse_numeric_tags())
        .drop("line_text", "_fields")
    )


def check_records(lines: DataFrame) -> DataFrame:
    """Like `parse_records`, but keep `line_text` and add a rejection `reason` for invalid lines."""
    numeric_tags = parse_numeric_tags()
    line = col("line_text")
    error_conditions = {
        "quoting": line.contains('"') & ~line.rlike(_VALID_LINE),
        "field_count": size("_fields") != len(FLAT_COLUMNS),
        **{
            f"bad_{name}": isnotnull(name) & value.isNull()
            for name, value in numeric_tags.items()
        },
        "no_filename": isnull("filename"),
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in error_conditions.items())
    )
    return (
        _with_fields(lines)
        .withColumns({"reason": reason, **numeric_tags})
        .drop("_fields")
    )


def _is_record(line: Column) -> Column:
    return (line != _HEADER) & (ltrim(line, lit(" \t")) != "")


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split record lines into `_fields` and extract the first eight as flat string columns."""
    line = col("line_text")
    raw = regexp_extract_all(
        concat(line, lit(TAB)), lit(rf"({_QUOTED_FIELD}|[^\t]*+)\t")
    )
    fields = when(line.contains('"'), transform(raw, _unquote)).otherwise(
        split(line, TAB)
    )
    columns = {
        name: empty_to_null(get("_fields", i)) for i, name in enumerate(FLAT_COLUMNS)
    }
    return (
        lines.where(_is_record(line)).withColumn("_fields", fields).withColumns(columns)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unquoted).otherwise(field)
