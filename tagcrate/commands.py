"""Entry point for reading a collection from a data source and running commands on it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tagcrate.functions.tags import parse_numeric_tags
from tagcrate.operators import nesting, reports
from tagcrate.operators.running_times import album_running_times
from tagcrate.operators.star import normalize, star_schema
from tagcrate.operators.validation import list_violations
from tagcrate.plans.staging import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    new_staging_path,
    write_table,
)
from tagcrate.sources import documents, layouts
from tagcrate.sources.database import DEFAULT_TABLE, Database
from tagcrate.sources.delimited import read_scrape

# Commands in execution order, and the default input for each source.
COMMANDS = (
    "stats",
    "show",
    "validations",
    "extended-stats",
    "windowed-aggs",
    "generate-json",
)
DEFAULT_INPUTS = {"csv": "scrape.tsv", "postgres": DEFAULT_TABLE, "json": "export.json"}

EXPORT_COMMAND = "generate-json"
NESTED_TOTALS = "nested-totals"

# Report builders by command. Each takes the flat table and its `album_counts` aggregate.
_REPORTS = {
    "stats": {
        "collection_stats": lambda _, counts_df: reports.collection_stats(counts_df)
    },
    "show": {
        "star_preview": lambda flat_df, counts_df: reports.star_preview(
            star_schema(flat_df, names=counts_df)
        )
    },
    "validations": {"validate_tags": lambda flat_df, _: list_violations(flat_df)},
    "extended-stats": {
        "album_track_counts": lambda _, counts_df: reports.album_track_counts(
            counts_df
        ),
        "album_size_histogram": lambda _, counts_df: reports.album_size_histogram(
            counts_df
        ),
    },
    "windowed-aggs": {
        "album_running_times": lambda flat_df, _: album_running_times(
            normalize(flat_df)
        )
    },
    NESTED_TOTALS: {
        "nested_album_totals": lambda flat_df, _: nesting.album_times(flat_df)
    },
}
_COUNTING_COMMANDS = frozenset({"show", "extended-stats"})

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Request:
    """Configuration for a run: the input source and the commands to execute.

    `input_path` is a file, a directory or a table in `database`. `output_path` is a new directory
    for the JSON export, and reports are written under `report_path`; both default to the shared
    staging directory.

    The layout of a delimited file is inferred from its header unless `standard_layout` is set.
    `multiline` allows line breaks in tab-separated fields. `songs_key` is the JSON key for an
    album's songs; it is used on write and tried first on read.
    """

    source: str
    input_path: str | None = None
    output_path: str | None = None
    commands: Sequence[str] = ()
    report_path: str | None = None
    database: Database | None = None
    standard_layout: bool = False
    multiline: bool = False
    songs_key: str = "songs"
    single_file: bool = False

    def __post_init__(self) -> None:
        if self.source not in DEFAULT_INPUTS:
            raise ValueError(
                f"unknown source {self.source!r}: use {', '.join(DEFAULT_INPUTS)}"
            )
        if unknown := sorted(set(self.commands) - set(COMMANDS)):
            raise ValueError(f"unknown commands {unknown}: use {', '.join(COMMANDS)}")
        if self.source == "postgres" and self.database is None:
            raise ValueError("the postgres source needs a database")

    @property
    def location(self) -> str:
        """The input path or table name, falling back to the source's default."""
        return self.input_path or DEFAULT_INPUTS[self.source]

    @property
    def steps(self) -> list[str]:
        """The requested commands, deduplicated and in execution order.

        Defaults to all reports (without the export) for flat sources, and album totals for JSON.
        """
        if self.commands:
            return [command for command in COMMANDS if command in self.commands]
        if self.source == "json":
            return [NESTED_TOTALS]
        return [command for command in COMMANDS if command != EXPORT_COMMAND]


@dataclass(frozen=True)
class CommandOutput:
    """A report or export written in full to `path`; `rows` is a DataFrame backed by that path."""

    command: str
    name: str
    path: str
    row_count: int
    rows: DataFrame


def run(spark: SparkSession, request: Request) -> list[CommandOutput]:
    """Run the requested commands and return their outputs in execution order."""
    return run_on_dataframe(read_source(spark, request), request)


def run_on_dataframe(flat_df: DataFrame, request: Request) -> list[CommandOutput]:
    """Run the requested commands on a DataFrame from `read_source`, so callers can reuse it."""
    spark = flat_df.sparkSession
    counts_df = flat_df
    if _COUNTING_COMMANDS.intersection(request.steps):
        counts_df = materialize(reports.album_counts(flat_df))
    report_dir = request.report_path or new_staging_path(spark, "reports")
    outputs = []
    for command in request.steps:
        if command == EXPORT_COMMAND:
            outputs.append(_export_json(flat_df, request))
        else:
            for name, build_report in _REPORTS[command].items():
                outputs.append(
                    _write_report(
                        build_report(flat_df, counts_df),
                        command,
                        name,
                        f"{report_dir}/{name}",
                    )
                )
    return outputs


def read_source(spark: SparkSession, request: Request) -> DataFrame:
    """Read the request's input as a typed flat table, logging a warning for any skipped data."""
    if request.source == "json":
        return _read_json(spark, request)
    if request.source == "postgres":
        flat_df = request.database.read_flat(spark, request.location)
    elif request.standard_layout:
        flat_df = read_scrape(spark, request.location)
    else:
        flat_df = _read_delimited_files(spark, request)
    # Materialize to parse the text or query the database only once. Later scans can prune columns.
    return flat_df if request.steps == ["stats"] else materialize(flat_df)


def _read_delimited_files(spark: SparkSession, request: Request) -> DataFrame:
    paths_by_layout = layouts.find_layouts(spark, request.location)
    for layout, paths in paths_by_layout.items():
        if layout.unknown or layout.absent:
            message = "%d files like %s have unknown columns %s and lack %s"
            _log.warning(message, len(paths), paths[0], layout.unknown, layout.absent)
    return layouts.read_layouts(spark, paths_by_layout, multiline=request.multiline)


def _read_json(spark: SparkSession, request: Request) -> DataFrame:
    """Flatten valid JSON into songs, writing malformed lines to `<report path>/quarantine`."""
    lines_df = documents.read_lines(spark, request.location)
    parsed_df = documents.parse_documents(lines_df, request.songs_key, any_key=True)
    parsed_df, metrics = materialize_with_metrics(parsed_df, broken=count("line_text"))
    if metrics["broken"]:
        path = f"{request.report_path or new_staging_path(spark, 'reports')}/quarantine"
        parsed_df.select("line_text").dropna().write.parquet(path)
        _log.warning("%d broken lines were set aside in %s", metrics["broken"], path)
    return nesting.flatten(parsed_df).withColumns(parse_numeric_tags())


def _write_report(
    report_df: DataFrame, command: str, name: str, path: str
) -> CommandOutput:
    observed_df, observation = observe_metrics(report_df, row_count=count("*"))
    written_df = write_table(observed_df, path)
    return CommandOutput(command, name, path, observation.get["row_count"], written_df)


def _export_json(flat_df: DataFrame, request: Request) -> CommandOutput:
    spark = flat_df.sparkSession
    path = request.output_path or new_staging_path(spark, "export")
    doc_count = documents.write_documents(
        nesting.prepare_for_export(flat_df),
        path,
        songs_key=request.songs_key,
        single_file=request.single_file,
    )
    return CommandOutput(
        EXPORT_COMMAND, "documents", path, doc_count, documents.read_lines(spark, path)
    )
