"""Command-line interface.

`tagcrate scrape` extracts tags from audio files, plain `tagcrate` reports on a scrape, database
table or JSON export, and `tagcrate job` runs a built-in job on a data directory.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tagcrate import commands
from tagcrate.jobs import catalog
from tagcrate.operators.json_schema import schema_report
from tagcrate.operators.scraping import scrape_files
from tagcrate.operators.validation import TAG_RULES
from tagcrate.plans.staging import write_table
from tagcrate.session import build_session
from tagcrate.sources import audio, documents
from tagcrate.sources.database import Database
from tagcrate.sources.delimited import COMMA, TAB, write_delimited
from tagcrate.sources.layouts import HeaderError

_DELIMITERS = {"tab": TAB, "comma": COMMA}


def main(arguments: Sequence[str] | None = None) -> None:
    """Dispatch to the subcommand named by the first argument, defaulting to reports."""
    try:
        match sys.argv[1:] if arguments is None else arguments:
            case ["scrape", *rest]:
                scrape_main(rest)
            case ["job", *rest]:
                job_main(rest)
            case rest:
                report_main(rest)
    except HeaderError as error:
        sys.exit(f"tagcrate: {error}")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        sys.exit(f"tagcrate: {error}")


def parse_request(arguments: Sequence[str]) -> tuple[commands.Request, int]:
    """Parse CLI arguments into a request and the number of rows to preview per report."""
    parser = argparse.ArgumentParser(
        prog="tagcrate",
        description="Report on a music collection.",
        epilog="See also `tagcrate scrape --help` and `tagcrate job --help`.",
    )
    add_arg = parser.add_argument
    add_arg(
        "commands",
        nargs="*",
        help=f"any of {', '.join(commands.COMMANDS)}; default: all reports",
    )
    add_arg(
        "-s",
        "--datasource",
        dest="source",
        required=True,
        choices=commands.DEFAULT_INPUTS,
    )
    add_arg(
        "-i",
        "--input",
        dest="input_path",
        help="file, folder or database table to read",
    )
    add_arg("-o", "--output", dest="output_path", help="new folder for the JSON export")
    add_arg(
        "--reports", dest="report_path", help="folder for the full reports, as Parquet"
    )
    add_arg(
        "--database",
        help="file with the JDBC url, user and password as key=value lines",
    )
    add_arg(
        "--standard-layout",
        action="store_true",
        help="ignore headers: eight columns, with tabs",
    )
    add_arg(
        "--multiline",
        action="store_true",
        help="tab-separated fields may hold line breaks",
    )
    add_arg(
        "--songs-key",
        default="songs",
        help="JSON key of an album's songs; default: songs",
    )
    add_arg(
        "--single-file", action="store_true", help="write the JSON export as one file"
    )
    add_arg(
        "--rows", type=int, default=20, help="rows of each report to print; default: 20"
    )
    options = vars(parser.parse_intermixed_args(arguments))
    num_rows = options.pop("rows")
    try:
        if options["database"]:
            options["database"] = Database.from_file(options["database"])
        return commands.Request(**options), num_rows
    except (OSError, ValueError) as error:
        parser.error(str(error))


def report_main(arguments: Sequence[str]) -> None:
    """Run the requested commands and print each report's output path and a preview."""
    request, num_rows = parse_request(arguments)
    spark = build_session()
    if request.source == "json":
        schema_df = schema_report(documents.read_lines(spark, request.location))
        print(f"schema of {request.location}")
        for path, json_type, count, doc_count in schema_df.orderBy(
            "path", "json_type"
        ).toLocalIterator():
            print(f" |-- {path}: {json_type} ({count} in {doc_count} documents)")
    for output in commands.run(spark, request):
        print(f"{output.name}: {output.row_count} rows in {output.path}")
        if output.command == "validations":
            print(*(f"  {rule.name}: {rule}" for rule in TAG_RULES), sep="\n")
        if output.command != commands.EXPORT_COMMAND:
            if request.source == "json":
                output.rows.printSchema()
            _show_preview(output.rows, num_rows)


def scrape_main(arguments: Sequence[str]) -> None:
    """Extract tags from all audio files under the given directories and write CSV or TSV."""
    parser = argparse.ArgumentParser(
        prog="tagcrate scrape", description=scrape_main.__doc__
    )
    parser.add_argument(
        "roots", nargs="*", default=["."], help="mounted folders, or URIs"
    )
    parser.add_argument(
        "-o", "--output", required=True, help="new folder for the scrape"
    )
    parser.add_argument("--separator", choices=_DELIMITERS, default="comma")
    options = parser.parse_args(arguments)

    tags_df = scrape_files(audio.read_audio(build_session(), options.roots))
    write_delimited(tags_df, options.output, _DELIMITERS[options.separator])


def job_main(arguments: Sequence[str]) -> None:
    """Run a job on the tables in a data directory and preview its result."""
    parser = _build_job_parser()
    options = parser.parse_args(arguments)
    job = catalog.JOBS[options.name]
    if options.output and not catalog.writes_output(job):
        parser.error(f"{options.name} writes nothing but its result: use --result")

    job_kwargs = {"output": options.output} if options.output else {}
    result_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.result:
        _show_preview(write_table(result_df, options.result), options.rows)
    else:
        result_df.show(options.rows, truncate=False)


def _build_job_parser() -> argparse.ArgumentParser:
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="tagcrate job",
        description=job_main.__doc__,
        epilog=_format_job_list(),
        **parser_kwargs,
    )
    subparsers = parser.add_subparsers(
        dest="name",
        metavar="name",
        required=True,
        help="a job below; add --help to read about it",
    )
    for name, job in catalog.JOBS.items():
        add_arg = subparsers.add_parser(
            name, description=inspect.getdoc(job), **parser_kwargs
        ).add_argument
        add_arg(
            "data_dir", help="folder with the input tables, each as <table>.parquet"
        )
        add_arg("-o", "--output", help="folder for what the job writes, if anything")
        add_arg("--result", help="new folder for the whole result, as Parquet")
        add_arg(
            "--rows",
            type=int,
            default=20,
            help="rows of the result to print; default: 20",
        )
    return parser


def _format_job_list() -> str:
    lines = []
    for module in catalog.JOB_MODULES:
        lines += ["", catalog.summary(module)]
        for name, job in catalog.discover_jobs(module).items():
            lines.append(f"  {name:26}{catalog.summary(job)}")
    return "\n".join(lines)


def _show_preview(table_df: DataFrame, num_rows: int) -> None:
    """Print the first rows of a Parquet-backed table.

    Spark scans the largest files first, so read them in filename order to preserve row order.
    """
    spark = table_df.sparkSession
    preview_rows = []
    for path in sorted(table_df.inputFiles()):
        if len(preview_rows) >= num_rows:
            break
        preview_rows += (
            spark.read.schema(table_df.schema)
            .parquet(unquote(path))
            .take(num_rows - len(preview_rows))
        )
    spark.createDataFrame(preview_rows, table_df.schema).show(num_rows, truncate=False)
