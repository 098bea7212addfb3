"""Jobs that load, convert and reconcile delimited scrape files.

See `tagcrate.sources.delimited` for the format. Headers and blank lines never count as records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tagcrate.operators.comparing import compare_scrapes
from tagcrate.plans.staging import (
    materialize,
    new_staging_path,
    write_scratch,
    write_partitioned,
    write_table,
)
from tagcrate.sources import delimited, layouts
from tagcrate.sources.delimited import COMMA, TAB
from tagcrate.sources.tables import read_table


def unpack_scrapes(spark: SparkSession, data_dir: str) -> str:
    """Extract the scrape files archived in `tsv_lines` and return their scratch directory."""
    lines_df = read_table(spark, data_dir, "tsv_lines")
    return write_scratch(spark, delimited.scrape_files_writer(lines_df))


def load_tsv_typed(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Load scrape files into a typed table, tolerating malformed values.

    Every record in the `tsv_lines` files produces a row; missing fields and unparseable numbers
    become null. Writes `scrape_file` and the flat columns to `output`, and returns that table.
    """
    scrape_names = delimited.scrape_names(read_table(spark, data_dir, "tsv_lines"))
    raw_lines_df = delimited.read_scrape_lines(spark, unpack_scrapes(spark, data_dir))
    lines_df = delimited.with_scrape_names(raw_lines_df, scrape_names)
    return write_table(
        delimited.parse_records(lines_df), output or new_staging_path(spark, "records")
    )


def load_delimited_files(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Load delimited files with different layouts, mapping columns by header.

    For this job, `data_dir` is a directory of TSV or CSV files, which may have multiline fields.
    Columns are matched by name, ignoring case and order. Writes each file's unknown and missing
    columns to `<output>/layouts` and the typed rows to `<output>/flat`, and returns the flat
    table. Fails if a header contains none of the flat columns.
    """
    output = output or new_staging_path(spark, "loaded-files")
    paths_by_layout = layouts.find_layouts(spark, data_dir)
    layouts.layout_report(spark, paths_by_layout).write.parquet(f"{output}/layouts")
    return write_table(
        layouts.read_layouts(spark, paths_by_layout, multiline=True), f"{output}/flat"
    )


def quarantine_bad_tsv_lines(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Load valid lines from the scrape files and quarantine the rest.

    Writes `tsv_lines` under `output`: typed records to the `destination=accepted` partition, and
    rejected records with their raw text to `destination=quarantine`. Returns the `line_id`,
    `scrape_file` and first `reason` for each rejected line: `quoting`, `field_count`, `bad_track`,
    `bad_year`, `bad_length` or `no_filename`.
    """
    validated_df = delimited.check_records(read_table(spark, data_dir, "tsv_lines"))
    is_rejected = col("reason").isNotNull()
    routing_columns = {
        "line_text": when(is_rejected, col("line_text")),
        "destination": when(is_rejected, "quarantine").otherwise("accepted"),
    }
    output = output or new_staging_path(spark, "checked-lines")
    written_df = write_partitioned(
        validated_df.withColumns(routing_columns), output, "destination"
    )
    return written_df.where("destination = 'quarantine'").select(
        "line_id", "scrape_file", "reason"
    )


def convert_csv_to_tsv(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write the collection as CSV, and convert those files to TSV.

    The TSV files are splittable across tasks, while the CSV files are not. Writes `flat_tags` to
    `<output>/csv`, converts it to `<output>/tsv` and returns the TSV rows. These match the input,
    except that empty strings become null.
    """
    output = output or new_staging_path(spark, "converted")
    delimited.write_delimited(
        read_table(spark, data_dir, "flat_tags"), f"{output}/csv", COMMA
    )
    delimited.convert_delimited(spark, f"{output}/csv", f"{output}/tsv")
    return delimited.read_delimited(spark, f"{output}/tsv", TAB)


def cross_check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that differ between a newer scrape and the loaded table.

    Compares `tsv_lines` with `flat_tags`, limited to the root directories in the scrape. Returns
    `filename`, a `status` of `added`, `missing` or `changed`, and the file's distinct row count on
    each side as `old_versions` and `new_versions`.
    """
    lines_df = read_table(spark, data_dir, "tsv_lines").select("line_text")
    records_df = materialize(delimited.parse_records(lines_df))
    return compare_scrapes(read_table(spark, data_dir, "flat_tags"), records_df)
