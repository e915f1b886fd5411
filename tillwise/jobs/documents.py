"""Publish reports as JSON documents for dashboards to fetch."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.reports import read_reports
from tillwise.operators.conform import conform_transactions
from tillwise.operators.dashboard import DASHBOARD_LAYOUT, build_sales_report
from tillwise.operators.documents import Layout, from_json_lines, to_json_lines
from tillwise.operators.reports import RESULTS_LAYOUT, results_document
from tillwise.schema import CORE_COLUMNS, EXTENDED_COLUMNS
from tillwise.sources.csv import read_raw_csv
from tillwise.sources.filesystem import validate_output_path
from tillwise.sources.text import read_numbered_lines, write_single_file

DOCUMENT_NAME = "document.json"


def publish_dashboard(
    spark: SparkSession, input_path: str, output: str, strict: bool = False
) -> None:
    """Check CSV transactions and publish the full dashboard as document.json, replacing the earlier one.

    Each file is read by its own header. Rows with unreadable numbers are left out, or fail the job
    if ``strict`` is set.
    """
    validate_output_path(spark, input_path, output)
    raw_df = read_raw_csv(spark, input_path, EXTENDED_COLUMNS, required=CORE_COLUMNS)
    tx = conform_transactions(raw_df, on_error="fail" if strict else "drop")
    write_document(build_sales_report(tx), output, DASHBOARD_LAYOUT)


def publish_results(spark: SparkSession, reports: str, output: str) -> None:
    """Publish the four stored reports as document.json, replacing the earlier one."""
    validate_output_path(spark, reports, output)
    write_document(
        results_document(read_reports(spark, reports)), output, RESULTS_LAYOUT
    )


def write_document(document: DataFrame, directory: str, layout: Layout) -> None:
    write_single_file(to_json_lines(document, layout), f"{directory}/{DOCUMENT_NAME}")


def read_document(spark: SparkSession, directory: str, layout: Layout) -> DataFrame:
    return from_json_lines(
        read_numbered_lines(spark, f"{directory}/{DOCUMENT_NAME}"), layout
    )
