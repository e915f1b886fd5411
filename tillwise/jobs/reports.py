"""Write the core reports from raw CSV lines and read them back for publishing."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.lines import ingest_transactions
from tillwise.operators.ranking import largest_first, top_k
from tillwise.operators.reports import (
    REPORTS,
    compute_report,
    preaggregate_measures,
    with_measures,
)
from tillwise.operators.words import word_count
from tillwise.sources.filesystem import Location, validate_output_path
from tillwise.sources.results import read_result_tsv, write_result_tsv
from tillwise.sources.text import read_lines


def run_batch_report(
    spark: SparkSession, input_path: str, output: str, replace: bool = False
) -> None:
    """Compute all four reports in a single scan and write each to its own subdirectory of ``output``.

    Fails before any processing if a report already exists, unless ``replace`` is set. The run stops
    at the first report that fails.
    """
    report_dirs = {name: Location(spark, output) / name for name in REPORTS}
    for directory in report_dirs.values():
        validate_output_path(spark, input_path, str(directory))
    if not replace and (
        existing_dirs := [
            str(directory) for directory in report_dirs.values() if directory.exists()
        ]
    ):
        raise FileExistsError(f"reports exist already: {', '.join(existing_dirs)}")
    measures = preaggregate_measures(ingest_transactions(read_lines(spark, input_path)))
    for name, report in REPORTS.items():
        write_result_tsv(
            compute_report(measures, report), str(report_dirs[name]), replace
        )


def run_single_report(
    spark: SparkSession,
    report: str,
    input_path: str,
    output: str,
    replace: bool = False,
) -> None:
    """Compute one of the four reports and write it to ``output``."""
    validate_output_path(spark, input_path, output)
    measures = with_measures(ingest_transactions(read_lines(spark, input_path)))
    write_result_tsv(compute_report(measures, REPORTS[report]), output, replace)


def run_word_count(
    spark: SparkSession, input_path: str, output: str, replace: bool = False
) -> None:
    """Write word counts for a directory of text files."""
    validate_output_path(spark, input_path, output)
    write_result_tsv(word_count(read_lines(spark, input_path), "line"), output, replace)


def read_reports(
    spark: SparkSession,
    reports_path: str,
    reader: Callable[[SparkSession, str, str], DataFrame] = read_result_tsv,
) -> DataFrame:
    """Read the four reports under ``reports_path`` as ``(report, key, value)`` rows."""

    def read_report(name: str) -> DataFrame:
        report_df = reader(spark, f"{reports_path}/{name}", REPORTS[name].value_type)
        return report_df.select(
            F.lit(name).alias("report"), "key", F.col("value").cast("double")
        )

    return reduce(DataFrame.unionByName, map(read_report, REPORTS))


def best_sellers(spark: SparkSession, report_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` products from a stored units-per-product report."""
    units_df = read_result_tsv(spark, report_dir, "bigint").toDF(
        "product", "total_sold"
    )
    return top_k(units_df, k, largest_first("total_sold", "product")).select(
        "position", "product", "total_sold"
    )
