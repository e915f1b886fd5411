"""Read-only analysis and profiling of input files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.operators.lines import explore_lines
from tillwise.operators.reports import build_ranked_reports
from tillwise.sources.csv import read_transactions
from tillwise.sources.text import read_first_lines, read_lines

DEFAULT_SEARCH_TEXT = "Electronics"
PREVIEW_FIELDS = 10

logger = logging.getLogger(__name__)


def analyse_csv(
    spark: SparkSession, input_path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Build the four core reports from transaction CSV files with headers, each ranked by descending value."""
    return build_ranked_reports(read_transactions(spark, input_path, schema)).orderBy(
        "report", "position"
    )


def explore_files(
    spark: SparkSession, input_path: str, search_text: str = DEFAULT_SEARCH_TEXT
) -> DataFrame:
    """Count the lines, fields and search matches in unvalidated files and find their top products.

    The first fields of the input are logged as a preview.
    """
    head = read_first_lines(spark, input_path, PREVIEW_FIELDS)
    logger.info(
        "first fields: %s",
        [field for line in head for field in line.split(",")][:PREVIEW_FIELDS],
    )
    return explore_lines(
        read_lines(spark, input_path), search_text, header=head[0] if head else None
    )
