"""Load export files into typed tables and quarantine rejected input."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.conform import conform_exports, parse_export_headers
from tillwise.operators.lines import ingest_transactions, get_rejected_lines
from tillwise.sources.parquet import write_table
from tillwise.sources.scratch import materialize

logger = logging.getLogger(__name__)


def load_clean_lines(lines: DataFrame, output: str, replace: bool = False) -> DataFrame:
    """Load the valid lines into a typed table with the seven core columns."""
    return write_table(ingest_transactions(lines), output, replace)


def quarantine_lines(lines: DataFrame, output: str, replace: bool = False) -> DataFrame:
    """Write the lines excluded from the reports, with their rejection reasons, so they can be corrected."""
    return write_table(get_rejected_lines(lines), output, replace)


def load_mixed_exports(
    lines: DataFrame, output: str, replace: bool = False
) -> DataFrame:
    """Load files with different headers into a single twelve-column table.

    Rows are written to ``transactions`` under ``output``. Files whose header lacks a core column are
    listed in ``refused_files`` with the missing column names.
    """
    headers = materialize(parse_export_headers(lines))
    rejected_files = headers.filter(F.size("missing") > 0).select(
        "file_name", "missing"
    )
    write_table(rejected_files, f"{output}/refused_files", replace)
    if not rejected_files.isEmpty():
        logger.warning(
            "some files lack a core column and were not loaded; see %s/refused_files",
            output,
        )
    return write_table(
        conform_exports(lines, headers), f"{output}/transactions", replace
    )
