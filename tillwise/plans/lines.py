"""Queries for profiling raw export lines before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.analysis import DEFAULT_SEARCH_TEXT, PREVIEW_FIELDS, explore_files
from tillwise.operators import lines
from tillwise.plans.inputs import stage_text_files, move_head_lines_first
from tillwise.plans.sql_parts import EXPORT_LINES_CTE, FIRST_EXPORT_LINE, REVENUE
from tillwise.sources.tables import read_table

_LENIENT_PRODUCT = "if(len(f) < 6, 'UNKNOWN', f[3])"


def line_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export files' lines, fields and search matches, and find the top five products by revenue."""
    return explore_files(
        spark,
        stage_text_files(
            move_head_lines_first(_read_export_lines(spark, data_dir), PREVIEW_FIELDS)
        ),
    )


LINE_EXPLORATION_JOB_SQL = f"""
WITH {EXPORT_LINES_CTE}, data AS (SELECT * FROM split WHERE line <> {FIRST_EXPORT_LINE})
SELECT 'lines' AS metric, 0 AS position, NULL AS product, count(*)::DOUBLE AS value FROM split
UNION ALL SELECT 'fields', 0, NULL, coalesce(sum(len(f)), 0) FROM split
UNION ALL SELECT 'matches', 0, NULL, count(*) FROM data WHERE contains(line, 'Electronics')
UNION ALL SELECT 'top_product', row_number() OVER (ORDER BY value DESC, product)::INTEGER AS position, product, value
          FROM (SELECT {_LENIENT_PRODUCT} AS product, coalesce({REVENUE}, 0) AS value FROM data GROUP BY 1)
          QUALIFY position <= 5"""


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, fields and search matches in the exports."""
    export_lines = _read_export_lines(spark, data_dir)
    return lines.profile_lines(
        export_lines, DEFAULT_SEARCH_TEXT, header=lines.first_line(export_lines)
    )


LINE_PROFILE_SQL = f"""
SELECT count(*) AS lines, coalesce(sum(len(string_split(line, ','))), 0)::BIGINT AS fields,
       count(*) FILTER (line <> {FIRST_EXPORT_LINE} AND contains(line, 'Electronics')) AS matches
FROM tx_export_lines"""


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every line that equals the header (the first line of the first file)."""
    return lines.drop_header(_read_export_lines(spark, data_dir))


DROP_HEADER_SQL = f"SELECT * FROM tx_export_lines WHERE line <> {FIRST_EXPORT_LINE}"


def search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines that contain ``Electronics``."""
    return lines.filter_contains(drop_header(spark, data_dir), DEFAULT_SEARCH_TEXT)


SEARCH_LINES_SQL = f"{DROP_HEADER_SQL} AND contains(line, 'Electronics')"


def explode_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per field, for files with an unknown schema."""
    return lines.explode_fields(_read_export_lines(spark, data_dir))


EXPLODE_LINE_FIELDS_SQL = """
SELECT file_name, line_no, unnest(range(len(f)))::INTEGER AS pos, unnest(f) AS field
FROM (SELECT *, string_split(line, ',') AS f FROM tx_export_lines)"""


def lenient_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product and revenue from every data line, using defaults for malformed lines."""
    return lines.parse_product_revenue_lenient(drop_header(spark, data_dir))


LENIENT_PRODUCT_REVENUE_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT file_name, line_no, {_LENIENT_PRODUCT} AS product, coalesce(price * quantity, 0) AS revenue
FROM split WHERE line <> {FIRST_EXPORT_LINE}"""


def reader_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-product line counts and revenue between lenient and strict parsing of the exports."""
    return lines.reconcile_parse_modes(_read_export_lines(spark, data_dir))


READER_RECONCILIATION_SQL = f"""
WITH {EXPORT_LINES_CTE}, lenient AS (
    SELECT {_LENIENT_PRODUCT} AS product, count(*) AS lines, {REVENUE} AS revenue
    FROM split WHERE NOT starts_with(line, 'transaction_id') GROUP BY 1
), strict AS (SELECT product, count(*) AS lines, {REVENUE} AS revenue FROM accepted GROUP BY 1)
SELECT product, coalesce(lenient.lines, 0) AS lenient_lines, coalesce(lenient.revenue, 0) AS lenient_revenue,
       coalesce(strict.lines, 0) AS strict_lines, coalesce(strict.revenue, 0) AS strict_revenue
FROM lenient FULL JOIN strict USING (product)"""


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_export_lines")
