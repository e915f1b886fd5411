"""Query plans that run the report jobs on files staged from the source tables and return their output."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import analysis, documents, reports
from tillwise.operators import dashboard
from tillwise.operators.dashboard import DASHBOARD_LAYOUT
from tillwise.operators.reports import REPORTS, RESULTS_LAYOUT, compute_result_kpis
from tillwise.plans.inputs import stage_csv_files, stage_text_files
from tillwise.plans.sql_parts import (
    CONFORMED_CTE,
    EXPORT_LINES_CTE,
    HISTORY_CTE,
    NET,
    NET_SALES,
    REVENUE,
    UNITS,
)
from tillwise.sources.results import read_result_verbatim
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_history, read_table


def batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports from the raw export lines and read them back."""
    return reports.read_reports(
        spark, _store_all_reports(spark, data_dir), read_result_verbatim
    )


BATCH_REPORT_JOB_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT 'global-revenue' AS report, 'TOTAL_REVENUE' AS key, coalesce({REVENUE}, 0) AS value FROM accepted
UNION ALL SELECT 'revenue-by-product', product, {REVENUE} FROM accepted GROUP BY product
UNION ALL SELECT 'sales-by-category', category, {UNITS} FROM accepted GROUP BY category
UNION ALL SELECT 'top-products', product, {UNITS} FROM accepted GROUP BY product"""


def global_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write total gross revenue from the raw export lines."""
    return _store_and_read_report(spark, data_dir, "global-revenue").toDF(
        "key", "total_revenue"
    )


GLOBAL_REVENUE_JOB_SQL = f"""
WITH {EXPORT_LINES_CTE} SELECT 'TOTAL_REVENUE' AS key, coalesce({REVENUE}, 0) AS total_revenue FROM accepted"""


def revenue_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write gross revenue per product from the raw export lines."""
    return _store_and_read_report(spark, data_dir, "revenue-by-product").toDF(
        "product", "revenue"
    )


REVENUE_BY_PRODUCT_JOB_SQL = f"WITH {EXPORT_LINES_CTE} SELECT product, {REVENUE} AS revenue FROM accepted GROUP BY 1"


def units_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write units sold per category from the raw export lines."""
    return _store_and_read_report(spark, data_dir, "sales-by-category").toDF(
        "category", "total_quantity"
    )


UNITS_BY_CATEGORY_JOB_SQL = f"WITH {EXPORT_LINES_CTE} SELECT category, {UNITS} AS total_quantity FROM accepted GROUP BY 1"


def units_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write units sold per product from the raw export lines."""
    return _store_and_read_report(spark, data_dir, "top-products").toDF(
        "product", "total_sold"
    )


UNITS_BY_PRODUCT_JOB_SQL = f"WITH {EXPORT_LINES_CTE} SELECT product, {UNITS} AS total_sold FROM accepted GROUP BY 1"

# The reader trims lines and splits on the first tab, so it cannot recover keys that are empty or contain a tab.
_READABLE_ENTRIES = f"(SELECT * FROM ({BATCH_REPORT_JOB_SQL}) WHERE key <> '' AND NOT contains(key, chr(9)))"


def stored_results_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four stored reports as one JSON document and return its entries."""
    output_path = new_scratch_path(spark, "document")
    documents.publish_results(spark, _store_all_reports(spark, data_dir), output_path)
    return documents.read_document(spark, output_path, RESULTS_LAYOUT).drop("position")


STORED_RESULTS_DOCUMENT_SQL = f"""
SELECT replace(report, '-', '_') AS section, if(report = 'global-revenue', '', key) AS key, value
FROM {_READABLE_ENTRIES}"""


def stored_result_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four headline KPIs using only the stored reports."""
    return compute_result_kpis(
        reports.read_reports(spark, _store_all_reports(spark, data_dir))
    )


STORED_RESULT_KPIS_SQL = f"""
SELECT max(value) FILTER (report = 'global-revenue') AS global_revenue,
       count(*) FILTER (report = 'revenue-by-product') AS products_count,
       count(*) FILTER (report = 'sales-by-category') AS categories_count,
       coalesce(sum(value) FILTER (report = 'top-products'), 0)::BIGINT AS total_units
FROM {_READABLE_ENTRIES}"""


def stored_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold from the stored report."""
    return reports.best_sellers(spark, _store_report(spark, data_dir, "top-products"))


STORED_TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY value DESC, key)::INTEGER AS position, key AS product, value::BIGINT AS total_sold
FROM {_READABLE_ENTRIES} WHERE report = 'top-products' QUALIFY position <= 20"""


def csv_batch_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four ranked core reports from the history, staged as CSV files with headers."""
    history = read_history(spark, data_dir)
    return analysis.analyse_csv(spark, stage_csv_files(history), history.schema)


CSV_BATCH_ANALYSIS_SQL = f"""
WITH tx AS (SELECT nullif(product, '') AS product, nullif(category, '') AS category, price, quantity FROM tx_history)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY value DESC, key)::INTEGER AS position,
       key, value, transactions
FROM (
    SELECT 'global_revenue' AS report, NULL AS key, {REVENUE} AS value, NULL AS transactions FROM tx
    UNION ALL SELECT 'revenue_by_product', product, {REVENUE}, NULL FROM tx GROUP BY product
    UNION ALL SELECT 'sales_by_category', category, {UNITS}, NULL FROM tx GROUP BY category
    UNION ALL SELECT 'top_products', product, {UNITS}, count(*) FROM tx GROUP BY product)"""


def sales_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged export, publish the dashboard document, and return its entries."""
    output_path = new_scratch_path(spark, "dashboard")
    documents.publish_dashboard(
        spark, stage_csv_files(read_table(spark, data_dir, "tx_staging")), output_path
    )
    return documents.read_document(spark, output_path, DASHBOARD_LAYOUT)


_DASHBOARD_QUERY_BODY = f"""entries AS (
    SELECT section, '' AS key, value
    FROM (
        SELECT {REVENUE} AS global_revenue, {NET_SALES} AS total_amount, count(*)::DOUBLE AS transactions_count,
               sum(quantity)::DOUBLE AS total_units, round((100 * sum({NET}))::DOUBLE / count(*)) / 100 AS avg_basket,
               count(DISTINCT client_id)::DOUBLE AS unique_clients,
               count(DISTINCT coalesce(product, ''))::DOUBLE AS products_count,
               count(DISTINCT coalesce(category, ''))::DOUBLE AS categories_count
        FROM tx
    ) UNPIVOT INCLUDE NULLS (value FOR section IN (COLUMNS(*)))
    UNION ALL SELECT 'revenue_by_product', coalesce(product, ''), {REVENUE} FROM tx GROUP BY 2
    UNION ALL SELECT 'sales_by_category', coalesce(category, ''), {UNITS} FROM tx GROUP BY 2
    UNION ALL SELECT 'top_products', coalesce(product, ''), {UNITS} FROM tx GROUP BY 2
    UNION ALL SELECT 'sales_by_country', coalesce(country, ''), {NET_SALES} FROM tx GROUP BY 2
    UNION ALL SELECT 'sales_by_city', coalesce(city, ''), {NET_SALES} FROM tx GROUP BY 2
    UNION ALL SELECT 'sales_by_month', coalesce(strftime(date, '%Y-%m'), ''), {NET_SALES} FROM tx GROUP BY 2
    UNION ALL SELECT 'clients_by_segment', coalesce(client_segment, ''), count(DISTINCT client_id) FROM tx GROUP BY 2
    UNION ALL SELECT 'revenue_by_segment', coalesce(client_segment, ''), {NET_SALES} FROM tx GROUP BY 2
    UNION ALL SELECT 'discount_revenue', floor(discount_pct)::BIGINT::VARCHAR, {NET_SALES}
              FROM tx WHERE discount_pct > 0 GROUP BY 2
)
SELECT section, key,
       row_number() OVER (
           PARTITION BY section
           ORDER BY CASE section WHEN 'sales_by_month' THEN 0 WHEN 'discount_revenue' THEN key::DOUBLE ELSE -value END,
                    key
       )::INTEGER AS position,
       value
FROM (SELECT section, key, coalesce(value, 0) AS value FROM entries)
QUALIFY section <> 'sales_by_city' OR position <= 10"""

SALES_DASHBOARD_REPORT_SQL = (
    f"WITH {CONFORMED_CTE}, tx AS (SELECT * FROM conformed), {_DASHBOARD_QUERY_BODY}"
)


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales dashboard entries from the transaction history, which needs no validation."""
    return dashboard.build_sales_report(read_history(spark, data_dir))


SALES_REPORT_SQL = (
    f"WITH {HISTORY_CTE}, tx AS (SELECT * FROM history), {_DASHBOARD_QUERY_BODY}"
)


def _stage_export_files(spark: SparkSession, data_dir: str) -> str:
    return stage_text_files(read_table(spark, data_dir, "tx_export_lines"))


def _store_all_reports(spark: SparkSession, data_dir: str) -> str:
    output_path = new_scratch_path(spark, "reports")
    reports.run_batch_report(spark, _stage_export_files(spark, data_dir), output_path)
    return output_path


def _store_report(spark: SparkSession, data_dir: str, report_name: str) -> str:
    output_path = new_scratch_path(spark, report_name)
    reports.run_single_report(
        spark, report_name, _stage_export_files(spark, data_dir), output_path
    )
    return output_path


def _store_and_read_report(
    spark: SparkSession, data_dir: str, report_name: str
) -> DataFrame:
    return read_result_verbatim(
        spark,
        _store_report(spark, data_dir, report_name),
        REPORTS[report_name].value_type,
    )
