"""The four core reports: total revenue, revenue per product, units per category and per product."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cents, cents_to_euros, gross_cents
from tillwise.operators.documents import SectionFormat, to_document
from tillwise.operators.ranking import largest_first, with_position
from tillwise.sources.scratch import materialize

TOTAL_KEY = "TOTAL_REVENUE"


class ReportSpec(NamedTuple):
    """A report's document section, optional grouping ``key`` and measure to sum (``gross`` or ``units``)."""

    section: str
    key: str | None
    measure: str

    @property
    def title(self) -> str:
        label = "Revenue" if self.measure == "gross" else "Units"
        return f"{label} per {self.key}." if self.key else f"{label} in all."

    @property
    def value_type(self) -> str:
        return "double" if self.measure == "gross" else "bigint"

    def total(self) -> Column:
        return (
            cents_to_euros(F.sum("gross"))
            if self.measure == "gross"
            else F.sum("units")
        )


# Keyed by the name of the report's output directory.
REPORTS = {
    "global-revenue": ReportSpec("global_revenue", key=None, measure="gross"),
    "revenue-by-product": ReportSpec(
        "revenue_by_product", key="product", measure="gross"
    ),
    "sales-by-category": ReportSpec(
        "sales_by_category", key="category", measure="units"
    ),
    "top-products": ReportSpec("top_products", key="product", measure="units"),
}
RESULTS_LAYOUT = {
    report.section: SectionFormat(
        "map" if report.key else "number", report.value_type, order="key"
    )
    for report in REPORTS.values()
}


def with_measures(tx: DataFrame) -> DataFrame:
    """Select the report grouping keys and measures for each transaction."""
    return tx.select(
        "product",
        "category",
        gross_cents().alias("gross"),
        F.col("quantity").alias("units"),
    )


def preaggregate_measures(tx: DataFrame) -> DataFrame:
    """Sum the measures by product and category so that all four reports share a single scan."""
    aggregates = (
        F.sum("gross").alias("gross"),
        F.sum("units").alias("units"),
        F.count("*").alias("rows"),
    )
    return materialize(
        with_measures(tx).groupBy("product", "category").agg(*aggregates)
    )


def compute_report(measures: DataFrame, report: ReportSpec) -> DataFrame:
    """Compute a report as ``(key, value)`` rows. The grand total is 0 for empty input."""
    if report.key is None:
        return measures.agg(
            F.lit(TOTAL_KEY).alias("key"),
            F.coalesce(report.total(), F.lit(0)).alias("value"),
        )
    return measures.groupBy(F.col(report.key).alias("key")).agg(
        report.total().alias("value")
    )


def build_ranked_reports(tx: DataFrame) -> DataFrame:
    """Union all four reports and rank the rows of each by descending value."""
    measures = preaggregate_measures(tx)

    def build_report(report: ReportSpec) -> DataFrame:
        key = F.col(report.key) if report.key else F.lit(None)
        tx_count = F.sum("rows") if report.section == "top_products" else F.lit(None)
        return (
            (measures.groupBy(key) if report.key else measures)
            .agg(
                report.total().cast("double").alias("value"),
                tx_count.cast("bigint").alias("transactions"),
            )
            .select(
                F.lit(report.section).alias("report"),
                key.cast("string").alias("key"),
                "value",
                "transactions",
            )
        )

    all_reports = reduce(DataFrame.unionByName, map(build_report, REPORTS.values()))
    ranked = with_position(
        all_reports, largest_first("value", "key"), group_by=["report"]
    )
    return ranked.select("report", "position", "key", "value", "transactions")


def compute_result_kpis(results: DataFrame) -> DataFrame:
    """Compute four KPIs from stored ``(report, key, value)`` rows, defaulting to 0 for missing reports."""

    def get_report_value(report_name: str) -> Column:
        return F.when(F.col("report") == report_name, F.col("value"))

    return results.agg(
        cents_to_euros(sum_or_zero(cents(get_report_value("global-revenue")))).alias(
            "global_revenue"
        ),
        F.count(get_report_value("revenue-by-product")).alias("products_count"),
        F.count(get_report_value("sales-by-category")).alias("categories_count"),
        sum_or_zero(get_report_value("top-products").cast("bigint")).alias(
            "total_units"
        ),
    )


def results_document(results: DataFrame) -> DataFrame:
    """Build a document from stored ``(report, key, value)`` rows, summing the values of duplicate keys."""
    sections = (
        F.when(F.col("report") == name, report.section)
        for name, report in REPORTS.items()
    )
    is_revenue = F.col("report").isin(
        [name for name, report in REPORTS.items() if report.measure == "gross"]
    )
    value = F.when(is_revenue, cents_to_euros(F.sum(cents("value")))).otherwise(
        F.sum("value")
    )
    entries = results.groupBy("report", "key").agg(value.alias("value"))
    return to_document(
        entries.withColumn("section", F.coalesce(*sections)), RESULTS_LAYOUT
    )
