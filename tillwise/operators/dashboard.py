"""Compute the 17 sections of the sales dashboard in a single scan of the transactions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import (
    cents_to_euros,
    gross_cents,
    net_cents,
    rounded_ratio,
)
from tillwise.operators.documents import SectionFormat, to_document
from tillwise.operators.sales import discount_level

TOP_CITIES = 10


class Section(NamedTuple):
    """Aggregation spec for a dashboard section: a sum or distinct count, optionally grouped by ``key``."""

    field: SectionFormat
    sums: str | None = None
    counts: str | None = None
    key: str | None = None


SECTIONS = {
    "global_revenue": Section(SectionFormat("number", "double"), sums="gross"),
    "total_amount": Section(SectionFormat("number", "double"), sums="net"),
    "transactions_count": Section(SectionFormat("number", "bigint"), sums="rows"),
    "unique_clients": Section(SectionFormat("number", "bigint"), counts="client_id"),
    "products_count": Section(SectionFormat("number", "bigint"), counts="product"),
    "categories_count": Section(SectionFormat("number", "bigint"), counts="category"),
    "total_units": Section(SectionFormat("number", "bigint"), sums="units"),
    "avg_basket": Section(SectionFormat("number", "double"), sums="net"),
    "revenue_by_product": Section(
        SectionFormat("list", "double"), sums="gross", key="product"
    ),
    "sales_by_category": Section(
        SectionFormat("list", "bigint"), sums="units", key="category"
    ),
    "top_products": Section(
        SectionFormat("list", "bigint"), sums="units", key="product"
    ),
    "sales_by_country": Section(
        SectionFormat("list", "double"), sums="net", key="country"
    ),
    "sales_by_city": Section(
        SectionFormat("list", "double", limit=TOP_CITIES), sums="net", key="city"
    ),
    "sales_by_month": Section(
        SectionFormat("list", "double", order="key"), sums="net", key="month"
    ),
    "clients_by_segment": Section(
        SectionFormat("map", "bigint"), counts="client_id", key="client_segment"
    ),
    "revenue_by_segment": Section(
        SectionFormat("map", "double"), sums="net", key="client_segment"
    ),
    "discount_revenue": Section(
        SectionFormat("map", "double", order="numeric_key"),
        sums="net",
        key="discount_level",
    ),
}
DASHBOARD_LAYOUT = {name: section.field for name, section in SECTIONS.items()}

# Columns with low combined cardinality share a grouping set, so each row is expanded 4 times instead of 17.
_GROUPING_SETS = (
    ("month", "discount_level"),
    ("product", "category"),
    ("country", "city"),
    ("client_segment", "client_id"),
)


def build_sales_report(tx: DataFrame) -> DataFrame:
    """Build the dashboard as a document of ``(section, key, position, value)`` rows."""
    return to_document(compute_dashboard_entries(tx), DASHBOARD_LAYOUT)


def compute_dashboard_entries(tx: DataFrame) -> DataFrame:
    """Return ``(section, key, value)`` rows, including all cities. Null keys become empty strings and null sums 0."""
    aggregates = (
        tx.withColumns(
            {"month": utc.month_start("date"), "discount_level": discount_level()}
        )
        .withColumns({"gross": gross_cents(), "net": net_cents()})
        .groupingSets(
            _GROUPING_SETS, *(name for grain in _GROUPING_SETS for name in grain)
        )
        .agg(
            F.coalesce(
                *(
                    F.when(F.grouping(grain[0]) == 0, i)
                    for i, grain in enumerate(_GROUPING_SETS)
                )
            ).alias("grain"),
            F.sum("gross").alias("gross"),
            F.sum("net").alias("net"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("rows"),
        )
        .withColumn("month", utc.format_month("month"))
    )
    contributions = F.coalesce(
        *(
            F.when(F.col("grain") == i, _section_contributions(i))
            for i in range(len(_GROUPING_SETS))
        )
    )

    section = F.col("section")
    amount = sum_or_zero("amount")
    monetary_sections = [
        name for name, spec in SECTIONS.items() if spec.field.value_type == "double"
    ]
    distinct_count_sections = [name for name, spec in SECTIONS.items() if spec.counts]
    value = (
        F.when(
            section == "avg_basket",
            rounded_ratio(amount, F.sum("rows"), places=0) / 100,
        )
        .when(section.isin(monetary_sections), cents_to_euros(amount))
        .when(section.isin(distinct_count_sections), F.count_distinct("member"))
        .otherwise(amount)
    )
    return (
        aggregates.select(F.inline(contributions), "rows")
        .filter((section != "discount_revenue") | (F.col("key") != ""))
        .groupBy("section", "key")
        .agg(value.alias("value"))
    )


def _section_contributions(grain_index: int) -> Column:
    """Build an array of an aggregated row's contributions to each section derived from its grouping set."""

    def build_label_sql(column: str | None) -> str:
        """Cast to string, mapping null to empty in keys and counts. Null client IDs stay null to exclude guests."""
        return (
            "string(client_id)"
            if column == "client_id"
            else f"coalesce(string({column or 'NULL'}), '')"
        )

    def build_contribution_sql(name: str, section: Section) -> str:
        return (
            f"struct('{name}' AS section, {build_label_sql(section.key)} AS key, "
            f"{build_label_sql(section.counts)} AS member, double({section.sums or 'NULL'}) AS amount)"
        )

    # Grand totals could come from any grouping set; use the first because it is the smallest.
    contributions = (
        build_contribution_sql(name, section)
        for name, section in SECTIONS.items()
        if (section.key or section.counts or _GROUPING_SETS[0][0])
        in _GROUPING_SETS[grain_index]
    )
    return F.expr(f"array({', '.join(contributions)})")
