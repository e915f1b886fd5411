"""Sales metrics computed from transactions.

There are two monetary measures. *Revenue* is gross: price times quantity. *Net sales* is the recorded
``total_amount``. All rows are counted, including duplicates and returns, and names are matched exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import ColumnOrName, sum_or_zero
from tillwise.functions.money import (
    cents,
    discounted_cents,
    cents_to_euros,
    gross_cents,
    net_cents,
    percent_of,
    rounded_ratio,
    round_cents,
)
from tillwise.operators.ranking import largest_first, preview, top_k


def with_revenue(tx: DataFrame) -> DataFrame:
    """Add an unrounded ``revenue`` column to a batch or streaming DataFrame."""
    return tx.withColumn("revenue", F.col("price") * F.col("quantity"))


def with_net_amount(tx: DataFrame, output_column: str = "total_amount") -> DataFrame:
    """Add each row's revenue after discount, rounded to cents."""
    return tx.withColumn(
        output_column,
        discounted_cents(F.col("price"), F.col("quantity"), F.col("discount_pct"))
        / 100,
    )


def purchases(tx: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with a positive quantity, which excludes returns, and no nulls in ``required_columns``."""
    df = tx.filter(F.col("quantity") > 0)
    for name in required_columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def get_earliest_transactions(tx: DataFrame, n: int = 10) -> DataFrame:
    """Return a deterministic preview of the first ``n`` rows by date, then ID, with null dates last.

    The IDs are found by scanning only two columns. The rest are read only from files that may contain those IDs.
    """
    order_by = [F.asc_nulls_last("date"), "transaction_id"]
    ids = [
        row.transaction_id
        for row in tx.select("date", "transaction_id").orderBy(*order_by).take(n)
    ]
    return preview(tx.filter(F.col("transaction_id").isin(ids)), n, order_by)


def global_revenue(tx: DataFrame) -> DataFrame:
    return tx.agg(cents_to_euros(sum_or_zero(gross_cents())).alias("total_revenue"))


def revenue_by_product(tx: DataFrame) -> DataFrame:
    return tx.groupBy("product").agg(
        cents_to_euros(F.sum(gross_cents())).alias("revenue")
    )


def units_by_category(tx: DataFrame) -> DataFrame:
    return tx.groupBy("category").agg(F.sum("quantity").alias("total_quantity"))


def units_by_product(tx: DataFrame) -> DataFrame:
    return tx.groupBy("product").agg(
        F.sum("quantity").alias("total_sold"), F.count("*").alias("transactions")
    )


def net_sales_by(tx: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return tx.groupBy(*keys).agg(cents_to_euros(F.sum(net_cents())).alias("net_sales"))


def net_sales_by_day(tx: DataFrame) -> DataFrame:
    """Sum net sales per day. Null dates form their own group, so the rows add up to the grand total."""
    return net_sales_by(tx, utc.day("date").alias("day"))


def net_sales_by_month(tx: DataFrame) -> DataFrame:
    return net_sales_by(tx, utc.month_start("date").alias("month")).withColumn(
        "month", utc.format_month("month")
    )


def net_sales_by_country(tx: DataFrame) -> DataFrame:
    return net_sales_by(tx, "country")


def net_sales_by_city(tx: DataFrame) -> DataFrame:
    """Sum net sales per city. Cities with the same name in different countries are grouped together."""
    return net_sales_by(tx, "city")


def net_sales_by_segment(tx: DataFrame) -> DataFrame:
    return net_sales_by(tx, "client_segment")


def discount_level() -> Column:
    """Floor the discount to a whole percent, so 0.5 is level 0. Undiscounted rows yield null."""
    return F.when(
        F.col("discount_pct") > 0, F.floor(F.col("discount_pct").cast("double"))
    )


def net_sales_by_discount(tx: DataFrame) -> DataFrame:
    return net_sales_by(
        tx.filter(F.col("discount_pct") > 0), discount_level().alias("discount_level")
    )


def discount_cost_by_segment(tx: DataFrame) -> DataFrame:
    """Aggregate sales and discount cost by client segment and discount level."""
    return (
        tx.filter(F.col("discount_pct") > 0)
        .groupBy("client_segment", discount_level().alias("discount_level"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            cents_to_euros(F.sum(net_cents())).alias("net_sales"),
            cents_to_euros(F.sum(gross_cents() - net_cents())).alias("discount_cost"),
        )
    )


def clients_by_segment(tx: DataFrame) -> DataFrame:
    """Count distinct clients per segment. A client in multiple segments is counted in each."""
    return segment_summary(tx).select("client_segment", "clients")


def segment_summary(tx: DataFrame) -> DataFrame:
    """Compute distinct clients and net sales per segment in a single aggregation to avoid a join."""
    return tx.groupBy("client_segment").agg(
        F.count_distinct("client_id").alias("clients"),
        cents_to_euros(sum_or_zero(net_cents())).alias("net_sales"),
    )


def sales_totals(tx: DataFrame) -> DataFrame:
    """Compute total revenue, net sales, row count and units. All are 0 for empty input."""
    return tx.agg(
        cents_to_euros(sum_or_zero(gross_cents())).alias("global_revenue"),
        cents_to_euros(sum_or_zero(net_cents())).alias("total_amount"),
        F.count("*").alias("transactions_count"),
        sum_or_zero("quantity").alias("total_units"),
    )


def distinct_counts(tx: DataFrame) -> DataFrame:
    return headline_kpis(tx).select(
        "unique_clients", "products_count", "categories_count"
    )


def average_basket(tx: DataFrame) -> DataFrame:
    """Compute average net sales per row, not per distinct transaction ID."""
    return sales_totals(tx).select(_average_basket())


def effective_discount(tx: DataFrame) -> DataFrame:
    """Compute discounts as a percentage of revenue, which weights large sales more than a simple mean does."""
    return sales_totals(tx).select(_discount_rate())


def headline_kpis(tx: DataFrame) -> DataFrame:
    """Compute all totals, distinct counts and rates as one row, in a single scan.

    Two grouping sets cover the three distinct counts and the sums. Aggregating them directly
    would make Spark expand every input row into four.
    """
    grouped = tx.groupingSets(
        [["product", "category"], ["client_id"]], "product", "category", "client_id"
    ).agg(
        (F.grouping("client_id") == 1).alias("is_product"),
        F.sum(gross_cents()).alias("gross"),
        F.sum(net_cents()).alias("net"),
        F.count("*").alias("rows"),
        F.sum("quantity").alias("units"),
    )

    def sum_measure(name: str) -> Column:
        return sum_or_zero(F.when(F.col("is_product"), F.col(name)))

    return grouped.agg(
        cents_to_euros(sum_measure("gross")).alias("global_revenue"),
        cents_to_euros(sum_measure("net")).alias("total_amount"),
        sum_measure("rows").alias("transactions_count"),
        sum_measure("units").alias("total_units"),
        F.count("client_id").alias("unique_clients"),
        F.count_distinct("product").alias("products_count"),
        F.count_distinct("category").alias("categories_count"),
    ).select("*", _average_basket(), _discount_rate())


def product_revenue_share(tx: DataFrame) -> DataFrame:
    product_shares = _with_share(
        tx.groupBy("product").agg(F.sum(gross_cents()).alias("revenue")), "revenue"
    )
    return product_shares.withColumn("revenue", cents_to_euros("revenue"))


def category_unit_share(tx: DataFrame) -> DataFrame:
    return _with_share(units_by_category(tx), "total_quantity")


def top_products_by_revenue(df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue from any DataFrame with ``product`` and ``revenue`` columns."""
    product_revenue = df.groupBy("product").agg(
        cents_to_euros(F.sum(cents("revenue"))).alias("revenue")
    )
    return top_k(product_revenue, k, largest_first("revenue", "product"))


def top_products_by_units(tx: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        units_by_product(tx).drop("transactions"),
        k,
        largest_first("total_sold", "product"),
    )


def top_cities(tx: DataFrame, k: int = 10) -> DataFrame:
    return top_k(net_sales_by_city(tx), k, largest_first("net_sales", "city"))


def top_products_by_market(tx: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue per country and month, skipping rows with null required columns."""
    for name in ("date", "country", "product", "price", "quantity"):
        tx = tx.filter(F.col(name).isNotNull())
    product_sales = tx.groupBy(
        "country", utc.month_start("date").alias("month"), "product"
    ).agg(
        cents_to_euros(F.sum(gross_cents())).alias("revenue"),
        F.sum("quantity").alias("units"),
    )
    top_products = top_k(
        product_sales,
        k,
        largest_first("revenue", "product"),
        group_by=["country", "month"],
    )
    return top_products.select(
        "country",
        utc.format_month("month").alias("month"),
        "position",
        "product",
        "revenue",
        "units",
    )


def compute_monthly_sales_growth(tx: DataFrame) -> DataFrame:
    """Compute net sales per country and calendar month, with month-over-month and year-over-year ratios."""
    monthly_sales = (
        tx.filter(F.col("date").isNotNull())
        .groupBy("country", utc.month_start("date").alias("start"))
        .agg(cents_to_euros(sum_or_zero(net_cents())).alias("net_sales"))
    )
    month_window = Window.partitionBy("country").orderBy(
        F.year("start") * 12 + F.month("start")
    )

    def compute_growth_ratio(lag_months: int) -> Column:
        prior_sales = F.first("net_sales").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(prior_sales > 0, F.col("net_sales") / prior_sales)

    return monthly_sales.select(
        "country",
        utc.format_month("start").alias("month"),
        "net_sales",
        compute_growth_ratio(1).alias("month_ratio"),
        compute_growth_ratio(12).alias("year_ratio"),
    )


def _average_basket() -> Column:
    avg_cents = rounded_ratio(
        round_cents(net_cents()), F.col("transactions_count"), places=0
    )
    return F.coalesce(avg_cents / 100, F.lit(0.0)).alias("avg_basket")


def _discount_rate() -> Column:
    gross = round_cents(cents("global_revenue"))
    return percent_of(gross - round_cents(net_cents()), gross).alias(
        "discount_rate_pct"
    )


def _with_share(grouped: DataFrame, measure: str) -> DataFrame:
    # The subquery reuses the aggregation's shuffle, so the transactions are scanned only once.
    total = grouped.agg(F.sum(measure)).scalar()
    return grouped.withColumn("share_pct", percent_of(F.col(measure), total))
