"""Query plans for sales metrics over the transaction history."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.extracts import write_sales_cube
from tillwise.operators import bridge, ranking, sales
from tillwise.plans.sql_parts import (
    GROSS,
    HISTORY_CTE,
    NET,
    NET_SALES,
    REVENUE,
    UNITS,
    money,
)
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_history


def global_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total gross revenue across all transactions."""
    return sales.global_revenue(read_history(spark, data_dir))


GLOBAL_REVENUE_SQL = f"SELECT coalesce({REVENUE}, 0) AS total_revenue FROM tx_history"


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue per product, in descending order."""
    return ranking.order_by_measure(
        sales.revenue_by_product(read_history(spark, data_dir)), "revenue", "product"
    )


REVENUE_BY_PRODUCT_SQL = (
    f"SELECT product, {REVENUE} AS revenue FROM tx_history GROUP BY product"
)


def units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per category, in descending order."""
    category_units = sales.units_by_category(read_history(spark, data_dir))
    return ranking.order_by_measure(category_units, "total_quantity", "category")


UNITS_BY_CATEGORY_SQL = (
    f"SELECT category, {UNITS} AS total_quantity FROM tx_history GROUP BY category"
)


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and transaction count per product, ordered by units descending."""
    return ranking.order_by_measure(
        sales.units_by_product(read_history(spark, data_dir)), "total_sold", "product"
    )


UNITS_BY_PRODUCT_SQL = f"SELECT product, {UNITS} AS total_sold, count(*) AS transactions FROM tx_history GROUP BY 1"


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 products by gross revenue."""
    return sales.top_products_by_revenue(
        sales.with_revenue(read_history(spark, data_dir))
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY revenue DESC, product)::INTEGER AS position
FROM ({REVENUE_BY_PRODUCT_SQL}) QUALIFY position <= 5"""


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold."""
    return sales.top_products_by_units(read_history(spark, data_dir))


TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT product, total_sold, row_number() OVER (ORDER BY total_sold DESC, product)::INTEGER AS position
FROM ({UNITS_BY_PRODUCT_SQL}) QUALIFY position <= 20"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall gross revenue, net sales, counts, average basket value and effective discount rate."""
    return sales.headline_kpis(read_history(spark, data_dir))


HEADLINE_KPIS_SQL = f"""
SELECT gross::DOUBLE AS global_revenue, net::DOUBLE AS total_amount, * EXCLUDE (gross, net),
       coalesce(round((net * 100)::DOUBLE / nullif(transactions_count, 0)) / 100, 0) AS avg_basket,
       round(((gross - net) * 1000)::DOUBLE / nullif(gross, 0)) / 10 AS discount_rate_pct
FROM (
    SELECT coalesce(round(sum({GROSS}), 2), 0) AS gross, coalesce(round(sum({NET}), 2), 0) AS net,
           count(*) AS transactions_count, coalesce({UNITS}, 0) AS total_units,
           count(DISTINCT client_id) AS unique_clients, count(DISTINCT product) AS products_count,
           count(DISTINCT category) AS categories_count
    FROM tx_history)"""


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue, net sales, transaction count and units sold, avoiding costly distinct counts."""
    return sales.sales_totals(read_history(spark, data_dir))


SALES_TOTALS_SQL = f"SELECT global_revenue, total_amount, transactions_count, total_units FROM ({HEADLINE_KPIS_SQL})"


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients, products and categories."""
    return sales.distinct_counts(read_history(spark, data_dir))


DISTINCT_COUNTS_SQL = f"SELECT unique_clients, products_count, categories_count FROM ({HEADLINE_KPIS_SQL})"


def average_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average net sales per transaction."""
    return sales.average_basket(read_history(spark, data_dir))


AVERAGE_BASKET_SQL = f"SELECT avg_basket FROM ({HEADLINE_KPIS_SQL})"


def effective_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total discounts as a percentage of gross revenue."""
    return sales.effective_discount(read_history(spark, data_dir))


EFFECTIVE_DISCOUNT_SQL = f"SELECT discount_rate_pct FROM ({HEADLINE_KPIS_SQL})"


def net_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales per UTC day."""
    return sales.net_sales_by_day(read_history(spark, data_dir))


NET_SALES_BY_DAY_SQL = (
    f"WITH {HISTORY_CTE} SELECT day, {NET_SALES} AS net_sales FROM history GROUP BY day"
)


def net_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales per UTC month, in chronological order."""
    return ranking.order_by_key(
        sales.net_sales_by_month(read_history(spark, data_dir)), "month"
    )


NET_SALES_BY_MONTH_SQL = f"WITH {HISTORY_CTE} SELECT month, {NET_SALES} AS net_sales FROM history GROUP BY month"


def net_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales per country, in descending order."""
    return ranking.order_by_measure(
        sales.net_sales_by_country(read_history(spark, data_dir)),
        "net_sales",
        "country",
    )


NET_SALES_BY_COUNTRY_SQL = (
    f"SELECT country, {NET_SALES} AS net_sales FROM tx_history GROUP BY country"
)


def net_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by net sales."""
    city_sales = sales.net_sales_by_city(read_history(spark, data_dir))
    return ranking.with_position(city_sales, ranking.largest_first("net_sales", "city"))


NET_SALES_BY_CITY_SQL = f"""
SELECT city, {NET_SALES} AS net_sales, row_number() OVER (ORDER BY net_sales DESC, city)::INTEGER AS position
FROM tx_history GROUP BY city"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities by net sales."""
    return sales.top_cities(read_history(spark, data_dir))


TOP_CITIES_SQL = f"SELECT * FROM ({NET_SALES_BY_CITY_SQL}) WHERE position <= 10"


def net_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales per client segment, in descending order."""
    segment_sales = sales.net_sales_by_segment(read_history(spark, data_dir))
    return ranking.order_by_measure(segment_sales, "net_sales", "client_segment")


NET_SALES_BY_SEGMENT_SQL = (
    f"SELECT client_segment, {NET_SALES} AS net_sales FROM tx_history GROUP BY 1"
)


def clients_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients per segment."""
    return sales.clients_by_segment(read_history(spark, data_dir))


CLIENTS_BY_SEGMENT_SQL = "SELECT client_segment, count(DISTINCT client_id) AS clients FROM tx_history GROUP BY 1"


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct client count and net sales per segment."""
    return sales.segment_summary(read_history(spark, data_dir))


SEGMENT_SUMMARY_SQL = f"""
SELECT client_segment, count(DISTINCT client_id) AS clients, coalesce({NET_SALES}, 0) AS net_sales
FROM tx_history GROUP BY client_segment"""


def net_sales_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales of discounted transactions per whole-percent discount level, lowest level first."""
    return ranking.order_by_key(
        sales.net_sales_by_discount(read_history(spark, data_dir)), "discount_level"
    )


NET_SALES_BY_DISCOUNT_SQL = f"""
SELECT floor(discount_pct)::BIGINT AS discount_level, {NET_SALES} AS net_sales
FROM tx_history WHERE discount_pct > 0 GROUP BY 1"""


def discount_cost_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales and discount cost per segment and discount level."""
    return sales.discount_cost_by_segment(read_history(spark, data_dir))


DISCOUNT_COST_BY_SEGMENT_SQL = f"""
SELECT client_segment, floor(discount_pct)::BIGINT AS discount_level, count(*) AS transactions, {UNITS} AS units,
       {NET_SALES} AS net_sales, {money(f"sum({GROSS} - {NET})")} AS discount_cost
FROM tx_history WHERE discount_pct > 0 GROUP BY 1, 2"""


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's gross revenue and its percentage of the total."""
    return sales.product_revenue_share(read_history(spark, data_dir))


PRODUCT_REVENUE_SHARE_SQL = f"""
SELECT product, {money("gross")} AS revenue,
       round((gross * 100000)::DOUBLE / nullif(100 * sum(gross) OVER (), 0)::DOUBLE) / 10 AS share_pct
FROM (SELECT product, sum({GROSS}) AS gross FROM tx_history GROUP BY product)"""


def category_unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's units sold and its percentage of the total."""
    return sales.category_unit_share(read_history(spark, data_dir))


CATEGORY_UNIT_SHARE_SQL = f"""
SELECT *, round(1000 * total_quantity / nullif(sum(total_quantity) OVER (), 0)) / 10 AS share_pct
FROM ({UNITS_BY_CATEGORY_SQL})"""


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net sales per country with month-over-month and year-over-year ratios."""
    return sales.compute_monthly_sales_growth(read_history(spark, data_dir))


MONTHLY_SALES_GROWTH_SQL = f"""
WITH {HISTORY_CTE}, months AS (
    SELECT country, month, date_trunc('month', date) AS start, coalesce({NET_SALES}, 0) AS net_sales
    FROM history WHERE date IS NOT NULL GROUP BY ALL
)
SELECT m.country, m.month, m.net_sales,
       CASE WHEN p.net_sales > 0 THEN m.net_sales / p.net_sales END AS month_ratio,
       CASE WHEN y.net_sales > 0 THEN m.net_sales / y.net_sales END AS year_ratio
FROM months m
LEFT JOIN months p ON p.country IS NOT DISTINCT FROM m.country AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.country IS NOT DISTINCT FROM m.country AND y.start = m.start - INTERVAL 12 MONTH"""


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split year-over-year revenue change per category and month into volume, price and gained/lost product effects."""
    return bridge.compute_revenue_bridge(read_history(spark, data_dir))


REVENUE_CHANGE_BRIDGE_SQL = f"""
WITH {HISTORY_CTE}, monthly AS (
    SELECT date_trunc('month', date) AS month, [category] AS category, product, sum(quantity) AS units,
           round(100 * sum({GROSS}))::HUGEINT AS cents
    FROM history WHERE quantity > 0 AND date IS NOT NULL AND product IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT month, category[1] AS category, a.cents AS earlier, b.cents AS later,
           a.cents * (b.units - a.units) AS amount,
           sign(amount) * ((2 * abs(amount) + a.units) // (2 * a.units)) AS volume
    FROM (SELECT * REPLACE (month + INTERVAL 1 YEAR AS month) FROM monthly) a
    FULL JOIN monthly b USING (month, category, product)
)
SELECT strftime(month, '%Y-%m') AS month, category, coalesce(sum(earlier), 0) / 100 AS revenue_before,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(later - earlier - volume), 0) / 100 AS price_effect,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) / 100 AS gained,
       coalesce(sum(earlier) FILTER (later IS NULL), 0) / 100 AS lost, coalesce(sum(later), 0) / 100 AS revenue_after
FROM compared
WHERE month BETWEEN (SELECT min(month) + INTERVAL 1 YEAR FROM monthly) AND (SELECT max(month) FROM monthly)
GROUP BY ALL"""


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 products by gross revenue for each country and month."""
    return sales.top_products_by_market(read_history(spark, data_dir))


TOP_PRODUCTS_BY_MARKET_SQL = f"""
WITH {HISTORY_CTE}, products AS (
    SELECT country, month, product, {REVENUE} AS revenue, {UNITS} AS units
    FROM history WHERE COLUMNS(['date', 'country', 'product', 'price', 'quantity']) IS NOT NULL GROUP BY ALL
)
SELECT country, month,
       row_number() OVER (PARTITION BY country, month ORDER BY revenue DESC, product)::INTEGER AS position,
       product, revenue, units
FROM products QUALIFY position <= 5"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cube of dashboard measures by month, category, segment and country."""
    return write_sales_cube(
        read_history(spark, data_dir), new_scratch_path(spark, "cube")
    )


SALES_CUBE_SQL = f"""
WITH {HISTORY_CTE}
SELECT grouping(month, category, client_segment, country)::INTEGER AS rolled_up,
       month, category, client_segment, country,
       coalesce({REVENUE}, 0) AS revenue, coalesce({NET_SALES}, 0) AS net_sales, coalesce({UNITS}, 0) AS units,
       count(*) AS transactions, count(DISTINCT client_id) AS clients
FROM history GROUP BY CUBE (month, category, client_segment, country)"""


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest transactions."""
    return sales.get_earliest_transactions(read_history(spark, data_dir))


PREVIEW_TRANSACTIONS_SQL = f"""
WITH {HISTORY_CTE}
SELECT row_number() OVER (ORDER BY date, transaction_id)::INTEGER AS position, * EXCLUDE (day, month)
FROM history QUALIFY position <= 10"""
