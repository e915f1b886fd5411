"""Query plans for inventory planning and cross-selling."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.forecast import backtest_demand, forecast_demand
from tillwise.models.recommend import recommend_products
from tillwise.operators import baskets, demand
from tillwise.plans.sql_parts import GROSS, HISTORY_CTE, UNITS
from tillwise.sources.tables import read_history, read_table

_DAILY_UNITS_CTE = f"""{HISTORY_CTE}, daily AS (
    SELECT product, day, {UNITS} AS units
    FROM history WHERE quantity > 0 AND date IS NOT NULL AND product IS NOT NULL GROUP BY ALL
)"""

_BASKETS_CTE = f"""{HISTORY_CTE}, members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY client_id, day) AS basket, product
    FROM history WHERE quantity > 0 AND COLUMNS(['client_id', 'date', 'product']) IS NOT NULL
), singles AS (SELECT product, count(*) AS baskets FROM members GROUP BY product),
pairs AS (
    SELECT product_a, product_b, shared.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (
        SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
        FROM members a JOIN members b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL) shared
    JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b
)"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return demand.assign_abc_classes(read_history(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
SELECT product, gross::DOUBLE AS revenue, position, cumulative / total AS cumulative_share,
       CASE WHEN cumulative - gross < 0.8 * total THEN 'A' WHEN cumulative - gross < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, (row_number() OVER ranking)::INTEGER AS position, sum(gross) OVER ranking AS cumulative,
           sum(gross) OVER () AS total
    FROM (SELECT product, round(sum({GROSS}), 2) AS gross FROM tx_history WHERE product IS NOT NULL GROUP BY product)
    WHERE gross > 0 WINDOW ranking AS (ORDER BY gross DESC, product))"""


def product_moving_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units sold per product with rolling 7-day and 28-day totals."""
    return demand.compute_rolling_demand(read_history(spark, data_dir))


PRODUCT_MOVING_DEMAND_SQL = f"""
WITH {_DAILY_UNITS_CTE}
SELECT d.*, (sum(e.units) FILTER (e.day > d.day - 7))::BIGINT AS units_7d, sum(e.units)::BIGINT AS units_28d
FROM daily d JOIN daily e ON e.product = d.product AND e.day BETWEEN d.day - 27 AND d.day GROUP BY ALL"""


def daily_product_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily demand spikes relative to each product's average over the previous 28 days."""
    return demand.detect_daily_spikes(read_history(spark, data_dir))


DAILY_PRODUCT_SPIKES_SQL = f"""
WITH {_DAILY_UNITS_CTE}
SELECT d.*, coalesce(sum(e.units), 0) / 28 AS baseline
FROM daily d LEFT JOIN daily e ON e.product = d.product AND e.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.units >= 20 AND d.day >= (SELECT min(day) + 28 FROM daily)
GROUP BY d.product, d.day, d.units HAVING 28 * d.units > 5 * coalesce(sum(e.units), 0)"""


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog products with no sales in the last 90 days of the history, including those never sold."""
    return demand.find_dormant_products(
        read_history(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


DORMANT_PRODUCTS_SQL = f"""
WITH {_DAILY_UNITS_CTE}
SELECT product, category, max(day) AS last_sold, ((SELECT max(day) FROM daily) - max(day))::INTEGER AS idle_days,
       coalesce(sum(units), 0)::BIGINT AS units_ever
FROM product_catalog LEFT JOIN daily USING (product)
GROUP BY product, category HAVING last_sold IS NULL OR last_sold <= (SELECT max(day) - 90 FROM daily)"""


def smoothed_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially smoothed weekly demand per product as a baseline for replenishment."""
    return demand.smooth_weekly_demand(read_history(spark, data_dir))


SMOOTHED_WEEKLY_DEMAND_SQL = f"""
WITH {_DAILY_UNITS_CTE}, weekly AS (
    SELECT product, date_trunc('week', day)::DATE AS week, sum(units)::DOUBLE AS units FROM daily GROUP BY ALL
), series AS (
    SELECT product, unnest(generate_series(min(week), (SELECT max(week) FROM weekly), INTERVAL 7 DAY))::DATE AS week
    FROM weekly GROUP BY product
)
SELECT product, min(week) AS first_week, count(*)::INTEGER AS weeks,
       list_reduce(list(coalesce(units, 0) ORDER BY week), lambda level, x: 0.3 * x + 0.7 * level) AS smoothed_units
FROM series LEFT JOIN weekly USING (product, week) GROUP BY product"""


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of weekly demand per product on the last four weeks of the history."""
    return backtest_demand(read_history(spark, data_dir))


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full history and forecast demand per product for the following four weeks."""
    return forecast_demand(read_history(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of purchase quantity on discount for each category and segment."""
    return demand.fit_discount_response(read_history(spark, data_dir))


DISCOUNT_RESPONSE_SQL = """
SELECT * REPLACE (if(abs(slope) < 1e-10, 0, slope) AS slope, if(abs(intercept) < 1e-10, 0, intercept) AS intercept)
FROM (
    SELECT category, client_segment, count(*) AS purchases, regr_slope(quantity, discount_pct) AS slope,
           regr_intercept(quantity, discount_pct) AS intercept
    FROM tx_history WHERE quantity > 0 AND COLUMNS(['discount_pct', 'category', 'client_segment']) IS NOT NULL
    GROUP BY 1, 2 HAVING purchases >= 30 AND count(DISTINCT discount_pct) > 1)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs frequently bought by the same client on the same day, with their lift."""
    return baskets.find_frequent_product_pairs(read_history(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS_CTE}
SELECT *, baskets * (SELECT max(basket) FROM members) / (baskets_a * baskets_b) AS lift FROM pairs WHERE baskets >= 3"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.find_frequent_product_sets(read_history(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE}, subsets AS (
    SELECT basket, [product] AS products FROM members
    UNION ALL
    SELECT basket, list_append(products, product) FROM subsets JOIN members USING (basket)
    WHERE len(products) < 4 AND product > products[-1]
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM members) AS support
FROM subsets WHERE len(products) > 1
GROUP BY products HAVING count(*) >= 3 AND 10000 * count(*) >= (SELECT max(basket) FROM members)"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the frequent co-purchase graph."""
    return baskets.find_product_families(read_history(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE}, links AS (
    SELECT unnest([product_a, product_b]) AS product, unnest([product_b, product_a]) AS other
    FROM pairs WHERE baskets >= 2 AND 20 * baskets >= greatest(baskets_a, baskets_b)
), reach AS (
    SELECT product, product AS reached FROM singles
    UNION SELECT reach.product, links.other FROM reach JOIN links ON links.product = reach.reached
)
SELECT product, min(reached) AS family, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.product = reach.product) AS links
FROM reach GROUP BY product"""


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each client, holding out the last 90 days from training."""
    return recommend_products(read_history(spark, data_dir), held_out_days=90)
