"""Audit queries over the transaction history."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.anomalies import score_anomalies
from tillwise.operators import audits
from tillwise.plans.sql_parts import HISTORY_CTE
from tillwise.sources.tables import read_history, read_table


def transaction_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's gross and net amounts, and check the net against the recorded total."""
    return audits.check_amounts(read_history(spark, data_dir))


TRANSACTION_AMOUNTS_SQL = """
SELECT transaction_id, price * quantity AS revenue,
       round(price::DECIMAL(20, 4) * quantity * (100 - discount_pct::DECIMAL(18, 10)))::DOUBLE / 100 AS net_amount,
       total_amount, round(100 * net_amount) = round(100 * total_amount) AS agrees
FROM tx_history"""


def price_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's sales that deviate more than 5% from the catalog price, and flag unlisted products."""
    return audits.audit_price_bands(
        read_history(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


PRICE_BAND_AUDIT_SQL = """
SELECT h.product, c.product IS NOT NULL AS listed, base_price, count(*) AS transactions,
       min(price) AS min_price, max(price) AS max_price,
       sum((price::DECIMAL(24, 8) < round(base_price::DECIMAL(24, 8) * 0.95, 2))::INTEGER)::BIGINT AS below_band,
       sum((price::DECIMAL(24, 8) > round(base_price::DECIMAL(24, 8) * 1.05, 2))::INTEGER)::BIGINT AS above_band
FROM tx_history h LEFT JOIN product_catalog c ON h.product = c.product
WHERE h.product IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""


def segment_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose quantity or discount violates their segment's rules."""
    return audits.audit_segment_rules(read_history(spark, data_dir))


SEGMENT_RULE_AUDIT_SQL = """
SELECT DISTINCT transaction_id, client_id, client_segment, quantity, discount_pct,
       coalesce(quantity > most, false) AS bad_quantity,
       coalesce(NOT list_contains(allowed, discount_pct), false) AS bad_discount
FROM tx_history
JOIN (VALUES ('standard', 3, [0, 5]), ('premium', 7, [0, 5, 10]), ('business', 20, [0, 5, 10, 15, 20]))
    terms(client_segment, most, allowed) USING (client_segment)
WHERE bad_quantity OR bad_discount"""


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the client's latest purchase of that product at or before the return."""
    return audits.match_returns(read_history(spark, data_dir))


MATCH_RETURNS_SQL = f"""
WITH {HISTORY_CTE}
SELECT r.transaction_id AS return_id, r.client_id, r.product, -r.quantity::BIGINT AS returned_units,
       p.transaction_id AS purchase_id, p.quantity::BIGINT AS purchased_units, (r.day - p.day)::INTEGER AS days_after
FROM history r
LEFT JOIN history p ON p.quantity > 0 AND p.client_id = r.client_id AND p.product = r.product AND p.date <= r.date
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.date DESC, p.transaction_id DESC) = 1"""


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions for price, quantity and discount anomalies to detect data entry errors and abuse."""
    return score_anomalies(read_history(spark, data_dir))
