"""Client segmentation, lifetime value and retention queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cents_to_euros, net_cents
from tillwise.jobs.extracts import write_client_panel
from tillwise.models.churn import churn_scores
from tillwise.models.clusters import cluster_clients
from tillwise.models.segments import classify_segments
from tillwise.operators import clients
from tillwise.plans.sql_parts import HISTORY_CTE, NET, NET_SALES
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_history, read_table

_PURCHASES_CTE = f"""{HISTORY_CTE}, purchases AS (
    SELECT * FROM history WHERE quantity > 0 AND client_id IS NOT NULL AND date IS NOT NULL
)"""


def client_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by lifetime net sales, with a running total."""
    return clients.rank_clients_by_value(read_history(spark, data_dir))


CLIENT_VALUE_RANKING_SQL = f"""
WITH {HISTORY_CTE}
SELECT client_id, row_number() OVER ranking AS position, transactions, net::DOUBLE AS net_sales,
       (sum(net) OVER ranking)::DOUBLE AS cumulative_net, first_date, last_date
FROM (
    SELECT client_id, count(*) AS transactions, coalesce(round(sum({NET}), 2), 0) AS net,
           min(date) AS first_date, max(date) AS last_date
    FROM history WHERE client_id IS NOT NULL GROUP BY client_id)
WINDOW ranking AS (ORDER BY net DESC, client_id)"""


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return clients.compute_rfm_scores(read_history(spark, data_dir))


CLIENT_RFM_SCORES_SQL = f"""
WITH {_PURCHASES_CTE}
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT client_id, ((SELECT max(day) FROM purchases) - max(day))::INTEGER AS recency_days,
           count(DISTINCT day) AS frequency, coalesce({NET_SALES}, 0) AS monetary
    FROM purchases GROUP BY client_id)"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for client cohorts defined by month of first purchase."""
    return clients.compute_cohort_retention(read_history(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {_PURCHASES_CTE}, members AS (
    SELECT client_id, min(day) AS first_day, min(month) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM purchases GROUP BY client_id
)
SELECT cohort, date_diff('month', date_trunc('month', first_day), date_trunc('month', day))::INTEGER AS months_since,
       cohort_size, count(DISTINCT client_id) AS active_clients, active_clients / cohort_size AS retention
FROM purchases JOIN members USING (client_id) GROUP BY 1, 2, 3"""


def rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new clients and rolling 1-, 7- and 30-day active clients for each day."""
    return clients.count_rolling_active_clients(read_history(spark, data_dir))


ROLLING_ACTIVE_CLIENTS_SQL = f"""
WITH {_PURCHASES_CTE}, visits AS (
    SELECT DISTINCT client_id, day, min(day) OVER (PARTITION BY client_id) AS first_day FROM purchases
), calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM purchases)
SELECT c.day, count(DISTINCT client_id) FILTER (first_day = c.day) AS new_clients,
       count(DISTINCT client_id) FILTER (v.day = c.day) AS clients_1d,
       count(DISTINCT client_id) FILTER (v.day > c.day - 7) AS clients_7d,
       count(DISTINCT client_id) AS clients_30d
FROM calendar c LEFT JOIN visits v ON v.day BETWEEN c.day - 29 AND c.day GROUP BY c.day"""


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between clients' repeat purchases in each category."""
    return clients.summarize_purchase_intervals(read_history(spark, data_dir))


REPEAT_PURCHASE_GAPS_SQL = f"""
WITH {_PURCHASES_CTE}
SELECT category, count(DISTINCT client_id) AS repeat_clients, count(*) AS gaps, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(50 * count(*) + 99) // 100]::INTEGER AS median_days,
       list(gap ORDER BY gap)[(90 * count(*) + 99) // 100]::INTEGER AS p90_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY client_id, category ORDER BY day) AS gap
    FROM (SELECT DISTINCT client_id, category, day FROM purchases WHERE category IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY category"""


def client_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each client's segment and location, with validity intervals."""
    return clients.build_attribute_history(read_history(spark, data_dir))


CLIENT_ATTRIBUTE_HISTORY_SQL = f"""
WITH {HISTORY_CTE}, marked AS (
    SELECT *, [client_segment, city, country] IS DISTINCT FROM lag([client_segment, city, country])
                  OVER (PARTITION BY client_id ORDER BY date, transaction_id) AS changed
    FROM (
        SELECT DISTINCT * FROM history
        WHERE COLUMNS(['client_id', 'date', 'client_segment', 'city', 'country']) IS NOT NULL)
), numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY client_id ORDER BY date, transaction_id))::INTEGER AS version
    FROM marked
)
SELECT client_id, version, client_segment, city, country, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY client_id ORDER BY version) AS valid_to, count(*) AS transactions
FROM numbered GROUP BY 1, 2, 3, 4, 5"""


def client_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all transactions for a deterministic 10% sample of clients, and return per-client totals."""
    panel = write_client_panel(
        read_history(spark, data_dir), new_scratch_path(spark, "panel")
    )
    agg_exprs = (
        F.count("*").alias("transactions"),
        cents_to_euros(sum_or_zero(net_cents())).alias("net_sales"),
    )
    return panel.groupBy("client_id").agg(*agg_exprs)


def client_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client's churn risk (no purchase for 90 days), holding out the last 90 days for evaluation."""
    return churn_scores(read_history(spark, data_dir), hold_out=True)


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's segment from their purchases, holding out 20% of labeled clients for evaluation."""
    return classify_segments(
        read_history(spark, data_dir), read_table(spark, data_dir, "client_profiles")
    )


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five clusters by recency, frequency and volume."""
    return cluster_clients(read_history(spark, data_dir))
