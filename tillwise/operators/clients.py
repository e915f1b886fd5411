"""Client analytics: lifetime value, activity, retention, and segment and location history.

A reseller can heavily skew the data, so per-client aggregations collect only sets of days or months,
which are bounded by the date range. Row-level operations process hot clients separately.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.draws import uniform
from tillwise.functions.money import cents_to_euros, net_cents, round_cents
from tillwise.operators.ordered import (
    OrderedScan,
    running_count,
    running_max,
    running_sum,
)
from tillwise.operators.ranking import largest_first
from tillwise.operators.sales import purchases
from tillwise.operators.skew import split_hot_groups
from tillwise.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
SCORE_LEVELS = 5

_ATTRIBUTES = ("client_segment", "city", "country")
_SALE_ORDER = ("date", "transaction_id")


def rank_clients_by_value(tx: DataFrame) -> DataFrame:
    """Rank clients by lifetime net sales, with a running total to show revenue concentration."""
    clients = (
        tx.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count("*").alias("transactions"),
            round_cents(sum_or_zero(net_cents())).alias("net"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    ranking = OrderedScan.of(clients, largest_first("net", "client_id"))
    return (
        ranking.add(position=running_count(), cumulative=running_sum("net"))
        .rows()
        .select(
            "client_id",
            "position",
            "transactions",
            (F.col("net") / 100).alias("net_sales"),
            (F.col("cumulative") / 100).alias("cumulative_net"),
            "first_date",
            "last_date",
        )
    )


def summarize_client_activity(tx: DataFrame) -> DataFrame:
    """Return days since the last purchase, purchase days, units and net spend for each purchasing client.

    Recency is measured from the latest purchase across all clients, so it does not depend on the run date.
    """
    clients = materialize(
        purchases(tx, "client_id", "date")
        .withColumn("day", utc.epoch_day("date"))
        .groupBy("client_id")
        .agg(
            F.max("day").alias("last_day"),
            F.size(F.collect_set("day")).cast("bigint").alias("purchase_days"),
            F.sum("quantity").alias("units"),
            cents_to_euros(sum_or_zero(net_cents())).alias("spend"),
        )
    )
    as_of_day = clients.agg(F.max("last_day")).first()[0] or 0
    return clients.select(
        "client_id",
        (as_of_day - F.col("last_day")).alias("recency_days"),
        "purchase_days",
        "units",
        "spend",
    )


def compute_rfm_scores(tx: DataFrame) -> DataFrame:
    """Score clients from 1 to 5 on each RFM measure by the share of clients who rank strictly lower.

    Score thresholds are derived from each measure's histogram and then applied to the clients,
    which avoids sorting the client table.
    """
    clients = summarize_client_activity(tx).select(
        "client_id",
        "recency_days",
        F.col("purchase_days").alias("frequency"),
        F.col("spend").alias("monetary"),
    )
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    histogram = (
        clients.select(
            *(expr.cast("double").alias(name) for name, expr in measures.items())
        )
        .unpivot([], list(measures), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("clients"))
    )
    thresholds = (
        OrderedScan.of(histogram, ["merit"], group_by=["measure"])
        .add(worse=running_sum("clients").before_current_row())
        .rows()
        .withColumn(
            "score",
            1
            + F.floor(
                F.try_divide(SCORE_LEVELS * F.col("worse"), F.lit(clients.count()))
            ),
        )
        .filter(F.col("score") > 1)
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )
    scores = dict.fromkeys(measures, F.lit(1))
    for measure, score, threshold in thresholds:
        scores[measure] = F.greatest(
            scores[measure], F.when(measures[measure] >= threshold, score)
        )
    return clients.withColumns(scores)


def compute_cohort_retention(tx: DataFrame) -> DataFrame:
    """Compute monthly retention for client cohorts defined by first purchase month."""
    active_months = purchases(tx, "client_id", "date").select(
        "client_id", utc.month_start("date").alias("month")
    )
    cohorts = (
        active_months.groupBy("client_id")
        .agg(F.collect_set("month").alias("months"))
        .select(
            F.array_min("months").alias("first_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active_clients"))
        # Every member is active in the cohort's first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_clients").over(Window.partitionBy("first_month")),
        )
    )
    return cohorts.select(
        utc.format_month("first_month").alias("cohort"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_clients",
        (F.col("active_clients") / F.col("cohort_size")).alias("retention"),
    )


def count_rolling_active_clients(tx: DataFrame) -> DataFrame:
    """Return exact daily counts of new and 1-, 7- and 30-day active clients without distinct counts.

    Each purchase day starts an interval that ends at the client's next purchase day, so a client
    is in at most one interval on any day. Intervals are counted by start day and length, and those
    counts, rather than individual clients, are exploded over the following days.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    day = F.col("day")
    intervals = materialize(
        _get_purchase_days(tx, "client_id")
        .groupBy(
            day, F.least("days_to_next", F.lit(max_window_days)).alias("stands_for")
        )
        .agg(
            F.count("*").alias("clients"),
            F.count_if(F.col("index") == 0).alias("new_clients"),
        )
    )
    exploded = intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
    )
    age = F.col("age")
    counts = exploded.groupBy((day + age).alias("day")).agg(
        F.sum(F.when(age == 0, F.col("new_clients"))).alias("new_clients"),
        *(
            F.sum(F.when(age < days, F.col("clients"))).alias(f"clients_{days}d")
            for days in ACTIVITY_WINDOW_DAYS
        ),
    )
    calendar = intervals.agg(F.sequence(F.min(day), F.max(day)).alias("days")).select(
        F.explode("days").alias("day")
    )
    return (
        calendar.join(counts, "day", "left")
        .fillna(0)
        .withColumn("day", F.date_from_unix_date(day))
    )


def summarize_purchase_intervals(tx: DataFrame) -> DataFrame:
    """Return the mean, exact median and 90th percentile of days between a client's purchases, per category.

    Percentiles are computed from a histogram of interval lengths, whose size is bounded by the date range.
    """
    histogram = (
        _get_purchase_days(tx, "client_id", "category")
        .filter(F.col("days_to_next").isNotNull())
        .groupBy("category", F.col("days_to_next").alias("days"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(F.col("index") == 0).alias("clients"),
        )
    )
    window = Window.partitionBy("category")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("occurrences").over(window.orderBy("days")),
            "all": F.sum("occurrences").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col("days"))
        )

    return cumulative.groupBy("category").agg(
        F.sum("clients").alias("repeat_clients"),
        F.sum("occurrences").alias("gaps"),
        (F.sum(F.col("days") * F.col("occurrences")) / F.sum("occurrences")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def build_attribute_history(tx: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a client's segment, city or country changes."""
    regular_sales, hot_sales = split_hot_groups(
        tx.select("client_id", *_SALE_ORDER, *_ATTRIBUTES).dropna(), "client_id"
    )
    versions = _aggregate_versions(_assign_versions_by_window(regular_sales))
    if hot_sales is not None:
        versions = versions.unionByName(
            _aggregate_versions(_assign_versions_by_scan(hot_sales))
        )
    versions = materialize(versions)
    end_dates = versions.select(
        "client_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(
        end_dates.filter(F.col("version") > 0), ["client_id", "version"], "left"
    ).select(
        "client_id", "version", *_ATTRIBUTES, "valid_from", "valid_to", "transactions"
    )


def sample_client_panel(
    tx: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a random sample of clients. Membership depends only on the seed and client ID."""
    return tx.filter(
        F.col("client_id").isNotNull()
        & (uniform("client_id", seed, "panel") < fraction)
    )


def _get_purchase_days(tx: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key and purchase ``day``, with its zero-based ``index`` and ``days_to_next`` purchase."""
    return (
        purchases(tx, "date", *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(utc.epoch_day("date"))).alias("days"))
        .select("*", F.posexplode("days").alias("index", "day"))
        .select(
            *keys,
            "index",
            "day",
            (F.get("days", F.col("index") + 1) - F.col("day")).alias("days_to_next"),
        )
    )


def _assign_versions_by_window(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and assign a ``version``, for clients whose rows fit in one task.

    Sorting makes duplicates adjacent, so they are detected by comparison with the previous row.
    """
    window = Window.partitionBy("client_id").orderBy(*_SALE_ORDER)

    def differs_from_previous(*names: str) -> Column:
        return reduce(
            operator.or_,
            (~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in names),
        )

    flags = {
        "is_new": differs_from_previous("transaction_id"),
        "starts_run": differs_from_previous(*_ATTRIBUTES),
    }
    version = F.count_if("starts_run").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sales.withColumns(flags).filter("is_new").withColumn("version", version)


def _assign_versions_by_scan(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and assign a ``version`` using an ordered scan, for clients with any number of rows."""
    attributes = F.struct(*_ATTRIBUTES)
    previous = running_max(
        F.struct(*_SALE_ORDER, attributes.alias("attributes"))
    ).before_current_row()
    has_changed = ~attributes.eqNullSafe(F.col("previous.attributes"))
    scan = OrderedScan.of(sales.distinct(), _SALE_ORDER, group_by=["client_id"])
    return (
        scan.add(previous=previous)
        .add(version=running_sum(has_changed.cast("int")))
        .rows()
    )


def _aggregate_versions(versioned_sales: DataFrame) -> DataFrame:
    return versioned_sales.groupBy(
        "client_id", F.col("version").cast("int").alias("version"), *_ATTRIBUTES
    ).agg(F.min("date").alias("valid_from"), F.count("*").alias("transactions"))
