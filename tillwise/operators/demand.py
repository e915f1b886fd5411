"""Product demand metrics for inventory planning.

Purchases are pre-aggregated to one row per product and day or week, so even a best seller's
window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.money import gross_cents, round_cents
from tillwise.operators.ordered import OrderedScan, running_count, running_sum
from tillwise.operators.ranking import largest_first
from tillwise.operators.sales import purchases
from tillwise.sources.scratch import materialize


def aggregate_daily_units(tx: DataFrame) -> DataFrame:
    """Sum the units purchased per product and ``day`` (days since the Unix epoch)."""
    return (
        purchases(tx, "date", "product")
        .groupBy("product", utc.epoch_day("date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )


def assign_abc_classes(
    tx: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the cumulative revenue share of higher-ranked products."""
    product_revenue = (
        tx.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(round_cents(F.sum(gross_cents())).alias("gross"))
        .filter(F.col("gross") > 0)
    )
    ranking = OrderedScan.of(product_revenue, largest_first("gross", "product"))
    total = ranking.rows().agg(F.sum("gross")).scalar()
    scaled_prior_gross = 100 * (F.col("cumulative") - F.col("gross"))
    abc_class = (
        F.when(scaled_prior_gross < a_percent * total, "A")
        .when(scaled_prior_gross < b_percent * total, "B")
        .otherwise("C")
    )
    return (
        ranking.add(position=running_count(), cumulative=running_sum("gross"))
        .rows()
        .select(
            "product",
            (F.col("gross") / 100).alias("revenue"),
            F.col("position").cast("int"),
            (F.col("cumulative") / total).alias("cumulative_share"),
            abc_class.alias("abc_class"),
        )
    )


def compute_rolling_demand(tx: DataFrame) -> DataFrame:
    """Return daily units with rolling sums over 7 and 28 calendar days, including the current day."""
    rolling_sums = {
        f"units_{days}d": _rolling_units_sum(1 - days, 0) for days in (7, 28)
    }
    return (
        aggregate_daily_units(tx)
        .withColumns(rolling_sums)
        .withColumn("day", F.date_from_unix_date("day"))
    )


def detect_daily_spikes(
    tx: DataFrame, baseline_days: int = 28, factor: int = 5, min_units: int = 20
) -> DataFrame:
    """Find days on which a product sold more than ``factor`` times its daily mean over the prior ``baseline_days``.

    The first ``baseline_days`` of the history are skipped because their baseline is incomplete.
    """
    daily_units = materialize(aggregate_daily_units(tx))
    first_day = daily_units.agg(F.min("day")).scalar()
    units = F.col("units")
    baseline_total = F.col("earlier")
    return (
        daily_units.withColumn(
            "earlier", F.coalesce(_rolling_units_sum(-baseline_days, -1), F.lit(0))
        )
        .filter(F.col("day") >= first_day + baseline_days)
        .filter(
            (units >= min_units) & (units * baseline_days > factor * baseline_total)
        )
        .withColumn("day", F.date_from_unix_date("day"))
        .select(
            "product", "day", units, (baseline_total / baseline_days).alias("baseline")
        )
    )


def find_dormant_products(
    tx: DataFrame, catalog: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Find catalog products that never sold, or have not sold for ``idle_days`` as of the latest purchase."""
    product_sales = materialize(
        purchases(tx, "date", "product")
        .groupBy("product")
        .agg(
            utc.day(F.max("date")).alias("last_sold"),
            F.sum("quantity").alias("units_ever"),
        )
    )
    as_of_date = product_sales.agg(F.max("last_sold")).scalar()
    return (
        catalog.join(product_sales, "product", "left")
        .withColumn("idle_days", F.datediff(as_of_date, "last_sold"))
        .filter(F.col("last_sold").isNull() | (F.col("idle_days") >= idle_days))
        .select(
            "product",
            "category",
            "last_sold",
            "idle_days",
            F.coalesce("units_ever", F.lit(0)).alias("units_ever"),
        )
    )


def smooth_weekly_demand(tx: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Compute each product's exponentially smoothed weekly units as of the latest week.

    The recurrence unrolls into a weighted sum: a week of age n has weight ``alpha * (1 - alpha)**n``,
    and the first week, which initializes the level, has weight ``(1 - alpha)**n``. Weeks without
    sales contribute zero, so no gap filling is needed.
    """
    weekly_units = materialize(
        purchases(tx, "date", "product")
        .groupBy("product", F.trunc(utc.day("date"), "week").alias("week"))
        .agg(F.sum("quantity").alias("units"))
    )
    age_weeks = F.datediff(weekly_units.agg(F.max("week")).scalar(), "week") / 7
    return (
        weekly_units.withColumn("age", age_weeks)
        .withColumn("decayed", F.col("units") * F.pow(1 - alpha, "age"))
        .groupBy("product")
        .agg(
            F.min("week").alias("first_week"),
            (F.max("age") + 1).cast("int").alias("weeks"),
            (
                alpha * F.sum("decayed") + (1 - alpha) * F.min_by("decayed", "week")
            ).alias("smoothed_units"),
        )
    )


def fit_discount_response(tx: DataFrame, min_purchases: int = 30) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each category and segment."""

    def snap_to_zero(coefficient: Column) -> Column:
        return F.when(F.abs(coefficient) < 1e-10, 0.0).otherwise(coefficient)

    return (
        purchases(tx, "discount_pct", "category", "client_segment")
        .groupBy("category", "client_segment")
        .agg(
            F.count("*").alias("purchases"),
            snap_to_zero(F.regr_slope("quantity", "discount_pct")).alias("slope"),
            snap_to_zero(F.regr_intercept("quantity", "discount_pct")).alias(
                "intercept"
            ),
            (F.min("discount_pct") < F.max("discount_pct")).alias("discounts_vary"),
        )
        .filter((F.col("purchases") >= min_purchases) & F.col("discounts_vary"))
        .drop("discounts_vary")
    )


def _rolling_units_sum(start_offset: int, end_offset: int) -> Column:
    return F.sum("units").over(
        Window.partitionBy("product")
        .orderBy("day")
        .rangeBetween(start_offset, end_offset)
    )
