"""Forecast weekly demand per product from its recent order rate and prior-year seasonality.

The seasonal factor is the change in rate over the same period a year earlier. Most products have
too few sales to estimate it reliably, so a product's factor is shrunk towards its category's,
and the category's towards 1. Demand is based on order counts rather than units, and flash sales are
down-weighted, so bulk orders and one-day spikes are not mistaken for trends. All purchases are used,
with weights that decay exponentially with a half-life of ``HALF_LIFE_DAYS``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.operators.sales import purchases
from tillwise.sources.scratch import broadcast_if_small, materialize

# Exactly 52 weeks, so that weekdays align.
YEAR_DAYS = 364
HALF_LIFE_DAYS = 42
# Days of sales history a product needs, as of a year ago, to get its own seasonal factor.
WARMUP_DAYS = 182
# Days above the peak threshold are weighted by (threshold / orders) to this power.
PEAK_DAMPING = 0.85
# Days of padding on each side of a week when computing its prior-year rate.
SEASON_MARGIN_DAYS = 7
# Daily units at which a product's or category's own seasonal factor has the same weight as its prior.
PRODUCT_PRIOR_RATE = 20.0
CATEGORY_PRIOR_RATE = 2.0
# Order count at which a product's mean order size has the same weight as the global mean.
ORDER_SIZE_PRIOR = 50

_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def backtest_demand(tx: DataFrame, weeks: int = 4) -> DataFrame:
    """Hold out the last ``weeks``, forecast them from earlier data, and return forecast and actual units."""
    daily = _aggregate_daily_demand(tx)
    start_day = (daily.agg(F.max("day")).first()[0] or 0) + 1 - 7 * weeks
    actuals = (
        daily.filter(F.col("day") >= start_day)
        .groupBy(
            "product",
            (F.floor((F.col("day") - start_day) / 7) + 1).cast("int").alias("week"),
        )
        .agg(F.sum("units").alias("actual_units"))
    )
    return (
        _forecast(daily, start_day, weeks)
        .join(actuals, ["product", "week"], "left")
        .fillna({"actual_units": 0})
    )


def forecast_demand(tx: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast demand for the ``weeks`` after the latest purchase, including each week's start date."""
    daily = _aggregate_daily_demand(tx)
    start_day = (daily.agg(F.max("day")).first()[0] or 0) + 1
    week_start = F.date_from_unix_date(start_day + 7 * (F.col("week") - 1))
    return _forecast(daily, start_day, weeks).select(
        "product", "week", week_start.alias("week_start"), "forecast_units"
    )


def _aggregate_daily_demand(tx: DataFrame) -> DataFrame:
    grouped = purchases(tx, "date", "product").groupBy(
        "product", "category", utc.epoch_day("date").alias("day")
    )
    return materialize(
        grouped.agg(F.sum("quantity").alias("units"), F.count("*").alias("orders"))
    )


def _forecast(daily: DataFrame, start_day: int, weeks: int) -> DataFrame:
    """Forecast weekly demand from epoch day ``start_day`` onwards, using only earlier data."""
    days_ago = start_day - 1 - F.col("day")
    prior_year_rates = {
        f"then_{week}": _prior_year_daily_rate(start_day + 7 * week)
        for week in range(weeks)
    }
    rates = {
        "recent": _weighted_daily_rate(days_ago),
        "recent_then": _weighted_daily_rate(days_ago - YEAR_DAYS),
        **prior_year_rates,
    }
    products = materialize(
        _smooth_daily_units(daily.filter(days_ago >= 0), start_day)
        .groupBy("product", F.coalesce("category", F.lit("")).alias("category"))
        .agg(
            F.sum("orders").alias("orders"),
            F.max(days_ago).alias("age"),
            *(rates[name].alias(name) for name in rates),
        )
        .groupBy("product")
        .agg(
            F.max(F.struct("orders", "category"))["category"].alias("category"),
            (F.max("age") + 1).alias("days_on_sale"),
            *(F.sum(name).alias(name) for name in rates),
        )
        .withColumn(
            "recent_then",
            F.col("recent_then")
            / _cumulative_decay_weight(F.col("days_on_sale") - YEAR_DAYS),
        )
    )

    # Exclude newer products from seasonal estimates: a launch in the prior-year period would look like seasonality.
    is_established = F.col("days_on_sale") >= YEAR_DAYS + WARMUP_DAYS

    def shrink_ratio(
        observed_rate: Column,
        base_rate: Column,
        prior_factor: Column | int,
        prior_rate: float,
    ) -> Column:
        return (observed_rate + prior_rate * prior_factor) / (base_rate + prior_rate)

    category_factors = (
        shrink_ratio(F.sum(name), F.sum("recent_then"), 1, CATEGORY_PRIOR_RATE)
        for name in prior_year_rates
    )
    categories = (
        products.filter(is_established)
        .groupBy("category")
        .agg(F.array(*category_factors).alias("seasons"))
    )

    def seasonal_factor(week: int) -> Column:
        category_factor = F.coalesce(F.col("seasons")[week], F.lit(1.0))
        product_factor = shrink_ratio(
            F.col(f"then_{week}"),
            F.col("recent_then"),
            category_factor,
            PRODUCT_PRIOR_RATE,
        )
        return F.when(is_established, product_factor).otherwise(category_factor)

    daily_rate = F.col("recent") / _cumulative_decay_weight(F.col("days_on_sale"))
    return (
        products.join(broadcast_if_small(categories), "category", "left")
        .select(
            "product",
            F.posexplode(
                F.array(
                    *(7 * daily_rate * seasonal_factor(week) for week in range(weeks))
                )
            ),
        )
        .select(
            "product",
            (F.col("pos") + 1).alias("week"),
            F.round("col", 6).alias("forecast_units"),
        )
    )


def _smooth_daily_units(daily: DataFrame, start_day: int) -> DataFrame:
    """Replace daily units with the order count, damped on peak days, times the product's smoothed order size."""
    product_window = Window.partitionBy("product")
    total_orders = F.sum("orders").over(product_window)
    mean_daily_orders = total_orders / (start_day - F.min("day").over(product_window))
    peak_threshold = 3 * mean_daily_orders + 4 * F.sqrt(mean_daily_orders) + 1
    global_order_size = daily.agg(F.sum("units") / F.sum("orders")).first()[0] or 1
    order_size = (
        F.sum("units").over(product_window) + ORDER_SIZE_PRIOR * global_order_size
    ) / (total_orders + ORDER_SIZE_PRIOR)
    weight = F.when(
        F.col("orders") > peak_threshold,
        F.pow(peak_threshold / F.col("orders"), PEAK_DAMPING),
    ).otherwise(1)
    return daily.withColumn("units", weight * F.col("orders") * order_size)


def _weighted_daily_rate(days_ago: Column) -> Column:
    """Return the exponentially weighted average of daily units. Weights sum to 1 over all ``days_ago >= 0``."""
    return sum_or_zero(
        F.when(
            days_ago >= 0,
            F.pow(_DAILY_DECAY, days_ago) * (1 - _DAILY_DECAY) * F.col("units"),
        )
    )


def _cumulative_decay_weight(days_on_sale: Column) -> Column:
    """Return the total decay weight since launch, over at least one half-life because shorter histories are noisy."""
    return 1 - F.pow(_DAILY_DECAY, F.greatest(days_on_sale, F.lit(HALF_LIFE_DAYS)))


def _prior_year_daily_rate(week_start: int) -> Column:
    window_start = week_start - YEAR_DAYS - SEASON_MARGIN_DAYS
    window_days = 7 + 2 * SEASON_MARGIN_DAYS
    return (
        sum_or_zero(
            F.when(
                F.col("day").between(window_start, window_start + window_days - 1),
                F.col("units"),
            )
        )
        / window_days
    )
