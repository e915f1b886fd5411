"""Year-over-year revenue bridge: volume effect, price effect, and products gained and lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import gross_cents, round_cents
from tillwise.operators.sales import purchases
from tillwise.sources.scratch import materialize


def compute_revenue_bridge(tx: DataFrame) -> DataFrame:
    """Decompose the year-over-year revenue change for each month and category.

    For a product bought in both months, ``volume_effect`` is the change in units at the prior-year
    mean price, and ``price_effect`` is the remaining change. Products bought in only one of the months
    count as ``gained`` or ``lost``. Amounts are rounded per product, so the bridge reconciles to the cent.
    Both months must fall within the date range of the purchases.
    """
    monthly = materialize(
        purchases(tx, "date", "product", "price")
        .groupBy(utc.month_start("date").alias("month"), "category", "product")
        .agg(
            F.sum("quantity").alias("units"),
            round_cents(F.sum(gross_cents())).try_cast("decimal(24)").alias("cents"),
        )
    )
    first_month, last_month = monthly.agg(
        F.add_months(F.min("month"), 12), F.max("month")
    ).first()

    def value_at_lag(lag: int, name: str) -> Column:
        return F.max(F.when(F.col("lag") == lag, F.col(name)))

    year_over_year = (
        monthly.withColumn("lag", F.explode(F.lit([0, 12])))
        .withColumn("month", F.add_months("month", "lag"))
        .filter(F.col("month").between(F.lit(first_month), F.lit(last_month)))
        .groupBy("month", "category", "product")
        .agg(
            *(value_at_lag(lag, name) for lag in (12, 0) for name in ("cents", "units"))
        )
        .toDF(
            "month",
            "category",
            "product",
            "before",
            "units_before",
            "after",
            "units_after",
        )
    )
    revenue_before = F.col("before")
    revenue_after = F.col("after")
    volume_effect = _divide_half_up(
        revenue_before * (F.col("units_after") - F.col("units_before")),
        F.col("units_before"),
    )
    components = {
        "revenue_before": revenue_before,
        "volume_effect": volume_effect,
        "price_effect": revenue_after - revenue_before - volume_effect,
        "gained": F.when(revenue_before.isNull(), revenue_after),
        "lost": F.when(revenue_after.isNull(), revenue_before),
        "revenue_after": revenue_after,
    }
    totals = (
        (sum_or_zero(amount).cast("double") / 100).alias(name)
        for name, amount in components.items()
    )
    return (
        year_over_year.groupBy("month", "category")
        .agg(*totals)
        .withColumn("month", utc.format_month("month"))
    )


def _divide_half_up(amount: Column, divisor: Column) -> Column:
    """Divide an integral decimal by a positive integer, rounding ties away from zero with no intermediate rounding."""
    numerator = 2 * F.abs(amount) + divisor
    magnitude = ((numerator - numerator % (2 * divisor)) / (2 * divisor)).cast(
        "decimal(30)"
    )
    return F.when(amount < 0, -magnitude).otherwise(magnitude)
