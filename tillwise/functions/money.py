"""Monetary arithmetic that is independent of summation order.

Amounts are summed in cents. A double represents every integer up to 2**53, so these sums are
exact up to 90 trillion euros regardless of partitioning. Unlike high-precision decimals, they run
at the speed of primitive sums, and an extreme price never fails a job. Fractional cents are
preserved and rounded once, at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column

# Relative rounding error that a few double-precision operations can accumulate.
_FLOAT_TOLERANCE = 1e-15


def cents(amount: ColumnOrName) -> Column:
    """Convert euros to cents, removing floating-point error (0.07 gives exactly 7) but keeping fractional cents."""
    scaled = as_column(amount).cast("double") * 100
    rounded = F.rint(scaled)
    return F.when(
        F.abs(scaled - rounded) <= _FLOAT_TOLERANCE * F.abs(scaled), rounded
    ).otherwise(scaled)


def gross_cents() -> Column:
    """Return price times quantity in cents. Zero quantity gives 0 even if the price overflows to infinity."""
    return F.nanvl(cents("price") * F.col("quantity"), F.lit(0.0))


def net_cents() -> Column:
    """Return a transaction's recorded amount after discount, in cents."""
    return cents("total_amount")


def round_cents(amount_in_cents: ColumnOrName) -> Column:
    """Round to the nearest cent, with ties away from zero."""
    return F.round(F.round(amount_in_cents, 6))


def cents_to_euros(amount_in_cents: ColumnOrName) -> Column:
    """Convert cents to euros, rounded to the nearest cent."""
    return round_cents(amount_in_cents) / 100


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two integers, rounded half away from zero, or null if the denominator is 0.

    Scaling before dividing keeps floating-point error from affecting exact ties.
    """
    scale = float(10**places)
    return F.round(F.try_divide(numerator * scale, denominator)) / scale


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(part * 100.0, total, places=1)


def discounted_cents(price: Column, quantity: Column, discount_pct: Column) -> Column:
    """Return price times quantity after discount in whole cents, rounded half away from zero.

    Uses floating point unless the result is close to a half-cent tie. Those rows use decimal
    arithmetic, which is exact for prices with up to 6 and discounts with up to 15 decimal places.
    """
    estimate = price.cast("double") * quantity * (100 - discount_pct.cast("double"))
    rounded = F.rint(estimate)
    gross = (price.try_cast("decimal(18,6)") * quantity).try_cast("decimal(18,6)")
    percent_paid = (100 - discount_pct.try_cast("decimal(19,15)")).try_cast(
        "decimal(19,15)"
    )
    exact = F.round(gross * percent_paid).cast("double")
    # Adding zero normalizes -0.0 (from returning a free item) to 0.0.
    return F.coalesce(F.when(F.abs(estimate - rounded) > 0.49, exact), rounded) + 0.0
