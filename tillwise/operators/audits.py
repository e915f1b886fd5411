"""Validate recorded transactions against the catalog, the segment rules and each other."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cents, net_cents
from tillwise.operators.ordered import OrderedScan, running_max
from tillwise.operators.sales import purchases, with_net_amount, with_revenue
from tillwise.schema import SEGMENT_ORDER_RULES
from tillwise.sources.scratch import broadcast_if_small, materialize


def check_amounts(tx: DataFrame) -> DataFrame:
    """Return each row's revenue and net amount, and whether the recorded total ``agrees`` to the cent."""
    amounts_match = F.abs(cents("net_amount") - net_cents()) < 0.5
    return with_net_amount(with_revenue(tx), "net_amount").select(
        "transaction_id",
        "revenue",
        "net_amount",
        "total_amount",
        amounts_match.alias("agrees"),
    )


def audit_price_bands(
    tx: DataFrame, catalog: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Report whether each sold product is in the catalog and how many rows fall outside its price band.

    Rows are pre-aggregated by product and price to limit join skew, so a high-volume product
    contributes only one row per distinct price.
    """

    def price_bound(factor: Decimal) -> Column:
        return F.round(
            F.col("base_price").try_cast("decimal(28,8)") * F.lit(factor), 2
        ).cast("double")

    def count_rows_where(condition: Column) -> Column:
        return F.when(
            F.col("base_price").isNotNull(),
            sum_or_zero(F.when(condition, F.col("rows"))),
        )

    bands = catalog.select(
        "product",
        "base_price",
        F.lit(True).alias("listed"),
        price_bound(1 - tolerance).alias("lowest"),
        price_bound(1 + tolerance).alias("highest"),
    )
    return (
        tx.filter(F.col("product").isNotNull() & F.col("price").isNotNull())
        .groupBy("product", "price")
        .agg(F.count("*").alias("rows"))
        .join(bands, "product", "left")
        .groupBy("product", F.col("listed").isNotNull().alias("listed"), "base_price")
        .agg(
            F.sum("rows").alias("transactions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            count_rows_where(F.col("price") < F.col("lowest")).alias("below_band"),
            count_rows_where(F.col("price") > F.col("highest")).alias("above_band"),
        )
    )


def audit_segment_rules(tx: DataFrame) -> DataFrame:
    """Return transactions that exceed their segment's maximum quantity or use a discount it does not allow."""
    invalid_quantity = invalid_discount = F.lit(False)
    for segment, rules in SEGMENT_ORDER_RULES.items():
        in_segment = F.col("client_segment") == segment
        invalid_quantity |= in_segment & (F.col("quantity") > rules.max_quantity)
        invalid_discount |= in_segment & ~F.col("discount_pct").isin(
            *set(rules.discounts)
        )
    return (
        tx.filter(invalid_quantity | invalid_discount)
        .select(
            "transaction_id",
            "client_id",
            "client_segment",
            "quantity",
            "discount_pct",
            invalid_quantity.eqNullSafe(True).alias("bad_quantity"),
            invalid_discount.eqNullSafe(True).alias("bad_discount"),
        )
        .distinct()
    )


def match_returns(tx: DataFrame) -> DataFrame:
    """Match each return to the client's latest purchase of that product at or before the return.

    This as-of join unions purchases and returns in time order and forward-fills the latest
    purchase, which avoids a many-to-many join for high-volume clients such as resellers.
    """
    join_keys = ["client_id", "product"]
    df = tx.select(*join_keys, "date", "transaction_id", "quantity")
    is_return = F.col("quantity") < 0
    returns = materialize(df.filter(is_return).distinct())
    candidates = purchases(df, *join_keys, "date").join(
        broadcast_if_small(returns.select(*join_keys)), join_keys, "left_semi"
    )
    # Computing balanced range partitions takes an extra pass, so materialize to avoid rescanning the history.
    events = materialize(candidates).unionByName(returns)

    # Purchases sort before returns with the same timestamp. Returns with a null date sort first and stay unmatched.
    timeline = OrderedScan.of(
        events, ["date", is_return, "transaction_id"], group_by=join_keys
    )
    latest_purchase = running_max(
        F.when(~is_return, F.struct("date", "transaction_id", "quantity"))
    )
    return (
        timeline.add(purchase=latest_purchase)
        .rows()
        .filter(is_return)
        .select(
            F.col("transaction_id").alias("return_id"),
            *join_keys,
            (-F.col("quantity").cast("bigint")).alias("returned_units"),
            F.col("purchase.transaction_id").alias("purchase_id"),
            F.col("purchase.quantity").cast("bigint").alias("purchased_units"),
            (utc.epoch_day("date") - utc.epoch_day("purchase.date")).alias(
                "days_after"
            ),
        )
    )
