"""Market basket analysis. A basket is the set of products one client bought on one UTC day.

Frequent itemsets are mined by pattern growth (Han, Pei and Yin, 2000), one size at a time.
Infrequent products are pruned and item IDs are assigned in ascending frequency order, so each
itemset is keyed by its rarest item and best sellers do not become hot keys. Identical baskets are
deduplicated into one weighted row. An itemset is extended only by items frequent with its prefix.

Counts are exact and include baskets of any width. See ``_find_frequent_pairs`` for how very wide
baskets avoid full pair enumeration. For larger itemsets, wide baskets are counted with bitmaps.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.operators.bitmaps import BasketBitmaps
from tillwise.operators.components import connected_components
from tillwise.operators.ordered import OrderedScan, running_max
from tillwise.operators.ranking import with_position
from tillwise.operators.sales import purchases
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import broadcast_if_small, fits_broadcast, materialize

WIDE_BASKET = 64
# Itemsets of three or more items far outnumber pairs, so their wide-basket threshold is scaled down by this factor.
_WIDE_FOR_LARGER_SETS = 1 / 4


@dataclass(frozen=True)
class Baskets:
    """Encoded baskets, prepared for mining itemsets that occur in at least ``min_count`` baskets."""

    total: int
    min_count: int
    # (item, product, baskets) for every purchased product; item 1 is the least frequent.
    items: DataFrame
    # (basket, items, weight) for each distinct basket with at least two items left after pruning.
    contents: DataFrame

    @classmethod
    def of(
        cls, tx: DataFrame, min_count: int, min_support: Fraction = Fraction(0)
    ) -> "Baskets":
        purchase_rows = purchases(tx, "client_id", "date", "product")
        ranked = with_position(
            purchase_rows.groupBy("product").agg(F.count("*").alias("rows")),
            ["rows", "product"],
        )
        item_ids = broadcast_if_small(ranked.withColumnRenamed("position", "item"))
        # collect_set is bounded by the number of distinct products, regardless of the basket's row count.
        distinct_baskets = materialize(
            purchase_rows.join(item_ids, "product")
            .groupBy("client_id", utc.epoch_day("date"))
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
            .groupBy("items")
            .agg(F.count("*").alias("weight"))
        )
        total = distinct_baskets.agg(F.sum("weight")).first()[0] or 0
        min_count = max(min_count, math.ceil(min_support * total))
        counts = (
            distinct_baskets.select(F.explode("items").alias("item"), "weight")
            .groupBy("item")
            .agg(F.sum("weight"))
        )
        items = broadcast_if_small(
            counts.toDF("item", "baskets").join(item_ids.drop("rows"), "item")
        )

        min_frequent_item = (
            items.filter(F.col("baskets") >= min_count).agg(F.min("item")).first()[0]
        )
        contents = (
            # The checkpoint fixes the row order, so basket IDs are stable across recomputations.
            distinct_baskets.withColumn("basket", F.monotonically_increasing_id())
            .withColumn(
                "items",
                F.filter("items", lambda item: item >= F.lit(min_frequent_item)),
            )
            .filter(F.size("items") > 1)
        )
        return cls(total, min_count, items, contents)


def find_frequent_product_pairs(tx: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets. A ``lift`` above 1 means positive association."""
    baskets = Baskets.of(tx, min_baskets)
    lift = (
        F.col("baskets")
        * float(baskets.total)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return _find_pairs_with_product_details(baskets).withColumn("lift", lift)


def find_frequent_product_sets(
    tx: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` products that meet both ``min_baskets`` and ``min_support``."""
    baskets = Baskets.of(tx, min_baskets, min_support)
    is_wide = F.size("items") > WIDE_BASKET * _WIDE_FOR_LARGER_SETS
    bitmaps = BasketBitmaps.of(baskets.contents.filter(is_wide))
    projections = _build_initial_projections(
        baskets.contents.filter(~is_wide) if bitmaps else baskets.contents
    )
    is_frequent = F.col("baskets") >= baskets.min_count
    levels = [materialize(_find_frequent_pairs(baskets))]
    for _ in range(max_size - 2):
        extensions = (
            levels[-1].groupBy("prefix").agg(F.collect_list("item").alias("allowed"))
        )
        extensions = materialize(extensions.filter(F.size("allowed") > 1))
        projections = _grow(projections, extensions)
        counts = _count_extensions(projections)
        if bitmaps:
            # A frequent itemset either occurs in a narrow basket or is frequent in the wide baskets alone.
            repartitioned = extensions.repartition(
                get_shuffle_partitions(tx.sparkSession), "prefix"
            )
            combined = (
                bitmaps.added_to(counts)
                .filter(is_frequent)
                .union(bitmaps.frequent_alone(repartitioned, baskets.min_count))
            )
            counts = combined.groupBy("prefix", "item").agg(
                F.max("baskets").alias("baskets")
            )
        levels.append(materialize(counts.filter(is_frequent)))
    decoded = reduce(
        DataFrame.union,
        (
            _decode_itemsets(itemsets, size, baskets)
            for size, itemsets in enumerate(levels, 2)
        ),
    )
    return decoded.withColumn("support", F.try_divide("baskets", F.lit(baskets.total)))


def find_product_families(
    tx: DataFrame, min_baskets: int = 2, min_percent: int = 5
) -> DataFrame:
    """Group products into families (connected components), each labelled by its first product in sort order.

    Two products are linked if they co-occur in at least ``min_percent`` percent of each product's baskets.
    """
    baskets = Baskets.of(tx, min_baskets)
    edges = materialize(
        _find_pairs_with_product_details(
            baskets, _compute_pair_bounds(baskets, min_percent)
        )
        .filter(
            100 * F.col("baskets") >= min_percent * F.greatest("baskets_a", "baskets_b")
        )
        .select("product_a", "product_b")
    )
    degrees = (
        edges.select(F.explode(F.array(*edges.columns)).alias("product"))
        .groupBy("product")
        .count()
    )
    components = connected_components(edges).toDF("product", "family")
    family_sizes = components.groupBy("family").agg((F.count("*") + 1).alias("size"))
    return (
        baskets.items.join(degrees, "product", "left")
        .join(components, "product", "left")
        .withColumn("family", F.coalesce("family", "product"))
        .join(broadcast_if_small(family_sizes), "family", "left")
        .select(
            "product",
            "family",
            F.coalesce("size", F.lit(1)).alias("family_size"),
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )


def _compute_pair_bounds(baskets: Baskets, min_percent: int) -> DataFrame:
    """Return the highest item ID (``last_item``) each one-item ``prefix`` could pair with and meet ``min_percent``."""
    items = baskets.items
    candidates = items.select(
        (F.col("baskets") * min_percent).alias("size"),
        F.lit(False).alias("asks"),
        "item",
    )
    probes = items.select(F.col("baskets") * 100, F.lit(True), "item")
    scan = OrderedScan.of(candidates.union(probes), ["size", "asks", "item"])
    bounds = (
        scan.add(last_item=running_max(F.when(~F.col("asks"), F.col("item"))))
        .rows()
        .filter("asks")
    )
    return broadcast_if_small(
        bounds.select(F.array("item").alias("prefix"), "last_item")
    )


def _find_frequent_pairs(
    baskets: Baskets, bounds: DataFrame | None = None
) -> DataFrame:
    """Return frequent pairs as ``(prefix, item, baskets)``, with the rarer item in the prefix.

    A pair can be frequent in wide baskets alone only if both items are frequent there, so wide
    baskets generate pairs from those items only. Their other items are looked up for candidate
    pairs from narrow baskets, and only if the smaller of the two items' wide-basket counts could
    bring the pair up to the minimum count. A one-off order of the entire catalogue therefore
    costs at most one lookup per candidate instead of a quadratic number of pairs.
    If ``bounds`` is given, pairs beyond each prefix's ``last_item`` are never generated.
    """

    def count_pairs(contents: DataFrame) -> DataFrame:
        projections = _build_initial_projections(contents)
        if bounds is not None:
            bounded_tail = F.filter("tail", lambda item: item <= F.col("last_item"))
            projections = projections.join(bounds, "prefix").withColumn(
                "tail", bounded_tail
            )
        return _count_extensions(projections)

    is_wide = F.size("items") > WIDE_BASKET
    is_frequent = F.col("baskets") >= baskets.min_count
    narrow_baskets = baskets.contents.filter(~is_wide)
    wide_baskets = baskets.contents.filter(is_wide)
    if wide_baskets.isEmpty():
        return count_pairs(narrow_baskets).filter(is_frequent)

    wide_items = materialize(
        wide_baskets.select("basket", "weight", F.explode("items").alias("item"))
    )
    wide_counts = broadcast_if_small(
        wide_items.groupBy("item").agg(F.sum("weight").alias("wide_baskets"))
    )
    pruned_wide_baskets = (
        wide_items.join(wide_counts, "item")
        .filter(F.col("wide_baskets") >= baskets.min_count)
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    pair_counts = materialize(
        count_pairs(narrow_baskets.unionByName(pruned_wide_baskets))
    )

    def select_wide_counts(alias: str) -> DataFrame:
        return wide_counts.select(F.struct("wide_baskets", "item").alias(alias))

    rarer = F.least("first", "second")
    other = F.greatest("first", "second")
    wide_matches = (
        pair_counts.join(
            select_wide_counts("first"), F.col("prefix")[0] == F.col("first.item")
        )
        .join(select_wide_counts("second"), F.col("item") == F.col("second.item"))
        .filter(
            rarer["wide_baskets"].between(
                baskets.min_count - F.col("baskets"), baskets.min_count - 1
            )
        )
        .select(
            "prefix", "item", rarer["item"].alias("one"), other["item"].alias("other")
        )
        .join(wide_items.withColumnRenamed("item", "one"), "one")
        .join(
            wide_items.select("basket", F.col("item").alias("other")),
            ["basket", "other"],
            "left_semi",
        )
        .select("prefix", "item", F.col("weight").alias("baskets"))
    )
    totals = (
        pair_counts.unionByName(wide_matches)
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return totals.filter(is_frequent)


def _decode_itemsets(itemsets: DataFrame, size: int, baskets: Baskets) -> DataFrame:
    item_ids = F.array_append("prefix", F.col("item"))
    for i in range(size):
        product_lookup = baskets.items.select(
            F.col("item").alias(f"item_{i}"), F.col("product").alias(f"product_{i}")
        )
        itemsets = itemsets.join(product_lookup, item_ids[i] == F.col(f"item_{i}"))
    products = F.sort_array(F.array(*(f"product_{i}" for i in range(size))))
    return itemsets.select(
        products.alias("products"), F.lit(size).alias("set_size"), "baskets"
    )


def _find_pairs_with_product_details(
    baskets: Baskets, bounds: DataFrame | None = None
) -> DataFrame:
    def select_product_details(join_key: str, alias: str) -> DataFrame:
        return baskets.items.select(
            F.col("item").alias(join_key), F.struct("product", "baskets").alias(alias)
        )

    first = F.least("one", "other")
    second = F.greatest("one", "other")
    return (
        _find_frequent_pairs(baskets, bounds)
        .withColumn("rarer", F.col("prefix")[0])
        .join(select_product_details("rarer", "one"), "rarer")
        .join(select_product_details("item", "other"), "item")
        .select(
            first["product"].alias("product_a"),
            second["product"].alias("product_b"),
            "baskets",
            first["baskets"].alias("baskets_a"),
            second["baskets"].alias("baskets_b"),
        )
    )


def _build_initial_projections(contents: DataFrame) -> DataFrame:
    """Build a ``(prefix, tail, weight)`` row for each basket item and the more frequent items after it.

    Each basket is distributed across tasks in chunks of at most ``WIDE_BASKET`` starting items.
    """
    basket_size = F.size("items")
    chunks = (
        contents.withColumn(
            "start", F.explode(F.sequence(F.lit(1), basket_size, F.lit(WIDE_BASKET)))
        )
        .withColumn("items", F.slice("items", "start", basket_size))
        .repartition(get_shuffle_partitions(contents.sparkSession), "basket", "start")
    )
    return _extend_prefixes(
        chunks.withColumn("prefix", F.array().cast("array<int>")),
        F.slice("items", 1, WIDE_BASKET),
    )


def _grow(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune each tail to the items ``allowed`` after its prefix, then extend the prefix by one item."""
    pruned = (
        projections.filter(F.size("tail") > 1)
        .join(
            F.broadcast(extensions) if fits_broadcast(extensions) else extensions,
            "prefix",
        )
        .select("prefix", F.array_intersect("tail", "allowed").alias("items"), "weight")
        .filter(F.size("items") > 1)
    )
    # Repartition explicitly: Spark sizes partitions by bytes, but the work is quadratic in tail length.
    repartitioned = materialize(
        pruned.repartition(
            get_shuffle_partitions(pruned.sparkSession), "prefix", "items"
        )
    )
    return _extend_prefixes(repartitioned, F.col("items"))


def _extend_prefixes(rows: DataFrame, starting_items: Column) -> DataFrame:
    return (
        rows.select(
            "prefix",
            "items",
            "weight",
            F.posexplode(starting_items).alias("index", "item"),
        )
        .filter(F.col("index") < F.size("items") - 1)
        .select(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.slice("items", F.col("index") + 2, F.size("items")).alias("tail"),
            "weight",
        )
    )


def _count_extensions(projections: DataFrame) -> DataFrame:
    exploded = projections.select("prefix", F.explode("tail").alias("item"), "weight")
    return exploded.groupBy("prefix", "item").agg(F.sum("weight").alias("baskets"))
