"""Customer baskets and exact product co-occurrence counts."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.ranking import running_totals, top_per_group
from daybook.scratch import materialize

ITEMS_PER_BLOCK = 256


@dataclass(frozen=True)
class Baskets:
    """The distinct products ever purchased by each of `count` customers.

    `products` maps each `product_id` to its `buyers` count and an `item` number, its 1-based rank
    by buyer count. `items` has one row per `customer_id` and `item`, with the item's `buyers` and
    the basket's `size`.
    """

    products: DataFrame
    items: DataFrame
    count: int

    @classmethod
    def of(cls, orders: DataFrame) -> Self:
        purchases = materialize(
            orders.select("customer_id", "product_id").distinct(), "purchases"
        )
        buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
        ranked = running_totals(
            buyer_counts, [], [F.desc("buyers"), "product_id"], {"item": F.lit(1)}
        )
        products = materialize(
            ranked.select("product_id", "item", "buyers"), "products"
        )
        basket_sizes = materialize(
            purchases.groupBy("customer_id").agg(F.count("*").alias("size")),
            "basket-sizes",
        )

        items = skew_aware_join(
            purchases, products, "product_id", spread_by=["customer_id"]
        )
        items = skew_aware_join(
            items, basket_sizes, "customer_id", spread_by=["item"], keys_like=purchases
        )
        return cls(
            products,
            materialize(items.drop("product_id"), "baskets"),
            basket_sizes.count(),
        )

    def frequent_pairs(
        self, min_buyers: int, items_per_block: int = ITEMS_PER_BLOCK
    ) -> DataFrame:
        """Return pairs `item_a` < `item_b` that co-occur in at least `min_buyers` baskets, counted in `buyers_both`.

        Uses prefix filtering from set-overlap joins. Among baskets too large for one block, each
        item defers its `min_buyers - 1` largest. Two items are not paired in a basket that both
        deferred: those baskets are too few to make a pair frequent, and are added to the counts of
        pairs found elsewhere. This avoids expanding the largest baskets while keeping counts exact.
        Other large baskets are self-joined in blocks to distribute the work across tasks.
        """
        frequent_items = self.items.filter(F.col("buyers") >= min_buyers)
        items = _flag_large_baskets(
            frequent_items, min_buyers - 1, larger_than=items_per_block
        )
        num_blocks = F.ceil(F.col("size") / items_per_block)
        left = items.filter(~F.col("is_aside")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        right = items.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))

        # Most pairs have no deferred baskets and can skip the array intersection.
        deferred_overlap = F.when(
            F.isnotnull("r.aside"),
            F.array_size(F.array_intersect("l.aside", "r.aside")),
        )
        return (
            left.alias("l")
            .join(right.alias("r"), ["customer_id", "block"])
            .filter(F.col("r.is_aside") | (F.col("l.item") < F.col("r.item")))
            .groupBy(
                F.least("l.item", "r.item").alias("item_a"),
                F.greatest("l.item", "r.item").alias("item_b"),
            )
            .agg(
                (F.count("*") + F.zeroifnull(F.max(deferred_overlap))).alias(
                    "buyers_both"
                )
            )
            .filter(F.col("buyers_both") >= min_buyers)
        )

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Enrich the output of `frequent_pairs` with `product_a`, `buyers_a`, `product_b` and `buyers_b`."""
        pairs = enriched = materialize(pairs, "pairs")
        for side, other_side in ("ab", "ba"):
            products = self.products.toDF(
                f"product_{side}", f"item_{side}", f"buyers_{side}"
            )
            enriched = skew_aware_join(
                enriched,
                products,
                f"item_{side}",
                spread_by=[f"item_{other_side}"],
                keys_like=pairs,
            )
        return enriched


def _flag_large_baskets(
    items: DataFrame, max_baskets: int, larger_than: int
) -> DataFrame:
    """Add the customer ids of each item's deferred baskets (`aside`) and flag rows in those baskets (`is_aside`)."""
    large_baskets = items.filter(F.col("size") > larger_than)
    largest_baskets = top_per_group(
        large_baskets, ["item"], [F.desc("size"), "customer_id"], max_baskets
    )
    deferred = materialize(
        largest_baskets.groupBy("item").agg(
            F.collect_list("customer_id").alias("aside")
        ),
        "set-aside",
    )
    is_deferred = F.array_contains("aside", F.col("customer_id")).eqNullSafe(True)
    return skew_aware_join(
        items, deferred, "item", "left", spread_by=["customer_id"]
    ).withColumn("is_aside", is_deferred)
