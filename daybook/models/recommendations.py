"""Recommend products to each customer based on the purchases of similar customers.

Customers are grouped into communities in the purchase graph by label propagation under Barber's
bipartite modularity: customers and products alternately join the community where their purchase count
most exceeds its expected value. The number of communities need not be specified, and each step costs
one join and one aggregation over purchases. Each community then ranks products by its members' purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.models.holdout import last_training_day
from daybook.operators.baskets import Baskets
from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.ranking import running_totals, top_per_group
from daybook.scratch import materialize

# Maps each side of the bipartite graph to its node degree (purchase count) column in `Baskets.items`.
_DEGREE_COLUMNS = {"customer_id": "size", "item": "buyers"}


def recommend(orders: DataFrame, limit: int = 10, iterations: int = 4) -> DataFrame:
    """Return each customer's top `limit` unpurchased products with their rank (`place`) and `score`.

    The score is the fraction of the customer's community that bought a product, smoothed with one
    pseudo-observation at the global purchase rate. Best sellers therefore break ties and pad short lists.
    """
    baskets = Baskets.of(orders)
    customers = _detect_communities(baskets, iterations)
    ranked = materialize(
        _rank_community_products(baskets, customers, limit), "rankings"
    )
    # At most `size` of the top-ranked products are already purchased, so `size + limit` ranks are enough.
    rank_slots = customers.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("size") + limit))
    )
    rank_slots = rank_slots.select(
        "customer_id", F.struct("community", "rank").alias("slot")
    )
    candidates = skew_aware_join(rank_slots, ranked, "slot", spread_by=["customer_id"])
    unpurchased = candidates.join(baskets.items, ["customer_id", "item"], "left_anti")
    recommendations = top_per_group(unpurchased, ["customer_id"], ["slot.rank"], limit)
    return recommendations.select("customer_id", "place", "product_id", "score")


def _detect_communities(baskets: Baskets, iterations: int) -> DataFrame:
    """Return each customer's `community` and basket `size`. Each product starts in its own community."""
    purchase_count = baskets.items.count()

    def propagate_labels(
        node_col: str, neighbour_col: str, neighbours: DataFrame
    ) -> DataFrame:
        volumes = neighbours.groupBy("community").agg(
            F.sum(_DEGREE_COLUMNS[neighbour_col]).alias("volume")
        )
        neighbour_labels = skew_aware_join(
            neighbours.select(neighbour_col, "community"),
            volumes,
            "community",
            spread_by=[neighbour_col],
        )
        modularity_gain = F.col("count") - F.col(_DEGREE_COLUMNS[node_col]) * (
            F.col("volume") / purchase_count
        )
        return materialize(
            skew_aware_join(
                baskets.items,
                materialize(neighbour_labels, "volumes"),
                neighbour_col,
                spread_by=[node_col],
            )
            .groupBy(node_col, _DEGREE_COLUMNS[node_col], "community", "volume")
            .count()
            .groupBy(node_col, _DEGREE_COLUMNS[node_col])
            .agg(
                F.max_by("community", F.struct(modularity_gain, "community")).alias(
                    "community"
                )
            ),
            "communities",
        )

    customers = propagate_labels(
        "customer_id", "item", baskets.products.withColumn("community", F.col("item"))
    )
    for _ in range(iterations - 1):
        customers = propagate_labels(
            "customer_id", "item", propagate_labels("item", "customer_id", customers)
        )
    return customers


def _rank_community_products(
    baskets: Baskets, customers: DataFrame, limit: int
) -> DataFrame:
    """Return the product and its `score` for each `slot`, a (community, rank) struct."""
    communities = customers.groupBy("community").agg(
        F.count("*").alias("members"), F.max("size").alias("largest")
    )
    communities = materialize(communities, "communities")
    purchases = skew_aware_join(
        baskets.items.select("customer_id", "item"),
        customers,
        "customer_id",
        spread_by=["item"],
    )
    # Items are numbered by popularity, so this range has enough best sellers for the member with the largest basket.
    best_sellers = communities.withColumn(
        "item", F.explode(F.sequence(F.lit(1), F.col("largest") + limit))
    )
    counts = purchases.unionByName(best_sellers, allowMissingColumns=True).groupBy(
        "community", "item"
    )
    counts = materialize(
        counts.agg(F.count("customer_id").alias("own_buyers")), "tastes"
    )

    scored = skew_aware_join(counts, baskets.products, "item", spread_by=["community"])
    scored = skew_aware_join(
        scored, communities, "community", spread_by=["item"], keys_like=counts
    )
    score = (F.col("own_buyers") + F.col("buyers") / baskets.count) / (
        F.col("members") + 1
    )
    ranked = running_totals(
        scored, ["community"], [F.desc("own_buyers"), "item"], {"rank": F.lit(1)}
    )
    return ranked.select(
        F.struct("community", "rank").alias("slot"),
        "item",
        "product_id",
        score.alias("score"),
    )


def backtest(orders: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Generate recommendations with the latest `holdout_days` held out for evaluation."""
    return recommend(
        orders.filter(F.col("dt") <= last_training_day(orders, holdout_days))
    )
