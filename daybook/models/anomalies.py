"""Detect anomalous orders that pass the data quality rules, such as a price entered in cents.

Prices and quantities are compared on a log scale, so a multiplicative error gives the same deviation
for cheap and expensive products. Medians keep the baseline robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import safe_divide
from daybook.operators.hot_keys import skew_aware_join
from daybook.scratch import materialize

# Pseudo-count of average orders per product and customer, which shrinks estimates based on few orders.
_PRIOR_ORDERS = 3
# Lower bounds on the spreads, so that an ordinary discount or a second item is never flagged.
_MIN_PRICE_SPREAD = 0.25
_MIN_QUANTITY_SPREAD = 0.5
_IQR_PER_STDDEV = 1.349
_ORDER_COLUMNS = [
    "order_id",
    "dt",
    "customer_id",
    "product_id",
    "quantity",
    "total_amount",
]


def score_anomalies(orders: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute z-scores for every order with a positive quantity and amount.

    `price_score` compares the unit price with the product's median. `quantity_score` compares the
    quantity with the expected quantity for the product and customer. `anomaly_score` is the larger of
    `abs(price_score)` and `quantity_score`. Orders at or above `threshold` are `flagged` with a `reason`.
    """
    orders = orders.filter(
        (F.col("quantity") > 0) & (F.col("total_amount") > 0)
    ).withColumns(
        {
            "log_price": F.log(safe_divide("total_amount", "quantity")),
            "log_quantity": F.log("quantity"),
        }
    )
    mean_log_quantity = orders.select(F.zeroifnull(F.avg("log_quantity"))).first()[0]
    quantity_bias = F.sum(F.col("log_quantity") - mean_log_quantity) / (
        F.count("*") + _PRIOR_ORDERS
    )
    q1, median, q3 = (
        F.percentile_approx("log_price", [0.25, 0.5, 0.75], 200)[i] for i in range(3)
    )
    shrinkage_factor = F.count("*") / (F.count("*") + _PRIOR_ORDERS)
    product_stats = orders.groupBy("product_id").agg(
        median.alias("usual_log_price"),
        F.greatest(
            shrinkage_factor * (q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_PRICE_SPREAD)
        ).alias("price_spread"),
        quantity_bias.alias("product_habit"),
    )
    customer_stats = orders.groupBy("customer_id").agg(
        quantity_bias.alias("customer_habit"),
        F.count("*").alias("orders"),
        F.var_pop("log_quantity").alias("variance"),
    )
    product_stats = materialize(product_stats, "product-habits")
    customer_stats = materialize(customer_stats, "customer-habits")
    pooled_stddev = F.sqrt(
        safe_divide(
            F.sum(F.col("orders") * F.col("variance")), F.sum(F.col("orders") - 1)
        )
    )
    quantity_spread = customer_stats.select(
        F.greatest(pooled_stddev, F.lit(_MIN_QUANTITY_SPREAD))
    ).scalar()

    expected_log_quantity = (
        mean_log_quantity + F.col("product_habit") + F.col("customer_habit")
    )
    enriched = skew_aware_join(
        orders, product_stats, "product_id", spread_by=["order_id"]
    )
    enriched = skew_aware_join(
        enriched,
        customer_stats,
        "customer_id",
        spread_by=["order_id"],
        keys_like=orders,
    )
    scored = enriched.select(
        *_ORDER_COLUMNS,
        F.exp("usual_log_price").alias("usual_unit_price"),
        F.exp(expected_log_quantity).alias("usual_quantity"),
        ((F.col("log_price") - F.col("usual_log_price")) / F.col("price_spread")).alias(
            "price_score"
        ),
        ((F.col("log_quantity") - expected_log_quantity) / quantity_spread).alias(
            "quantity_score"
        ),
    )
    score = F.greatest(F.abs("price_score"), "quantity_score")
    return scored.withColumns(
        {
            "anomaly_score": score,
            "flagged": score >= threshold,
            "reason": F.when(score >= threshold, _anomaly_reason()),
        }
    )


def _anomaly_reason() -> Column:
    quantity_dominates = F.col("quantity_score") > F.abs("price_score")
    return (
        F.when(quantity_dominates, "quantity_high")
        .when(F.col("price_score") > 0, "price_high")
        .otherwise("price_low")
    )
