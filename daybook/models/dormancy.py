"""Predict dormancy (churn), the risk that a customer places no order in the next period, with logistic regression.

To avoid label leakage, training features are computed as of one period before the cutoff, and labels
mark the customers who placed no order between then and the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.models.holdout import last_training_day
from daybook.reports.customers import DORMANCY_DAYS
from daybook.scratch import materialize


def customer_features(orders: DataFrame, as_of: date, period_days: int) -> DataFrame:
    """Compute point-in-time `features` and the next period's `went_dormant` label for customers seen by `as_of`."""
    age_days = F.datediff(F.lit(as_of), "dt")
    past_age_days = F.when(age_days >= 0, age_days)
    customers = (
        orders.filter(age_days >= -period_days)
        .groupBy("customer_id")
        .agg(
            F.min(past_age_days).alias("idle_days"),
            F.max(past_age_days).alias("tenure_days"),
            F.count(past_age_days).alias("orders"),
            F.count_if(past_age_days < period_days).alias("orders_in_period"),
            F.sum(F.exp(-3 * past_age_days / period_days)).alias("fading_orders"),
            F.bool_and(age_days >= 0).alias("went_dormant"),
        )
        .filter(F.col("orders") > 0)
    )
    daily_rate = F.col("orders") / (F.col("tenure_days") + 7)
    missed_orders = daily_rate * F.col("idle_days")
    feature_columns = [
        "idle_days",
        "orders_in_period",
        "fading_orders",
        daily_rate * period_days,
        missed_orders,
    ]
    features = array_to_vector(F.array(*map(F.log1p, feature_columns)))
    return customers.select(
        "customer_id", "went_dormant", "idle_days", features.alias("features")
    )


def dormancy_risk(
    orders: DataFrame, cutoff: date, period_days: int = DORMANCY_DAYS
) -> DataFrame:
    """Score the customers known as of `cutoff`. Later orders are used only for the `went_dormant` outcome."""
    training = materialize(
        customer_features(orders, cutoff - timedelta(days=period_days), period_days),
        "training",
    )
    customers = customer_features(orders, cutoff, period_days)
    if training.select("went_dormant").distinct().count() < 2:
        # Training needs both classes, so fall back to a heuristic in which risk increases with inactivity.
        risk = F.col("idle_days") / (F.col("idle_days") + period_days)
    else:
        labelled = training.withColumn("label", F.col("went_dormant").cast("double"))
        customers = (
            LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
            .fit(labelled)
            .transform(customers)
        )
        risk = vector_to_array(F.col("probability"))[1]
    return customers.select("customer_id", "went_dormant", risk.alias("dormancy_risk"))


def backtest(orders: DataFrame, period_days: int = DORMANCY_DAYS) -> DataFrame:
    """Score customers as of one period before the latest order."""
    return dormancy_risk(orders, last_training_day(orders, period_days), period_days)
