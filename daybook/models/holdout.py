"""Time-based train/test split of orders, so that models are evaluated on unseen days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_training_day(orders: DataFrame, holdout_days: int) -> date:
    """Return the last training date when the latest `holdout_days` calendar days are held out."""
    latest_date = orders.select(F.coalesce(F.max("dt"), F.current_date())).first()[0]
    return latest_date - timedelta(days=holdout_days)
