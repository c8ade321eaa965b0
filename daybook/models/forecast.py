"""Forecast daily revenue per category with an ensemble of simple models weighted by recent error.

The candidates are a seasonal naive forecast (last week's value), plus level and linear trend models
fitted to the full history, exponentially weighted at several half-lives and multiplied by a weekday
factor. A stable category thus follows its long history, while one that has just changed follows recent
days. Weekday factors are estimated across all categories, so small ones do not overfit to noise.
Outlier days are downweighted as one-off events. A day with no orders is treated as a missing load, not zero.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from daybook.functions.numbers import cast_total, safe_divide
from daybook.models.holdout import last_training_day
from daybook.operators.metrics import category_metrics
from daybook.scratch import materialize

# Model type and half-life in days of each candidate.
_CANDIDATE_MODELS = [
    ("last week", None),
    *(("level", n) for n in (2, 7, 28)),
    *(("trend", n) for n in (7, 28, 112)),
]
_ERROR_HALF_LIFE = 7
_DAYS_PER_WEEK = 7


def forecast_revenue(
    sales: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return `predicted_revenue` for each day after `cutoff` and each category with sales by that date.

    `sales` contains `revenue` per `dt` and `category`. Rows after the cutoff are ignored. Each
    window partition holds at most a few rows per calendar day.
    """
    t = F.datediff("dt", F.lit(cutoff)).alias("t")
    history = sales.filter(F.col("dt") <= cutoff).select(
        "category", t, F.col("revenue").cast("double")
    )
    candidates = _candidate_forecasts(
        _with_robust_weights(_build_daily_series(history, horizon_days))
    )
    return _blend_forecasts(candidates).select(
        "category", F.date_add(F.lit(cutoff), "t").alias("dt"), "predicted_revenue"
    )


def _build_daily_series(history: DataFrame, horizon_days: int) -> DataFrame:
    """Build one row per category and loaded or future day `t`, with `revenue`, if known, and a weekday `factor`."""
    daily_totals = materialize(
        history.groupBy("t").agg(F.sum("revenue").alias("total")), "days"
    )
    three_week_window = Window.orderBy("t").rangeBetween(-10, 10)
    slope, intercept = (
        fit("total", "t").over(three_week_window)
        for fit in (F.regr_slope, F.regr_intercept)
    )
    weekday = F.pmod("t", F.lit(_DAYS_PER_WEEK)).alias("weekday")
    weekday_factors = (
        daily_totals.select(
            weekday,
            safe_divide("total", intercept + slope * F.col("t")).alias("factor"),
        )
        .groupBy("weekday")
        .agg(F.median("factor").alias("factor"))
    )
    first_day = daily_totals.select(F.zeroifnull(F.min("t"))).first()[0]
    return (
        history.select("category")
        .distinct()
        .withColumn("t", F.explode(F.sequence(F.lit(first_day), F.lit(horizon_days))))
        .join(daily_totals, "t", "left")
        .filter(F.isnotnull("total") | (F.col("t") > 0))
        .join(history, ["category", "t"], "left")
        .select(
            "category",
            "t",
            weekday,
            F.when(F.col("t") <= 0, F.zeroifnull("revenue")).alias("revenue"),
        )
        .join(weekday_factors, "weekday", "left")
        .fillna({"factor": 1.0})
    )


def _with_robust_weights(series: DataFrame) -> DataFrame:
    """Add deseasonalised revenue (`evened`) and a weight (`trust`): 1 at the rolling median, lower for outliers."""
    category_window = Window.partitionBy("category")
    rolling_median = F.expr("percentile(evened, 0.5)").over(
        category_window.orderBy("t").rowsBetween(-3, 3)
    )
    scale = F.greatest(F.abs("usual"), F.avg(F.abs("usual")).over(category_window))
    scaled_residual = F.zeroifnull(safe_divide(F.col("evened") - F.col("usual"), scale))
    return (
        series.withColumn("evened", safe_divide("revenue", "factor"))
        .withColumn("usual", rolling_median)
        .withColumn(
            "trust", F.when(F.isnotnull("evened"), 1 / (1 + scaled_residual**4))
        )
    )


def _candidate_forecasts(series: DataFrame) -> DataFrame:
    """Add a daily `forecast` per `candidate`, using all history for future days and a one-week lag for past days."""
    models = F.array(
        *[
            F.struct(F.lit(kind), F.lit(half_life).cast("int"))
            for kind, half_life in _CANDIDATE_MODELS
        ]
    )
    candidates = series.withColumn(
        "candidate",
        F.explode(models.cast("array<struct<shape string, half_life int>>")),
    )
    time_window = Window.partitionBy("category", "candidate").orderBy("t")
    full_fit, lagged_fit = (
        _fitted_value(time_window.rangeBetween(Window.unboundedPreceding, -lag))
        for lag in (1, _DAYS_PER_WEEK)
    )
    weekday_window = Window.partitionBy("category", "candidate", "weekday").orderBy("t")
    seasonal_naive = F.last("revenue", ignorenulls=True).over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fitted = F.when(F.col("t") > 0, full_fit).otherwise(lagged_fit) * F.col("factor")
    forecast = F.when(
        F.col("candidate.shape") == "last week", seasonal_naive
    ).otherwise(fitted)
    return candidates.withColumn("forecast", F.greatest(forecast, F.lit(0.0)))


def _fitted_value(history_window: WindowSpec) -> Column:
    """Return the weighted mean over `history_window`, or for trends the weighted least-squares fit at the row's day."""
    t = F.col("t").cast("double")
    revenue = F.col("evened")
    weight = F.col("trust") * F.pow(2, t / F.col("candidate.half_life"))

    def weighted_mean(term: Column) -> Column:
        return safe_divide(
            F.sum(weight * term).over(history_window),
            F.sum(weight).over(history_window),
        )

    variance = weighted_mean(t * t) - weighted_mean(t) ** 2
    has_slope = (F.col("candidate.shape") == "trend") & (variance > 0.01)
    slope = F.when(
        has_slope,
        safe_divide(
            weighted_mean(t * revenue) - weighted_mean(t) * weighted_mean(revenue),
            variance,
        ),
    ).otherwise(0)
    return weighted_mean(revenue) + slope * (t - weighted_mean(t))


def _blend_forecasts(candidates: DataFrame) -> DataFrame:
    """Average each category's forecasts, weighted by the Laplace likelihood of their recency-weighted errors."""
    category_window = Window.partitionBy("category")
    candidate_window = Window.partitionBy("category", "candidate")
    error = F.abs(F.col("forecast") - F.col("revenue"))
    recent_error = F.sum(error * F.pow(2, F.col("t") / _ERROR_HALF_LIFE)).over(
        candidate_window
    )
    excess_error = F.col("recent_error") - F.min("recent_error").over(category_window)
    # If a candidate fits exactly, the noise scale is zero, so only the best candidates get any weight.
    likelihood = F.coalesce(
        F.exp(-safe_divide(excess_error, F.min("noise").over(category_window))),
        (excess_error == 0).cast("double"),
    )
    return (
        candidates.withColumns(
            {
                "recent_error": recent_error,
                "noise": F.median(error).over(candidate_window),
            }
        )
        .filter(F.col("t") > 0)
        .withColumn("weight", likelihood)
        .groupBy("category", "t")
        .agg(
            (F.sum(F.col("weight") * F.col("forecast")) / F.sum("weight")).alias(
                "predicted_revenue"
            )
        )
    )


def backtest(
    orders: DataFrame, products: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Forecast the latest `horizon_days` from earlier data and return the predictions with `actual_revenue`."""
    sales = materialize(
        category_metrics(orders, products).dropna(subset="category"), "category-sales"
    )
    predictions = forecast_revenue(
        sales, last_training_day(orders, horizon_days), horizon_days
    )
    return predictions.join(sales, ["category", "dt"], "left").select(
        "category",
        "dt",
        cast_total("revenue").alias("actual_revenue"),
        "predicted_revenue",
    )
