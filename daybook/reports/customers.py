"""Customer activity, cohort retention, RFM scoring and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import TOTAL_TYPE, safe_divide, sum_amounts, sum_totals
from daybook.functions.times import month_start
from daybook.operators.graph import connected_components
from daybook.operators.hot_keys import skew_aware_join
from daybook.operators.metrics import aggregate_sales
from daybook.operators.ranking import running_totals
from daybook.operators.sequences import build_date_spine
from daybook.scratch import materialize

DORMANCY_DAYS = 30


def activity_by_day(orders: DataFrame, dormancy_days: int = DORMANCY_DAYS) -> DataFrame:
    """Count active, new, recent, dormant and reactivated customers for each calendar day.

    A customer is dormant once `dormancy_days` have passed since their last order. Running totals
    of state transitions avoid generating a row for every customer on every day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("dt")
    days_since_previous = F.datediff("dt", F.lag("dt").over(customer_window))
    days_until_next = F.datediff(F.lead("dt").over(customer_window), "dt")
    daily_counts = (
        orders.select("customer_id", "dt")
        .distinct()
        .select(
            "dt", days_since_previous.alias("before"), days_until_next.alias("after")
        )
        .groupBy("dt")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("before")).alias("new"),
            F.count_if(F.col("before") > dormancy_days).alias("woken"),
            F.count_if(F.isnull("after") | (F.col("after") > dormancy_days)).alias(
                "lapsed"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy("dt")
    daily_activity = build_date_spine(orders).join(daily_counts, "dt", "left").fillna(0)
    daily_activity = daily_activity.withColumn(
        "lapsed", F.lag("lapsed", dormancy_days, 0).over(date_window)
    )
    dormant_count = F.sum(F.col("lapsed") - F.col("woken")).over(date_window)
    return daily_activity.select(
        "dt",
        F.col("active").alias("active_customers"),
        F.col("new").alias("new_customers"),
        (F.sum("new").over(date_window) - dormant_count).alias("recent_customers"),
        dormant_count.alias("dormant_customers"),
        F.col("woken").alias("reactivated_customers"),
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute retention and revenue for each monthly signup cohort by months since signup."""
    customer_cohorts = customers.dropna(subset="signup_date").select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    return (
        orders.groupBy("customer_id", month_start())
        .agg(sum_amounts().alias("revenue"))
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("buyers"), sum_totals("revenue").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .withColumns(
            {
                "months_since": months_since,
                "retention": safe_divide("buyers", "cohort_size"),
            }
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "retention",
            "revenue",
        )
    )


def buyer_profiles(orders: DataFrame) -> DataFrame:
    """Return each buyer's `recency_days` (as of the latest date in `orders`), `orders_count` and `revenue`."""
    buyers = orders.groupBy("customer_id").agg(
        F.max("dt").alias("last_dt"),
        F.count("*").alias("orders_count"),
        sum_amounts().alias("revenue"),
    )
    recency = F.datediff(orders.select(F.max("dt")).scalar(), "last_dt")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "orders_count", "revenue"
    )


def value_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer on recency, frequency and spend (RFM) by the exact share of buyers ranked lower.

    Only the distinct values of each metric are ranked, which gives the lower bound of each bucket.
    Buyers are then scored against these few thresholds without a sort or a join.
    """
    buyers = materialize(buyer_profiles(orders), "buyers")
    metrics = {
        "recency_score": (-F.col("recency_days")).cast(TOTAL_TYPE),
        "frequency_score": F.col("orders_count").cast(TOTAL_TYPE),
        "spend_score": F.col("revenue"),
    }
    value_counts = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative_counts = running_totals(
        value_counts, ["score"], ["merit"], {"buyers": F.col("count")}
    )
    bucket = F.expr(f"1 + {num_buckets} * (buyers - count) div buyers_overall").cast(
        "int"
    )
    thresholds = (
        cumulative_counts.groupBy("score", bucket.alias("grade"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def assign_bucket(score: str) -> Column:
        eligible_buckets = [
            F.when(metrics[score] >= row.merit, row.grade)
            for row in thresholds
            if row.score == score
        ]
        return F.array_max(F.array(F.lit(1), *eligible_buckets))

    return buyers.withColumns({score: assign_bucket(score) for score in metrics})


def _normalize_email() -> Column:
    """Trim and lowercase `email`, returning null for invalid or placeholder addresses."""
    address = F.lower(F.trim("email"))
    return F.when(address.contains("@") & ~address.endswith(".invalid"), address).alias(
        "address"
    )


def match_site_users(
    users: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Match each site account to customers by current email address and add their order totals.

    `customer_id` is the smallest ID among the `matched_customers`; orders and revenue are summed over all matches.
    """
    sales_by_email = (
        customers.select("customer_id", _normalize_email())
        .dropna()
        .join(aggregate_sales(orders, "customer_id"), "customer_id", "left")
        .groupBy("address")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.count("*").alias("matched_customers"),
            F.sum("orders_count").alias("orders_count"),
            sum_totals("revenue").alias("revenue"),
        )
    )
    accounts = users.select(F.col("id").alias("user_id"), _normalize_email())
    return (
        skew_aware_join(
            accounts, sales_by_email, "address", "left", spread_by=["user_id"]
        )
        .drop("address")
        .fillna(0)
    )


def identity_clusters(customer_records: DataFrame) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively.

    Each account is linked to the smallest account ID with the same address rather than pairwise,
    so the edge count stays linear even when many accounts share one address.
    """
    emails = materialize(
        customer_records.select("id", _normalize_email()).dropna().distinct(),
        "addresses",
    )
    email_stats = emails.groupBy("address").agg(
        F.min("id").alias("first_id"), F.count("*").alias("holders")
    )
    edges = skew_aware_join(
        emails, email_stats.filter(F.col("holders") > 1), "address", spread_by=["id"]
    )
    non_root_members = connected_components(edges.select("id", "first_id")).toDF(
        "customer_id", "cluster_id"
    )

    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    cluster_members = skew_aware_join(
        non_root_members, cluster_sizes, "cluster_id", spread_by=["customer_id"]
    )
    cluster_members = cluster_members.unionByName(
        cluster_sizes.withColumn("customer_id", F.col("cluster_id"))
    )
    accounts = (
        customer_records.select(F.col("id").alias("customer_id")).dropna().distinct()
    )
    return accounts.join(cluster_members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
