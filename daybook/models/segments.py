"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.reports.customers import buyer_profiles
from daybook.scratch import materialize

_RFM_COLUMNS = ["recency_days", "orders_count", "revenue"]


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each buyer a `segment`, numbered from 0 in ascending order of centroid spend.

    The features are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    buyers = materialize(buyer_profiles(orders), "buyers")
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    feature_stats = buyers.select(
        [F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", F.lit(0))

    standardised = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(k=num_segments, maxIter=50, tol=0.01, seed=seed).fit(features_df)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )
