"""Predict a product's category from its name tokens and price using naive Bayes.

The model is a table of weights per feature and category. It is trained by aggregation and applied with
a join, so neither the vocabulary nor the list of categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.hot_keys import skew_aware_join
from daybook.scratch import materialize

_BIAS_FEATURE = "*"


def _product_features() -> Column:
    """Explode a product into its distinct name tokens, its price bucket, and a bias feature shared by all products."""
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    price_bucket = F.concat(
        F.lit("price:"), F.floor(F.log2("base_price")).cast("string")
    )
    return F.explode(
        F.array_union(
            words,
            F.array(
                F.lit(_BIAS_FEATURE), F.coalesce(price_bucket, F.lit("price:none"))
            ),
        )
    )


def fit_category_model(labelled: DataFrame, smoothing: float = 5.0) -> DataFrame:
    """Compute the log-scale weight (`evidence`) of each feature (`clue`) for each category (`suggestion`).

    Each feature's category distribution is smoothed towards the class priors with a pseudo-count of
    `smoothing` products. Unseen pairs therefore have weight 0 and need no row.
    """
    total = labelled.select(F.count("*")).scalar()
    priors = (
        labelled.groupBy("category")
        .count()
        .select("category", (F.col("count") / total).alias("share"))
    )
    counts = (
        labelled.select("category", _product_features().alias("clue"))
        .groupBy("category", "clue")
        .count()
    )
    # Among categories with no evidence from a product's features, only the majority class can score highest.
    majority_class = priors.select(
        F.min(F.struct(-F.col("share"), "category"))["category"]
    ).scalar()
    is_informative = F.col("clue") != _BIAS_FEATURE
    evidence = F.when(
        is_informative, F.log1p(F.col("count") / (smoothing * F.col("share")))
    ).otherwise(0.0)
    counts = counts.filter(is_informative | (F.col("category") == majority_class))
    return skew_aware_join(
        counts, priors, "category", spread_by=["clue"], keys_like=labelled
    ).select(
        "clue",
        F.col("category").alias("suggestion"),
        F.log("share").alias("prior"),
        evidence.alias("evidence"),
    )


def predict_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add the highest-scoring category as `predicted_category`; it is null only if the model is empty."""
    predictions = (
        skew_aware_join(
            products.select("product_id", _product_features().alias("clue")),
            model,
            "clue",
            spread_by=["product_id"],
        )
        .groupBy("product_id", "suggestion")
        .agg(F.round(F.max("prior") + F.sum("evidence"), 9).alias("support"))
        .groupBy("product_id")
        .agg(
            F.min(F.struct(-F.col("support"), "suggestion"))["suggestion"].alias(
                "predicted_category"
            )
        )
    )
    return products.join(predictions, "product_id", "left")


def impute_categories(products: DataFrame) -> DataFrame:
    """Predict a category for every product, holding out labelled ids that end in 0 or 5 as the 'test' subset."""
    is_holdout = F.right("product_id", F.lit(1)).isin("0", "5")
    subset = (
        F.when(F.isnull("category"), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    products = materialize(products.withColumn("subset", subset), "products")
    model = materialize(
        fit_category_model(products.filter(F.col("subset") == "train")),
        "category-model",
    )
    return predict_categories(products, model).select(
        "product_id", "category", "subset", "predicted_category"
    )
