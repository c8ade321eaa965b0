"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import sanitize_text
from daybook.scratch import materialize

_SAMPLING_HASH_RANGE = 2**40


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a deterministic sample of up to `max_examples` labelled documents.

    `labels` has `doc_id` and a `label` of 0 or 1. Null labels and labels for unknown documents are
    ignored. Conflicting labels for an id are resolved by majority vote, with ties going to 1. If an
    id has multiple texts, the lexicographically smallest is used.
    """
    resolved_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg(F.col("label").cast("int")) >= 0.5).cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn(
            "draw",
            F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
            / _SAMPLING_HASH_RANGE,
        )
    )
    resolved_labels = materialize(resolved_labels, "labels")
    # Prefilter so that each task does not send a full sample to the single task computing the global top-k.
    fraction = (2 * max_examples + 100) / max(resolved_labels.count(), 1)
    sampled_labels = (
        resolved_labels.filter(F.col("draw") < fraction)
        .orderBy("draw", "doc_id")
        .limit(max_examples)
        .drop("draw")
    )
    examples = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
