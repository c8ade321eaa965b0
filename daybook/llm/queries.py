"""Queries that run the corpus operators on a directory of tables. Each query takes `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.columns import sanitize_text, word_count
from daybook.llm.credentials import STRONG_KINDS, find_secrets
from daybook.llm.jaccard_join import find_near_duplicate_groups
from daybook.llm.licenses import scan_licenses
from daybook.llm.mixing import mix_sources, cyclic_weights
from daybook.llm.packing import tokenize_and_split, pack_pieces
from daybook.llm.quality import fit_quality, score_quality
from daybook.llm.top_k import quantize, top_k
from daybook.llm.toxicity import REJECT_THRESHOLD, fit_toxicity, score_toxicity
from daybook.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
# Maps each label to (number of folds, held-out fold). Folds are assigned by the CRC32 of doc_id.
_HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (4, 2)}
_QUALITY_THRESHOLD = 0.5
_QUERY_STRIDE = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(label: str) -> Column:
    """Return whether a `doc_id` is excluded from training on `label` and reserved for evaluation."""
    num_folds, held_out_fold = _HELD_OUT_FOLDS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        held_out_fold
    )


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return the `doc_id` and `label` of each document in the training split."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(label)).select(
        "doc_id", F.col(label).alias("label")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its nearest labelled neighbours."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_quality(documents, training_labels(spark, data_dir, "quality"))
    )
    return scored.select(*_prediction_columns("quality", _QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(*_prediction_columns("toxic", REJECT_THRESHOLD), "passages")


def _prediction_columns(label: str, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with match positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(sanitize_text()).alias("size")
    )
    mixed = mix_sources(materialize(sizes, "sizes"), cyclic_weights(SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "draws"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a checksum of the standalone `STRONG_KINDS`."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
