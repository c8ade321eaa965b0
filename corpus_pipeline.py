"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and
`sf_dir` is the directory containing the `documents` and `labels` tables. All stages but the last
preserve the input columns. Null and empty texts pass through the first three stages and are dropped
during mixing, which samples by word count. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.columns import sanitize_text, word_count
from daybook.llm.credentials import redact_secrets
from daybook.llm.jaccard_join import drop_near_duplicates
from daybook.llm.mixing import mix_sources, resample_documents, cyclic_weights
from daybook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from daybook.llm.queries import SOURCE_WEIGHTS, read_table, training_labels
from daybook.llm.toxicity import drop_toxic, fit_toxicity
from daybook.scratch import create_scratch_dir, scratch_scope
from daybook.session import build_session
from daybook.sources import files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop toxic `docs`, labelled or not."""
    training_docs = read_table(spark, sf_dir, "documents")
    labels = training_labels(spark, sf_dir, "toxic")
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` if present. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight by dropping or duplicating documents."""
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count(sanitize_text()).alias("size"),
        F.struct("*").alias("columns"),
    )
    return resample_documents(
        mix_sources(sized_docs, cyclic_weights(SOURCE_WEIGHTS))
    ).select("columns.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence of 1024 two-byte token ids, with the documents it contains."""
    return assemble_sequences(pack_pieces(tokenize_and_split(docs, id_bytes=2)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    *_, final_dir = run_stages(
        spark, sf_dir, create_scratch_dir(spark, "stages")
    ).values()
    return spark.read.parquet(final_dir)


def run_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run all stages on `documents` and return each stage's result directory under `output`.

    Reusing the `output` of an interrupted run resumes after its completed stages, so each corpus
    needs its own `output`. A stage's intermediate tables are released when it ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_dirs = {}
    for name, stage in STAGES:
        attempt_dir = stage_dirs[name] = _resolve_attempt_dir(spark, f"{output}/{name}")
        if not files.exists(spark, attempt_dir):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(attempt_dir)
        docs = spark.read.parquet(attempt_dir)
    return stage_dirs


def _resolve_attempt_dir(spark: SparkSession, stage_folder: str) -> str:
    """Return the first successful or unused attempt directory, so partial output is never read or overwritten."""
    attempt_dirs = (f"{stage_folder}/attempt-{attempt}" for attempt in count(1))
    return next(
        path
        for path in attempt_dirs
        if not files.exists(spark, path) or files.exists(spark, f"{path}/_SUCCESS")
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into training sequences, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to be resumed"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    for name, stage_dir in run_stages(spark, args.data, args.output).items():
        print(f"{name}: {spark.read.parquet(stage_dir).count()} rows in {stage_dir}")


if __name__ == "__main__":
    main()
