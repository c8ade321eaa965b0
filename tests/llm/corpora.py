"""Small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.frames import create_local_df

# Null, empty, blank, very short and very long texts, plus non-BMP characters and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "😀 é\ufeff\x00",
    "one\x0btwo\xa0three\x1cfour",
    "long " * 30_000,
]
EDGE_CASE_TEXTS += ["x" * 20_000]

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = """score passages spans key bucket lot position draw rank piece document row set_id fingerprint ids length
    start offset sequence_id target taken draws source_size words hits kind gaps redacted label terms weight""".split()


def make_corpus(
    spark: SparkSession, texts: list[str | None] | list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or from (doc_id, text) pairs."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def make_labels(
    spark: SparkSession, labels: list[int | None] | list[tuple]
) -> DataFrame:
    """Create a labels DataFrame from labels (assigned document IDs from 0) or from (doc_id, label) pairs."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(labels)
    ]
    return create_local_df(spark, rows, "doc_id long, label int")


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' columns, plus one whose name needs quoting."""
    return documents.withColumns(
        {name: F.lit("extra") for name in [*_CONFLICTING_COLUMNS, "odd.name"]}
    )


def generate_words(rng: Random, num_words: int, vocab_size: int = 3000) -> list[str]:
    """Generate synthetic words from syllables, with a Zipf-like frequency distribution."""
    syllables = [
        "ba",
        "do",
        "fi",
        "gu",
        "ke",
        "lo",
        "mi",
        "ne",
        "pö",
        "ra",
        "su",
        "té",
        "vo",
        "za",
        "ny",
    ]
    word_ids = [int(vocab_size ** rng.random()) for _ in range(num_words)]
    return [
        "".join(syllables[n // 15**i % 15] for i in range(1 + (n > 14) + (n > 224)))
        for n in word_ids
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return `text` with random word replacements, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
