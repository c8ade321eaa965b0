"""License detection with MinHash LSH over sliding windows, using only built-in Spark functions.

A notice is a tiny fraction of a long document, so whole-document MinHash would never retrieve it. Templates
are therefore grouped by *span*, a power of two above their length, and each group is compared with windows
two spans wide at a stride of one span. Every passage of up to one span is fully contained in some window,
which gives a lower bound on the Jaccard similarity of that window and the template. The number of bands is
derived from this bound. Candidate templates are then verified by exact shingle containment.

A window keeps only the shingles that occur in some template. The others could never collide, so dropping
them only improves recall, and it leaves nothing to shuffle for ordinary prose.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.columns import sanitize_text
from daybook.llm.license_templates import TEMPLATES, LicenseTemplate
from daybook.scratch import materialize

# Broadcast the template index up to this many shingles and band keys; use shuffle joins above that.
_MAX_BROADCAST_ROWS = 2_000_000
_SUBSUMPTION_THRESHOLD = 0.9


@dataclass(frozen=True)
class LicenseScanConfig:
    """Shingling and LSH settings for a license scan.

    A window matches a template if it contains at least `min_containment` of the template's distinct
    `shingle_words`-word shingles. Each band has `band_rows` MinHash values, and enough bands are used
    that even the weakest such match is missed with a probability of at most `miss_chance`.
    """

    shingle_words: int = 3
    min_containment: float = 0.85
    band_rows: int = 2
    miss_chance: float = 1e-4


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return one row per `doc_id` and matched template: `license`, `form`, `containment`, `start_word`, `end_word`.

    Words are case-insensitive runs of letters and digits. Offsets are zero-based and end-exclusive. Each
    template is reported once, at its best position, unless a higher-scoring template covers the same
    words; tied templates are all reported. Texts without a match, including empty and null texts,
    produce no rows. Rows with the same id and text are deduplicated.
    """
    template_index = _build_template_index(documents.sparkSession, templates, config)
    can_broadcast = (
        template_index.select(
            F.zeroifnull(F.sum(F.size("shingles") + F.col("bands")))
        ).first()[0]
        <= _MAX_BROADCAST_ROWS
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if can_broadcast else df

    doc_key = F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash"))
    template_shingles = template_index.select(
        F.explode("shingles").alias("shingle")
    ).distinct()
    hits = _explode_shingles(documents, doc_key, config).join(
        maybe_broadcast(template_shingles), "shingle", "left_semi"
    )
    band_index = template_index.select(
        "template",
        F.explode(_lsh_band_keys(F.col("shingles"), config)).alias("band_key"),
    )
    candidates = (
        _candidate_windows(hits, template_index)
        .select(
            "key",
            "hits",
            F.explode(_lsh_band_keys(F.col("hits.shingle"), config)).alias("band_key"),
        )
        .join(maybe_broadcast(band_index), "band_key")
        .select("key", "hits", "template")
        .distinct()
    )
    return _drop_subsumed_matches(
        _verify_candidates(candidates.join(maybe_broadcast(template_index), "template"))
    ).select(
        "doc_id",
        "license",
        "form",
        "containment",
        F.array_min("positions").cast("long").alias("start_word"),
        (F.array_max("positions") + config.shingle_words)
        .cast("long")
        .alias("end_word"),
    )


def _explode_shingles(
    df: DataFrame, key: Column, config: LicenseScanConfig
) -> DataFrame:
    """Explode each `text` into one row per `shingle`, with its `key` and the `position` of its first word."""
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"[\p{L}\p{N}]+"), 0)
    last_start = F.size("words") - config.shingle_words
    shingle = F.xxhash64(
        *[
            F.col("words")[F.col("position") + offset]
            for offset in range(config.shingle_words)
        ]
    )
    return (
        df.select(key.alias("key"), words.alias("words"))
        .select(
            "key",
            "words",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
                "position"
            ),
        )
        .select("key", "position", shingle.alias("shingle"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: LicenseScanConfig
) -> DataFrame:
    """Return each `template` with its `shingles`, the number `needed` to match, its `span` and that span's number of `bands`."""
    columns = [
        F.lit([template[i] for template in templates]).cast("array<string>")
        for i in range(len(LicenseTemplate._fields))
    ]
    templates_df = (
        spark.range(1)
        .select(F.inline(F.arrays_zip(*columns)))
        .toDF(*LicenseTemplate._fields)
    )
    template_key = F.struct(
        F.xxhash64(*LicenseTemplate._fields).alias("template"), "license", "form"
    )

    num_shingles = F.size("shingles")
    min_overlap = F.ceil(F.round(F.size("shingles") * config.min_containment, 6))
    min_jaccard = F.col("needed") / (2 * F.col("span") + num_shingles - F.col("needed"))
    num_bands = F.ceil(
        log(config.miss_chance) / F.log1p(-F.pow(min_jaccard, config.band_rows))
    )
    template_index = (
        _explode_shingles(templates_df, template_key, config)
        .groupBy("key")
        .agg(
            F.collect_set("shingle").alias("shingles"),
            (F.max("position") + 1).alias("length"),
        )
        .select(
            "key.*",
            "shingles",
            min_overlap.alias("needed"),
            F.col("length") / config.min_containment,
        )
        .toDF("template", "license", "form", "shingles", "needed", "longest_passage")
        .withColumn("span", F.pow(2, F.ceil(F.log2("longest_passage"))).cast("int"))
        .withColumn(
            "bands", F.max(num_bands).over(Window.partitionBy("span")).cast("int")
        )
    )
    template_index = materialize(template_index.drop("longest_passage"), "templates")
    if template_index.count() < len(set(templates)):
        raise ValueError(f"every template needs at least {config.shingle_words} words")
    return template_index


def _candidate_windows(hits: DataFrame, template_index: DataFrame) -> DataFrame:
    """Group `hits` into sliding windows per span, dropping windows with too few to match any template of that span."""
    span_stats = template_index.groupBy("span", "bands").agg(F.min("needed")).collect()
    spans = F.array(*[F.struct(*map(F.lit, row)) for row in span_stats])
    window_id = F.floor(F.col("position") / F.col("span"))
    return (
        hits.select(
            "*", F.inline(spans.cast("array<struct<span int, bands int, fewest long>>"))
        )
        .withColumn("window", F.explode(F.array(window_id, window_id + 1)))
        .groupBy("key", "span", "bands", "fewest", "window")
        .agg(F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias("hits"))
        .filter(F.size("hits") >= F.col("fewest"))
    )


def _lsh_band_keys(shingles: Column, config: LicenseScanConfig) -> Column:
    """Return one key for each of a row's `bands`, hashing its `span` with the band's MinHash values."""

    def minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                shingles,
                lambda shingle: F.xxhash64(shingle, band * config.band_rows + row),
            )
        )

    def band_key(band: Column) -> Column:
        return F.xxhash64(
            "span", *[minhash(band, row) for row in range(config.band_rows)]
        )

    return F.transform(F.sequence(F.lit(1), "bands"), band_key)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the best window that meets the containment threshold for each text and template.

    Windows are ranked by most shared shingles, then shortest matched range, then earliest position.
    """
    shared_count = F.size(F.array_intersect("hits.shingle", "shingles"))
    positions = F.filter(
        "hits", lambda hit: F.array_contains("shingles", hit["shingle"])
    )["position"]
    first_position = F.array_min("positions")
    last_position = F.array_max("positions")
    best_positions = F.max_by(
        "positions", F.struct("shared", first_position - last_position, -first_position)
    )
    return (
        candidates.withColumns(
            {"shared": shared_count, "positions": positions, "size": F.size("shingles")}
        )
        .filter(F.col("shared") >= F.col("needed"))
        .groupBy("key", "template", "license", "form", "size")
        .agg(F.max("shared").alias("shared"), best_positions.alias("positions"))
    )


def _drop_subsumed_matches(matches: DataFrame) -> DataFrame:
    """Drop matches covered by a higher-scoring match, such as a version 2 template matching a version 3 notice."""
    # Matched shingles minus missing shingles.
    score = 2 * F.col("shared") - F.col("size")
    containment = F.col("shared") / F.col("size")
    match = F.struct(
        "license",
        "form",
        containment.alias("containment"),
        "positions",
        score.alias("fit"),
    )

    def is_subsumed(candidate: Column) -> Column:
        def subsumes_candidate(other: Column) -> Column:
            overlap = F.size(
                F.array_intersect(candidate["positions"], other["positions"])
            )
            return (other["fit"] > candidate["fit"]) & (
                overlap >= _SUBSUMPTION_THRESHOLD * F.size(candidate["positions"])
            )

        return F.exists("matches", subsumes_candidate)

    return (
        matches.groupBy("key")
        .agg(F.collect_list(match).alias("matches"))
        .select(
            "key.doc_id",
            F.inline(F.filter("matches", lambda candidate: ~is_subsumed(candidate))),
        )
    )
