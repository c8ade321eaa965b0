"""Mix sources to target weights using Webster (Sainte-Lague) apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order into a circular sequence, which is split into
fixed-size blocks. Each output block is allocated to the source with the highest quotient
`target / (2 * allocated blocks + 1)`, and shards are filled in order. Every shard therefore has integer
quotas close to the target proportions, and rounding error in one shard is offset in the next. Each source
then fills its quotas starting from a seeded block. Reading consecutive blocks keeps documents whole, and
nothing is repeated until the entire source has been used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import exclusive_running_sum
from daybook.operators.ranking import running_totals
from daybook.scratch import materialize
from daybook.sources.frames import create_local_df

# Adds a `weight` column to a DataFrame that has one row per `source` with its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]

_SAMPLING_HASH_RANGE = 2**52
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus size, in `shards` shards, using each source at most `max_epochs` times."""

    volume: float = 1.5
    max_epochs: int = 2
    block_size: int = 64
    shards: int = 16
    seed: int = 0


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(weights_df, F.col("source").eqNullSafe(F.col("name")), "left")
            .drop("name")
            .fillna({"weight": 0})
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in `pattern` round-robin to sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = running_totals(
            sources, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
        )
        weight = F.lit([float(value) for value in pattern])[
            (F.col("number") - 1) % len(pattern)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def mix_sources(
    documents: DataFrame, weight_fn: WeightFunction, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add to each row its source's `source_size` and `target`, its sampled ranges (`draws`) and their total length (`taken`).

    Rows need a `doc_id`, a `source` and a `size` in words or tokens. Each draw has a `shard` and the
    `start` and `length` of the sampled range. A source's total is within about one block of its target.
    Null is treated as a regular source, and a null or negative size as 0. The result depends only on the
    rows and the seed, except that rows with the same id, source and size may swap their draws.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    sampling_hash = F.pmod(
        F.xxhash64(F.lit(config.seed), "doc_id", size), F.lit(_SAMPLING_HASH_RANGE)
    )
    # Buckets are contiguous hash ranges, so a skewed source is spread across tasks without changing the seeded order.
    num_buckets = _BUCKETS_PER_TASK * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed_docs = documents.select(
        F.struct("*").alias("document"),
        F.struct("source").alias("key"),
        F.floor(sampling_hash / _SAMPLING_HASH_RANGE * num_buckets).alias("bucket"),
        sampling_hash.alias("lot"),
        size.alias("size"),
    )
    bucket_sizes = materialize(
        bucketed_docs.groupBy("key", "bucket").agg(F.sum("size").alias("size")),
        "buckets",
    )
    sources = bucket_sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources = with_targets(materialize(weight_fn(sources), "sources"), config)
    bucket_starts = bucket_sizes.select(
        "key",
        "bucket",
        exclusive_running_sum("size", ["key"], ["bucket"]).alias("bucket_start"),
    )

    position = F.col("bucket_start") + exclusive_running_sum(
        "size", ["key", "bucket"], ["lot", "document.doc_id", "size"]
    )
    passthrough_columns = [
        name
        for name in documents.columns
        if name.lower() not in ("source_size", "target", "draws", "taken")
    ]
    return (
        bucketed_docs.join(
            bucket_starts.join(_select_blocks(sources, config), "key"),
            ["key", "bucket"],
        )
        .withColumn("position", position)
        .withColumn("draws", _document_overlaps(config))
        .select(
            *[F.col("document")[name].alias(name) for name in passthrough_columns],
            "source_size",
            "target",
            "draws"
        )
        .withColumn(
            "taken",
            F.aggregate(
                "draws.length", F.lit(0).cast("long"), lambda acc, length: acc + length
            ),
        )
    )


def resample_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row of a mix as many times as it was sampled, for consumers that need whole documents.

    Only the documents at either end of a source's block range are partially sampled; their counts are rounded.
    Documents of size 0 are dropped.
    """
    num_copies = F.round(F.try_divide("taken", "size")).cast("int")
    return mixed.select(F.inline(F.array_repeat(F.struct("*"), num_copies)))


def with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target`: its weighted share of the mix, capped at `max_epochs` with the excess redistributed.

    If all weighted sources reach their caps, the mix is smaller than requested.
    """
    cap = (F.col("source_size") * config.max_epochs).cast("double")
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * size_per_weight > cap
        total_size, num_capped, capped_size, uncapped_weight = sources.select(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * size_per_weight, cap)
            )
        size_per_weight = max(
            (total_size * config.volume - capped_size) / uncapped_weight,
            size_per_weight,
        )
        prev_num_capped = num_capped


def apportion_blocks(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the quota of `blocks` for each `source` and `shard`, and the running total through that shard (`won`).

    Rounding with a common divisor misses the total block count by less than one per source. Blocks
    below that margin are guaranteed, so only the few within it are ranked by quotient.
    """
    num_sources, total_target = sources.select(
        F.count("*"), F.round(F.zeroifnull(F.sum("target")), 3)
    ).first()
    cumulative_blocks = F.floor(
        (F.col("shard") + 1) * round(total_target / config.block_size) / config.shards
    )

    def rounded_share(num_blocks: Column) -> Column:
        return F.greatest(
            F.floor(F.col("target") * num_blocks / max(total_target, 1) + 0.5), F.lit(0)
        )

    # Each source has one row for its last guaranteed block, and one for each candidate block after it.
    guaranteed_blocks = rounded_share(cumulative_blocks - num_sources)
    is_candidate = F.col("seat") > F.col("certain")
    quotient = F.when(is_candidate, F.col("target") / (2 * F.col("seat") - 1))
    shard_window = Window.partitionBy("shard")
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc_nulls_last(), F.asc_nulls_last("source"))
    )
    remaining_blocks = cumulative_blocks - F.sum(
        F.when(~is_candidate, F.col("certain"))
    ).over(shard_window)
    prev_allocated = F.lag("won", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        sources.select(
            "source",
            "target",
            F.explode(F.sequence(F.lit(0), F.lit(config.shards - 1).cast("long"))),
        )
        .toDF("source", "target", "shard")
        .withColumn("certain", guaranteed_blocks)
        .withColumn(
            "seat",
            F.explode(
                F.sequence("certain", rounded_share(cumulative_blocks + num_sources))
            ),
        )
        .withColumn("wins", ~is_candidate | (rank <= remaining_blocks))
        .groupBy("source", "shard")
        .agg(F.max(F.when(F.col("wins"), F.col("seat"))).alias("won"))
        .withColumn("blocks", F.col("won") - prev_allocated)
    )


def _select_blocks(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's block ranges per shard (`runs`), as offsets that keep increasing when the source wraps around."""
    num_source_blocks = F.greatest(
        F.ceil(F.col("source_size") / config.block_size), F.lit(1)
    )
    first_block = F.pmod(F.xxhash64(F.lit(config.seed), "key"), num_source_blocks)

    def offset_after(num_blocks: Column) -> Column:
        return first_block * config.block_size + F.least(
            num_blocks * config.block_size, F.col("source_size") * config.max_epochs
        )

    block_range = F.struct(
        "shard",
        offset_after(F.col("won") - F.col("blocks")).alias("start"),
        offset_after(F.col("won")).alias("end"),
    )
    join_key = F.struct("source").alias("key")
    return (
        apportion_blocks(sources, config)
        .select(join_key, "shard", "won", "blocks")
        .join(sources.select(join_key, "source_size", "target"), "key")
        .groupBy("key", "source_size", "target")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("blocks") > 0, block_range))
            ).alias("runs")
        )
    )


def _document_overlaps(config: MixConfig) -> Column:
    """Return the overlaps between a document and its source's block ranges, across all epochs."""

    def overlaps_in_epoch(epoch: Column) -> Column:
        doc_start = epoch * F.col("source_size") + F.col("position")

        def overlap(block_range: Column) -> Column:
            start = F.greatest(block_range["start"] - doc_start, F.lit(0))
            end = F.least(block_range["end"] - doc_start, F.col("size"))
            return F.struct(
                block_range["shard"].alias("shard"),
                start.alias("start"),
                (end - start).alias("length"),
            )

        return F.filter(F.transform("runs", overlap), lambda draw: draw["length"] > 0)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(config.max_epochs)), overlaps_in_epoch)
    )
