"""Exact Jaccard similarity self-join on word shingles, and the near-duplicate groups it produces.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Each set is reduced to the weighted tokens it shares with other sets (`shingles`), rarest first.
   Sets that share too little to match anything are pruned, which removes most of them.
3. The rest are partitioned into bounded shards that co-locate near duplicates. Two shards are paired
   only if they share a token that could be the first common token of two similar sets.
4. Paired shards are joined (`tiles`) with set-relation skipping (`set_relations`), and connected
   components are computed from the resulting spanning edges.

A cluster of near duplicates that spans many shards is first joined along a tree of those shards, in linear
time. The sets this connects are *settled*: further edges between them cannot change any component, so their
shards need not be paired with each other.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import sanitize_text
from daybook.llm.shingles import ShingleConfig, find_shared_tokens
from daybook.llm.tiles import join_shards
from daybook.operators.graph import connected_components
from daybook.operators.hot_keys import skew_aware_join
from daybook.scratch import materialize
from daybook.session import temporary_settings

# Null ids sort last, so one becomes the component id only if the group has no other id.
_NULL_ID_SENTINEL = 2**63 - 1
_SHARDS_PER_BRANCH = 16
# Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Documents match at a similarity of at least `threshold`. Shard sizes do not affect the result."""

    threshold: Fraction = Fraction(3, 4)
    shingling: ShingleConfig = ShingleConfig()
    sets_per_shard: int = 256
    tokens_per_shard: int = 2**17

    def __post_init__(self) -> None:
        if not (isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1):
            raise ValueError("the threshold must be a Fraction above 0 and at most 1")


def find_near_duplicate_groups(
    documents: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as
    one shingle; a null text or one without words matches nothing. Duplicate rows match each other,
    and a component id is null only if every id in the group is null.

    `count_links` adds `n_links`, the number of other rows similar to each row. This disables the skipping
    of settled sets, so a group of g distinct near duplicates takes g * g steps, distributed across tasks.
    """
    members = _assign_components(documents, config, count_links)
    return members.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, with its columns unchanged.

    Texts without words form their own groups and are kept once per distinct id and text.
    """
    keys_to_keep = (
        _assign_components(documents, config, count_links=False)
        .filter("heads_group")
        .select("row.*")
        .distinct()
    )
    keyed_docs = documents.select(
        _row_key().alias("row"), F.struct("*").alias("document")
    ).select("row.*", "document")
    return (
        keyed_docs.dropDuplicates(keys_to_keep.columns)
        .join(keys_to_keep, keys_to_keep.columns, "left_semi")
        .select("document.*")
    )


def _row_key() -> Column:
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64(sanitize_text()).alias("text_hash")
    )


def _assign_components(
    documents: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    texts = documents.select(
        "doc_id", _row_key().alias("row"), sanitize_text().alias("text")
    )
    with temporary_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        set_summaries = texts.select(
            "doc_id", "row", config.shingling.describe(F.col("text")).alias("set")
        )
        members = materialize(set_summaries.select("doc_id", "row", "set.*"), "members")
        sets = members.filter("size > 0").groupBy("set_id", "size", "sample")
        sets = materialize(
            sets.agg(F.min("row").alias("first"), F.count("*").alias("copies")), "sets"
        )
        candidates = materialize(
            _candidates(
                find_shared_tokens(texts, sets, config.shingling), sets, config
            ),
            "candidates",
        )
        sharded_sets = _assign_shards(candidates, config)
        edges = (
            _find_remaining_edges(sharded_sets, config)
            if count_links
            else _find_spanning_edges(sharded_sets, config)
        )

    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_components = (
        sets.drop("size", "sample")
        .join(_find_component_roots(edges), "set_id", "left")
        .join(link_counts, "set_id", "left")
    )
    smallest_id = F.nullif(F.coalesce("root.id", "first.id"), F.lit(_NULL_ID_SENTINEL))
    return skew_aware_join(
        members, set_components, "set_id", "left", spread_by=["row"]
    ).select(
        "doc_id",
        "row",
        F.col("size").alias("n_shingles"),
        F.coalesce(smallest_id, "doc_id").alias("component_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
        (F.isnull("root") & (F.col("row") == F.coalesce("first", "row"))).alias(
            "heads_group"
        ),
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `set_id` to the `root` of its connected component."""

    def node(first_id_col: str, set_id_col: str) -> Column:
        return F.struct(
            F.col(first_id_col).alias("id"), F.col(set_id_col).alias("set_id")
        )

    endpoints = edges.select(
        node("first_id", "set_id").alias("from"),
        node("root_first_id", "root_set_id").alias("to"),
    )
    return connected_components(endpoints).select(
        "node.set_id", F.col("component").alias("root")
    )


def _candidates(
    tokens: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the sets that share enough tokens to match, with their ordered tokens, `prefix` and `home` partition.

    Prefix filtering relies on the first common token of two similar sets being in both prefixes. The
    suffix weight from that token onward gives its `reach`, an upper bound on the size of a matching set.
    The home partition is the minimum leader in the prefix, which near duplicates usually share.
    """
    numerator = config.threshold.numerator
    denominator = config.threshold.denominator

    def in_prefix(entry: Column) -> Column:
        return entry["remaining"] * denominator >= F.col("size") * numerator

    def with_size_bound(entry: Column) -> Column:
        max_match_size = F.floor(
            entry["remaining"] * (numerator + denominator) / numerator
        ) - F.col("size")
        return F.struct(entry["token"].alias("token"), max_match_size.alias("reach"))

    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    token_columns = F.col("listed.token").alias("tokens"), F.col("listed.weight").alias(
        "weights"
    )
    return (
        tokens.withColumn(
            "remaining",
            F.sum("weight").over(
                suffix_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("set_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("remaining", "token", "weight", "leader")),
                False,
            ).alias("listed")
        )
        .join(sets, "set_id")
        .filter(in_prefix(F.col("listed")[0]))
        .withColumn("prefix", F.filter("listed", in_prefix))
        .select(
            F.struct(
                F.col("first.id").alias("first_id"),
                "set_id",
                "size",
                "copies",
                *token_columns
            ).alias("set"),
            _home_partition(F.array_min("prefix.leader"), settled=False).alias("home"),
            F.transform("prefix", with_size_bound).alias("prefix"),
        )
    )


def _home_partition(name: Column, settled: bool) -> Column:
    return F.struct(name.alias("name"), F.lit(settled).alias("settled"))


def _assign_shards(candidates: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Assign each set a `shard`, splitting home partitions according to their set and token counts."""
    shards_needed = F.greatest(
        F.count("*") / config.sets_per_shard,
        F.sum(F.size("set.tokens")) / config.tokens_per_shard,
    )
    oversized_partitions = (
        candidates.groupBy("home")
        .agg(F.ceil(shards_needed).alias("parts"))
        .filter("parts > 1")
    )
    num_shards = F.coalesce("parts", F.lit(1))
    shard = F.struct(
        num_shards.alias("parts"),
        "home",
        F.pmod("set.set_id", num_shards).alias("part"),
    )
    joined = skew_aware_join(
        candidates,
        materialize(oversized_partitions, "homes"),
        "home",
        "left",
        spread_by=["set.set_id"],
    )
    return joined.select(shard.alias("shard"), "set", "prefix")


def _find_spanning_edges(
    sharded_sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Find enough edges to compute the exact connected components.

    Multi-shard partitions are first joined along a tree of their shards. A second pass finds the
    remaining edges, skipping those within a settled partition.
    """
    multi_shard_sets = sharded_sets.filter("shard.parts > 1")
    if multi_shard_sets.isEmpty():
        return _find_remaining_edges(sharded_sets, config)
    parent_shard = F.col("shard").withField(
        "part", F.floor(F.col("shard.part") / _SHARDS_PER_BRANCH)
    )
    shards = multi_shard_sets.select("shard").distinct()
    tree_pairs = shards.withColumn(
        "host", F.explode(F.array("shard", parent_shard))
    ).distinct()
    initial_edges = join_shards(
        multi_shard_sets,
        tree_pairs.join(shards.toDF("host"), "host", "left_semi"),
        config.threshold,
    )
    initial_edges = materialize(initial_edges, "links")

    set_roots = _find_component_roots(initial_edges)
    large_components = (
        set_roots.groupBy("root")
        .count()
        .filter(F.col("count") >= config.sets_per_shard // _SHARDS_PER_BRANCH)
    )
    settled_sets = skew_aware_join(
        set_roots,
        materialize(large_components, "roots"),
        "root",
        "left_semi",
        spread_by=["set_id"],
    )
    partition = F.when(F.isnull("root"), F.col("shard.home")).otherwise(
        _home_partition(F.col("root.set_id"), settled=True)
    )
    reassigned = sharded_sets.join(
        settled_sets, F.col("set.set_id") == F.col("set_id"), "left"
    )
    reassigned = materialize(
        reassigned.select("set", partition.alias("home"), "prefix"), "candidates"
    )
    return initial_edges.union(
        _find_remaining_edges(_assign_shards(reassigned, config), config)
    )


def _find_remaining_edges(
    sharded_sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Join all shard pairs that may contain similar sets, except pairs within one settled partition.

    The shard from the larger home partition is the pair's `host`.
    """
    token_groups = sharded_sets.select("shard", "set.size", F.inline("prefix")).groupBy(
        "token", "shard"
    )
    shard_bounds = token_groups.agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    host_bounds = shard_bounds.toDF(
        "token", "host", "host_size", "host_reach"
    ).withColumn("home", F.col("host.home"))
    # Join shards to home partitions first, so that pairs within a settled partition are never generated.
    shard_pairs = (
        shard_bounds.join(host_bounds.select("token", "home").distinct(), "token")
        .filter((F.col("shard.home") != F.col("home")) | ~F.col("home.settled"))
        .join(host_bounds, ["token", "home"])
        .filter("shard < host AND size <= host_reach AND host_size <= reach")
        .select("host", "shard")
    )
    self_pairs = sharded_sets.filter(~F.col("shard.home.settled")).select(
        F.col("shard").alias("host"), "shard"
    )
    return materialize(
        join_shards(
            sharded_sets, shard_pairs.union(self_pairs).distinct(), config.threshold
        ),
        "links",
    )
