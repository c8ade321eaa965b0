"""Graph algorithms as iterative joins. Materialized progress limits the cost of a lost executor to a few iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.hot_keys import skew_aware_join
from daybook.scratch import cached, materialize
from daybook.sources.frames import union_by_name

EDGES_PER_SHARD = 100_000
_ITERATIONS_PER_JOB = 5
_DANGLING_POOL_VERTEX = -1


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked `node` to the smallest node in its `component`, omitting the smallest node itself.

    `links` is a two-column edge list. The large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), alternate until every component is a star. This
    takes a logarithmic number of iterations on chains and never increases the edge count.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "edges")
    while True:
        updated_edges = materialize(_small_star(_large_star(edges), edges), "edges")
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = skew_aware_join(
        edges,
        _min_neighbours(edges).toDF("low", "lowest"),
        "low",
        "left",
        spread_by=["high"],
    )
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Connect a node's smaller neighbours to their minimum. `materialized_edges` has the same `high` endpoints."""
    needs_relink = F.col("low") != F.col("lowest")
    high = F.when(needs_relink, F.col("low")).otherwise(F.col("high"))
    return (
        skew_aware_join(
            edges,
            _min_neighbours(edges),
            "high",
            spread_by=["low"],
            keys_like=materialized_edges,
        )
        .select(
            high.alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute `in_weight` and a weighted PageRank `score` per `node`; `edges` are (`source`, `target`, `weight`).

    Dangling nodes distribute their score uniformly across all nodes. A virtual pool vertex holds their
    total score: it mirrors their incoming edges and has an edge to every node. Each iteration is then one
    join and one aggregation over edges that are partitioned only once.
    """
    vertices = _build_vertices(nodes, edges, edges_per_shard)
    vertex_count, dangling_count = vertices.select(
        F.greatest(F.count("*"), F.lit(1)), F.count_if("dead_end")
    ).first()
    initial_score = F.when(
        F.col("vertex") == _DANGLING_POOL_VERTEX, dangling_count / vertex_count
    ).otherwise(1 / vertex_count)
    next_score = (1 - damping) * initial_score + damping * F.sum(
        F.col("share") * F.col("score")
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))

    with cached(
        _build_transitions(
            edges,
            vertices,
            vertex_count,
            pool_shards=vertex_count // edges_per_shard + 1,
        )
    ) as transitions:
        scores = (
            transitions.select("vertex", "shards")
            .distinct()
            .withColumn("score", initial_score)
        )
        for iteration in range(iterations):
            if iteration % _ITERATIONS_PER_JOB == 0:
                scores = materialize(scores, "scores")
            source_scores = scores.select("vertex", shard_ids, "score").toDF(
                "source", "shard", "score"
            )
            contributions = transitions.join(
                source_scores.hint("shuffle_hash"), ["source", "shard"]
            )
            scores = contributions.groupBy("vertex", "shards").agg(
                next_score.alias("score")
            )
        return materialize(
            vertices.join(scores, "vertex").select("node", "in_weight", "score"),
            "scores",
        )


def _build_vertices(
    nodes: DataFrame, edges: DataFrame, edges_per_shard: int
) -> DataFrame:
    """Build one row per node with a `vertex` id, edge weight totals and the number of `shards` for its outgoing edges."""
    outgoing = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("out_weight")
    )
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("in_weight")
    )
    vertices = (
        union_by_name([nodes.select("node"), outgoing, incoming])
        .groupBy("node")
        .agg(
            F.zeroifnull(F.sum("in_weight")).alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
            (F.count("out_weight") == 0).alias("dead_end"),
            (F.floor(F.count("out_weight") / edges_per_shard) + 1).alias("shards"),
        )
    )
    return materialize(
        vertices.withColumn("vertex", F.monotonically_increasing_id()), "vertices"
    )


def _build_transitions(
    edges: DataFrame, vertices: DataFrame, vertex_count: int, pool_shards: int
) -> DataFrame:
    """Build transition probabilities (`share`) from each `source` id and `shard` to a `vertex`, including pool edges."""
    normalised_edges = skew_aware_join(
        edges,
        vertices.withColumnRenamed("node", "source"),
        "source",
        spread_by=["target"],
    ).select(
        F.col("vertex").alias("source"),
        F.pmod(F.xxhash64("target"), F.col("shards")).alias("shard"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
        "target",
    )
    targets = vertices.select(
        F.col("node").alias("target"), "vertex", "shards", "dead_end"
    )
    pool_out_edges = targets.withColumns(
        {
            "source": F.lit(_DANGLING_POOL_VERTEX),
            "shard": F.pmod(F.xxhash64("target"), F.lit(pool_shards)),
            "share": F.lit(1 / vertex_count),
        }
    )
    transitions = skew_aware_join(
        normalised_edges, targets, "target", spread_by=["source"], keys_like=edges
    ).unionByName(pool_out_edges)
    transitions = materialize(transitions.drop("target"), "links")
    pool_in_edges = transitions.filter("dead_end").withColumns(
        {"vertex": F.lit(_DANGLING_POOL_VERTEX), "shards": F.lit(pool_shards)}
    )
    return (
        transitions.unionByName(pool_in_edges)
        .drop("dead_end")
        .repartition("source", "shard")
    )
