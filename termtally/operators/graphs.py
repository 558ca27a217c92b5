"""Connected components and PageRank on edge tables with the columns `src` and `dst`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.arrays import explode_symmetric_pairs
from termtally.operators.joins import join_lookup
from termtally.operators.score_flows import (
    INFLOW_SCHEMA,
    MESSAGE_SCHEMA,
    TILE_SCHEMA,
    pack_tile,
    send_scores,
    sum_inflows,
)
from termtally.session import task_count_for_size
from termtally.shipping import ship_library
from termtally.storage import pin, pin_result, rolling_pin

_EDGES_PER_SHARD = 200_000
_EDGES_PER_TASK = 2_000_000
_STEPS_PER_PIN = 5


@pin_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for non-isolated nodes; a component's id is its minimum node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star. The number of steps grows with the logarithm of a component's size, not its diameter.
    """
    links = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    links = pin(links.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        links = pin(_small_star(pin(_large_star(links))))
    node_col = F.explode(F.array("high", "low")).alias("node")
    return links.select(node_col, F.col("low").alias("component")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, min_neighbours, ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        edges.select(explode_symmetric_pairs("high", "low").alias("node", "other"))
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


@pin_result
def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return ``node, strength, score`` after `steps` iterations, with scores initialized to 1.

    `edges` must have a `weight` column and contain every edge in both directions. Edges are packed
    into tiles once and cached, so each iteration shuffles only scores, as one array per tile and
    node bucket. A high-degree node's edges are sharded, and its score is replicated to each shard.
    """
    ship_library(edges.sparkSession)
    edges = pin(edges)
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / _EDGES_PER_SHARD).cast("int").alias("shards"),
    )
    nodes = pin(degrees.withColumn("id", F.monotonically_increasing_id()))
    n_edges = edges.count()
    n_tasks = task_count_for_size(edges.sparkSession, n_edges, _EDGES_PER_TASK)
    n_tasks = min(n_tasks, n_edges // _EDGES_PER_SHARD + 1)

    def assign_tile(source_col: str) -> Column:
        return (
            F.pmod(F.xxhash64(source_col, "shard"), F.lit(n_tasks))
            .cast("int")
            .alias("tile")
        )

    bucket = F.pmod(F.hash("id"), F.lit(n_tasks)).alias("bucket")
    flows = _transition_weights(edges, nodes).select(
        assign_tile("from_id"), "from_id", "share", bucket, "id", "shards"
    )
    packed = pin(
        flows.repartition(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(pack_tile, TILE_SCHEMA)
    )
    tiles = packed.repartition(n_tasks, "tile").sortWithinPartitions("tile").persist()
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    scores = nodes.select("id", "shards", F.lit(1.0).alias("score"))
    pin_latest = rolling_pin()
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        tiles.count()
        for step in range(1, steps + 1):
            source_scores = scores.withColumn("shard", shard).select(
                assign_tile("id"), "id", "score"
            )
            scores = (
                tiles.toDF(*tiles.columns)
                .groupBy("tile")
                .cogroup(source_scores.repartition(n_tasks, "tile").groupBy("tile"))
                .applyInArrow(send_scores, MESSAGE_SCHEMA)
                .repartition(n_tasks, "bucket")
                .groupBy("bucket")
                .applyInArrow(sum_inflows, INFLOW_SCHEMA)
                .select(
                    "id",
                    "shards",
                    (1 - damping + damping * F.col("inflow")).alias("score"),
                )
            )
            if step % _STEPS_PER_PIN == 0 or step == steps:
                scores = pin_latest(scores)
    finally:
        tiles.unpersist()
    return nodes.join(scores.select("id", "score"), "id").select(
        "node", "strength", "score"
    )


def _transition_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge from `from_id` to `id` with its `shard` and normalized weight (`share`)."""
    sources = nodes.withColumnsRenamed({"node": "src", "id": "from_id"})
    out_edges = join_lookup(edges, sources, ["src"], hashed=True).select(
        "from_id",
        F.pmod(F.hash("dst"), F.col("shards")).alias("shard"),
        "dst",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    targets = nodes.select(F.col("node").alias("dst"), "id", "shards")
    return join_lookup(out_edges, targets, ["dst"], hashed=True, keys_from=edges).drop(
        "dst"
    )
