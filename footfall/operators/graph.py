"""Iterative graph algorithms that checkpoint to shared storage to truncate lineage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import is_broadcastable, look_up
from footfall.session import min_bucket_rows
from footfall.workspace import pin

# Extrapolate after enough iterations to scale every error by at most the threshold. Values below
# 0.547 converge on any graph. The factor scales the extrapolation to work best on typical graphs.
_EXTRAPOLATION_THRESHOLD = 0.53
_EXTRAPOLATION_FACTOR = 2 * (math.sqrt(2) - 1)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's PageRank (stationary probability) to within relative `tolerance`.

    `edges` has one row per `source` and `target`, with a positive `weight`. With probability
    `damping` the random walk follows an edge chosen by weight; otherwise, and always at a dangling
    node, it teleports to a random node. Returns `name`, `score` and `weight_in`.
    """
    edges = pin(edges)
    nodes = pin(_index_nodes(edges))
    num_nodes, total_weight = nodes.agg(F.count("*"), F.sum("weight_in")).first()
    if not num_nodes:
        return nodes.select("name", F.lit(0.0).alias("score"), "weight_in")
    advance = _RandomWalk(edges, nodes, damping).advance

    # Solving mass = 1 + links(mass) and normalising at the end gives the same limit as
    # redistributing dangling-node mass in every iteration, without needing a global sum each time.
    mass = F.col("mass")
    previous_mass = F.col("marked")
    initial_mass = 1 + F.col("weight_in") * (
        num_nodes * damping / (1 - damping) / total_weight
    )
    masses = nodes.select("node", "blocks", initial_mass.alias("mass"))
    # The slowest error terms decay by about `damping` per iteration. Extrapolating them halves the
    # iterations needed (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003).
    steps = math.ceil(math.log(_EXTRAPOLATION_THRESHOLD, damping))
    decay = _EXTRAPOLATION_FACTOR * damping**steps
    # Once no mass changes by more than e * (1 + mass / horizon) in a step, each has a relative
    # error of at most 2e; normalising at most doubles that. `horizon` bounds the mean walk length.
    horizon = math.log(num_nodes / (1 - damping), 1 / damping) + 1 / (1 - damping) + 1
    exceeds_tolerance = F.abs(mass - previous_mass) > tolerance / (
        4 + 4 * tolerance
    ) * (1 + mass / horizon)
    while True:
        masses = advance(masses, steps).withColumn(
            "mass", (mass - decay * previous_mass) / (1 - decay)
        )
        masses = pin(advance(advance(masses, steps - 1), 1))
        total_mass, has_unconverged = masses.agg(
            F.sum(mass), F.bool_or(exceeds_tolerance)
        ).first()
        if not has_unconverged:
            scores = masses.select("node", (mass / total_mass).alias("score"))
            return scores.join(nodes, "node").select("name", "score", "weight_in")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each `name` with a numeric `node` ID, its in/out weights and its number of `blocks`.

    A high-degree node's outgoing edges are split into several blocks to spread them across tasks.
    """
    endpoints = F.posexplode(F.array("source", "target")).alias("is_target", "name")
    is_source = 1 - F.col("is_target")
    return (
        edges.select("weight", endpoints)
        .groupBy("name")
        .agg(
            F.sum(F.col("weight") * F.col("is_target")).alias("weight_in"),
            F.sum(F.col("weight") * is_source).alias("weight_out"),
            (F.floor(F.sum(is_source) / min_bucket_rows(edges.sparkSession)) + 1).alias(
                "blocks"
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


class _RandomWalk:
    """Propagates each node's `mass` along its outgoing edges.

    If the node table is small enough to broadcast, the edges stay partitioned by target and an
    iteration needs no shuffle. Otherwise a node's mass is replicated to each of its edge blocks.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, damping: float):
        self._small = is_broadcastable(nodes)
        sources = nodes.withColumnRenamed("name", "source")
        targets = nodes.select(
            F.col("name").alias("target"), F.col("node").alias("to_node")
        )
        indexed = edges
        for join_key, lookup in [("source", sources), ("target", targets)]:
            indexed = look_up(
                indexed, lookup, [join_key], known_small=self._small, like=edges
            )
        outgoing = indexed.select(
            "node",
            F.pmod(F.xxhash64("target"), "blocks").alias("block"),
            "to_node",
            (damping * F.col("weight") / F.col("weight_out")).alias("share"),
        )
        # Add a zero-weight self-loop per node to carry its other columns through each iteration.
        self_loops = nodes.select(
            "node",
            F.lit(0).alias("block"),
            F.col("node").alias("to_node"),
            F.lit(0.0).alias("share"),
            F.lit(True).alias("is_loop"),
        )
        self._links = pin(outgoing.unionByName(self_loops, allowMissingColumns=True))

    def advance(self, masses: DataFrame, steps: int) -> DataFrame:
        """Return the masses after `steps` iterations, with the starting masses in `marked`."""
        masses = masses.withColumn("marked", F.col("mass"))
        new_mass = (1 + F.sum(F.col("share") * F.col("mass"))).alias("mass")
        is_loop = F.col("is_loop")
        passthrough_cols = [
            F.max(F.when(is_loop, F.col(name))).alias(name)
            for name in ("blocks", "marked")
        ]
        for _ in range(steps):
            by_target = self._sent(masses).groupBy(F.col("to_node").alias("node"))
            masses = by_target.agg(new_mass, *passthrough_cols)
        return masses

    def _sent(self, masses: DataFrame) -> DataFrame:
        if self._small:
            return self._links.repartition("to_node").join(F.broadcast(masses), "node")
        block_id = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        replicated_masses = masses.withColumn("block", block_id).hint("shuffle_hash")
        return self._links.join(replicated_masses, ["node", "block"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the smallest node in it.

    `edges` is undirected, with endpoint columns `one` and `other`. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a
    chain converges in a logarithmic number of iterations.
    """
    high, low = F.col("high"), F.col("low")
    endpoints = [
        F.greatest("one", "other").alias("high"),
        F.least("one", "other").alias("low"),
    ]
    links = pin(edges.select(*endpoints).filter(high != low).distinct())
    while not _is_star_forest(links):
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = links.groupBy(high.alias("low")).agg(
            F.min(low).alias("lowest")
        )
        large_star = look_up(links, min_neighbours, ["low"]).withColumn(
            "low", F.coalesce("lowest", low)
        )
        links = pin(large_star.select(high, low).distinct())
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = links.groupBy(high).agg(F.min(low).alias("lowest"))
        new_high = F.when(low == F.col("lowest"), high).otherwise(low).alias("high")
        small_star = look_up(links, min_neighbours, ["high"]).select(
            new_high, F.col("lowest").alias("low")
        )
        links = pin(small_star.distinct())
    members = F.explode(F.array(high, low)).alias("node")
    return links.select(members, low.alias("component")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.sum("is_high").alias("down")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("links") > 1)).isEmpty()
