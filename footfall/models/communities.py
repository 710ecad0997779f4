"""Community detection on the bipartite graph of users and locations.

Uses label propagation to maximise bipartite modularity (Barber and Clark, 2009): users and
locations alternately join the community where their edge weight most exceeds the expected weight.
Subtracting the expected weight stops a very popular location from pulling all users into one
community. Single-node moves get stuck in a local optimum when a community has grown from two
seeds, so whole communities are then merged using the same criterion (Liu and Murata, 2010).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import has_required_fields
from footfall.operators.ranking import first_per_group
from footfall.operators.skew import LookupJoiner, decoded_size
from footfall.session import run_concurrently
from footfall.workspace import pin

# Minimum modularity gain required to run another iteration or merge round.
TOLERANCE = 0.002

_OTHER_SIDE = {"user": "location", "location": "user"}


class VisitGraph:
    """Bipartite graph of users and known locations, with edges weighted by visits.

    `ties` is the edge table: one row per `user_id` and `location_id`, with the `visits` count and
    the edge weight `tie`. For each side it also has `<side>_degree` and `<side>_strength`, the edge
    count and total edge weight of that user or location.
    """

    def __init__(self, checkins: DataFrame):
        # Log scaling dampens repeat visits. Integer weights keep sums independent of row order.
        weight = F.round(100 * F.log1p(F.count("*"))).cast("long")
        pairs = checkins.filter(has_required_fields()).groupBy("user_id", "location_id")
        self.ties = pin(pairs.agg(F.count("*").alias("visits"), weight.alias("tie")))

        def compute_node_stats(side: str) -> tuple[DataFrame, float]:
            aggs = F.count("*").alias(f"{side}_degree"), F.sum("tie").alias(
                f"{side}_strength"
            )
            stats = pin(self.ties.groupBy(f"{side}_id").agg(*aggs))
            return stats, decoded_size(stats)

        (users, user_bytes), (locations, location_bytes) = run_concurrently(
            checkins.sparkSession,
            lambda: compute_node_stats("user"),
            lambda: compute_node_stats("location"),
        )
        # These sizes are upper bounds for the per-side tables built in each iteration. The number
        # of communities cannot exceed the node count of either side.
        self._bytes = {"user": user_bytes, "location": location_bytes}
        self._series = LookupJoiner(checkins.sparkSession)
        self._users, self._strength = users.agg(
            F.count("*"), F.sum("user_strength")
        ).first()
        self.ties = pin(
            self.attach(self.attach(self.ties, "user", users), "location", locations)
        )

    def attach(self, edges: DataFrame, side: str, nodes: DataFrame) -> DataFrame:
        """Join one or two numeric columns from `nodes` onto `edges` by user or location ID."""
        size = self._bytes[side]
        return self._series.look_up(
            edges, nodes, [f"{side}_id"], size=size, like=self.ties
        )

    def named(self, members: DataFrame, locations: DataFrame) -> DataFrame:
        """Add `community_id`, the ID of the seed location of each member's community."""
        by_hash = locations.groupBy(F.xxhash64("location_id").alias("community"))
        seed_ids = by_hash.agg(F.min("location_id").alias("community_id"))
        return self._series.look_up(
            members, seed_ids, ["community"], size=self._bytes["location"]
        )

    def labelled_ties(self, users: DataFrame, locations: DataFrame) -> DataFrame:
        """Return the edges with their endpoints' `user_community` and `location_community`."""
        edges = self.ties
        for side, nodes in [("user", users), ("location", locations)]:
            community = F.col("community").alias(f"{side}_community")
            edges = self.attach(edges, side, nodes.select(f"{side}_id", community))
        return edges

    def user_communities(self, tolerance: float = TOLERANCE) -> DataFrame:
        """Return user assignments with the schema of `choose`. Labels are seed location hashes."""
        # Seed each user with a frequently visited location that is popular but not universal.
        # Starting with few communities saves several iterations.
        visitors = F.col("location_degree")
        seed_score = F.col("tie") * F.log(self._users / visitors) * F.log(visitors) ** 2
        seeds = first_per_group(
            self.ties, ["user_id"], [F.desc(seed_score), "location_id"]
        )
        community = F.xxhash64("location_id").alias("community")
        return self._settle(
            pin(seeds.select("user_id", "user_strength", community)), 0, tolerance
        )

    def _settle(
        self, users: DataFrame, modularity: float, tolerance: float
    ) -> DataFrame:
        """Update each side's labels in turn until the modularity gain is at most `tolerance`."""
        while True:
            users = self.choose("user", self.choose("location", users))
            previous_modularity = modularity
            modularity = _modularity(users)
            if modularity - previous_modularity <= tolerance:
                return users

    def choose(self, side: str, neighbours: DataFrame) -> DataFrame:
        """Assign each node of `side` to its best `community`, given the other side's labels.

        `beyond_chance` is the node's contribution to modularity in that community.
        """
        other_side = _OTHER_SIDE[side]
        node_cols = [f"{side}_id", f"{side}_strength"]
        sizes = neighbours.groupBy("community").agg(
            F.sum(f"{other_side}_strength").alias("size")
        )
        with_sizes = self._describe(
            neighbours.select(f"{other_side}_id", "community"), "community", sizes
        )
        candidates = (
            self.attach(self.ties, other_side, with_sizes)
            .groupBy(*node_cols, "community", "size")
            .agg(F.sum("tie").alias("tie"))
        )
        expected_weight = (
            F.col(f"{side}_strength") / F.lit(self._strength) * F.col("size")
        )
        best = first_per_group(
            candidates, node_cols[:1], [expected_weight - F.col("tie"), "community"]
        )
        contribution = ((F.col("tie") - expected_weight) / F.lit(self._strength)).alias(
            "beyond_chance"
        )
        return pin(best.select(*node_cols, "community", contribution))

    def merge_communities(
        self, users: DataFrame, tolerance: float = TOLERANCE
    ) -> DataFrame:
        """Greedily merge communities into larger ones until the gain is at most `tolerance`."""
        modularity = _modularity(users)
        while True:
            merges = self._mergers(
                self.labelled_ties(users, self.choose("location", users))
            )
            if merges.isEmpty():
                return users
            joined = self._describe(users, "community", self._followed_through(merges))
            joined = joined.withColumn("community", F.coalesce("partner", "community"))
            merged = self._settle(joined, modularity, tolerance)
            gain = _modularity(merged) - modularity
            if gain <= tolerance:
                return merged if gain > 0 else users
            users, modularity = merged, modularity + gain

    def _followed_through(self, merges: DataFrame) -> DataFrame:
        """Resolve merge chains to their final target, since a target may itself be merged."""
        while True:
            next_hops = self._describe(
                merges, "partner", merges.toDF("partner", "onward")
            )
            if next_hops.filter(F.col("onward").isNotNull()).isEmpty():
                return merges
            partner = F.coalesce("onward", "partner").alias("partner")
            merges = pin(next_hops.select("community", partner))

    def _mergers(self, labelled_edges: DataFrame) -> DataFrame:
        """Return the best `partner` for each `community` where a merge increases modularity."""

        def orient_edge(side: str) -> Column:
            return F.struct(
                F.col(f"{side}_community").alias("community"),
                F.col(f"{_OTHER_SIDE[side]}_community").alias("partner"),
                *[
                    (F.col("tie") * int(end == side)).alias(f"from_{end}s")
                    for end in _OTHER_SIDE
                ],
            )

        community_edges = pin(
            labelled_edges.select(
                F.inline(F.array(orient_edge("user"), orient_edge("location")))
            )
            .groupBy("community", "partner")
            .agg(
                *[F.sum(name).alias(name) for name in ("from_users", "from_locations")]
            )
        )
        sizes = community_edges.groupBy("community").agg(
            F.sum("from_users"), F.sum("from_locations")
        )
        for role in ("community", "partner"):
            role_sizes = sizes.toDF(role, f"{role}_users", f"{role}_locations")
            community_edges = self._describe(community_edges, role, role_sizes)

        def size_key(role: str) -> Column:
            strength = F.col(f"{role}_users") + F.col(f"{role}_locations")
            return F.struct(strength.alias("strength"), F.col(role).alias("name"))

        def expected_weight(role: str, other_role: str) -> Column:
            return (
                F.col(f"{role}_users")
                / F.lit(self._strength)
                * F.col(f"{other_role}_locations")
            )

        gain = F.col("from_users") - expected_weight("community", "partner")
        gain += F.col("from_locations") - expected_weight("partner", "community")
        candidates = community_edges.filter(
            (gain > 0) & (size_key("partner") > size_key("community"))
        )
        best = first_per_group(candidates, ["community"], [F.desc(gain), "partner"])
        return pin(best.select("community", "partner"))

    def _describe(
        self, df: DataFrame, join_key: str, communities: DataFrame
    ) -> DataFrame:
        """Join one or two numeric columns from `communities` onto `df` by `join_key`."""
        max_bytes = min(self._bytes.values())
        size = max_bytes if self._series.has_room_for(max_bytes) else None
        return self._series.look_up(df, communities, [join_key], size=size)


def _modularity(members: DataFrame) -> float:
    return members.agg(F.sum("beyond_chance")).first()[0] or 0.0


def find_communities(checkins: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Assign every user and known location to one community, identified by a location ID.

    Returns `member_type`, `member_id`, `community_id`, the member's total `visits`, and
    `visits_inside`, the number of those visits within its community.
    """
    graph = VisitGraph(checkins)
    users = graph.merge_communities(graph.user_communities(tolerance), tolerance)
    locations = graph.choose("location", users)

    endpoints = [
        F.struct(
            F.lit(side).alias("member_type"),
            F.col(f"{side}_id").cast("string").alias("member_id"),
            F.col(f"{side}_community").alias("community"),
        )
        for side in _OTHER_SIDE
    ]
    is_internal = F.col("user_community") == F.col("location_community")
    members = (
        graph.labelled_ties(users, locations)
        .select("visits", is_internal.alias("is_inside"), F.inline(F.array(*endpoints)))
        .groupBy("member_type", "member_id", "community")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum(F.when(F.col("is_inside"), F.col("visits")).otherwise(0)).alias(
                "visits_inside"
            ),
        )
    )
    return graph.named(pin(members), locations).select(
        "member_type", "member_id", "community_id", "visits", "visits_inside"
    )
