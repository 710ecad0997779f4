"""Recommendation of unvisited locations based on their popularity with similar users.

Pairwise comparison of users or locations has quadratic cost. Instead, users are grouped into
communities, locations are ranked once per community, and each user gets the top-ranked locations
they have not visited. The global ranking is the fallback when a community has too few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.communities import VisitGraph
from footfall.operators.ordered import with_running_sums
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import is_broadcastable, look_up
from footfall.workspace import pin

# Identifies the users a ranking is computed over: one community (scope 0) or all users (scope 1).
_AUDIENCE_KEYS = ["scope", "audience"]


def recommend(checkins: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's `top_n` best unvisited locations, or all of them if there are fewer."""
    graph = VisitGraph(checkins)
    users = graph.user_communities().select("user_id", "community")
    edges = graph.ties.select("user_id", "location_id", "visits", "user_degree")
    visits = _explode_audiences(pin(graph.attach(edges, "user", users)))
    rankings = _rank_locations(visits)
    can_broadcast = is_broadcastable(rankings)

    visited = look_up(
        visits, rankings, [*_AUDIENCE_KEYS, "location_id"], known_small=can_broadcast
    )
    # A user who has visited n locations has `top_n` unvisited ones in the first n + `top_n` ranks.
    visited_ranks = visited.filter(F.col("place") <= F.col("user_degree") + top_n)
    unvisited_ranks = _top_unvisited_ranks(
        _explode_audiences(users), visited_ranks, top_n
    )
    candidates = (
        look_up(
            pin(unvisited_ranks),
            rankings,
            [*_AUDIENCE_KEYS, "place"],
            "inner",
            known_small=can_broadcast,
        )
        .groupBy("user_id", "location_id")
        .agg(F.min(F.col("scope") * top_n + F.col("top_rank")).alias("turn"))
    )
    return top_per_group(candidates, ["user_id"], ["turn"], top_n).drop("turn")


def _explode_audiences(df: DataFrame) -> DataFrame:
    return df.select(
        "*", F.posexplode(F.array("community", F.lit(0))).alias(*_AUDIENCE_KEYS)
    )


def _rank_locations(visits: DataFrame) -> DataFrame:
    """Rank each audience's locations by user count, then visits. `place` is the 1-based rank."""
    popularity = visits.groupBy(*_AUDIENCE_KEYS, "location_id").agg(
        (-F.count("*")).alias("most_users"), (-F.sum("visits")).alias("most_visits")
    )
    order_by = ["most_users", "most_visits", "location_id"]
    ranked = with_running_sums(
        pin(popularity), _AUDIENCE_KEYS, order_by, {"place": F.lit(1)}
    )
    return pin(
        ranked.select(
            *_AUDIENCE_KEYS, "location_id", F.col("running_place").alias("place")
        )
    )


def _top_unvisited_ranks(users: DataFrame, visited: DataFrame, top_n: int) -> DataFrame:
    """Return the first `top_n` ranks not in `visited` for each user and audience.

    Each is at most `top_n` positions after the start of the ranking or after a visited rank.
    Generating only those candidates avoids a cross join of users and locations.
    """
    keys = ["user_id", *_AUDIENCE_KEYS]
    rank = F.col("place")
    starts = users.select(*keys, F.lit(0).alias("place")).unionByName(
        visited.select(*keys, rank)
    )
    candidates = starts.select(
        *keys,
        F.posexplode(F.sequence(rank, rank + top_n)).alias("steps_after", "place"),
    )
    min_offsets = candidates.groupBy(*keys, "place").agg(
        F.min("steps_after").alias("steps_after")
    )
    unvisited = min_offsets.filter(F.col("steps_after") > 0).drop("steps_after")
    return top_per_group(unvisited, keys, ["place"], top_n)
