"""Prediction of a user's next check-in location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.checkins import has_known_location, has
from footfall.models.saving import load_model, save_model
from footfall.operators.ranking import stable_max_by
from footfall.operators.skew import look_up
from footfall.reports.movement import consecutive_checkins
from footfall.session import run_concurrently
from footfall.workspace import pin

# Pseudo-counts of transitions to other locations, used to smooth each predictor. Transition
# probabilities are reliable after a few observations; a user's favourite needs many more.
_TRANSITION_SMOOTHING = 2
_USER_SMOOTHING = 20


def build_transitions(checkins: DataFrame) -> DataFrame:
    """Return distinct check-ins at known locations, with the user's `previous_location`, if any."""
    return consecutive_checkins(
        checkins.filter(has_known_location()), ["location_id"]
    ).select(
        "checkin_id",
        "check_in_time",
        "user_id",
        F.col("previous.location_id").alias("previous_location"),
        "location_id",
    )


@dataclass(frozen=True)
class NextLocationModel:
    """A first-order Markov chain over locations, overridden by strong user preferences.

    There are two candidates: the most frequent destination from the previous location, and the
    user's most visited location. The model predicts the one with the higher smoothed probability,
    and falls back to the most visited location overall if neither is available.
    """

    usual_next: DataFrame
    favourites: DataFrame
    most_visited: str | None

    @classmethod
    def fit(cls, transitions: DataFrame) -> NextLocationModel:
        """Fit the model to the output of `build_transitions`, which is scanned three times."""
        visit_counts = transitions.groupBy("location_id").count()
        top_transitions, favourites, top_location = run_concurrently(
            transitions.sparkSession,
            lambda: _most_frequent_location(
                transitions, "previous_location", "usual_next", _TRANSITION_SMOOTHING
            ),
            lambda: _most_frequent_location(
                transitions, "user_id", "favourite", _USER_SMOOTHING
            ),
            lambda: visit_counts.orderBy(F.desc("count"), "location_id").first(),
        )
        return cls(
            top_transitions,
            favourites,
            top_location.location_id if top_location else None,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextLocationModel:
        """Load a model from a directory written by `save`."""
        tables, constants = load_model(spark, path)
        return cls(**tables, **constants)

    def save(self, path: str) -> None:
        """Save the model to a new directory for inference in later applications."""
        tables = {"usual_next": self.usual_next, "favourites": self.favourites}
        save_model(path, tables, {"most_visited": self.most_visited})

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_location` to distinct rows with `user_id` and `previous_location`."""
        candidates = look_up(df, self.usual_next, ["previous_location"])
        candidates = look_up(candidates, self.favourites, ["user_id"], like=df)
        use_favourite = F.col("favourite_share") > F.coalesce(
            "usual_next_share", F.lit(0.0)
        )
        favourite = F.when(use_favourite, F.col("favourite"))
        prediction = F.coalesce(favourite, "usual_next", F.lit(self.most_visited))
        return candidates.select(*df.columns, prediction.alias("predicted_location"))


def _most_frequent_location(
    transitions: DataFrame, key: str, name: str, smoothing: int
) -> DataFrame:
    """Return the most frequent location per `key` as `name`, with its smoothed `<name>_share`."""
    counts = transitions.filter(has(key)).groupBy(key, "location_id").count()
    top_location = stable_max_by("location_id", "count")
    share = F.max("count") / (F.sum("count") + smoothing)
    return pin(
        counts.groupBy(key).agg(top_location.alias(name), share.alias(f"{name}_share"))
    )
