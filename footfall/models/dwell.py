"""Dwell time quantiles per location and dwell time prediction per visit."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.checkins import (
    PLAUSIBLE_DWELL_RANGE,
    has_known_location,
    has,
    has_plausible_dwell,
    has_valid_position,
)
from footfall.functions.clock import utc_hour
from footfall.models.saving import load_model, save_model
from footfall.operators.skew import LookupJoiner, decoded_size
from footfall.workspace import pin

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Features in fitting order, with their regularisation pseudo-counts. Each value starts with this
# many zero-effect visits, which shrinks estimates for rare values towards the mean.
_PRIOR_VISITS = {"place": 0.5, "user_id": 3.0, "solar_hour": 20.0}
_NON_PLACE_FEATURES = [feature for feature in _PRIOR_VISITS if feature != "place"]


def dwell_quantiles(checkins: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate dwell time `QUANTILES` per known location, within `rank_error`."""
    quantiles = F.percentile_approx(
        "time_spent", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        checkins.filter(has("time_spent") & has_known_location())
        .groupBy("location_id")
        .agg(F.count("*").alias("dwell_count"), quantiles.alias("values"))
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("values")
    )


@dataclass(frozen=True)
class DwellModel:
    """Additive model of log dwell time: a mean plus location, user and time-of-day effects."""

    mean: float
    # Maps each feature to its effects table and that table's decoded size.
    effects: dict[str, tuple[DataFrame, float]]

    @classmethod
    def fit(cls, checkins: DataFrame, tolerance: float = 0.005) -> DwellModel:
        """Train by backfitting: fit each effect in turn to the residuals of the others.

        Stops when an iteration explains at most a further `tolerance` fraction of the variance.
        """
        stats = pin(
            checkins.filter(has_plausible_dwell())
            .withColumns(_features())
            .groupBy(*_PRIOR_VISITS)
            .agg(
                F.count("*").alias("visits"),
                F.sum(F.log("time_spent")).alias("log_sum"),
            )
        )
        mean = stats.agg(F.sum("log_sum") / F.sum("visits")).first()[0]
        model = cls(
            sum(map(log, PLAUSIBLE_DWELL_RANGE)) / 2 if mean is None else mean, {}
        )
        joiner = LookupJoiner(checkins.sparkSession)
        variance = error = model._squared_error(
            stats.withColumn("scatter", F.lit(0.0)), joiner
        )
        while True:
            model._refit("place", stats, joiner)
            user_hour_stats = model._without_places(stats, joiner)
            for feature in _NON_PLACE_FEATURES:
                model._refit(feature, user_hour_stats, joiner)
            previous_error = error
            error = model._squared_error(user_hour_stats, joiner)
            if previous_error - error <= tolerance * variance:
                return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DwellModel:
        """Load a model from a directory written by `save`."""
        tables, constants = load_model(spark, path)
        effects = {
            feature: (table, decoded_size(table)) for feature, table in tables.items()
        }
        return cls(constants["mean"], effects)

    def save(self, path: str) -> None:
        """Save the model to a new directory for inference in later applications."""
        tables = {feature: table for feature, (table, _) in self.effects.items()}
        save_model(path, tables, {"mean": self.mean})

    def predict(self, checkins: DataFrame) -> DataFrame:
        """Return `predicted_time_spent` per distinct check-in. Unseen values have zero effect."""
        with_features = checkins.withColumns(_features())
        visits = with_features.select("checkin_id", "time_spent", *_PRIOR_VISITS)
        min_dwell, max_dwell = (F.lit(float(limit)) for limit in PLAUSIBLE_DWELL_RANGE)
        minutes = F.least(F.greatest(F.exp("log_dwell"), min_dwell), max_dwell)
        joiner = LookupJoiner(checkins.sparkSession)
        return self._with_log_dwell(visits.distinct(), joiner, like=visits).select(
            "checkin_id", "time_spent", minutes.alias("predicted_time_spent")
        )

    def _refit(self, feature: str, stats: DataFrame, joiner: LookupJoiner) -> None:
        _, size = self.effects.pop(feature, (None, None))
        predictions = self._with_log_dwell(
            stats.filter(has(feature)), joiner, like=stats
        )
        effect = F.sum(_residual_sum()) / (F.sum("visits") + _PRIOR_VISITS[feature])
        effects = pin(predictions.groupBy(feature).agg(effect.alias("effect")))
        self.effects[feature] = effects, decoded_size(effects) if size is None else size

    def _without_places(self, stats: DataFrame, joiner: LookupJoiner) -> DataFrame:
        """Subtract the location effects from `log_sum` and aggregate by the remaining features.

        These statistics are sufficient for the rest of the iteration. `scatter` is the
        within-group squared error that the aggregation would otherwise lose.
        """
        effects, size = self.effects["place"]
        visits = F.col("visits")
        log_sum = F.col("log_sum") - visits * F.coalesce("effect", F.lit(0.0))
        residual = log_sum - visits * self.mean
        return pin(
            joiner.look_up(stats, effects, ["place"], size=size)
            .groupBy(*_NON_PLACE_FEATURES)
            .agg(
                F.sum(visits).alias("visits"),
                F.sum(log_sum).alias("log_sum"),
                (
                    F.sum(residual**2 / visits) - F.sum(residual) ** 2 / F.sum(visits)
                ).alias("scatter"),
            )
        )

    def _squared_error(self, stats: DataFrame, joiner: LookupJoiner) -> float:
        predictions = self._with_log_dwell(stats, joiner, like=stats)
        error = _residual_sum() ** 2 / F.col("visits") + F.col("scatter")
        return predictions.agg(F.sum(error)).first()[0] or 0.0

    def _with_log_dwell(
        self, df: DataFrame, joiner: LookupJoiner, like: DataFrame
    ) -> DataFrame:
        df = df.withColumn("log_dwell", F.lit(self.mean))
        updated_log_dwell = F.col("log_dwell") + F.coalesce("effect", F.lit(0.0))
        for feature, (effects, size) in self.effects.items():
            if feature in like.columns:
                df = joiner.look_up(df, effects, [feature], size=size, like=like)
                df = df.withColumn("log_dwell", updated_log_dwell).drop("effect")
        return df


def _residual_sum() -> Column:
    return F.col("log_sum") - F.col("visits") * F.col("log_dwell")


def _features() -> dict[str, Column]:
    # Behaviour depends on local time of day, which longitude approximates well enough.
    solar_hour = F.pmod(
        utc_hour("check_in_time") + F.round(F.col("longitude") / 15), F.lit(24)
    )
    return {
        "place": F.when(has_known_location(), F.col("location_id")),
        "solar_hour": F.when(has_valid_position(), solar_hour.cast("int")),
    }
