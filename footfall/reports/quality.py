"""Data quality reports for parsed check-ins and the estimates derived from them."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.checkins import (
    has_known_location,
    has,
    has_plausible_dwell,
    has_unset_clock,
    has_valid_position,
    has_required_fields,
)
from footfall.functions.clock import HOUR, floor_time
from footfall.functions.sketches import estimate_distinct
from footfall.operators.quantiles import exact_percentiles
from footfall.operators.ranking import stable_max_by
from footfall.operators.skew import look_up
from footfall.operators.windows import BY_SEND_TIME, Windows
from footfall.workspace import pin

# Lower bound on the Q3/Q1 ratio, for locations where nearly all dwell times are equal.
_MIN_SPREAD = 1.5


def profile_defects(checkins: DataFrame, period_seconds: int = HOUR) -> DataFrame:
    """Compute the count and share of affected check-ins per arrival period and `defect` type.

    A check-in can have several defects. Every period lists every type, even with a zero count.
    """
    counts = [
        F.struct(F.lit(name).alias("defect"), F.count_if(condition).alias("checkins"))
        for name, condition in _defect_conditions().items()
    ]
    by_period = checkins.groupBy(
        floor_time("arrived_at", period_seconds).alias("period_start")
    )
    period_counts = by_period.agg(
        F.array(*counts).alias("counts"), F.count("*").alias("arrivals")
    )
    exploded = period_counts.select("period_start", F.inline("counts"), "arrivals")
    return exploded.withColumn("share", F.col("checkins") / F.col("arrivals")).drop(
        "arrivals"
    )


def _defect_conditions() -> dict[str, Column]:
    return {
        "no_user": ~has("user_id"),
        "unknown_location": ~has_known_location(),
        "no_position": ~has_valid_position().eqNullSafe(True),
        "no_dwell": ~has("time_spent"),
        "implausible_dwell": ~has_plausible_dwell(),
        "no_check_in_time": ~has("check_in_time"),
        "device_clock_unset": has_unset_clock(),
        "no_time_stamp": ~has("time_stamp"),
        "arrived_before_sent": F.col("arrived_at") < F.col("time_stamp"),
    }


def find_id_variants(checkins: DataFrame) -> DataFrame:
    """Find location ids that differ from a canonical id only in case, padding or Unicode form.

    Reports match ids exactly, so each variant undercounts the location it most likely refers to.
    The canonical id (`usual_id`) is the most visited variant, with ties going to the smallest id.
    """
    by_location = checkins.filter(has("location_id")).groupBy("location_id")
    normalized_id = F.arrow_udf(_normalize_ids, "string")(F.trim("location_id"))
    variants = pin(
        by_location.agg(F.count("*").alias("num_visits")).withColumn(
            "plain_form", normalized_id
        )
    )
    canonical_ids = pin(
        variants.groupBy("plain_form")
        .agg(
            stable_max_by("location_id", "num_visits").alias("usual_id"),
            F.max("num_visits").alias("usual_visits"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return (
        look_up(variants, canonical_ids, ["plain_form"], "inner")
        .filter(F.col("location_id") != F.col("usual_id"))
        .select("location_id", "num_visits", "usual_id", "usual_visits")
    )


def _normalize_ids(ids: pa.Array) -> pa.Array:
    # Spark has no built-in Unicode normalisation.
    return pc.utf8_lower(pc.utf8_normalize(ids, "NFD"))


def find_dwell_outliers(checkins: DataFrame, min_visits: int = 20) -> DataFrame:
    """Find check-ins whose dwell time is an outlier for their location.

    These values distort a window's mean and maximum. Dwell time varies multiplicatively, so an
    outlier lies above Q3 or below Q1 by more than a factor of (Q3/Q1)^2. Quartiles are computed
    from plausible values only. Locations with fewer than `min_visits` such values fall back to the
    global quartiles. If there are no plausible values at all, every dwell time is an outlier.
    """
    with_dwell = checkins.filter(has("time_spent") & has_known_location())
    visits = with_dwell.select("checkin_id", "location_id", "time_spent").distinct()
    percentiles = {"lower_quartile": 25, "upper_quartile": 75}
    plausible = visits.filter(has_plausible_dwell())
    quartiles = exact_percentiles(plausible, ["location_id"], "time_spent", percentiles)
    quartiles = pin(
        quartiles.filter(F.col("value_count") >= min_visits).drop("value_count")
    )
    single_group = plausible.withColumn("everywhere", F.lit(True))
    overall = exact_percentiles(
        single_group, ["everywhere"], "time_spent", percentiles
    ).first()
    fallbacks = {
        name: F.coalesce(name, F.lit(overall and overall[name])) for name in percentiles
    }

    dwell, lower, upper = map(F.col, ["time_spent", *percentiles])
    spread = F.greatest(upper / lower, F.lit(_MIN_SPREAD))
    is_outlier = (dwell > upper * spread * spread) | (dwell * spread * spread < lower)
    joined = look_up(visits, quartiles, ["location_id"], like=with_dwell).withColumns(
        fallbacks
    )
    return joined.filter(is_outlier | lower.isNull()).select(
        *visits.columns, *percentiles
    )


def distinct_count_errors(
    checkins: DataFrame, windows: Windows = BY_SEND_TIME, relative_error: float = 0.05
) -> DataFrame:
    """Measure the error of distinct user estimates per window and location, by cardinality bucket.

    Each row covers groups with at least `least_users` users and fewer than twice that. Use this
    to check that a `relative_error` is accurate enough before configuring a live job with it.
    """
    valid = checkins.filter(has_required_fields(windows.clock))
    visitors = valid.select(
        windows.start().alias("window_start"), "location_id", "user_id"
    )
    grouped = visitors.distinct().groupBy("window_start", "location_id")
    user_counts = grouped.agg(
        F.count("*").alias("users"),
        estimate_distinct("user_id", relative_error).alias("estimate"),
    )
    error = F.abs(F.col("estimate") - F.col("users")) / F.col("users")
    bucket_lower_bound = F.pow(2, F.length(F.bin("users")) - 1).cast("long")
    return user_counts.groupBy(bucket_lower_bound.alias("least_users")).agg(
        F.count("*").alias("groups"),
        F.count_if(error == 0).alias("exact_groups"),
        F.avg(error).alias("mean_error"),
        F.max(error).alias("max_error"),
    )
