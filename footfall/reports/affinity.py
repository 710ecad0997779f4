"""Reports on location similarity by shared visitors and on overlapping visits between users."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from footfall.functions.checkins import has_plausible_dwell, has_required_fields
from footfall.functions.clock import MICROS_PER_SECOND, MINUTE
from footfall.operators.ordered import with_running_sums
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import LookupJoiner, look_up
from footfall.session import min_bucket_rows, task_count, task_count_for_rows
from footfall.workspace import pin

_MASK_BITS = 63
_PROFILE_COLUMNS = ["number", "visitors", "mask"]
_OTHER_PROFILE_COLUMNS = ["other_number", "other_visitors", "other_mask"]
_PAIR_COLUMNS = ["number", "visitors", "other_number", "other_visitors"]
_SCORE_COLUMNS = ["shared_users", "similarity"]


def most_similar_locations(checkins: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each known location's `top_n` matches by Jaccard similarity of their visitors.

    The result is exact. Ties are broken by higher `shared_users`, then by lower location id.

    A user who checks in everywhere would produce a Cartesian product of locations. To avoid this,
    the heaviest users are excluded from pair generation and each is encoded as a bit in the `mask`
    of the locations they visited. The bitmasks add these masked users to the counts of pairs
    generated by other users, and yield the few top-N candidates among pairs that share only
    masked users.
    """
    visits = pin(
        checkins.filter(has_required_fields())
        .select("user_id", "location_id")
        .distinct()
    )
    block_size = isqrt(min_bucket_rows(checkins.sparkSession))
    block_count = F.ceil(F.count("*") / block_size).alias("blocks")
    heavy_users = pin(visits.groupBy("user_id").agg(block_count).filter("blocks > 1"))
    masked_user_ids = [
        row.user_id
        for row in heavy_users.orderBy(F.desc("blocks"), "user_id").take(_MASK_BITS)
    ]

    mask_position = F.array_position(
        F.lit(masked_user_ids).cast("array<bigint>"), F.col("user_id")
    )
    visits = visits.withColumn("place", mask_position.cast("int"))
    mask = F.bit_or(F.expr("IF(place > 0, shiftleft(1L, place - 1), 0L)")).alias("mask")
    minhash_user = F.expr(
        "min_by(user_id, hash(user_id)) FILTER (WHERE place = 0)"
    ).alias("user_id")
    location_stats = visits.groupBy("location_id").agg(
        F.count("*").alias("visitors"), mask, minhash_user
    )
    joiner = LookupJoiner(checkins.sparkSession)
    unmasked = visits.filter("place = 0")
    bucketed = _with_minhash_bucket(
        joiner.look_up(location_stats, heavy_users, ["user_id"], like=unmasked),
        block_size,
    )
    # Pairs use numeric surrogate keys, which sort like the location ids but are more compact.
    sorted_locations = bucketed.orderBy("location_id")
    profiles = pin(
        sorted_locations.withColumn("number", F.monotonically_increasing_id())
    )

    enriched = joiner.look_up(unmasked, profiles, ["location_id"]).drop(
        "location_id", "place"
    )
    top_pairs = _top_pairs_by_user(
        pin(joiner.look_up(enriched, heavy_users, ["user_id"], like=unmasked)), top_n
    )
    if masked_user_ids:
        mask_pairs = _top_pairs_by_mask(profiles.select(*_PROFILE_COLUMNS), top_n)
        candidates = top_pairs.unionByName(mask_pairs, allowMissingColumns=True)
        grouped_pairs = candidates.repartition("number").groupBy(*_PAIR_COLUMNS)
        unique_pairs = grouped_pairs.agg(F.max("shared_users").alias("shared_users"))
        top_pairs = _top_similar_pairs(unique_pairs, ["number"], top_n)

    result = top_pairs = pin(
        top_pairs.select("number", "top_rank", "other_number", *_SCORE_COLUMNS)
    )
    for key_column, id_column in [
        ("other_number", "similar_location"),
        ("number", "location_id"),
    ]:
        id_lookup = profiles.select(
            *_alias_columns(["number", "location_id"], [key_column, id_column])
        )
        result = joiner.look_up(result, id_lookup, [key_column], like=top_pairs)
    return result.select("location_id", "top_rank", "similar_location", *_SCORE_COLUMNS)


def _top_similar_pairs(pairs: DataFrame, keys: list[str], top_n: int) -> DataFrame:
    similarity = F.expr("shared_users / (visitors + other_visitors - shared_users)")
    order_by = [F.desc("similarity"), F.desc("shared_users"), "other_number"]
    return top_per_group(
        pairs.withColumn("similarity", similarity), keys, order_by, top_n
    )


def _mask_intersection_count() -> Column:
    return F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))).cast("long")


def _with_minhash_bucket(locations: DataFrame, block_size: int) -> DataFrame:
    """Add `bundle`, a MinHash bucket that locations with similar visitors are likely to share.

    The bucket is derived from `user_id`, the visitor with the minimum hash, and only affects how
    pair counting is partitioned. To keep buckets small, a location with many visitors gets its own,
    and the bucket of a user with multiple `blocks` is salted. The number of salt values grows with
    that user's pair count.
    """
    salt = F.pmod(F.xxhash64("location_id"), F.col("blocks") * F.col("blocks"))
    needs_own_bucket = F.col("visitors") > block_size
    bucket = F.when(needs_own_bucket, F.hash("location_id")).otherwise(
        F.hash("user_id", salt)
    )
    return locations.withColumn("bundle", bucket).drop("user_id", "blocks")


def _top_pairs_by_user(visits: DataFrame, top_n: int) -> DataFrame:
    """Return each location's top matches among locations that share a user with it in `visits`.

    Each bucket of locations receives one copy of each visitor's location list, so its pairs are
    counted and ranked in a single task without being shuffled. Only skewed locations, with too many
    visitors for one task, have their pairs distributed across all tasks.
    """
    spark = visits.sparkSession
    pair_count = (
        visits.groupBy("user_id").count().agg(F.sum(F.col("count") ** 2)).first()[0]
        or 0
    )
    # Buckets distribute less evenly than individual locations, so target half-full partitions.
    num_partitions = task_count_for_rows(spark, 2 * int(pair_count))
    is_skewed = F.col("visitors") > min_bucket_rows(spark)
    regular_arrays = _with_visit_arrays(visits.filter(~is_skewed), visits).repartition(
        num_partitions, "bundle"
    )
    skewed_arrays = _with_visit_arrays(visits.filter(is_skewed), visits)
    regular_pairs = _top_similar_pairs(
        _count_shared_users(regular_arrays, "bundle"), ["number", "bundle"], top_n
    )
    skewed_pairs = _top_similar_pairs(
        _count_shared_users(skewed_arrays), ["number"], top_n
    )
    return regular_pairs.drop("bundle").union(skewed_pairs)


def _with_visit_arrays(target_visits: DataFrame, visits: DataFrame) -> DataFrame:
    """Collect `target_visits` per user and bucket, joined to the user's `visits` as column arrays.

    The join is salted: a user's locations are split into `blocks`, and each block is joined to all
    of that user's target visits in a separate task.
    """
    block_count = F.coalesce("blocks", F.lit(1))
    join_keys = ["user_id", "block"]
    all_salts = F.explode(F.sequence(F.lit(0), block_count - 1)).alias("block")
    salt = F.pmod(F.xxhash64("number"), block_count).alias("block")
    replicated = _repartition_for_fanout(
        target_visits.select("user_id", all_salts, "bundle", *_PROFILE_COLUMNS),
        *join_keys,
    )
    salted = _repartition_for_fanout(
        visits.select("user_id", salt, *_PROFILE_COLUMNS), *join_keys
    )
    # This sort order keeps equal values adjacent, so the arrays compress well.
    sorted_profiles = F.sort_array(
        F.collect_list(F.struct("mask", "visitors", "number"))
    )
    target_lists = replicated.groupBy(*join_keys, "bundle").agg(
        sorted_profiles.alias("receivers")
    )
    visit_lists = salted.groupBy(*join_keys).agg(sorted_profiles.alias("others"))
    array_columns = _alias_columns(
        [f"others.{name}" for name in _PROFILE_COLUMNS], _OTHER_PROFILE_COLUMNS
    )
    return target_lists.join(visit_lists.hint("merge"), join_keys).select(
        "bundle", "receivers", *array_columns
    )


def _count_shared_users(visit_arrays: DataFrame, *partition_columns: str) -> DataFrame:
    """Explode `_with_visit_arrays` rows into distinct location pairs with total `shared_users`."""
    left_columns = [*partition_columns, *_PROFILE_COLUMNS]
    targets = visit_arrays.select(
        *partition_columns, F.inline("receivers"), *_OTHER_PROFILE_COLUMNS
    )
    pairs = targets.select(
        *left_columns, F.inline(F.arrays_zip(*_OTHER_PROFILE_COLUMNS))
    )
    pair_counts = (
        pairs.filter("number != other_number")
        .groupBy(*left_columns, *_OTHER_PROFILE_COLUMNS)
        .count()
    )
    shared_users = (F.col("count") + _mask_intersection_count()).alias("shared_users")
    return pair_counts.select(*partition_columns, *_PAIR_COLUMNS, shared_users)


def _top_pairs_by_mask(profiles: DataFrame, top_n: int) -> DataFrame:
    """Return each location's top matches, counting only masked users as `shared_users`.

    By this measure, among locations with the same mask, those with the fewest visitors are the most
    similar to any location. Each step keeps `top_n + 1` rows because a location may match itself.
    """
    bit_positions = F.sequence(F.lit(0), F.lit(_MASK_BITS - 1))
    set_bit = F.explode(
        F.filter(bit_positions, lambda n: F.getbit("mask", n) == 1)
    ).alias("bit")
    masked_profiles = profiles.filter("mask != 0")
    smallest_per_mask = top_per_group(
        masked_profiles, ["mask"], ["visitors", "number"], top_n + 1
    )
    candidates = smallest_per_mask.select(
        set_bit, *_alias_columns(_PROFILE_COLUMNS, _OTHER_PROFILE_COLUMNS)
    )
    signature_columns = ["mask", "visitors"]
    signatures = _repartition_for_fanout(
        masked_profiles.select(*signature_columns), *signature_columns
    ).distinct()
    matches = look_up(
        signatures.select(set_bit, *signature_columns), candidates, ["bit"], "inner"
    )
    unique_matches = matches.filter("shiftright(mask & other_mask, bit) = 1").drop(
        "bit"
    )  # Keep the highest common bit.
    pairs = unique_matches.withColumn("shared_users", _mask_intersection_count())
    top_pairs = pin(_top_similar_pairs(pairs, signature_columns, top_n + 1))
    return look_up(masked_profiles, top_pairs, signature_columns, "inner").filter(
        "number != other_number"
    )


def _repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before a fan-out join, which Spark would size by its input."""
    return df.repartition(task_count(df.sparkSession), *keys)


def _alias_columns(columns: list[str], aliases: list[str]) -> list[Column]:
    return [
        F.col(column).alias(alias)
        for column, alias in zip(columns, aliases, strict=True)
    ]


def encounters_per_user(checkins: DataFrame) -> DataFrame:
    """Compute `visits`, `visits_alone`, `encounters` and `shared_minutes` for each user.

    A visit is a distinct check-in at a known location with a plausible dwell time, which defines an
    end-exclusive interval. An encounter is a pair of overlapping visits to the same location by
    different users. Overlaps are derived from running sums over other users' visits to the location
    without generating pairs, so the cost of a busy location depends only on its visit count.
    """
    valid_checkins = checkins.filter(
        has_required_fields("check_in_time") & has_plausible_dwell()
    )
    start = F.unix_micros("check_in_time")
    end = start + F.col("time_spent").cast("long") * (MINUTE * MICROS_PER_SECOND)
    id_columns = ["checkin_id", "user_id", "location_id"]
    deduplicated = valid_checkins.select(
        *id_columns, start.alias("start"), end.alias("end")
    ).distinct()
    observation = Observation()
    visits = pin(deduplicated.observe(observation, F.count("*").alias("visits")))
    events = visits.selectExpr(
        *id_columns, "stack(2, start, 1, end, -1) AS (instant, change)"
    )
    # Aggregate only after the shuffle, since the upstream tasks already hold two sorts.
    return (
        _compute_overlaps(events, event_count=2 * observation.get["visits"])
        .repartition(task_count(checkins.sparkSession), "user_id", "checkin_id")
        .groupBy("user_id", "checkin_id")
        .agg(F.sum("overlaps").alias("overlaps"), F.sum("micros").alias("micros"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("overlaps") == 0).alias("visits_alone"),
            F.sum("overlaps").alias("encounters"),
            (F.sum("micros").cast("double") / (MINUTE * MICROS_PER_SECOND)).alias(
                "shared_minutes"
            ),
        )
    )


def _compute_overlaps(events: DataFrame, event_count: int) -> DataFrame:
    """Return two rows per visit that sum to its overlap count (`overlaps`) and duration (`micros`).

    The count is the number of other users' visits to the location that start before this visit
    ends, minus those that have ended when it starts. The duration is the increase in those users'
    cumulative dwell time between this visit's start and end.
    """
    # Use decimals: timestamp sums overflow 64 bits, and doubles lose precision when subtracted.
    event_time = F.col("instant").cast("decimal(19, 0)")
    delta = F.col("change")
    sum_exprs = {
        "starts": (delta > 0).cast("long"),
        "present": delta,
        "since": event_time * delta,
    }
    order_by = ["instant", "change", "checkin_id"]
    running_sums = with_running_sums(
        events,
        ["location_id"],
        order_by,
        sum_exprs,
        excluding=["user_id"],
        row_count=event_count,
    )
    started_count = F.col("running_starts")
    active_count = F.col("running_present")
    overlaps = F.when(delta < 0, started_count).otherwise(active_count - started_count)
    cumulative_dwell = event_time * active_count - F.col("running_since")
    return running_sums.select(
        "user_id",
        "checkin_id",
        overlaps.alias("overlaps"),
        F.when(delta > 0, -cumulative_dwell)
        .otherwise(cumulative_dwell)
        .alias("micros"),
    )
