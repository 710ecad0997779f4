"""Mix sources to target weights by sampling whole documents, solving each budget as a subset sum.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, its
documents are counted by exact length, a bounded knapsack sets a quota per length, and a seeded hash
order selects the documents. Planning uses only lengths and hashes; texts are read to compute those.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import WORD_PATTERN, attach, text_or_empty
from footfall.workspace import pin

# Word budget reserved for the knapsack solver. Any excess is first allocated proportionally.
_KNAPSACK_WORDS = 1 << 15
_LENGTH_GROUP_COLUMNS = ["source", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting `budget` times the corpus word count across sources by `weights`.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence cycled over the sources in code point order, nulls last. Each source is capped at
    `most_epochs` epochs, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    most_epochs: float = 2.0
    seed: int = 0

    def weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            source = F.col("source")
            cases = (
                F.when(source.eqNullSafe(name), value)
                for name, value in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return F.lit([float(value) for value in self.weights])[
            index % len(self.weights)
        ]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `times` sampled for each row.

    Sizes and targets are word counts; a null text has zero words. A null source is treated as its
    own source. Every row counts as a document regardless of its id, and `times` may differ by one
    among duplicate rows. If two sums are equally close to a target, the smaller is used. The result
    depends on the seed and the rows, but not on row order. Other columns are ignored.
    """
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    repeats = F.col("epochs") + (F.col("copy") <= F.col("picked")).cast("long")
    plan = _build_sampling_plan(docs, config).withColumn("copy", copy_number)
    return plan.select(
        "doc_id",
        *_LENGTH_GROUP_COLUMNS,
        "source_size",
        "target",
        repeats.alias("times"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, repeated the number of times given by `plan_mix`.

    When only some duplicates (same id, source and text) are sampled an extra time, a single
    representative row is used for those extra samples.
    """
    plan = pin(
        _build_sampling_plan(docs, config).select("draw", "epochs", "copies", "picked")
    )
    rows = docs.select(F.struct("*").alias("row"), _sampling_key(config.seed))

    def repeat_rows(df: DataFrame, repeats: Column) -> DataFrame:
        return df.select(
            "row", F.explode(F.array_repeat(F.lit(0), repeats.cast("int")))
        )

    all_sampled = F.col("picked") == F.col("copies")
    base_counts = plan.select(
        "draw", (F.col("epochs") + all_sampled.cast("long")).alias("times")
    )
    mixed = repeat_rows(
        attach(rows, base_counts.filter("times > 0"), ["draw"]), F.col("times")
    )
    partial_plan = pin(plan.filter((F.col("picked") > 0) & ~all_sampled))
    if not partial_plan.isEmpty():
        representative = F.min_by("row", F.col("row").cast("string")).alias("row")
        extras = (
            attach(rows, partial_plan, ["draw"])
            .groupBy("draw", "picked")
            .agg(representative)
        )
        mixed = mixed.union(repeat_rows(extras, F.col("picked")))
    return mixed.select("row.*")


def fit_counts_to_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    """Return how many documents to sample per size so the total is closest to `budget`.

    `sizes` must be positive and ascending. Budget above the knapsack limit is allocated
    proportionally across sizes, which preserves their distribution and makes the cost depend on
    the longest document rather than on the budget.
    """
    bulk_budget = max(int(budget) - _KNAPSACK_WORDS, 0)
    total_words = int(sizes @ counts)
    quotas = np.zeros(len(sizes), np.int64)
    cumulative_words = 0
    used = 0
    for i in reversed(range(len(sizes))):
        size, count = int(sizes[i]), int(counts[i])
        cumulative_words += size * count
        deficit = cumulative_words * bulk_budget // total_words - used
        quotas[i] = min(
            max((2 * deficit + size) // (2 * size), 0), count, (budget - used) // size
        )
        used += int(quotas[i]) * size
    return quotas + _solve_knapsack(sizes, counts - quotas, budget - used, seed)


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    """Solve bounded subset sum by dynamic programming, splitting counts into powers of two."""
    # Any sum above twice the budget is further from the budget than zero is.
    max_sum, items = int(2 * budget), []
    for index in np.flatnonzero(sizes <= max_sum):
        remaining = min(counts[index], max_sum // sizes[index])
        quantity = 1
        while remaining > 0:
            items.append((index, min(quantity, remaining)))
            remaining = remaining - quantity
            quantity = 2 * quantity
    np.random.default_rng(seed).shuffle(items)

    # Record the item that first reached each sum, for backtracking.
    reachable = np.arange(max_sum + 1) == 0
    last_item = np.zeros(max_sum + 1, np.int32)
    for item_id, (index, quantity) in enumerate(items):
        if reachable[math.ceil(budget - 0.5)]:
            break
        words = sizes[index] * quantity
        new_sums = words + np.flatnonzero(reachable[:-words] & ~reachable[words:])
        reachable[new_sums], last_item[new_sums] = True, item_id

    sums = np.flatnonzero(reachable)
    quotas = np.zeros(len(sizes), np.int64)
    words = sums[np.abs(sums - budget).argmin()]
    while words:
        index, quantity = items[last_item[words]]
        quotas[index] += quantity
        words -= sizes[index] * quantity
    return quotas


def _sampling_key(seed: int) -> Column:
    """Return a seeded row hash, used both as the sampling sort key and as a join key."""
    identity_json = F.to_json(F.struct(F.lit(seed).alias("seed"), "doc_id", "source"))
    return F.unhex(F.md5(F.concat(identity_json, F.xxhash64(text_or_empty())))).alias(
        "draw"
    )


def _build_sampling_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each distinct row with its source's `epochs`, `copies` and extra `picked` count."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sized = docs.select(
        "doc_id", F.col("source").cast("string"), size, _sampling_key(config.seed)
    )
    rows = pin(sized.groupBy(*sized.columns).agg(F.count("*").alias("copies")))
    length_counts = pin(
        rows.groupBy(*_LENGTH_GROUP_COLUMNS).agg(F.sum("copies").alias("documents"))
    )
    source_targets = pin(_compute_source_targets(length_counts, config))

    def compute_quotas(group: pa.Table) -> pa.Table:
        group, budget = group.sort_by("size"), group["rest"][0].as_py()
        sizes = group["size"].to_numpy()
        counts = group["documents"].to_numpy()
        quotas = np.zeros(len(sizes), np.int64)
        nonzero = sizes > 0
        quotas[nonzero] = fit_counts_to_budget(
            sizes[nonzero], counts[nonzero], budget, config.seed
        )
        return group.append_column("quota", pa.array(quotas))

    histograms = attach(length_counts, source_targets, ["source"])
    schema = histograms.schema.toNullable().add("quota", "long")
    return _apply_sampling_quotas(
        rows, pin(histograms.groupBy("source").applyInArrow(compute_quotas, schema))
    )


def _compute_source_targets(length_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return `source_size`, `target`, full `epochs` and remaining words (`rest`) per source."""
    size = F.col("source_size")
    weight = F.col("weight")
    sources = length_counts.groupBy("source").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    cap = F.when(weight > 0, config.most_epochs * size).otherwise(0.0)
    # Water-filling: sources reach their caps in this order. Each row assumes all earlier ones are
    # capped, so its level (words per unit of weight) never overestimates and the maximum is exact.
    running = Window.orderBy(F.try_divide(cap, weight), "source")
    overall = Window.partitionBy()
    capped_words = F.sum(cap).over(running) - cap
    uncapped_weight = F.sum(weight).over(overall) - F.sum(weight).over(running) + weight
    level = F.try_divide(
        config.budget * F.sum(size).over(overall) - capped_words, uncapped_weight
    )
    target = F.least(cap, weight * F.max("level").over(overall))
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return (
        sources.withColumn("weight", config.weight())
        .withColumn("level", level)
        .select("source", size, target.alias("target"))
        .withColumn("epochs", epochs)
        .withColumn(
            "rest", F.greatest(F.col("target") - F.col("epochs") * size, F.lit(0.0))
        )
    )


def _apply_sampling_quotas(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add `picked`, the number of a row's copies ranked within its length group's `quota`.

    A group of n documents is salted into about sqrt(n) slices, so no single task has to rank it.
    """
    salt = F.pmod(F.xxhash64("draw"), F.ceil(F.sqrt("documents"))).alias("slice")
    salted = attach(rows, quotas, _LENGTH_GROUP_COLUMNS).withColumn(
        "cell", F.struct(*_LENGTH_GROUP_COLUMNS, salt)
    )

    def count_preceding(order_by: str, *keys: str) -> Column:
        return F.sum("copies").over(
            Window.partitionBy(*keys).orderBy(order_by)
        ) - F.col("copies")

    counts = salted.groupBy("cell").agg(F.sum("copies").alias("copies"))
    offsets = counts.select(
        "cell", count_preceding("cell.slice", "cell.source", "cell.size").alias("ahead")
    )
    remaining_quota = F.col("quota") - F.col("ahead") - count_preceding("draw", "cell")
    sampled_copies = F.greatest(F.least(remaining_quota, "copies"), F.lit(0))
    return salted.join(offsets, "cell").withColumn("picked", sampled_copies)
