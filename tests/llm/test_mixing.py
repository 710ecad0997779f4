from collections import Counter
from itertools import product

import numpy as np
import pytest

from footfall.llm import plans
from footfall.llm.mixing import MixConfig, fit_counts_to_budget, mix_documents, plan_mix
from tests.llm.support import (
    collect_as_dict,
    documents,
    generate_words,
    records,
    text,
    with_conflicting_columns,
    words_of,
)


def redistribute_budget(sizes, weights, budget, max_epochs):
    targets, remaining = {}, budget * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in pending)
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in pending}
        remaining -= sum(capped.values())
    return targets


def find_nearest_subset_sum(sizes, target):
    """Return the total closest to `target` made of full epochs plus a subset of `sizes`."""
    reachable = 1 << int(target // sum(sizes)) * sum(sizes)
    for size in sizes:
        reachable |= reachable << size
    sums = (total for total, bit in enumerate(reversed(f"{reachable:b}")) if bit == "1")
    return min(sums, key=lambda total: abs(total - target))


def count_sampled_words(plan_rows):
    word_counts = Counter()
    for row in plan_rows:
        word_counts[row["source"]] += row["size"] * row["times"]
    return word_counts


@pytest.mark.parametrize("seed", range(8))
def test_knapsack_finds_nearest_sum(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(1, 90), 4, replace=False))
    counts = rng.integers(1, 5, 4)
    sums = {
        int(sizes @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    for budget in range(0, max(sums) + 1, 3):
        selected = fit_counts_to_budget(sizes, counts, budget, seed)
        assert (selected >= 0).all() and (selected <= counts).all()
        assert sizes @ selected == min(
            sums, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_with_uniform_sampling():
    sizes = np.arange(7, 4000)
    counts = np.full(3993, 10**7)
    budget = int(sizes @ counts) * 3 // 10 + 1
    selected = fit_counts_to_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected == budget and np.allclose(
        selected / counts, 0.3, atol=0.001
    )


def test_handles_edge_case_rows(strained):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "empty"),
        (3, text(generate_words(0, 90_000)), None, "long"),
    ]
    rows += [(4, "the same row", None, "a")] * 10 + [
        (None, f"w{n}", None, None) for n in range(60)
    ]
    docs = with_conflicting_columns(documents(strained, rows))
    config = MixConfig({"a": 1, None: 1, "empty": 5}, budget=90 / 90_090)
    plan_rows = records(plan_mix(docs, config))
    assert len(plan_rows) == len(rows)
    assert count_sampled_words(plan_rows) == Counter({"a": 45, None: 45})
    assert Counter(row["times"] for row in plan_rows if row["doc_id"] == 4) == {
        1: 5,
        2: 5,
    }

    mixed_df = mix_documents(docs, config)
    assert mixed_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(mixed_df)) == {
        1: 1,
        4: 15,
        None: 45,
    }
    assert records(plan_mix(documents(strained, []), config)) == []


def test_sampling_depends_on_seed_but_not_row_order(spark):
    rows = [(n, text(generate_words(n, 3 + n % 2)), None, "only") for n in range(200)]

    def sample(input_rows, n_partitions, seed):
        plan_df = plan_mix(
            documents(spark, input_rows, n_partitions), MixConfig([1], 0.5, seed=seed)
        )
        return collect_as_dict(plan_df, "doc_id", "times")

    assert (
        sample(rows, 1, seed=0)
        == sample(rows[::-1], 5, seed=0)
        != sample(rows, 1, seed=1)
    )


def test_plan_meets_capped_targets(spark, sample_dir):
    sizes = Counter()
    for row in records(plans.read_corpus_table(spark, sample_dir, "documents")):
        sizes[row["source"]] += len(words_of(row["text"]))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = redistribute_budget(sizes, weights, 1.5, 2)
    plan_rows = records(plans.summarize_source_mix(spark, sample_dir))
    assert {row["source"]: row["source_size"] for row in plan_rows} == sizes
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    for source, word_count in count_sampled_words(plan_rows).items():
        doc_sizes = [row["size"] for row in plan_rows if row["source"] == source]
        assert word_count == find_nearest_subset_sum(doc_sizes, targets[source])
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in plan_rows)
