import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from footfall.llm import links, plans
from footfall.llm.arrays import mix64
from footfall.llm.near_duplicates import (
    NearDuplicateRules,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from footfall.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.support import (
    collect_as_dict,
    documents,
    replace_words,
    generate_words,
    records,
    get_ngrams,
    get_smallest_sample_dir,
    text,
    with_conflicting_columns,
    words_of,
)


def cluster_brute_force(texts):
    """Map each document ID to the smallest ID in its cluster by comparing all pairs."""
    counts = {
        doc: Counter(get_ngrams(words_of(doc), 5) or [doc]) for doc in texts.values()
    }
    doc_freqs = Counter(shingle for bag in counts.values() for shingle in bag)
    smoothing = 1 + 0.05 * len(texts)
    idf = {
        s: 1 + math.log((len(texts) + smoothing) / (freq + smoothing))
        for s, freq in doc_freqs.items()
    }

    def sum_tfidf(bag):
        return sum(count * idf[shingle] for shingle, count in bag.items())

    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        bag_a, bag_b = counts[texts[a]], counts[texts[b]]
        if not bag_a.keys().isdisjoint(bag_b) and sum_tfidf(
            bag_a & bag_b
        ) >= 0.8 * sum_tfidf(bag_a | bag_b):
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    shingles = mix64(np.arange(size, dtype=np.uint64))
    left, right = rng.uniform(0.5, 9, (2, size))
    sampler = WeightedMinHashSampler(bands=1000, samples_per_band=5, seed=0)
    collision_rate = np.mean(
        sampler.samples(shingles, left) == sampler.samples(shingles, right)
    )
    jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collision_rate == pytest.approx(jaccard, abs=0.03)


def test_clusters_match_brute_force_near_similarity_threshold(strained, monkeypatch):
    monkeypatch.setattr(links, "_LINKS_PER_BLOCK", 1000)
    rng, texts = Random(0), []
    for seed in range(3):
        variants = [generate_words(seed, 150)]
        for i in range(60):
            positions = rng.sample(range(0, 150, 6), rng.randint(1, 6))
            variants.append(
                replace_words(rng.choice(variants), *positions, mark=str(i % 2))
            )
        texts += map(text, variants)
    expected = cluster_brute_force(dict(enumerate(texts)))
    assert 10 < len(set(expected.values())) < 150
    docs = documents(strained, enumerate(texts))
    rules = NearDuplicateRules(tile_bytes=40_000)
    assert (
        collect_as_dict(cluster_near_duplicates(docs, rules), "doc_id", "class_id")
        == expected
    )


def test_tfidf_weighting_accounts_for_repetition_and_boilerplate(spark):
    passage = generate_words(0, 30)
    boilerplate = generate_words(1, 104)
    texts = [text(passage * 10), text(passage * 9), text(passage * 3)]
    texts += [text(boilerplate, generate_words(seed, 10)) for seed in range(2, 40)]
    clusters = collect_as_dict(
        cluster_near_duplicates(documents(spark, enumerate(texts))),
        "doc_id",
        "class_id",
    )
    assert clusters == {doc_id: doc_id for doc_id in range(len(texts))} | {1: 0}


def make_edge_case_documents(spark):
    long_doc = generate_words(0, 60_000)
    duplicate = text(generate_words(1, 40))
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "two words"),
        (5, "two\twords"),
        (6, "two"),
    ]
    rows += [
        (7, duplicate),
        (7, duplicate),
        (None, duplicate),
        (7, text(generate_words(2, 40))),
        (None, "nameless"),
    ]
    rows += [(9, text(long_doc)), (8, text(replace_words(long_doc, 59_000)))]
    return with_conflicting_columns(documents(spark, rows))


def test_clusters_edge_case_rows(spark):
    actual = Counter(
        map(tuple, cluster_near_duplicates(make_edge_case_documents(spark)).collect())
    )
    assert actual == Counter(
        [
            (1, 1, 2),
            (2, 1, 2),
            (3, 3, 1),
            (4, 4, 2),
            (5, 4, 2),
            (6, 6, 1),
            (8, 8, 2),
            (9, 8, 2),
        ]
        + [(7, 7, 3), (7, 7, 3), (None, 7, 3), (7, 7, 1), (None, None, 1)]
    )
    assert records(cluster_near_duplicates(documents(spark, []))) == []


def test_deduplication_keeps_one_row_per_cluster(strained):
    docs = make_edge_case_documents(strained)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(deduped_df)) == Counter(
        [1, 3, 4, 6, 7, 7, 8, None]
    )


def test_plan_matches_brute_force(spark, sample_dir):
    folder = get_smallest_sample_dir(sample_dir)
    texts = collect_as_dict(
        plans.read_corpus_table(spark, folder, "documents"), "doc_id", "text"
    )
    assert collect_as_dict(
        plans.find_duplicate_clusters(spark, folder), "doc_id", "class_id"
    ) == cluster_brute_force(texts)
