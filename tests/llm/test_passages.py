from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import plans
from footfall.llm.arrays import mix64, counts_to_offsets
from footfall.llm.compact_windows import build_compact_windows
from footfall.llm.partners import SimilarPassageSearch
from footfall.llm.passages import (
    PassageRules,
    _compute_window_signatures,
    _compute_shingle_tokens,
    remove_duplicate_passages,
)
from tests.llm.support import (
    collect_as_dict,
    documents,
    replace_words,
    generate_words,
    records,
    get_ngrams,
    text,
    with_conflicting_columns,
    words_of,
)


def deduplicate_texts(spark, texts, **rules):
    result_df = remove_duplicate_passages(
        documents(spark, enumerate(texts)), PassageRules(**rules)
    )
    return [
        words_of(content)
        for _, content in sorted(collect_as_dict(result_df, "doc_id", "text").items())
    ]


def get_signatures(content, rules):
    tokens = _compute_shingle_tokens(rules, pa.record_batch({"text": [content]}))
    return set(_compute_window_signatures(rules, *tokens)[1])


def is_near_duplicate(passage, candidate):
    left, right = set(passage), set(candidate)
    return {passage[0], passage[-1]} <= right and len(left & right) / len(
        left | right
    ) >= 0.8


def deduplicate_brute_force(texts):
    shingle_index = defaultdict(list)
    deduplicated = []
    for words in map(words_of, texts):
        passages, removed = get_ngrams([*map(hash, get_ngrams(words, 5))], 46), set()
        for pos, passage in enumerate(passages):
            if any(
                is_near_duplicate(passage, candidate)
                for candidate in shingle_index[passage[0]]
            ):
                removed.update(range(pos, pos + 50))
        for passage in passages:
            for shingle in set(passage):
                shingle_index[shingle].append(passage)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed]
        )
    return deduplicated


@pytest.mark.parametrize("kinds", [1, 3, 6, 1000])
def test_compact_windows_assign_each_passage_one_position_independent_minhash(kinds):
    sizes, width = np.array([0, 4, 5, 300, 0, 77]), 5
    offsets = counts_to_offsets(sizes)
    tokens = mix64(
        np.random.default_rng(kinds).integers(0, kinds, offsets[-1], np.uint64)
    )
    minhashes, starts = {}, []
    for first, end, centre in zip(
        *build_compact_windows(tokens, offsets, width, seed=2)
    ):
        for start in range(first, end):
            assert start <= centre < start + width
            passage = frozenset(tokens[start : start + width])
            assert minhashes.setdefault(passage, tokens[centre]) == tokens[centre]
            starts.append(start)
    assert starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - width + 1)
    ]


def test_removes_later_duplicates_only_at_fifty_words_or_more(spark):
    long = generate_words(0, 50)
    short = generate_words(1, 49)
    unique = [generate_words(seed, 30) for seed in range(2, 12)]
    texts = [
        text(unique[0], long, unique[1], short),
        text(unique[2], long, unique[3]),
        text(short, unique[4]),
    ]
    texts += [text(long), "\n".join(long + unique[5] + long)]
    assert deduplicate_texts(spark, texts) == [
        words_of(texts[0]),
        unique[2] + unique[3],
        short + unique[4],
        [],
        unique[5],
    ]


def test_removes_near_duplicates_and_keeps_passages_below_similarity_threshold(spark):
    passages = [generate_words(seed, 160) for seed in range(4)]
    edited = [
        replace_words(passages[0], 25, 80, 135),
        passages[1][:80] + ["inserted"] + passages[1][80:],
        passages[2][:80] + passages[2][81:],
        replace_words(passages[3], *range(0, 160, 15)),
    ]
    unique = [generate_words(seed, 60) for seed in range(4, 8)]
    actual = deduplicate_texts(
        spark, [*map(text, passages), *map(text, unique, edited)]
    )
    assert actual == [*passages, *unique[:3], unique[3] + edited[3]]


def test_finds_duplicates_despite_signature_collisions(strained):
    common = generate_words(0, 44)
    texts = [
        text(generate_words(seed, 3), common, generate_words(-seed - 500, 3))
        for seed in range(1, 81)
    ]
    actual = deduplicate_texts(strained, texts + texts[:40], bands=1, hashes_per_band=1)
    assert actual == [*map(words_of, texts), *[[]] * 40]


def test_removes_exact_duplicate_when_source_starts_with_partial_match(spark):
    passages = [generate_words(seed, 50) for seed in range(60)]
    sources = [
        text(passage[:48], generate_words(100 + n, 120), passage)
        for n, passage in enumerate(passages)
    ]
    assert deduplicate_texts(spark, [*sources, *map(text, passages)]) == [
        *map(words_of, sources),
        *[[]] * 60,
    ]


def make_passage_clusters():
    """Return three passages, each followed by its near-duplicates, and the source of each text."""
    texts, sources = [], []
    for cluster_id, size in enumerate([5, 5, 30]):
        passage = generate_words(cluster_id, 60)
        texts.append(text(passage))
        sources += [text(passage)] * (size + 1)
        for n in range(size):
            unique = generate_words(100 + len(texts), 20)
            texts.append(
                text(unique[:10], replace_words(passage, 15 + n * 7 % 30), unique[10:])
            )
    return texts, sources


def test_removes_every_near_duplicate_sharing_a_signature_with_its_source(spark):
    texts, sources = make_passage_clusters()
    actual = deduplicate_texts(spark, texts)
    expected = deduplicate_brute_force(texts)
    assert Counter(map(len, expected)) == {60: 3, 20: 40}
    for content, source, actual_words, expected_words in zip(
        texts, sources, actual, expected, strict=True
    ):
        shared_signatures = get_signatures(content, PassageRules()) & get_signatures(
            source, PassageRules()
        )
        assert actual_words == (
            expected_words if shared_signatures else words_of(content)
        )


def test_clusters_spanning_many_tiles_match_brute_force(strained):
    texts, _ = make_passage_clusters()
    assert deduplicate_texts(
        strained, texts, bands=6, tile_windows=4
    ) == deduplicate_brute_force(texts)


def test_finds_source_in_middle_of_signature_bucket(spark):
    texts = []
    for cluster_id in range(10):
        passage = generate_words(cluster_id, 60)
        dissimilar = [
            text(replace_words(passage, 20, 30, 40, mark=mark)) for mark in "ab"
        ]
        texts += [
            dissimilar[0],
            text(passage),
            dissimilar[1],
            text(replace_words(passage, 30)),
        ]
    expected = deduplicate_brute_force(texts)
    assert [*map(len, expected)] == [60, 60, 60, 0] * 10
    assert deduplicate_texts(spark, texts) == expected


@pytest.mark.parametrize("kinds", [2, 12, 20])
def test_similar_passage_search_matches_brute_force(kinds):
    rng, width = np.random.default_rng(kinds), 12
    offsets = counts_to_offsets(rng.integers(width, 2 * width, 90))
    tokens = rng.integers(0, kinds, offsets[-1], np.uint32)
    groups = np.arange(90) // 30
    doc_ids = np.arange(90) // 2
    windows = {
        pos: n
        for n in range(90)
        for pos in range(offsets[n], offsets[n + 1] - width + 1)
    }
    passages = get_ngrams(tokens.tolist(), width)
    valid_pairs = {
        (pos, other_pos)
        for pos, n in windows.items()
        for other_pos, m in windows.items()
        if groups[m] == groups[n] and doc_ids[m] < doc_ids[n]
        if is_near_duplicate(passages[pos], passages[other_pos])
    }
    search = SimilarPassageSearch(tokens, offsets, groups, doc_ids, width, 0.8)
    duplicate_starts, source_starts = search.partners(np.array([*windows]))
    assert valid_pairs and set(duplicate_starts) == {pos for pos, _ in valid_pairs}
    assert set(zip(duplicate_starts, source_starts)) <= valid_pairs


def test_handles_edge_case_rows(spark):
    passage = generate_words(0, 60)
    duplicate_text = text(generate_words(1, 60))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, "again " * 3000),
    ]
    rows += [
        (None, "é " + text(passage) + " ü"),
        (6, text(generate_words(2, 150_000), passage), "en"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = remove_duplicate_passages(docs)
    assert result_df.columns == [*docs.columns, "n_removed_words", "removed_spans"]
    actual = records(result_df)
    expected = [row[:2] for row in rows if row[0]] + [(None, "é  ü")]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert all(row["row"] == "own row" and row["a.b"] == "own a.b" for row in actual)
    [changed] = [row for row in actual if row["removed_spans"]]
    assert changed["removed_spans"] == [{"start": 2, "end": 2 + len(text(passage))}]
    assert (changed["n_words"], changed["n_removed_words"]) == (62, 60)
    assert deduplicate_texts(spark, []) == []


def test_keeps_one_copy_of_passage_across_texts_with_same_id(spark):
    docs = documents(
        spark,
        [(1, text(generate_words(seed, 10), generate_words(0, 60))) for seed in (1, 2)],
    )
    removed_counts = [
        row["n_removed_words"] for row in records(remove_duplicate_passages(docs))
    ]
    assert sorted(removed_counts) == [0, 60]


def test_unrelated_duplicate_ids_do_not_affect_deduplication(spark):
    passage = generate_words(0, 160)
    rows = [
        (1, text(passage)),
        (2, text(generate_words(1, 60), replace_words(passage, 80))),
    ]
    baseline, with_duplicate_ids = (
        collect_as_dict(
            remove_duplicate_passages(documents(spark, rows + extra_rows)),
            "doc_id",
            "n_removed_words",
        )
        for extra_rows in ([], [(3, "one"), (3, "other")])
    )
    assert baseline == {1: 0, 2: 160}
    assert with_duplicate_ids == baseline | {3: 0}


def test_plan_removes_all_exact_duplicates_and_only_high_overlap_spans(
    spark, sample_dir
):
    texts = collect_as_dict(
        plans.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    spans = collect_as_dict(
        plans.deduplicate_passages(spark, sample_dir), "doc_id", "removed_spans"
    )
    seen_passages, seen_shingles = set(), set()
    for doc_id, content in sorted(texts.items()):
        words, removed = words_of(content), set()
        for span in spans[doc_id]:
            start, end = (
                len(words_of(content[: span[bound]])) for bound in ("start", "end")
            )
            removed |= set(range(start, end))
            assert (
                np.mean(
                    [
                        ngram in seen_shingles
                        for ngram in get_ngrams(words[start:end], 5)
                    ]
                )
                >= 0.8
            )
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(words, 50))
            if ngram in seen_passages
        ]
        assert all(pos in removed and pos + 49 in removed for pos in duplicate_starts)
        seen_passages.update(get_ngrams(words, 50))
        seen_shingles.update(get_ngrams(words, 5))
    assert any(spans.values())
