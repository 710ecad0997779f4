from collections import Counter

import numpy as np

from footfall.llm import plans
from footfall.llm.quality import (
    COUNT_COLUMNS,
    filter_quality,
    fit_thresholds,
    evaluate_quality,
    build_quality_sketches,
)
from tests.llm.support import (
    collect_as_dict,
    documents,
    generate_words,
    records,
    get_ngrams,
    text,
    with_conflicting_columns,
    words_of,
)


def compute_quality_brute_force(content):
    words = words_of(content)
    lines = [line for line in (content or "").split("\n") if words_of(line)]
    ngrams = get_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in content or "")
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def get_base_metrics(row):
    return tuple(row[name] for name in (*COUNT_COLUMNS[:5], "base_failed"))


def make_symbol_heavy_text(seed):
    return text(f"#{word}" for word in generate_words(seed, 40))


def test_handles_edge_case_rows(spark):
    repeated_phrase = generate_words(0, 15)
    texts = [None, "", " \n\t", "a\na\n \n \na\r\n\na", "x\u00a0y\x0bz\x1c 😀 <|>"]
    texts += ["go " * 9, "go " * 8]
    texts += [
        text(generate_words(1, 19)),
        text(generate_words(1, 20)),
        text(generate_words(2, 200_000), repeated_phrase, repeated_phrase),
    ]
    texts += [
        text(repeated_phrase, generate_words(3, size), repeated_phrase)
        for size in (69, 70)
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (8, texts[8])]
    docs = with_conflicting_columns(documents(spark, rows))
    evaluated = records(evaluate_quality(docs))
    actual = Counter((row["doc_id"], *get_base_metrics(row)) for row in evaluated)
    assert actual == Counter(
        (doc_id, *compute_quality_brute_force(content)) for doc_id, content in rows
    )
    assert all(row["kept"] != row["base_failed"] for row in evaluated)
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(filtered_df)) == Counter(
        [8, 8, 9, 11, None]
    )
    assert records(evaluate_quality(documents(spark, []))) == []


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(strained):
    rows = [(n, text(generate_words(n, 40)), "en", "books") for n in range(300)]
    rows += [(n, make_symbol_heavy_text(n), "en", None) for n in range(300, 360)]
    rows += [(n, make_symbol_heavy_text(n), "code", "manuals") for n in range(360, 420)]
    rows += [
        (-1, make_symbol_heavy_text(1), "en", "books"),
        (-2, make_symbol_heavy_text(2), "en", "rare"),
    ]
    rows += [
        (-3, text(generate_words(3, 40)).upper(), "en", "books"),
        (-4, make_symbol_heavy_text(4), "code", "rare"),
    ]
    rows += [(-5, text(sorted(generate_words(5, 10) * 4)), "en", "books")]
    evaluated = records(evaluate_quality(documents(strained, rows)))
    assert {row["doc_id"]: row["outlying"] for row in evaluated if not row["kept"]} == {
        -1: ["symbols_per_word"],
        -2: ["symbols_per_word"],
        -3: ["capital_share"],
        -5: ["echo_share"],
    }


def test_merged_batch_sketches_give_same_thresholds_as_full_dataset(spark, sample_dir):
    docs = plans.read_corpus_table(spark, sample_dir, "documents")
    first, second = (
        build_quality_sketches(docs.filter(f"doc_id {op} 300")) for op in ("<", ">=")
    )
    merged_thresholds, full_thresholds = (
        {
            (row["lang"], row["source"]): dict(row["limits"])
            for row in records(fit_thresholds(sketches))
        }
        for sketches in (first.union(second), build_quality_sketches(docs))
    )
    assert merged_thresholds == full_thresholds


def test_plan_matches_brute_force_metrics_and_quality_labels(spark, sample_dir):
    texts = collect_as_dict(
        plans.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    labels = collect_as_dict(
        plans.read_corpus_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    evaluated = records(plans.evaluate_document_quality(spark, sample_dir))
    assert {row["doc_id"]: get_base_metrics(row) for row in evaluated} == {
        doc_id: compute_quality_brute_force(content)
        for doc_id, content in texts.items()
    }
    labelled_candidates = [
        row for row in evaluated if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] for row in labelled_candidates if labels[row["doc_id"]]])
        > 0.98
    )
    assert (
        np.mean(
            [row["kept"] for row in labelled_candidates if not labels[row["doc_id"]]]
        )
        < 0.2
    )
