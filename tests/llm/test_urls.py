"""Tests for URL classification. All URLs are synthetic."""

import math
from collections import Counter
from itertools import permutations

import pytest

from footfall.llm import plans
from footfall.llm.urls import count_words, classify_urls, segment_words
from tests.llm.support import collect_as_dict, records, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
SPAM_WORDS = "free casino bonus lucky jackpot".split()
BENIGN_WORDS = "city library garden science recipes".split()


@pytest.fixture
def word_counts(spark):
    words = [*SPAM_WORDS, *BENIGN_WORDS, "test", "news", "play"]
    return table(spark, "word string, count bigint", [(word, 500) for word in words])


def test_segmentation_prefers_most_likely_words_over_longest_match():
    log_probs = {
        "experts": -5,
        "expert": -4,
        "exchange": -4,
        "sex": -5,
        "change": -4,
        "expertsex": -6,
    }
    assert segment_words("expertsexchange", log_probs, -12) == ["experts", "exchange"]
    assert segment_words("qzxchangeqq", log_probs, -6) == ["qzx", "change", "qq"]
    assert segment_words("", log_probs, -12) == []


def test_word_counts_exclude_markup_and_urls(spark):
    html = "<script>var x</script><p class='y'>Free, free bonus. See freebonus.test/a-b</p>"
    counts_df = count_words(table(spark, "text string", [(html,), (None,)]))
    assert collect_as_dict(counts_df, "word", "count") == {
        "free": 2,
        "bonus": 1,
        "see": 1,
    }


def test_applies_longest_matching_rule_and_classifies_edge_case_rows(
    spark, word_counts
):
    cases = [
        (
            "HTTP://M.Example.ORG/en/12?x#y",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("x://Ä.com/de/a://b", "Ä.com", "/de/a://b", "com/de/", "block"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            f"http://{'a' * 9000}.com/fr/\n",
            f"{'a' * 9000}.com",
            "/fr/\n",
            "com/fr/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")],
    ]
    pages = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [(None, case[0]) for case in cases])
    )
    classified_df = classify_urls(pages, word_counts, plans.URL_RULES)
    actual = classified_df.select("host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, actual)) == Counter(case[1:] for case in cases)
    assert records(classify_urls(pages.limit(0), word_counts.limit(0))) == []


def test_classifies_unseen_hosts_by_their_tokens(strained, word_counts):
    labelled = [
        ([*pair, "test", path], words is SPAM_WORDS)
        for words, path in [(SPAM_WORDS, "play"), (BENIGN_WORDS, "news")]
        for pair in permutations(words, 2)
    ]
    training = labelled[::2] + labelled[-1:]
    held_out = labelled[1:-1:2]
    format_url = "http://{}{}.{}/{}".format
    examples = [(format_url(*tokens), blocked) for tokens, blocked in training] + [
        ("http://x.test", None)
    ]
    pages = table(
        strained, PAGE_SCHEMA, enumerate(format_url(*tokens) for tokens, _ in held_out)
    )
    examples = table(strained, "url string, blocked boolean", examples)
    classified_df = classify_urls(pages, word_counts, examples=examples)

    def compute_joint_log_likelihood(tokens, label):
        class_tokens = [
            token
            for train_tokens, blocked in training
            if blocked == label
            for token in train_tokens
        ]
        likelihoods = (
            (class_tokens.count(token) + 0.1) / (len(class_tokens) + 0.1 * 13)
            for token in tokens
        )
        return math.log(len(class_tokens)) + sum(map(math.log, likelihoods))

    rows = sorted(records(classified_df), key=lambda row: row["page_id"])
    for row, (tokens, blocked) in zip(rows, held_out, strict=True):
        assert row["tokens"] == tokens and (row["verdict"] == "block") == blocked
        assert row["log_odds"] == pytest.approx(
            compute_joint_log_likelihood(tokens, True)
            - compute_joint_log_likelihood(tokens, False)
        )


def test_plan_blocks_spam_hosts_with_no_matching_rule(spark, sample_dir):
    unmatched_rows = [
        row
        for row in records(plans.classify_page_urls(spark, sample_dir))
        if not row["rule"]
    ]
    spam_keywords = ("casino", "bets", "pills", "adult", "spam", "ads-")
    assert {row["verdict"] for row in unmatched_rows} == {"allow", "block"}
    for row in unmatched_rows:
        assert (row["verdict"] == "block") == any(
            word in row["host"] for word in spam_keywords
        )
