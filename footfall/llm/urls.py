"""URL filtering with allow/block rules, falling back to a token-based classifier.

Hostnames concatenate words, so they are segmented with the Viterbi algorithm under a unigram model
of the corpus. Multinomial naive Bayes then scores the host and path tokens. Vocabularies are kept
as DataFrames and applied with joins, once per distinct host and (host, path) pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.frames import attach, text_or_empty
from footfall.workspace import pin

# Hostname keywords that indicate gambling, adult content, drug sales, spam or tracking.
SEED_WORDS = tuple(
    "casino casinos poker roulette jackpot slots betting bets gambling porn xxx adult escort "
    "escorts viagra pills steroids warez keygen spam malware phishing ads adserver".split()
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A run of letters, up to the maximum length of a DNS label.
_NAME_PATTERN = r"\p{L}{1,63}"
_MAX_WORD_LENGTH = 24
# A word in prose. Excludes parts of URLs and emails, or every hostname would count as a word.
_PLAIN_WORD_PATTERN = (
    rf"(?<![\p{{L}}./@-])\p{{L}}{{1,{_MAX_WORD_LENGTH}}}+(?![./@-]?\p{{L}})"
)
_NON_TEXT_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"
# Minimum probability of a known word, even if it is missing from the corpus.
_KNOWN_WORD_SHARE = 1e-4
# Approximate alphabet size, used for the per-letter penalty on out-of-vocabulary (OOV) words.
_ALPHABET_SIZE = 26
_SEGMENTED_HOST_SCHEMA = pa.schema(
    {"host": pa.string(), "host_words": pa.list_(pa.string())}
)


class UrlRule(NamedTuple):
    """An allow/block rule matching `host` and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: str) -> Column:
    """Extract the host, from the first `://` to the next `/`, `?` or `#`, lowercasing ASCII only."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), _URL_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: str) -> Column:
    """Extract the path, from the end of the host to the next `?` or `#`."""
    return F.regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Build the unigram model: the `count` of each lowercased `word`, after stripping markup."""
    plain_text = F.regexp_replace(text_or_empty(column), _NON_TEXT_PATTERN, " ")
    word = F.explode(
        F.regexp_extract_all(plain_text, F.lit(_PLAIN_WORD_PATTERN), 0)
    ).alias("word")
    return texts.select(word).groupBy(F.lower("word").alias("word")).count()


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    examples: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
    smoothing: float = 0.1,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `tokens` and `log_odds` per row.

    The longest matching rule takes precedence; ties go to the longer host, then to `block`. If no
    rule matches, a URL is blocked when `log_odds` is positive. The classifier is trained on all
    distinct `examples` (`url`, `blocked`; null labels are skipped). Without examples, it is trained
    on the input URLs, labelling those with one of `seed_words` in their host as blocked.

    A null URL, or one without `://`, has an empty host and path and is scored by the prior alone.
    If no example is blocked, `log_odds` is negative infinity. Duplicate rows get the same verdict
    and count once in training. Other columns are ignored.
    """
    url_parts = [extract_host("url").alias("host"), extract_path("url").alias("path")]
    url_keys = ["host", "path"]
    parsed_df = pages.select("page_id", *url_parts)
    urls_df = parsed_df.select(*url_keys)
    if examples is not None:
        urls_df = urls_df.union(examples.select(*url_parts))
    tokenised_df = pin(_with_tokens(urls_df, word_counts, seed_words))
    if examples is None:
        seeds = F.lit(list(seed_words)).cast("array<string>")
        labelled_df = tokenised_df.withColumn(
            "blocked", F.arrays_overlap("host_words", seeds)
        )
    else:
        labelled_df = tokenised_df.join(
            examples.select(*url_parts, "blocked").dropna().distinct(), url_keys
        )

    prior, weights_df = _fit_naive_bayes(labelled_df, smoothing)
    tokens_df = tokenised_df.select(*url_keys, F.explode("tokens").alias("token"))
    weighted_tokens_df = attach(tokens_df, weights_df, ["token"])
    weight_sums_df = weighted_tokens_df.groupBy(*url_keys).agg(
        F.sum("weight").alias("sum")
    )
    log_odds = (prior + F.coalesce("sum", F.lit(0.0))).alias("log_odds")
    scored_df = tokenised_df.join(weight_sums_df, url_keys, "left").select(
        *url_keys, "tokens", log_odds
    )

    matched_rule = _longest_matching_rule(rules)
    prediction = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    decision_columns = [
        matched_rule.rule.alias("rule"),
        F.coalesce(matched_rule.verdict, prediction).alias("verdict"),
    ]
    scored_pages_df = attach(parsed_df, scored_df, url_keys)
    return scored_pages_df.select(
        *parsed_df.columns, *decision_columns, "tokens", "log_odds"
    )


def segment_words(
    name: str, log_probabilities: Mapping[str, float], oov_log_prob: float
) -> list[str]:
    """Split `name` into its most likely words. OOV words score `oov_log_prob` minus a length penalty."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        scores = (
            best[start][0]
            + log_probabilities.get(
                name[start:end], oov_log_prob - (end - start) * math.log(_ALPHABET_SIZE)
            )
            for start in range(end)
        )
        best.append(max(zip(scores, range(end, 0, -1))))
    words, end = [], len(name)
    while end:
        words.append(name[end - best[end][1] : end])
        end -= best[end][1]
    return words[::-1]


def _with_tokens(
    urls_df: DataFrame, word_counts: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Deduplicate URLs and add `host_words` and `tokens` (the host words plus the path words)."""
    hosts_df = _segment_hosts(
        urls_df.select("host").distinct(), word_counts, known_words
    )
    tokens = F.concat("host_words", _extract_names(F.lower("path")))
    return attach(urls_df.distinct(), hosts_df, ["host"]).withColumn("tokens", tokens)


def _extract_names(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_NAME_PATTERN), 0)


def _substrings(name: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(name))
    lengths = F.sequence(F.lit(1), F.lit(_MAX_WORD_LENGTH))
    nested = F.transform(
        starts,
        lambda start: F.transform(lengths, lambda n: F.substring(name, start, n)),
    )
    return F.flatten(nested)


def _segment_hosts(
    hosts_df: DataFrame, word_counts: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Segment each `host` into `host_words`, joining in only the counts of its own substrings."""
    word_counts = pin(word_counts)
    total = word_counts.agg(F.sum("count")).first()[0] or 1
    min_log_probs = dict.fromkeys(known_words, math.log(_KNOWN_WORD_SHARE))
    oov_log_prob = min(-math.log(total), math.log(_KNOWN_WORD_SHARE))

    def segment_host(names: list[str], counts: list[tuple[str, int]]) -> list[str]:
        log_probs = {
            w: max(math.log(n / total), min_log_probs.get(w, -math.inf))
            for w, n in counts
        }
        return [
            word
            for name in names
            for word in segment_words(name, min_log_probs | log_probs, oov_log_prob)
        ]

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(
                map(
                    segment_host,
                    batch["names"].to_pylist(),
                    batch["counts"].to_pylist(),
                )
            )
            yield pa.record_batch([batch["host"], words], _SEGMENTED_HOST_SCHEMA)

    substrings = F.array_distinct(
        F.flatten(F.transform(_extract_names("host"), _substrings))
    )
    candidates_df = hosts_df.withColumn("word", F.explode_outer(substrings))
    candidate_counts_df = attach(candidates_df, word_counts, ["word"], "left")
    entry = F.when(F.col("count") > 0, F.struct("word", "count"))
    host_vocab_df = candidate_counts_df.groupBy("host").agg(
        F.map_from_entries(F.collect_list(entry)).alias("counts")
    )
    segmenter_input_df = host_vocab_df.withColumn("names", _extract_names("host"))
    return segmenter_input_df.mapInArrow(
        segment_batches, from_arrow_schema(_SEGMENTED_HOST_SCHEMA)
    )


def _fit_naive_bayes(
    labelled_df: DataFrame, smoothing: float
) -> tuple[float, DataFrame]:
    """Return the prior log odds of `blocked` and the log-likelihood ratio (`weight`) per `token`."""
    class_counts = [
        F.count_if("blocked").alias("bad"),
        F.count_if(~F.col("blocked")).alias("good"),
    ]
    num_blocked_urls, num_allowed_urls = labelled_df.agg(*class_counts).first()
    tokens_df = labelled_df.select("blocked", F.explode("tokens").alias("token"))
    counts_df = pin(tokens_df.groupBy("token").agg(*class_counts))
    num_blocked_tokens, num_allowed_tokens, vocab_size = (
        counts_df.agg(F.sum("bad"), F.sum("good"), F.count("*")).fillna(0).first()
    )

    def log_likelihood(column: str, total: int) -> Column:
        return F.log((F.col(column) + smoothing) / (total + smoothing * vocab_size))

    weight = log_likelihood("bad", num_blocked_tokens) - log_likelihood(
        "good", num_allowed_tokens
    )
    single_class_prior = math.inf if num_blocked_urls else -math.inf
    prior = (
        math.log(num_blocked_urls / num_allowed_urls)
        if num_blocked_urls and num_allowed_urls
        else single_class_prior
    )
    return prior, counts_df.select("token", weight.alias("weight"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_fields = [
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        ]
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*rule_fields)
        )

    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )
