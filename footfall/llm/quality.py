"""Text quality filters with adaptive thresholds per language and source.

Each document is summarised by a few ratio signals. Their distributions are stored as quantile
sketches with logarithmic bins (Masson et al., "DDSketch", 2019), which merge by summing counts and
are therefore independent of row order. A document is rejected when a signal falls far outside the
quartiles of its peer group. Unlike a fixed percentile cutoff, this drops nothing from a group in
which every document is clean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import attach, text_or_empty
from footfall.workspace import pin

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echoes",
)
PEER_GROUP_COLUMNS = ["lang", "source"]

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
# Adjacent bins differ by this factor; values below the minimum are clamped into the lowest bin.
_BIN_RATIO = 1.02
_MIN_BIN_VALUE = 1e-4


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns. `least_spread` is a floor on its interquartile range (IQR)."""

    name: str
    part: str
    whole: str
    least_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, has_lower_limit=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.04),
    QualitySignal("capital_share", "n_capitals", "word_chars", 0.08),
    QualitySignal("repeated_line_share", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("echo_share", "n_echoes", "n_words", 0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """Fixed base rules (`least_words`, `most_repeat_percent`) and adaptive threshold settings.

    Each threshold lies `spreads` IQRs beyond its quartile. A language and source group with fewer
    than `least_peers` documents falls back to its language's merged sketch, then to the global one.
    """

    least_words: int = 20
    most_repeat_percent: int = 30
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    spreads: float = 4.0
    least_peers: int = 50

    def base_failed(self) -> Column:
        word_count = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.most_repeat_percent * word_count
        )
        return (word_count < self.least_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and the `outlying` signals per row.

    Null text is treated as empty and fails the base rules. A null `lang` or `source` forms its own
    group. Rows are evaluated individually, regardless of `doc_id`; each duplicate counts towards
    the sketches. A value equal to a threshold passes. Other columns are ignored.
    """
    counts_df = pin(_with_text_counts(docs, "doc_id"))
    evaluated_df = _apply_quality_rules(
        counts_df,
        fit_thresholds(_build_signal_histograms(counts_df, rules), rules),
        rules,
    )
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outlying"
    )


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns.

    Text counts are computed twice, to fit and then to apply the thresholds, so the text is never
    persisted. `sketches` may be the union of `build_quality_sketches` over several batches,
    including this one.
    """
    thresholds_df = fit_thresholds(
        build_quality_sketches(docs, rules) if sketches is None else sketches, rules
    )
    evaluated_df = _apply_quality_rules(
        _with_text_counts(docs, F.struct("*").alias("row")), thresholds_df, rules
    )
    return evaluated_df.filter("kept").select("row.*")


def build_quality_sketches(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Count the `texts` that pass the base rules, by `lang`, `source`, `signal` and `bin`."""
    return _build_signal_histograms(_with_text_counts(docs), rules)


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit `limits` per `lang` and `source`: a map from signal to `low` and `high` thresholds."""
    # Rollup levels: 0 is global, 1 is per language, and 2 is per language and source.
    group_keys = ["level", *PEER_GROUP_COLUMNS]
    level = F.col("level")
    rollup_columns = {
        name: F.when(level > index, F.col(name))
        for index, name in enumerate(PEER_GROUP_COLUMNS)
    }
    exploded_df = sketches.withColumn("level", F.explode(F.lit([0, 1, 2]))).withColumns(
        rollup_columns
    )
    merged_df = exploded_df.groupBy(*group_keys, "signal", "bin").agg(
        F.sum("texts").alias("texts")
    )
    thresholds_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", _outlier_thresholds(rules)))
    )
    has_enough_docs = (level == 0) | (F.max("total") >= rules.least_peers)
    quartiles_df = _compute_quartiles(
        merged_df.repartition(*group_keys), [*group_keys, "signal"]
    )
    fitted_df = pin(
        quartiles_df.groupBy(*group_keys).agg(
            F.when(has_enough_docs, thresholds_by_signal).alias("limits")
        )
    )

    thresholds_df = fitted_df.filter(level == 2)
    for fallback_level in (1, 0):
        join_keys = group_keys[: fallback_level + 1]
        fallback_df = fitted_df.filter(level == fallback_level).select(
            *join_keys, F.col("limits").alias("fallback")
        )
        thresholds_df = attach(
            thresholds_df.withColumn("level", level - 1), fallback_df, join_keys
        )
        thresholds_df = thresholds_df.withColumn(
            "limits", F.coalesce("limits", "fallback")
        ).drop("fallback")
    return pin(thresholds_df.drop("level"))


def _compute_quartiles(histograms_df: DataFrame, group_keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*group_keys)
    total = F.sum("texts").over(window)
    running_total = F.sum("texts").over(window.orderBy("bin"))
    grouped_cdf = histograms_df.withColumns(
        {"total": total, "share": running_total / total}
    ).groupBy(*group_keys, "total")

    def quantile(probability: float) -> Column:
        return F.pow(
            _BIN_RATIO, F.min(F.when(F.col("share") >= probability, F.col("bin")))
        )

    return grouped_cdf.agg(quantile(0.25).alias("lower"), quantile(0.75).alias("upper"))


def _outlier_thresholds(rules: QualityRules) -> Column:
    q1, q3 = F.col("lower"), F.col("upper")
    min_iqr_by_signal = F.create_map(
        *(F.lit(x) for s in rules.signals for x in (s.name, s.least_spread))
    )
    margin = rules.spreads * F.greatest(q3 - q1, min_iqr_by_signal[F.col("signal")])
    return F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))


def _build_signal_histograms(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    def assign_bin(signal: QualitySignal) -> Column:
        exponent = F.log(F.greatest(signal.value(), F.lit(_MIN_BIN_VALUE))) / math.log(
            _BIN_RATIO
        )
        bin_index = F.rint(exponent).cast("int")
        return F.struct(F.lit(signal.name).alias("signal"), bin_index.alias("bin"))

    bins = F.inline(F.array(*map(assign_bin, rules.signals)))
    binned_df = counts_df.filter(~rules.base_failed()).select(*PEER_GROUP_COLUMNS, bins)
    return binned_df.groupBy(*binned_df.columns).agg(F.count("*").alias("texts"))


def _apply_quality_rules(
    counts_df: DataFrame, thresholds_df: DataFrame, rules: QualityRules
) -> DataFrame:
    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("limits")[signal.name]
        is_too_low = F.lit(signal.has_lower_limit) & (signal.value() < bounds.low)
        return F.when(is_too_low | (signal.value() > bounds.high), signal.name)

    return (
        attach(counts_df, thresholds_df, PEER_GROUP_COLUMNS, "left")
        .withColumn("base_failed", rules.base_failed())
        .withColumn(
            "outlying", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outlying") == 0))
    )


def _with_text_counts(docs: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def text_counts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = arrays.chunks([pa.record_batch({"text": texts})], "text")
            yield pa.concat_arrays(
                [_compute_text_counts(chunk["text"]) for chunk in chunks]
            )

    group_columns = [F.col(name).cast("string") for name in PEER_GROUP_COLUMNS]
    # Mark the UDF as nondeterministic so a downstream filter does not evaluate it a second time.
    counts_column = text_counts_udf.asNondeterministic()(text_or_empty()).alias(
        "counts"
    )
    return (
        docs.select(*passthrough_columns, *group_columns, counts_column)
        .select("*", "counts.*")
        .drop("counts")
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.find_words(data, offsets)

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(arrays.count_before(mask, offsets))

    word_bytes = np.diff(
        arrays.counts_to_offsets(words.ends - words.starts)[words.offsets]
    )
    word_hashes = arrays.hash_byte_ranges(data, words.starts, words.ends)
    # `n_echoes` counts words that are identical to the preceding word.
    is_consecutive_repeat = ~arrays.is_run_start(
        word_hashes, arrays.counts_to_parent_indices(np.diff(words.offsets))
    )
    line_counts, distinct_line_counts = _count_lines(data, offsets, words)
    counts = [
        np.diff(words.offsets),
        word_bytes - count_per_doc((data & 0xC0) == 0x80),
        count_per_doc(np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])),
        line_counts - distinct_line_counts,
        _count_repeat_words(word_hashes, words),
        line_counts,
        count_per_doc((data >= ord("A")) & (data <= ord("Z"))),
        np.diff(arrays.count_before(is_consecutive_repeat, words.offsets)),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _count_lines(
    data: np.ndarray, offsets: np.ndarray, words: arrays.WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return total and distinct line counts per document, ignoring lines with no words."""
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([offsets[1:], newlines]))
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    hashes = arrays.hash_byte_ranges(data, starts, ends) + doc_indices.view(np.uint64)
    first_indices = np.unique(hashes, return_index=True)[1]
    num_docs = len(offsets) - 1
    return np.bincount(doc_indices, minlength=num_docs), np.bincount(
        doc_indices[first_indices], minlength=num_docs
    )


def _count_repeat_words(word_hashes: np.ndarray, words: arrays.WordSpans) -> np.ndarray:
    """Count the words in each document that are covered by an n-gram repeated within it."""
    ngram_hashes, offsets = arrays.hash_shingles(
        word_hashes, words.offsets, _REPEAT_WINDOW
    )
    doc_indices = arrays.counts_to_parent_indices(np.diff(offsets))
    duplicate_indices = np.flatnonzero(
        arrays.is_duplicated(ngram_hashes + doc_indices.view(np.uint64))
    )
    doc_indices, starts, ends = arrays.merge_spans(
        doc_indices[duplicate_indices],
        duplicate_indices,
        duplicate_indices + _REPEAT_WINDOW,
    )
    return np.bincount(doc_indices, ends - starts, len(offsets) - 1).astype(np.int64)
