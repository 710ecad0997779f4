"""Match each passage in a group of windows to a similar passage in an earlier document, if any.

The search is exact and prunes only impossible matches: passages that share too few tokens with
earlier documents, and windows missing too many of a passage's rarest tokens (prefix filtering).
"""

from __future__ import annotations

import numpy as np

from footfall.llm import arrays

_PASSAGE_BATCH_SIZE = 1 << 10
_PAIR_BATCH_SIZE = 1 << 12
_FLOAT_TOLERANCE = 1e-9


class SimilarPassageSearch:
    """Inverted index over windows of 32-bit `tokens`, sorted by `groups` and `documents` ids.

    A passage is `width` consecutive tokens in one window, identified by its start position.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        groups: np.ndarray,
        documents: np.ndarray,
        width: int,
        similarity: float,
    ):
        self._offsets = offsets
        self._width = width
        self._similarity = similarity
        windows = arrays.counts_to_parent_indices(np.diff(offsets))
        keys = groups[windows] << 32 | tokens
        order = np.argsort(keys, stable=True)
        is_new_term = arrays.is_run_start(keys[order])
        sorted_windows = windows[order]
        is_new_window = is_new_term | arrays.is_run_start(sorted_windows)
        is_new_document = is_new_term | arrays.is_run_start(documents[sorted_windows])

        def restore_order(values: np.ndarray) -> np.ndarray:
            restored = np.empty(len(order), np.int32)
            restored[order] = values
            return restored

        # A term is a (group, token) pair. `_holders` stores its postings (windows), earliest first.
        terms = np.cumsum(is_new_term)
        posting_ids = np.cumsum(is_new_window) - 1
        self._terms = restore_order(terms)
        self._occurrences = terms << 32 | order
        self._holders = sorted_windows[is_new_window]
        self._heads = restore_order(np.maximum.accumulate(posting_ids * is_new_term))
        self._earlier = (
            restore_order(np.maximum.accumulate(posting_ids * is_new_document))
            - self._heads
        )
        # Distance to the token's previous occurrence in its window, capped at the passage width.
        gaps = np.where(is_new_window, width, np.diff(order, prepend=0))
        self._gaps = restore_order(np.minimum(gaps, width))

        self._sizes = _count_distinct_tokens(np.ones(len(tokens), bool), self._gaps)
        starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
        min_sizes = np.full(groups[-1] + 1, width)
        np.minimum.at(min_sizes, groups[windows[starts]], self._sizes[starts])
        combined_sizes = self._sizes + min_sizes[groups[windows]]
        union = np.maximum(self._sizes, combined_sizes / (1 + similarity))
        self._needed = np.ceil(similarity * union - _FLOAT_TOLERANCE).astype(np.int32)

    def partners(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query passages that have a match, and one match for each.

        A match meets the similarity threshold and contains the query's first and last tokens.
        """
        is_shared = self._earlier > 0
        is_candidate = (
            _count_distinct_tokens(is_shared, self._gaps)[queries]
            >= self._needed[queries]
        )
        queries = queries[
            is_candidate & is_shared[queries] & is_shared[queries + self._width - 1]
        ]
        batches = np.array_split(queries, len(queries) // _PASSAGE_BATCH_SIZE + 1)
        matches = np.concatenate([self._search(batch) for batch in batches])
        return queries[matches >= 0], matches[matches >= 0]

    def _search(self, passages: np.ndarray) -> np.ndarray:
        """Probe the rarest tokens' postings, earliest first, until one matches or none remain."""
        indices = np.arange(self._width)
        positions = passages[:, None] + indices
        is_repeat = self._gaps[positions] <= indices
        frequencies = np.where(is_repeat, len(self._gaps), self._earlier[positions])
        by_rarity = passages[:, None] + np.argsort(frequencies, axis=1, stable=True)
        max_missing = self._sizes[passages] - self._needed[passages]
        query_ids, ranks = np.nonzero(indices <= max_missing[:, None])
        probes = by_rarity[query_ids, ranks]
        matches = np.full(len(passages), -1)
        cursor = 0
        while (
            is_active := (matches[query_ids] < 0) & (self._earlier[probes] > cursor)
        ).any():
            query_ids = query_ids[is_active]
            probes = probes[is_active]
            step = min(cursor, _PAIR_BATCH_SIZE // len(probes)) + 1
            counts = np.minimum(self._earlier[probes] - cursor, step)
            windows = self._holders[
                arrays.concat_ranges(self._heads[probes] + cursor, counts)
            ]
            pairs = np.sort(np.repeat(query_ids, counts) << 32 | windows)
            pair_query_ids, windows = np.divmod(
                pairs[arrays.is_run_start(pairs)], 1 << 32
            )
            hits, match_positions = self._similar(passages[pair_query_ids], windows)
            is_first = arrays.is_run_start(pair_query_ids[hits])
            matches[pair_query_ids[hits[is_first]]] = match_positions[is_first]
            cursor += step
        return matches

    def _similar(
        self, passages: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair index and position of every match for each (passage, window) pair."""
        starts = self._offsets[windows]
        lengths = self._offsets[windows + 1] - starts
        positions = arrays.concat_ranges(starts, lengths)
        pairs = arrays.counts_to_parent_indices(lengths)
        terms = self._terms[positions]
        gaps = self._gaps[positions]
        queries = passages[pairs]
        keys = terms.astype(np.int64) << 32 | queries
        distances = (
            self._occurrences.take(self._occurrences.searchsorted(keys), mode="clip")
            - keys
        )
        intersection = _count_distinct_tokens(
            (distances >= 0) & (distances < self._width), gaps
        )

        is_candidate = positions + self._width <= (starts + lengths)[pairs]
        for boundary in (0, self._width - 1):
            is_candidate &= (
                _count_distinct_tokens(terms == self._terms[queries + boundary], gaps)
                > 0
            )
        idx = np.flatnonzero(is_candidate)
        union = (
            self._sizes[queries[idx]] + self._sizes[positions[idx]] - intersection[idx]
        )
        idx = idx[intersection[idx] / union >= self._similarity]
        return pairs[idx], positions[idx]


def _count_distinct_tokens(mask: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Count the distinct tokens selected by `mask` in the passage starting at each position."""
    positions = np.flatnonzero(mask)
    start_counts = np.bincount(
        np.maximum(positions - gaps[positions] + 1, 0), minlength=len(mask)
    )
    return np.cumsum(start_counts) - arrays.counts_to_offsets(mask)[:-1]
