"""Prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

A trigger is a text window selected by a rolling hash. A phrase runs from one trigger to the end
of the next. No phrase suffix longer than a trigger is a proper prefix of another, so text suffixes
can be sorted by their phrase suffixes, with ties broken by the phrases that follow. The suffix
array of the dictionary gives the primary order, and that of the parse gives the secondary order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm import arrays

_GRAM_BYTES = 8
_COMPARE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class PhraseParser:
    """Parser that guarantees a full trigger after the first byte of any `length`-byte string.

    A window is a trigger if the minimum rolling hash among its 8-byte grams is at either end (a
    closed syncmer; Edgar, 2021). As in standard prefix-free parsing, this depends only on the
    window, but it also keeps triggers at most `gap` bytes apart, so no phrase exceeds `length`.
    """

    length: int

    def __post_init__(self):
        if not _GRAM_BYTES + 2 <= self.length < 1 << 16:
            raise ValueError("the length of a repeat must be from 10 to 65,535 bytes")

    @property
    def gap(self) -> int:
        return (self.length - _GRAM_BYTES) // 2

    @property
    def window(self) -> int:
        return self.gap + _GRAM_BYTES

    def triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigger's text index and position in `data`, except at the start of a text."""
        num_windows = max(len(data) - self.window + 1, 0)
        hashes = ((arrays.sliding_uint64(data) * arrays.GOLDEN_RATIO_64) >> 32).astype(
            np.uint32
        )
        rolling_min, width = hashes, 1
        while width < self.gap:
            step = min(width, self.gap - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        first = hashes[:num_windows]
        last = hashes[self.gap : self.gap + num_windows]
        rolling_min = rolling_min[:num_windows]
        positions = np.flatnonzero((first == rolling_min) | (last < rolling_min))
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = (positions > offsets[text_indices]) & (
            positions + self.window <= offsets[text_indices + 1]
        )
        return text_indices[in_bounds], positions[in_bounds]

    def sorted_suffixes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of at least `length` bytes that start before a text's first trigger.

        Returns their positions in lexicographic order, and a mask of those that share a
        `length`-byte prefix with the previous suffix. Every text must have at least `length` bytes.
        """
        starts = np.sort(
            np.concatenate([offsets[:-1], self.triggers(data, offsets)[1]])
        )
        first_phrases = np.searchsorted(starts, offsets[:-1])
        limits = np.repeat(
            np.append(first_phrases[1:], len(starts)),
            np.diff(first_phrases, append=len(starts)),
        )
        is_last = np.arange(len(starts)) + 1 == limits
        ends = np.append(starts[1:], len(data)) + np.where(is_last, 0, self.window)
        windows = sliding_window_view(
            np.pad(data, (0, self.length + 2)), self.length + 2
        )
        parse = _rank_strings(windows, starts, ends)
        next_suffix_ranks = _rank_parse_suffixes(parse, limits)[first_phrases + 1]

        # Sort the suffixes of each distinct phrase only once, however often it occurs.
        _, unique_indices, entry_ids = np.unique(
            parse[first_phrases], return_index=True, return_inverse=True
        )
        gaps = starts[first_phrases + 1] - starts[first_phrases]
        entry_starts = arrays.concat_ranges(
            offsets[unique_indices], gaps[unique_indices]
        )
        entry_ends = np.repeat(
            ends[first_phrases[unique_indices]], gaps[unique_indices]
        )
        dictionary_ranks = _rank_strings(windows, entry_starts, entry_ends)

        counts = np.minimum(gaps, np.diff(offsets) - self.length + 1)
        primary_ranks = dictionary_ranks[
            arrays.concat_ranges(
                arrays.counts_to_offsets(gaps[unique_indices])[entry_ids], counts
            )
        ]
        secondary_ranks = np.repeat(next_suffix_ranks, counts)
        order = np.argsort(primary_ranks * (len(starts) + 1) + secondary_ranks)
        positions = arrays.concat_ranges(offsets[:-1], counts)[order]

        matches_previous = ~arrays.is_run_start(primary_ranks[order])
        candidates = np.flatnonzero(
            matches_previous & arrays.is_run_start(secondary_ranks[order])
        )
        for batch in np.array_split(
            candidates, len(candidates) // _COMPARE_BATCH_SIZE + 1
        ):
            is_equal = windows[positions[batch]] == windows[positions[batch - 1]]
            matches_previous[batch] = is_equal[:, : self.length].all(axis=1)
        return positions, matches_previous


def _rank_strings(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return 1-based dense lexicographic ranks of byte ranges. `windows[i]` starts at byte i."""
    width, sizes = windows.shape[1], ends - starts
    keys = windows[starts]
    keys *= np.arange(width, dtype=np.uint16) < sizes.astype(np.uint16)[:, None]
    # Append the size to distinguish a string from the same string with trailing zero bytes.
    keys[:, -2], keys[:, -1] = sizes >> 8, sizes & 0xFF
    strings = pa.Array.from_buffers(
        pa.binary(width), len(keys), [None, pa.py_buffer(keys)]
    )
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64)


def _rank_parse_suffixes(parse: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Compute dense ranks of the parse's suffixes by prefix doubling. Each ends at its limit."""
    ranks = parse
    positions = np.arange(len(parse))
    step = 1
    while (in_bounds := positions + step < limits).any():
        next_ranks = np.where(in_bounds, ranks.take(positions + step, mode="clip"), 0)
        ranks = (
            np.unique(ranks * (len(parse) + 1) + next_ranks, return_inverse=True)[1] + 1
        )
        step *= 2
    return ranks
