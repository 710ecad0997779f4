"""Compact representation of the min-hash signatures of all passages in a text (Peng et al., 2023).

In the Cartesian tree over a text's token hashes, each node is the minimum of its subtree. All
passages that lie within the subtree and contain the node therefore share a min-hash and form a
compact window. Only subtrees at least one passage wide are needed, which gives about two windows
per passage length of text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from footfall.llm import arrays

# Break hash ties by hashed position to keep the tree shallow for periodic text.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


class CompactWindows(NamedTuple):
    """Windows in which every passage starting in [`starts`, `ends`) contains the token at `centres`."""

    starts: np.ndarray
    ends: np.ndarray
    centres: np.ndarray


def build_compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seed: int
) -> CompactWindows:
    """Build the windows of all `width`-token passages for one hash function, sorted by start.

    The Cartesian trees of all texts are built together, top-down and one level at a time.
    """
    salt = arrays.mix64(np.array([seed + 1], np.uint64))
    tie_breaks = (
        arrays.concat_ranges(0, np.diff(offsets)).astype(np.uint32) * _HASH_MULTIPLIER
    )
    keys = np.append(
        (((tokens ^ salt) * (salt | 1)) >> 32 << 32) | tie_breaks, np.uint64(0)
    )
    # One row per subtree: start offset, end offset and the base offset of its text.
    level = np.column_stack([offsets[:-1], offsets[1:], offsets[:-1]])
    windows_by_level = [np.empty((3, 0), np.int64)]
    while len(level := level[level[:, 1] - level[:, 0] >= width]):
        lefts, rights, bases = level.T
        min_keys = np.minimum.reduceat(keys[: rights[-1] + 1], level[:, :2].ravel())[
            ::2
        ]
        centres = bases + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        starts = np.maximum(lefts, centres - width + 1)
        windows_by_level.append(
            [starts, np.minimum(centres, rights - width) + 1, centres]
        )
        level = np.column_stack(
            [lefts, centres, bases, centres + 1, rights, bases]
        ).reshape(-1, 3)
    windows = np.concatenate(windows_by_level, axis=1)
    return CompactWindows(*windows[:, np.argsort(windows[0])])


def intersect_windows(
    tokens: np.ndarray, windows_by_hash: Sequence[CompactWindows]
) -> tuple[CompactWindows, np.ndarray]:
    """Intersect the windows of several hash functions and combine their min-hashes into signatures.

    Two passages have the same signature when their min-hashes match for every hash function.
    """
    starts = np.sort(np.concatenate([windows.starts for windows in windows_by_hash]))
    starts = starts[arrays.is_run_start(starts)]
    ends = np.full(len(starts), len(tokens))
    signatures = np.zeros(len(starts), np.uint64)
    for windows in windows_by_hash:
        window_indices = np.searchsorted(windows.starts, starts, "right") - 1
        ends = np.minimum(ends, windows.ends[window_indices])
        centres = windows.centres[window_indices]
        signatures = arrays.mix64(signatures + tokens[centres])
    return CompactWindows(starts, ends, centres), signatures
