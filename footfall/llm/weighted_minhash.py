"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from footfall.llm import arrays

_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 1024


class WeightedMinHashSampler:
    """A sampler whose collision probability for two sets equals their weighted Jaccard similarity."""

    def __init__(self, bands: int, samples_per_band: int, seed: int):
        self._bands = bands
        shape = (5, bands * samples_per_band, 1)
        self._multipliers = (
            np.random.default_rng(seed).integers(0, 1 << 32, shape, np.uint32) | 1
        )
        self._salts = arrays.mix64(np.arange(1, 6, dtype=np.uint64))[:, None, None]

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: a hash of each sample's selected shingle and quantised weight."""
        sample_indices = np.arange(self._multipliers.shape[1])
        min_keys = np.full(len(sample_indices), np.inf)
        signature = np.zeros(len(sample_indices), np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            uniform = self._uniforms(shingles[batch])
            # Notation follows the paper: r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1).
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            levels = np.floor(log_weights[batch] / r + beta)
            keys = np.log(c) - r * (levels - beta + 1)
            min_indices = keys.argmin(axis=1)
            selected_levels = (
                levels[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            )
            is_new_min = keys[sample_indices, min_indices] < min_keys
            min_keys[is_new_min] = keys[sample_indices, min_indices][is_new_min]
            signature[is_new_min] = (
                shingles[batch][min_indices] + selected_levels * arrays.GOLDEN_RATIO_64
            )[is_new_min]
        return signature

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of the signature."""
        buckets = np.arange(self._bands, dtype=np.uint64)
        for samples in self.samples(shingles, weights).reshape(-1, self._bands):
            buckets = arrays.mix64(buckets + samples)
        return buckets.view(np.int64)

    def _uniforms(self, shingles: np.ndarray) -> np.ndarray:
        """Generate five deterministic uniforms in the open interval (0, 1) per sample and shingle."""
        bits = (
            arrays.mix64(shingles + self._salts).astype(np.uint32) * self._multipliers
        )
        bits >>= 9
        # Build the bit pattern of a float32 between 1 and 2; the odd mantissa excludes exactly 1.
        bits |= 0x3F800001
        return bits.view(np.float32) - 1


class WeightedSets(NamedTuple):
    """Weighted sets stored in flat arrays. An element has the same weight in every set it is in.

    The n-th occurrence of a shingle in a text is a separate element, so the sum of element-wise
    minimum TF-IDF weights equals the weight of the intersection. `totals` may include elements
    that were omitted because they appear in no other set.
    """

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def paired_similarities(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the weighted Jaccard similarity of the `left` and `right` sets at each index."""
    keys = [
        arrays.mix64(side.elements) + side.owners.view(np.uint64)
        for side in (left, right)
    ]
    in_both = arrays.is_duplicated(np.concatenate(keys))[: len(left.elements)]
    intersection = np.bincount(
        left.owners[in_both], left.weights[in_both], len(left.totals)
    )
    return intersection / (left.totals + right.totals - intersection)


def similarity_matrix(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute all-pairs weighted Jaccard similarity between two blocks using matrix products."""
    shared_elements = np.intersect1d(left.elements, right.elements)
    intersection = np.zeros((len(left.totals), len(right.totals)))

    def to_dense(side: WeightedSets, columns: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            (side.elements >= columns[0]) & (side.elements <= columns[-1])
        )
        column_indices = np.searchsorted(columns, side.elements[candidates])
        is_match = columns[column_indices] == side.elements[candidates]
        matrix = np.zeros((len(side.totals), len(columns)))
        matrix[side.owners[candidates[is_match]], column_indices[is_match]] = (
            side.weights[candidates[is_match]]
        )
        return matrix

    for start in range(0, len(shared_elements), _COLUMN_BATCH_SIZE):
        columns = shared_elements[start : start + _COLUMN_BATCH_SIZE]
        intersection += to_dense(left, columns) @ np.sign(to_dense(right, columns)).T
    return intersection / (left.totals[:, None] + right.totals - intersection)
