"""Connected components of a graph of texts, with per-block edge contraction before iterating."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import connected_components
from footfall.workspace import pin

STARS = "node binary, component binary"

_LINKS_PER_BLOCK = 1 << 20


def find_connected_components(links: DataFrame, max_edges: int) -> DataFrame:
    """Return `node` and `component` for an edge list with two binary key columns.

    `max_edges` is an approximate upper bound on the row count. A component's root node may be
    omitted. Each iteration of the distributed algorithm costs several shuffles, so blocks are first
    contracted to star graphs, leaving only cross-block connections to resolve iteratively.
    """
    contracted_df = map_blocks(links, max_edges, _contract_edges, STARS)
    if max_edges < _LINKS_PER_BLOCK:
        return pin(contracted_df)
    return connected_components(contracted_df.toDF("one", "other"))


def map_blocks(
    links: DataFrame,
    max_edges: int,
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition edges by first column into bounded-size blocks and `transform` each block."""

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block_batches := list(batches):
            yield from transform(pa.Table.from_batches(block_batches)).to_batches()

    n_blocks = max_edges // _LINKS_PER_BLOCK + 1
    block_id = F.pmod(F.hash(links.columns[0]), F.lit(n_blocks))
    return links.repartitionById(n_blocks, block_id).mapInArrow(process_block, schema)


def index_edges(links: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the first two columns, returning the sorted keys and both index arrays."""
    keys = pa.chunked_array([*links[0].chunks, *links[1].chunks]).unique().sort()
    return keys, *(pc.index_in(links[column], keys).to_numpy() for column in (0, 1))


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each of `count` nodes, return the smallest node index in its connected component."""
    roots = np.arange(count)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def build_star_edges(
    keys: pa.Array | pa.ChunkedArray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Build a minimal edge list with the same connectivity. `src` and `dst` index into `keys`."""
    roots = find_component_roots(len(keys), src, dst)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    return pa.table(
        {"node": keys.take(non_roots), "component": keys.take(roots[non_roots])}
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    return build_star_edges(*index_edges(links))
