"""Approximate nearest neighbour search (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree is a sorted array of the vectors' hash codes, with one bit per random hyperplane. A search
starts at the longest prefix the query shares with any vector, then shortens it one bit at a time
across all trees. It stops once any vector closer than the current results would have been found
with the target probability (Aumüller et al., "PUFFINN", 2019), so recall needs no tuning.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, and queries are
streamed through every shard. The partition key includes the id, so duplicate vectors cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import attach
from footfall.session import task_count
from footfall.workspace import pin

# Seven bytes hold the hash code and the eighth its tree index, so the forest is one sorted array.
_HASH_BITS = 56
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. Each true neighbour is found with probability at least `recall`.

    More `trees` reach that recall with fewer candidates. A shard uses 12 bytes per row per tree.
    """

    trees: int = 128
    recall: float = 0.95
    shard_rows: int = 32_768
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.trees <= 255:
            raise ValueError("a forest has from 1 to 255 trees")


class Forest:
    """LSH forest index over a single shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._centre = np.unique(vectors, axis=0).mean(axis=0)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._radii = radii.min(), radii.max()
        shape = (settings.trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)
        hashes = self.hash_strings(vectors)
        order = np.argsort(hashes, axis=1).astype(np.int32)
        self._strings = np.take_along_axis(hashes, order, 1).ravel()
        self._rows = order.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash codes as an array of shape (trees, vectors)."""
        centred = vectors - self._centre
        packed = np.empty((len(self._planes), len(vectors), 8), np.uint8)
        for tree, planes in enumerate(self._planes):
            packed[tree, :, :7], packed[tree, :, 7] = (
                np.packbits(centred @ planes > 0, 1),
                tree,
            )
        return packed.view("<u8")[..., 0]

    def search(
        self, query_id: int, query: np.ndarray, query_hashes: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the `count` nearest candidates, excluding `query_id`."""
        lows = highs = np.searchsorted(self._strings, query_hashes)
        adjacent_hashes = self._strings.take([lows - 1, lows], mode="clip")
        max_depth = max(
            _HASH_BITS - int((adjacent_hashes ^ query_hashes).min()).bit_length(), 0
        )
        seen = self._ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for depth in range(max_depth, -1, -1):
            shift = _HASH_BITS - depth
            prefixes = query_hashes >> shift
            bounds = np.searchsorted(
                self._strings, np.stack([prefixes, prefixes + 1]) << shift
            )
            starts = np.append(bounds[0], highs)
            ends = np.append(lows, bounds[1])
            lows, highs = bounds
            rows = np.sort(self._rows[arrays.concat_ranges(starts, ends - starts)])
            rows = rows[arrays.is_run_start(rows) & ~seen[rows]]
            seen[rows] = True

            differences = self._vectors[rows] - query
            new_distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            within_cutoff = new_distances <= (
                distances[-1] if len(ids) == count else np.inf
            )
            ids = np.append(ids, self._ids[rows[within_cutoff]])
            distances = np.append(distances, new_distances[within_cutoff])
            order = np.lexsort((ids, distances))
            top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
            ids, distances = ids[top_k], distances[top_k]
            if len(ids) == count and self._is_searched(query, distances[-1], depth):
                break
        return ids, distances

    def _is_searched(self, query: np.ndarray, distance: float, depth: int) -> bool:
        """Check whether a `depth`-bit prefix meets target recall for vectors within `distance`."""
        norm = np.linalg.norm(query - self._centre)
        # Use the radius within the shard's range that maximises the angle to the query.
        radius = np.clip(math.sqrt(max(norm**2 - distance**2, 0)), *self._radii)
        cosine = (
            (norm**2 + radius**2 - distance**2) / (2 * norm * radius)
            if norm * radius
            else -1
        )
        collision_prob = 1 - math.acos(np.clip(cosine, -1, 1)) / math.pi
        return (
            1 - (1 - collision_prob**depth) ** self._settings.trees
            >= self._settings.recall
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` (exact Euclidean distance), nearest first.

    Both inputs need `vec_id` and `embedding`. Ties are broken by the smaller id, and a query never
    matches its own id. Rows with a null id are dropped, as are vectors that are null, empty or zero
    or contain a null or non-finite value. Only vectors of the same dimension are compared. Rows
    that share an id count as one item, using the minimum distance. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = F.ceil(F.count("*") / settings.shard_rows).alias("shards")
    shard_counts = pin(vectors.groupBy("dimensions").agg(num_shards))

    def assign_shards(df: DataFrame, shard_index: Column, is_query: bool) -> DataFrame:
        sharded = attach(df, shard_counts, ["dimensions"]).withColumn(
            "number", shard_index
        )
        shard = (F.shiftleft("dimensions", 32) + F.col("number")).alias("shard")
        return sharded.select(
            shard, F.lit(is_query).alias("is_query"), "vec_id", "embedding"
        )

    index_df = assign_shards(
        vectors, F.pmod(F.xxhash64("vec_id", "embedding"), "shards"), False
    ).distinct()
    query_df = assign_shards(
        queries, F.explode(F.sequence(F.lit(0), F.col("shards") - 1)), True
    )
    num_tasks = task_count(vectors.sparkSession)
    partitioned = index_df.union(query_df).repartitionById(
        num_tasks, F.pmod("shard", F.lit(num_tasks)).cast("int")
    )
    candidates = partitioned.sortWithinPartitions("shard", "is_query").mapInArrow(
        partial(_search_shards, count, settings),
        "query_id bigint, vec_id bigint, score double",
    )
    nearest = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = nearest.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    dimensions = F.size(embedding).cast("long").alias("dimensions")
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long"), embedding, dimensions
    )


def _to_ids_and_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = batch["embedding"].flatten().to_numpy().astype(np.float64)
    return batch["vec_id"].to_numpy(), values.reshape(len(batch), -1)


def _search_shards(
    count: int, settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in arrays.iter_sorted_groups(batches, "shard"):
        index_batches, forest = [], None
        for batch in shard:
            query_offset = batch["is_query"].false_count
            if query_offset:
                index_batches.append(batch.slice(0, query_offset))
            for start in range(
                query_offset, len(batch) if index_batches else 0, _QUERY_BATCH_SIZE
            ):
                forest = forest or Forest(
                    *_to_ids_and_matrix(pa.concat_batches(index_batches)), settings
                )
                yield _query_forest(
                    forest, batch.slice(start, _QUERY_BATCH_SIZE), count
                )


def _query_forest(
    forest: Forest, queries: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    query_ids, vectors = _to_ids_and_matrix(queries)
    search_args = zip(query_ids, vectors, forest.hash_strings(vectors).T)
    ids, distances = zip(*(forest.search(*args, count) for args in search_args))
    columns = [
        np.repeat(query_ids, list(map(len, ids))),
        *map(np.concatenate, (ids, distances)),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])
