"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts and weight their shingles by TF-IDF (`shingles`). Prune texts with
   too little weight in shared shingles to reach the similarity threshold.
2. Assign each text to one LSH bucket per band by consistent weighted sampling (`weighted_minhash`).
3. Verify each text against the pivots of its buckets: the members with the least unique content,
   and so the likeliest originals. This is linear work regardless of cluster size.
4. Compare each text left outside a pivot's cluster with all texts that share that pivot, in tiles
   of bounded size that return only spanning trees. This preserves connectivity within each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.frames import attach, text_or_empty
from footfall.llm.links import (
    STARS,
    find_connected_components,
    map_blocks,
    index_edges,
    find_component_roots,
    build_star_edges,
)
from footfall.llm.shingles import ShingleBlock, map_shingles_with_frequencies
from footfall.llm.weighted_minhash import (
    WeightedMinHashSampler,
    WeightedSets,
    paired_similarities,
    similarity_matrix,
)
from footfall.operators.skew import is_broadcastable
from footfall.workspace import pin

_WEIGHTED_SET_COLUMNS = ["elements", "weights", "total"]
_SKETCH_SCHEMA = (
    "key binary, shared_part double, buckets array<bigint>, "
    "elements binary, weights binary, total double"
)
_PAIR_SCHEMA = "key binary, pivot binary, bytes bigint, similar boolean"
# Allows for rounding error when the same weights are summed in a different order.
_FLOAT_TOLERANCE = 1e-9
# Fixed overhead per set, which limits the number of sets in a tile of short texts.
_BYTES_PER_SET = 2048


@dataclass(frozen=True)
class NearDuplicateRules:
    """Texts match if the weighted Jaccard similarity of their shingles is at least `similarity`.

    Given N documents, a shingle in df distinct texts has weight tf * (1 + ln((N + s) / (df + s))),
    where s = 1 + `smoothing` * N. Without smoothing, the unique shingles introduced by each edit
    would dominate, and copies of a page would look less similar as their number grows.

    The default bands miss one pair in 20,000 at similarity 0.8. `tile_bytes` only bounds memory.
    """

    shingle: int = 5
    similarity: float = 0.8
    bands: int = 25
    samples_per_band: int = 5
    smoothing: float = 0.05
    seed: int = 0
    tile_bytes: int = 4 << 20

    def idf(self, frequencies: np.ndarray, documents: int) -> np.ndarray:
        pseudocount = 1 + self.smoothing * documents
        return 1 + np.log((documents + pseudocount) / (frequencies + pseudocount))

    def is_similar(self, similarities: np.ndarray) -> np.ndarray:
        return similarities >= self.similarity - _FLOAT_TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's minimum id) and `class_size` in rows.

    Clusters are connected components of matching texts. Identical texts always share a cluster,
    null text is treated as empty, and texts with no words only match identical texts. Every row
    counts regardless of its id. `class_id` is null only if all ids in the cluster are null. Each
    text, however long, must fit in a single task. Other columns are ignored.
    """
    cluster_id = F.coalesce("class_id", "doc_id")
    size = F.coalesce("class_size", F.lit(1))
    cluster_columns = [cluster_id.alias("class_id"), size.alias("class_size")]
    return _assign_clusters(docs, rules).select("doc_id", *cluster_columns)


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each cluster, with all its columns.

    Null ids sort last. Ties are broken by a hash of the row's content.
    """
    duplicates = _assign_clusters(docs, rules).filter("class_size > 1")
    clusters = pin(duplicates.select("key", "component", "class_id").distinct())
    rows = docs.select(F.struct("*").alias("row"), _text_key())
    if is_broadcastable(clusters):
        clusters = F.broadcast(clusters)
    labelled = attach(rows, clusters, ["key"], "left")
    singletons = labelled.filter(F.col("component").isNull()).select("row")
    has_min_id = F.col("row.doc_id").eqNullSafe(F.col("class_id"))
    candidates = labelled.filter(F.col("component").isNotNull() & has_min_id)
    canonical = F.min_by("row", F.md5(F.col("row").cast("string"))).alias("row")
    return singletons.union(
        candidates.groupBy("component").agg(canonical).select("row")
    ).select("row.*")


def _text_key() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("key")


def _assign_clusters(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Return `doc_id`, text `key`, `component`, and for non-singletons `class_id`, `class_size`."""
    text = text_or_empty()
    doc_keys = pin(
        docs.select("doc_id", _text_key(), F.octet_length(text).alias("bytes"))
    )
    num_docs, total_bytes = doc_keys.agg(F.count("*"), F.sum("bytes")).first()
    texts = docs.select(_text_key(), text.alias("text"))
    sketch_fn = partial(_build_sketches, rules, num_docs)
    sketches = pin(
        map_shingles_with_frequencies(
            texts, rules.shingle, total_bytes or 0, sketch_fn, _SKETCH_SCHEMA
        )
    )

    labelled = attach(
        doc_keys,
        _find_similarity_components(sketches, rules).toDF("key", "component"),
        ["key"],
        "left",
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "key"))
    aggregates = [F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")]
    clusters = labelled.groupBy("component").agg(*aggregates).filter("class_size > 1")
    return attach(labelled, clusters, ["component"], "left")


def _find_similarity_components(
    sketches: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    bucketed = sketches.select(
        "key", "shared_part", F.explode("buckets").alias("bucket")
    )
    pivot_key = F.max(F.struct("shared_part", "key")).key.alias("pivot")
    pivots = bucketed.groupBy("bucket").agg(pivot_key, F.count("*").alias("members"))
    candidates = attach(bucketed, pivots.filter("members > 1"), ["bucket"]).filter(
        "key != pivot"
    )
    sets = sketches.select("key", *_WEIGHTED_SET_COLUMNS)
    pairs = (
        candidates.groupBy("key")
        .agg(F.collect_set("pivot").alias("pivot"))
        .join(sets, "key")
    )

    pivot_sets = sets.toDF(
        "pivot", *(f"pivot_{name}" for name in _WEIGHTED_SET_COLUMNS)
    )
    paired_sets = attach(
        pairs.withColumn("pivot", F.explode("pivot")), pivot_sets, ["pivot"]
    )
    verified = paired_sets.mapInArrow(partial(_verify_pairs, rules), _PAIR_SCHEMA)
    max_pairs = sketches.count() * rules.bands
    flagged = pin(
        map_blocks(
            verified, max_pairs, _mark_unmatched, f"{_PAIR_SCHEMA}, stray boolean"
        )
    )
    num_pairs, num_unmatched = flagged.agg(F.count("*"), F.count_if("stray")).first()

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(rules, tile)

    edges = flagged.filter("similar").select("key", "pivot")
    if num_unmatched:
        tiles = attach(_assign_tiles(flagged, rules.tile_bytes), sets, ["key"])
        edges = edges.union(
            tiles.groupBy("pivot", "tile").applyInArrow(find_tile_edges, STARS)
        )
    return find_connected_components(edges, 2 * num_pairs)


def _assign_tiles(pairs: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign texts to tiles so each unmatched text is compared with all texts sharing its pivot.

    Unmatched texts are hash-partitioned across the rows of a grid, and all texts across columns.
    """
    grids = pairs.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(F.col("stray"), F.col("bytes"))) / tile_bytes).alias(
            "rows"
        ),
        F.ceil(F.sum("bytes") / tile_bytes).alias("columns"),
        F.count("*").alias("members"),
    )
    unresolved = attach(pairs, grids.filter("rows > 0 AND members > 1"), ["pivot"])
    rows, columns = F.col("rows"), F.col("columns")
    row_id, column_id = (F.pmod(F.xxhash64("key"), count) for count in (rows, columns))

    def assign(row: Column, column: Column, is_unmatched: bool) -> Column:
        return F.struct(
            (row * columns + column).alias("tile"), F.lit(is_unmatched).alias("stray")
        )

    column_tiles = F.transform(
        F.sequence(F.lit(0), rows - 1), lambda n: assign(n, column_id, False)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), columns - 1), lambda n: assign(row_id, n, True)
    )
    assignments = F.when(F.col("stray"), F.concat(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return unresolved.select("key", "pivot", F.inline(assignments))


def _build_sketches(
    rules: NearDuplicateRules,
    documents: int,
    block: ShingleBlock,
    frequencies: np.ndarray,
) -> pa.Table:
    idf = rules.idf(frequencies, documents).astype(np.float32)
    weights = block.occurrences * idf
    is_shared = frequencies > 1
    totals = np.bincount(block.owners, weights, len(block.keys))
    shared_ratios = np.bincount(
        block.owners, weights * is_shared, len(totals)
    ) / totals.clip(1)
    is_candidate = rules.is_similar(shared_ratios) & (totals > 0)

    indices = np.flatnonzero(is_candidate[block.owners])
    indices = indices[np.argsort(block.owners[indices], stable=True)]
    sampler = WeightedMinHashSampler(rules.bands, rules.samples_per_band, rules.seed)
    by_text = np.split(
        indices, np.flatnonzero(arrays.is_run_start(block.owners[indices]))
    )[1:]
    buckets = [
        sampler.buckets(block.hashes[group], weights[group]) for group in by_text
    ]

    indices = indices[is_shared[indices]]
    ordinals = arrays.concat_ranges(0, block.occurrences[indices]).view(np.uint64)
    indices = np.repeat(indices, block.occurrences[indices])
    rows = np.flatnonzero(is_candidate)
    offsets = np.searchsorted(block.owners[indices], np.append(rows, len(totals)))
    columns = {
        "key": block.keys.take(rows),
        "shared_part": shared_ratios[rows],
        "buckets": pa.array(buckets, pa.list_(pa.int64())),
        "elements": arrays.build_binary_array(
            block.hashes[indices] + ordinals * arrays.GOLDEN_RATIO_64, offsets
        ),
        "weights": arrays.build_binary_array(idf[indices], offsets),
        "total": totals[rows].astype(np.float64),
    }
    return pa.table(columns)


def _to_weighted_sets(
    rows: pa.Table | pa.RecordBatch, prefix: str = ""
) -> WeightedSets:
    elements, weights, totals = (rows[prefix + name] for name in _WEIGHTED_SET_COLUMNS)
    elements, offsets = arrays.flatten_bytes(elements)
    weights = arrays.flatten_bytes(weights)[0].view(np.float32)
    parent_indices = arrays.counts_to_parent_indices(np.diff(offsets) // 8)
    return WeightedSets(
        parent_indices, elements.view(np.uint64), weights, totals.to_numpy()
    )


def _verify_pairs(
    rules: NearDuplicateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "elements"):
        sets = _to_weighted_sets(chunk)
        is_similar = rules.is_similar(
            paired_similarities(sets, _to_weighted_sets(chunk, "pivot_"))
        )
        bytes_per_element = sets.elements.itemsize + sets.weights.itemsize
        sizes = (
            bytes_per_element * np.bincount(sets.owners, minlength=len(chunk))
            + _BYTES_PER_SET
        )
        pairs = {name: chunk[name] for name in ("key", "pivot")}
        yield pa.record_batch({**pairs, "bytes": sizes, "similar": is_similar})


def _mark_unmatched(pairs: pa.Table) -> pa.Table:
    """Flag texts that are not connected to their pivot by the edges in this block."""
    keys, texts, pivots = index_edges(pairs)
    is_similar = pairs["similar"].to_numpy()
    roots = find_component_roots(len(keys), texts[is_similar], pivots[is_similar])
    return pairs.append_column("stray", pa.array(roots[texts] != roots[pivots]))


def _find_spanning_edges(rules: NearDuplicateRules, tile: pa.Table) -> pa.Table:
    is_unmatched = tile["stray"].to_numpy()
    unmatched = tile.filter(is_unmatched)
    members = tile.filter(~is_unmatched)
    src, dst = np.nonzero(
        rules.is_similar(
            similarity_matrix(_to_weighted_sets(unmatched), _to_weighted_sets(members))
        )
    )
    return build_star_edges(
        pa.concat_tables([unmatched, members])["key"], src, len(unmatched) + dst
    )
