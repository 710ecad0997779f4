"""Connected-component labelling of grid cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import connected_components
from footfall.operators.skew import look_up
from footfall.workspace import pin

TILE_CELLS = 512

# A cell ID is y * _ROW_STRIDE + x + _ROW_STRIDE / 2, so IDs sort in (y, x) order.
_ROW_STRIDE = 1 << 32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def label_areas(
    cells: DataFrame, weight_col: str, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Group distinct cells (`cell_y`, `cell_x`) into 8-connected areas.

    Returns each cell and its integer `weight_col` with `area_y` and `area_x` (the area's first
    cell), `area_cells` and `area_weight`. Square tiles are labelled independently, so a task holds
    one tile regardless of area size. Only labels that meet at tile borders need merging.
    """
    y, x = F.col("cell_y"), F.col("cell_x")

    def tile_id(dy: int, dx: int) -> Column:
        return F.floor((y + dy) / tile_cells) * _ROW_STRIDE + F.floor(
            (x + dx) / tile_cells
        )

    # Each tile has a halo of the preceding row and column, so any two adjacent cells share a tile.
    tile_ids = F.array_distinct(
        F.array(tile_id(0, 0), tile_id(0, 1), tile_id(1, 0), tile_id(1, 1))
    )
    tiled_cells = cells.select(
        (y.cast("long") * _ROW_STRIDE + x + _ROW_STRIDE // 2).alias("cell"),
        F.col(weight_col).cast("long").alias("weight"),
        F.posexplode(tile_ids).alias("copy", "tile"),
    )
    schema = "cell bigint, weight bigint, copy int, node bigint"
    labelled = pin(tiled_cells.groupBy("tile").applyInArrow(_label_tile, schema))

    core_cells = labelled.filter(F.col("copy") == 0)
    halo_cells = labelled.filter(F.col("copy") > 0).select(
        "cell", F.col("node").alias("other")
    )
    components = connected_components(
        core_cells.join(halo_cells, "cell").withColumnRenamed("node", "one")
    )
    members = look_up(core_cells, components, ["node"]).select(
        "cell", "weight", F.coalesce("component", "node").alias("area")
    )
    areas = members.groupBy("area").agg(
        F.count("*").alias("area_cells"), F.sum("weight").alias("area_weight")
    )
    return look_up(members, pin(areas), ["area"]).select(
        *_decode_cell_id("cell"),
        F.col("weight").alias(weight_col),
        *_decode_cell_id("area"),
        *areas.columns[1:],
    )


def _decode_cell_id(id_col: str) -> list[Column]:
    return [
        F.shiftright(id_col, 32).cast("int").alias(f"{id_col}_y"),
        (F.pmod(id_col, F.lit(_ROW_STRIDE)) - _ROW_STRIDE // 2)
        .cast("int")
        .alias(f"{id_col}_x"),
    ]


def _label_tile(tile: pa.Table) -> pa.Table:
    """Add `node`, the smallest cell ID in each cell's connected component within the tile."""
    tile = tile.drop_columns("tile").sort_by("cell")
    cell_ids = tile["cell"].to_numpy()
    neighbour_ids = cell_ids[:, None] + np.array(_FORWARD_NEIGHBOUR_OFFSETS)
    neighbour_indexes = np.minimum(
        np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
    )
    has_neighbour = cell_ids[neighbour_indexes] == neighbour_ids
    src = np.nonzero(has_neighbour)[0]
    dst = neighbour_indexes[has_neighbour]

    root = np.arange(len(cell_ids))
    while (root[src] != root[dst]).any():
        low, high = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return tile.append_column("node", pa.array(cell_ids[root]))
