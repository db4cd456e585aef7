"""Connected components of a graph whose edges connect nearby grid cells."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from airledger.sources.scratch import checkpoint_df

INITIAL_TILE_WIDTH = 256
TILE_GROWTH_FACTOR = 32


def find_connected_components(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each row of `cells` with the `component` of its `node`, a string that identifies a grid cell.

    Each edge has endpoints `node` and `other`, one endpoint's grid coordinates in the array `place`,
    and a string `plane` that separates unrelated grids. Each square tile is labelled independently;
    label conflicts at tile boundaries become edges for another pass with much larger tiles. A task thus holds
    only a tile's cells or boundary cells, both bounded by geometry, and paths of any length converge in few passes.
    """
    labelled = cells.withColumn("component", col("node"))
    tile_width = INITIAL_TILE_WIDTH
    while True:
        labels = checkpoint_df(_label_components_per_tile(edges, tile_width))
        min_roots = labels.groupBy("node").agg(F.min("root").alias("chosen"))
        labelled = (
            labelled.join(
                min_roots.withColumnRenamed("node", "component"), "component", "left"
            )
            .withColumn("component", coalesce("chosen", "component"))
            .drop("chosen")
        )
        conflicts = labels.join(min_roots, "node").where(col("root") != col("chosen"))
        edges = conflicts.selectExpr(
            "root AS node", "chosen AS other", "plane", "place"
        )
        if edges.isEmpty():
            return labelled
        tile_width = TILE_GROWTH_FACTOR


def _label_components_per_tile(edges: DataFrame, tile_width: int) -> DataFrame:
    """Label each tile's nodes with their `root`, the smallest node reachable through locally available edges.

    Most tiles are tiny, so all complete tiles in an Arrow batch are labelled together.
    """

    def label_components(tile_edges: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            pd.concat([tile_edges["node"], tile_edges["other"]]), sort=True
        )
        src, dst = np.split(endpoints, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        first_edge_indices = np.unique(endpoints, return_index=True)[1] % len(
            tile_edges
        )
        return tile_edges.iloc[first_edge_indices][["plane", "place"]].assign(
            node=nodes, root=nodes[root]
        )

    def label_complete_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered_edges = []
        for batch in batches:
            is_last_tile = batch["tile"] == batch["tile"].iloc[-1]
            if not is_last_tile.all():
                yield label_components(
                    pd.concat([*buffered_edges, batch[~is_last_tile]])
                )
                buffered_edges = []
            buffered_edges.append(batch[is_last_tile])
        if buffered_edges:
            yield label_components(pd.concat(buffered_edges))

    return (
        edges.withColumn(
            "place",
            expr(f"transform(place, coordinate -> coordinate div {tile_width})"),
        )
        .withColumn("tile", xxhash64("plane", "place"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInPandas(
            label_complete_tiles,
            "plane string, place array<bigint>, node string, root string",
        )
    )
