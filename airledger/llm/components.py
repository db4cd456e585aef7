"""Connected components of a graph of document ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from airledger.operators.skew import salted_join
from airledger.sources.scratch import materialize_as_parquet

EDGES_PER_BATCH = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the minimum id in its component.

    Each task contracts its edges into stars centred on their minimum ids. Pointer jumping and repartitioning by the
    larger endpoint then roughly halve every path, until convergence. Edges are never grouped by root, which avoids
    skew, and every iteration is materialised, so losing an executor reruns only that executor's tasks.
    """
    stars = materialize_as_parquet(
        _contract_partitions(
            _contract_partitions(edges.toDF("node", "root")).repartition("node")
        )
    )
    while not _has_converged(stars):
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        with_parents = salted_join(stars, parents, "root", col("node"), "left")
        stars = materialize_as_parquet(
            _contract_partitions(
                with_parents.select(
                    "node", coalesce("parent", "root").alias("root")
                ).repartition("node")
            )
        )
    return stars


def _has_converged(stars: DataFrame) -> bool:
    """Return True if no id has multiple roots or appears as both a `node` and a `root`."""
    endpoints = stars.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("has_root").alias("roots"), count("*").alias("links")
    )
    return not degrees.filter("roots > 0 AND links > 1").count()


def _contract_partitions(edges: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            if sum(chunk.shape[1] for chunk in buffer) >= EDGES_PER_BATCH:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    return edges.mapInArrow(contract, "node bigint, root bigint")


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    ids, (src, dst) = np.unique(edges, return_inverse=True)
    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_non_root], "root": ids[root[is_non_root]]})
