"""Connected components over edges between integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterlake.operators.components import connected_components
from meterlake.workspace import materialize

# Graphs with at most this many edges (4 MB) are processed in a single task, avoiding distributed iterations.
LINKS_PER_TASK = 250_000


def find_components(edges_df: DataFrame) -> DataFrame:
    """Return ``number, component`` for both endpoints of the ``number, root`` edges. A component's ID is a member's."""
    edges_df = materialize(edges_df.select("number", "root").filter("number != root"))
    if edges_df.count() <= LINKS_PER_TASK:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _label_components, "number bigint, component bigint"
            )
        )
    scoped_edges_df = edges_df.select(
        lit(0).alias("scope"), col("number").alias("a"), col("root").alias("b")
    )
    return materialize(
        connected_components(scoped_edges_df).select(
            col("node").alias("number"), "component"
        )
    )


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges from ``a`` to ``b`` and return the lowest index connected to each index."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["number"], batch["root"]]) for batch in batches]
    if endpoints:
        node_ids, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "number": node_ids,
                "component": node_ids[union_find(np.arange(len(node_ids)), *indices)],
            }
        )
