"""Distributed connected components for graphs that are too large, and whose paths are too long, for a single task.

Each pass sorts the edges so that neighbours tend to share an Arrow batch, then contracts every batch to star graphs. A
node assigned to several roots links those roots, and the much smaller graph of these links is solved recursively.
Roots are chosen by a hash that is reseeded on each pass, so the number of passes is logarithmic in the path length.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from meterlake.session import register_pickle_by_value
from meterlake.workspace import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``scope, node, component`` for the edges ``scope, a, b``. A component's label is one of its nodes."""
    symmetric_edges = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    stars = materialize(
        edges.select("scope", inline(symmetric_edges))
        .orderBy("scope", "a", "b")
        .withColumns(
            {f"draw_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
        )
        .mapInPandas(
            _contract_to_stars,
            edges.select(
                "scope", col("a").alias("node"), col("b").alias("root")
            ).schema,
        )
    )
    labels = stars.groupBy("scope", "node").agg(
        F.min("root").alias("component"), F.max("root").alias("other")
    )
    multi_root_nodes = labels.where(col("component") != col("other"))
    if multi_root_nodes.isEmpty():
        return labels.drop("other")
    root_edges = (
        stars.join(multi_root_nodes, ["scope", "node"])
        .where(col("root") != col("component"))
        .select("scope", col("root").alias("a"), col("component").alias("b"))
        .distinct()
    )
    root_components = connected_components(root_edges, seed + 1).toDF(
        "scope", "component", "merged"
    )
    return materialize(
        labels.join(root_components, ["scope", "component"], "left").select(
            "scope", "node", coalesce("merged", "component").alias("component")
        )
    )


def _contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to its root: the node with the lowest hash (``draw``) that it is connected to within the batch."""
    node_key = ["draw", "scope", "node"]
    for edges in batches:
        endpoints = pd.concat(
            [
                edges[[f"draw_{endpoint}", "scope", endpoint]].set_axis(
                    node_key, axis=1
                )
                for endpoint in "ab"
            ]
        )
        node_groups = endpoints.groupby(node_key)
        nodes = node_groups.size().reset_index()
        roots = _union_find(*np.split(node_groups.ngroup().to_numpy(), 2), len(nodes))
        yield nodes[["scope", "node"]].assign(root=nodes["node"].to_numpy()[roots])


def _union_find(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's root using vectorized union-find: link higher roots to lower ones, then compress paths."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
