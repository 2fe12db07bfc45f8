"""Segment meters with similar load shapes using k-means clustering.

k-means can converge to a poor local optimum, so several initializations run in the same aggregations and the best is
kept. Initial centroids are sampled as in k-means++, but using a hash of the meter id. The same meters therefore always
get the same segments, unlike with ``pyspark.ml``'s k-means, whose sampling depends on the partitioning.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    transform,
    xxhash64,
    zip_with,
)

from meterlake.functions.arrays import array_sum
from meterlake.workspace import materialize

N_INITIALIZATIONS = 8
MAX_ITERATIONS = 500

# Differences between shapes or centroids below this threshold are floating-point summation error.
TOLERANCE = 1e-12


def cluster_meters(
    shapes: DataFrame, n_clusters: int, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Add ``cluster_id``, the smallest meter id in the cluster, to ``meter_id, shape`` rows.

    Produces fewer than ``n_clusters`` clusters if there are fewer distinct shapes. Raises ``RuntimeError`` if the
    centroids have not converged after ``max_iterations``.
    """
    if n_clusters < 1:
        raise ValueError("segmenting needs at least one cluster")
    meters = materialize(shapes)
    if meters.isEmpty():
        return meters.withColumn("cluster_id", col("meter_id"))
    assignments = _with_nearest_centre(
        meters,
        _fit_centres(meters, _init_centres(meters, n_clusters), max_iterations)[None],
    )
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("meter_id").alias("cluster_id")
    )
    return assignments.join(broadcast(cluster_ids), "cluster").select(
        *shapes.columns, "cluster_id"
    )


def _init_centres(meters: DataFrame, n_clusters: int) -> np.ndarray:
    """Return the initial centroids as an ``initialization x cluster x hour`` array.

    Each centroid after the first is sampled in proportion to its squared distance from the nearest one already chosen.
    """
    uniform_candidates = meters.withColumn(
        "start", explode(lit(list(range(N_INITIALIZATIONS))))
    ).withColumn("distance", lit(1.0))
    centres = _sample_weighted_shapes(uniform_candidates, 0)
    for cluster_index in range(1, n_clusters):
        sampled = _sample_weighted_shapes(
            _with_nearest_centre(meters, centres).filter(
                col("distance") > TOLERANCE**2
            ),
            cluster_index,
        )
        if len(sampled) < N_INITIALIZATIONS:
            break
        centres = np.concatenate([centres, sampled], axis=1)
    return centres


def _sample_weighted_shapes(candidates: DataFrame, seed: int) -> np.ndarray:
    """Sample one shape per initialization, weighted by ``distance``, by taking the minimum of exponential variates."""
    uniform = (pmod(xxhash64("meter_id", "start", lit(seed)), 2**52) + 0.5) / 2**52
    samples = candidates.groupBy("start").agg(
        min_by("shape", -log(uniform) / col("distance"))
    )
    return np.array([[shape] for _, shape in sorted(samples.collect())])


def _fit_centres(
    meters: DataFrame, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all initializations until the best one converges, and return its centroids."""
    mean_shape = array(*[avg(get("shape", hour)) for hour in range(centres.shape[2])])
    for _ in range(max_iterations):
        new_centres = centres.copy()
        costs = np.zeros(N_INITIALIZATIONS)
        n_non_empty = np.zeros(N_INITIALIZATIONS)
        clusters = (
            _with_nearest_centre(meters, centres)
            .groupBy("start", "cluster")
            .agg(mean_shape, F.sum("distance"))
        )
        for init_index, cluster, mean, cost in clusters.collect():
            new_centres[init_index, cluster] = mean
            costs[init_index] += cost
            n_non_empty[init_index] += 1
        best_init = np.lexsort((costs, -n_non_empty))[0]
        if np.abs(new_centres[best_init] - centres[best_init]).max() < TOLERANCE:
            return centres[best_init]
        centres = new_centres
    raise RuntimeError(
        f"the segments have not settled after {max_iterations} iterations"
    )


def _with_nearest_centre(meters: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return the nearest ``cluster`` and the squared ``distance`` to it per meter and initialization (``start``)."""
    centres_by_init = from_json(
        lit(json.dumps(centres.tolist())), "array<array<array<double>>>"
    )
    distances = transform(
        "centres",
        lambda centre: array_sum(zip_with("shape", centre, lambda a, b: (a - b) ** 2)),
    )
    return (
        meters.select("*", posexplode(centres_by_init).alias("start", "centres"))
        .withColumn("distances", distances)
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster", array_position("distances", col("distance")) - 1)
    )
