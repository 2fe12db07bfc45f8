"""Exact single-linkage clustering of coordinates, using a spatial grid to avoid all-pairs comparisons.

Space is divided into cubic cells whose diagonal equals the distance threshold, so all points in a cell are connected.
Two neighbouring cells are linked if they contain a pair of points within the threshold, which a small sample from
each cell nearly always determines. If the samples are inconclusive and a cell may have more points, both cells are
subdivided into smaller boxes, box pairs that are too far apart are pruned, and the check is repeated until the
samples cover all points in the remaining boxes.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from meterlake.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    chord_length,
    to_cartesian,
    squared_distance,
)
from meterlake.operators.components import connected_components
from meterlake.operators.lookups import lookup
from meterlake.workspace import materialize

MAX_SAMPLE_POINTS = 16
SUBDIVISIONS_PER_AXIS = 4

# Points within the distance threshold are at most this many cells apart on each axis.
NEIGHBOUR_RADIUS_CELLS = 2
BLOCK_CELLS = 2 * NEIGHBOUR_RADIUS_CELLS

# Bits per axis when a cell's three indexes are packed into a single id.
INDEX_BITS = 21

# Double precision cannot resolve positions on the globe below this size, so further subdivision has no effect.
MIN_BOX_SIZE_M = 1e-9


def with_clusters(points: DataFrame, partition_col: str, radius_m: float) -> DataFrame:
    """Add a ``cluster`` id to rows with ``lat`` and ``lon``, clustering each ``partition_col`` value separately."""
    max_distance = chord_length(radius_m)
    cell_size = math.nextafter(max_distance / math.sqrt(3), 0)
    if (
        not EARTH_RADIUS_M / 2 ** (INDEX_BITS - 1) < cell_size
        or radius_m > math.pi * EARTH_RADIUS_M
    ):
        raise ValueError(
            "the radius must lie between 11 m and half the Earth's circumference"
        )
    indexed_points = materialize(
        points.withColumn("point", to_cartesian(col("lat"), col("lon")))
        .withColumn("cell", _encode_cell_id(_box_index(col("point"), cell_size)))
        .withColumnRenamed(partition_col, "scope")
    )
    edges = _find_linked_cells(
        indexed_points.select("scope", "cell", "point").distinct(),
        cell_size,
        max_distance,
    )
    return (
        lookup(
            indexed_points,
            connected_components(edges).withColumnRenamed("node", "cell"),
            ["scope", "cell"],
            "left",
        )
        .withColumnRenamed("scope", partition_col)
        .select(*points.columns, coalesce("component", "cell").alias("cluster"))
    )


def _find_linked_cells(
    points: DataFrame, box_size: float, max_distance: float
) -> DataFrame:
    """Return an edge ``scope, a, b`` for each pair of cells with points at most ``max_distance`` apart."""
    has_close_pair = exists(
        "box_a.shown",
        lambda p: exists(
            "box_b.shown",
            lambda q: squared_distance(p, q) <= max_distance * max_distance,
        ),
    )
    may_have_unsampled_points = (
        greatest(size("box_a.shown"), size("box_b.shown")) >= MAX_SAMPLE_POINTS
    )
    candidate_pairs = _find_neighbour_pairs(_aggregate_boxes(points, box_size))
    edge_batches = []
    while True:
        classified_pairs = materialize(
            candidate_pairs.select(
                "scope",
                *[col(f"box_{side}.cell").alias(side) for side in "ab"],
                *[col(f"box_{side}.index").alias(f"index_{side}") for side in "ab"],
                when(has_close_pair, "linked")
                .when(may_have_unsampled_points, "open")
                .alias("verdict"),
            )
        )
        edges = classified_pairs.filter(col("verdict") == "linked").select(
            "scope", "a", "b"
        )
        edge_batches.append(edges)
        unresolved_pairs = classified_pairs.filter(col("verdict") == "open")
        if box_size < MIN_BOX_SIZE_M or unresolved_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_batches).distinct()
        box_size /= SUBDIVISIONS_PER_AXIS
        candidate_pairs = _refine_box_pairs(
            unresolved_pairs.join(edges, ["scope", "a", "b"], "left_anti"),
            points,
            box_size,
            max_distance,
        )


def _aggregate_boxes(points: DataFrame, box_size: float) -> DataFrame:
    """Return one row per non-empty ``box`` with its ``cell``, ``index`` and up to ``MAX_SAMPLE_POINTS`` points."""
    return (
        points.withColumn("index", _box_index(col("point"), box_size))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("scope", "index").orderBy(xxhash64("point"))
            ),
        )
        .filter(col("rank") <= MAX_SAMPLE_POINTS)
        .groupBy("scope", "index", "cell")
        .agg(struct("cell", "index", collect_list("point").alias("shown")).alias("box"))
    )


def _find_neighbour_pairs(cells: DataFrame) -> DataFrame:
    """Return each pair of neighbouring non-empty cells once, using fixed-size blocks of cells as the join key."""
    block_cols = [f"block_{axis}" for axis in AXES]
    left_cells = cells.select("scope", col("box").alias("box_a"))
    for axis, block_col in zip(AXES, block_cols):
        index = col(f"box_a.index.{axis}")
        neighbour_blocks = sequence(
            floor((index - NEIGHBOUR_RADIUS_CELLS) / BLOCK_CELLS),
            floor((index + NEIGHBOUR_RADIUS_CELLS) / BLOCK_CELLS),
        )
        left_cells = left_cells.withColumn(block_col, explode(neighbour_blocks))
    block_indexes = [
        floor(col(f"index.{axis}") / BLOCK_CELLS).alias(block_col)
        for axis, block_col in zip(AXES, block_cols)
    ]
    right_cells = cells.select("scope", col("box").alias("box_b"), *block_indexes)
    return left_cells.join(right_cells, ["scope", *block_cols]).filter(
        (col("box_a.cell") < col("box_b.cell"))
        & (greatest(*_index_distances()) <= NEIGHBOUR_RADIUS_CELLS)
    )


def _refine_box_pairs(
    unresolved_pairs: DataFrame, points: DataFrame, box_size: float, max_distance: float
) -> DataFrame:
    """Subdivide unresolved box pairs and return the child pairs that are at most ``max_distance`` apart."""
    parent_boxes = unresolved_pairs.select(
        "scope", explode(array("index_a", "index_b")).alias("parent")
    ).distinct()
    points_with_parent = points.withColumn(
        "parent", _box_index(col("point"), box_size * SUBDIVISIONS_PER_AXIS)
    )
    child_boxes = _aggregate_boxes(
        lookup(points_with_parent, parent_boxes, ["scope", "parent"], "left_semi"),
        box_size,
    )
    parent_index = _box_index(get("box.shown", 0), box_size * SUBDIVISIONS_PER_AXIS)
    pairs = unresolved_pairs.select("scope", "index_a", "index_b")
    for side in "ab":
        side_boxes = child_boxes.select(
            "scope",
            parent_index.alias(f"index_{side}"),
            col("box").alias(f"box_{side}"),
        )
        pairs = pairs.join(side_boxes, ["scope", f"index_{side}"])
    axis_gaps = [
        greatest(distance - 1, lit(0)) * box_size for distance in _index_distances()
    ]
    return pairs.filter(
        sum(gap * gap for gap in axis_gaps) <= max_distance * max_distance
    )


def _box_index(point: Column, box_size: float) -> Column:
    return struct(*[floor(point[axis] / box_size).alias(axis) for axis in AXES])


def _encode_cell_id(index: Column) -> Column:
    return reduce(
        lambda acc, axis: acc * 2**INDEX_BITS + index[axis], AXES, lit(0).cast("long")
    )


def _index_distances() -> list[Column]:
    return [
        F.abs(col(f"box_a.index.{axis}") - col(f"box_b.index.{axis}")) for axis in AXES
    ]
