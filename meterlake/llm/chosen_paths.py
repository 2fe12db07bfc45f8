"""Near-duplicate candidate generation with chosen-path trees (Christiani, Pagh and Sivertsen, ICDE 2018).

Each tree node samples random signature positions, ``1 / similarity`` on average, and routes every set to one child per
position, keyed by the set's token at that position. Two sets at the similarity threshold share one child on average
and keep colliding for many levels, while less similar sets separate quickly. A small node becomes a leaf, and its
members' signatures are compared pairwise. Multiple independent trees recover the pairs that a single tree misses.

Candidates are emitted as star graphs rather than pairs: groups of potential matches keyed by their lowest set number.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    substring,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm.batches import Columns, map_groups
from meterlake.llm.linking import union_find
from meterlake.llm.shingles import SIGNATURE_LENGTH, signatures_to_matrix
from meterlake.operators.lookups import lookup
from meterlake.workspace import materialize

# A set's path depends only on its signature, so several levels can be computed between shuffles.
LEVELS_PER_PASS = 3
MIN_PASSES = 3
# Among sets that take 40% of their shingles from a common passage, one in this many still collide after a pass.
SUBSAMPLING_FACTOR = 16
# Probability that two sets at the threshold have too few matching signature tokens to become candidates.
SIGNATURE_MISS_RATE = 1e-6
# Number of member pairs sampled to check whether a large node consists of duplicates.
N_PROBES = 3


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters. ``recall`` is for the worst case: a pair at the threshold, in nodes that stay large."""

    recall: float = 0.999
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.recall <= 1 - 10 * SIGNATURE_MISS_RATE or self.leaf_size < 2:
            raise ValueError(
                "a forest needs a recall of up to 0.99999, and leaves of two sets or more"
            )

    def n_passes(self, n_sets: int) -> int:
        """Return the maximum number of passes, enough to split the sets even if they all share a common passage."""
        return max(
            MIN_PASSES,
            math.ceil(math.log(max(n_sets, 1) / self.leaf_size, SUBSAMPLING_FACTOR)),
        )

    def n_trees(self, similarity: float, n_passes: int = MIN_PASSES) -> int:
        """Return the minimum number of trees that meets the target recall, given the per-tree miss probability."""
        agreement, miss_prob = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH, 0.0
        for _ in range(n_passes * LEVELS_PER_PASS):
            branch_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = (2 - 1 / similarity) * branch_miss_prob + (
                1 / similarity - 1
            ) * branch_miss_prob**2
        agreement_probs = _agreement_probabilities(similarity)
        return next(
            n
            for n in count(1)
            if agreement_probs @ miss_prob**n + SIGNATURE_MISS_RATE <= 1 - self.recall
        )


def find_candidate_groups(
    sets_df: DataFrame, similarity: float, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Group ``number, signature`` rows into distinct ``root, number`` rows, where potential matches share a root.

    Only small nodes are sent to a single task. A large node is emitted whole as one group if it consists of duplicates,
    which further splitting would not separate, or if it is still large at the maximum depth.
    """
    sets_df = sets_df.select("number", "signature")
    least_agreement = int(
        np.searchsorted(
            np.cumsum(_agreement_probabilities(similarity)), SIGNATURE_MISS_RATE
        )
    )
    n_passes = forest.n_passes(sets_df.count())
    roots = [
        xxhash64(lit(forest.seed), lit(tree))
        for tree in range(forest.n_trees(similarity, n_passes))
    ]
    frontier_df = sets_df.withColumn("node", explode(array(*roots)))
    leaf_dfs = []
    group_dfs = []
    for passes_left in reversed(range(n_passes)):
        paths_df = _assign_child_nodes(frontier_df, similarity)
        node_sizes_df = (
            paths_df.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        )
        members_df = materialize(
            lookup(paths_df, node_sizes_df, ["node"], counted_in="size").join(
                sets_df, "number"
            )
        )
        leaf_dfs.append(members_df.filter(col("size") <= forest.leaf_size).drop("size"))
        oversized_df = members_df.filter(col("size") > forest.leaf_size)
        if oversized_df.isEmpty():
            break
        is_final = _is_duplicate_cluster(least_agreement) if passes_left else lit(True)
        node_status_df = oversized_df.groupBy("node").agg(
            F.min("number").alias("root"), is_final.alias("is_final")
        )
        oversized_df = lookup(oversized_df, node_status_df, ["node"])
        group_dfs.append(oversized_df.filter("is_final").select("root", "number"))
        frontier_df = oversized_df.filter("NOT is_final").select(
            "number", "signature", "node"
        )
        if frontier_df.isEmpty():
            break
        sets_df = frontier_df.drop("node").distinct()
    compare = partial(_compare_signatures, least_agreement)
    group_dfs.append(
        map_groups(_union_all(leaf_dfs), "node", compare, "root bigint, number bigint")
    )
    return _union_all(group_dfs).distinct()


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching tokens between two signatures."""
    return np.array(
        [
            math.comb(SIGNATURE_LENGTH, n)
            * similarity**n
            * (1 - similarity) ** (SIGNATURE_LENGTH - n)
            for n in range(SIGNATURE_LENGTH + 1)
        ]
    )


def _assign_child_nodes(members_df: DataFrame, similarity: float) -> DataFrame:
    """Route each set from its ``node`` down one pass. A node's ID is a hash of its path and seeds its sampling."""
    first_pos = pmod("node", lit(SIGNATURE_LENGTH))
    second_pos = (
        first_pos + 1 + shiftrightunsigned("node", 8) % (SIGNATURE_LENGTH - 1)
    ) % SIGNATURE_LENGTH
    should_branch = shiftrightunsigned("node", 32) < (1 / similarity - 1) * 2**32
    positions = when(should_branch, array(first_pos, second_pos)).otherwise(
        array(first_pos)
    )
    token = substring("signature", (2 * col("place") + 1).cast("int"), lit(2))
    for _ in range(LEVELS_PER_PASS):
        members_df = members_df.withColumn("place", explode(positions)).withColumn(
            "node", xxhash64("node", "place", token)
        )
    return members_df.select("node", "number")


def _is_duplicate_cluster(least_agreement: int) -> Column:
    """Build an aggregate that checks whether all randomly sampled member pairs of a node have similar signatures."""

    def is_similar_pair(probe: int) -> Column:
        sample_key = xxhash64("node", "number", lit(probe))
        a, b = (
            regexp_extract_all(F.hex(agg_fn("signature", sample_key)), lit("...."), 0)
            for agg_fn in (min_by, max_by)
        )
        return (
            size(array_remove(zip_with(a, b, lambda x, y: x == y), False))
            >= least_agreement
        )

    return array_min(array(*map(is_similar_pair, range(N_PROBES))))


def _compare_signatures(least_agreement: int, leaves: pa.Table) -> Columns:
    """Group the members of each leaf by pairwise signature comparison, vectorized across all leaves."""
    leaves = leaves.sort_by([("node", "ascending"), ("number", "ascending")])
    nodes = leaves["node"].to_numpy()
    set_ids = leaves["number"].to_numpy()
    tokens = signatures_to_matrix(leaves["signature"].combine_chunks())
    leaf_ends = np.searchsorted(nodes, nodes, "right")
    roots = left_indices = np.arange(len(nodes))
    for offset in count(1):
        left_indices = left_indices[left_indices + offset < leaf_ends[left_indices]]
        if not len(left_indices):
            break
        unmerged = left_indices[roots[left_indices] != roots[left_indices + offset]]
        matched = unmerged[
            (tokens[unmerged] == tokens[unmerged + offset]).sum(axis=1)
            >= least_agreement
        ]
        roots = union_find(roots, matched, matched + offset)
    has_match = np.bincount(roots)[roots] > 1
    return {"root": set_ids[roots[has_match]], "number": set_ids[has_match]}


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
