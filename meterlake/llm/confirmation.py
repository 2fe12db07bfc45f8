"""Verification of near-duplicate candidates on their full shingle sets, in blocks of bounded size.

Each comparison covers one or two blocks and emits one edge per member rather than all pairs. Candidate groups that span
several blocks are first compared with a pivot that is replicated to every block. Members connected to the pivot need no
comparison with each other, so large clusters of near duplicates take linear time. The remaining members are compared
with every block that could contain a match. Counting the shingles unique to each candidate prunes most of those blocks,
which also keeps large volumes of templated text cheap.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterlake.llm import ragged
from meterlake.llm.batches import CHUNK_BYTES, Batches, Columns, map_batches, map_groups
from meterlake.llm.linking import find_components
from meterlake.llm.shingles import SimilarityConfig, cluster_by_jaccard, shingle_sets
from meterlake.llm.words import mix_hash
from meterlake.operators.lookups import lookup
from meterlake.workspace import materialize

# A text's weight is its byte length plus a fixed overhead, which bounds both the size and the row count of a block.
TEXT_WEIGHT = 4096
BLOCK_WEIGHT = 3 * 2**20

# Sets are bucketed into the same band if their private shingle counts are within roughly this factor.
BAND_FACTOR = 1.25


def group_by_pivot(
    groups_df: DataFrame, weights_df: DataFrame, block_weight: int
) -> DataFrame:
    """Return ``pivot, number, weight`` rows such that every candidate group is contained in one pivot group.

    Overlapping groups form a connected component. They usually overlap almost entirely, so the component is merged,
    with the root of its largest group as the pivot. Long chains of groups are cheaper to compare one group at a time.
    """
    components_df = find_components(groups_df).join(weights_df, "number")
    members_df = materialize(groups_df.join(components_df, "number"))
    weight = col("weight").cast("double")
    cost = weight * ceil(weight / block_weight)
    unmerged_costs_df = (
        members_df.groupBy("component", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("component")
        .agg(
            F.sum(cost).alias("cost_by_stars"),
            F.max(struct("weight", "root"))["root"].alias("centre"),
        )
    )
    mergeable_df = (
        components_df.groupBy("component")
        .agg(F.sum("weight").alias("weight"))
        .join(unmerged_costs_df, "component")
        .filter(cost <= col("cost_by_stars"))
    )
    assigned_df = lookup(
        members_df, mergeable_df.select("component", "centre"), ["component"], "left"
    )
    return assigned_df.select(
        coalesce("centre", "root").alias("pivot"), "number", "weight"
    ).distinct()


def verify_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return ``number, root`` edges that connect the near duplicates within each group from ``group_by_pivot``.

    ``texts_df`` must contain each candidate's ``number``, ``n_shingles`` and ``text``.
    """

    def compare_blocks(
        visits: DataFrame, texts_df: DataFrame, *block_cols: Column | str
    ) -> DataFrame:
        # A hash collision is harmless: the two comparisons are just processed together.
        keyed_df = visits.select(
            "pivot", "number", "weight", xxhash64("pivot", *block_cols).alias("meeting")
        )
        with_texts_df = keyed_df.join(texts_df.select("number", "text"), "number")
        schema = "pivot bigint, number bigint, weight bigint, root bigint"
        return map_groups(
            with_texts_df, "meeting", partial(_compare_texts, similarity), schema
        )

    n_blocks = ceil(F.sum(least("weight", lit(block_weight))) / block_weight).alias(
        "n_blocks"
    )
    own_block = pmod(xxhash64("number"), col("n_blocks"))
    all_blocks = expr("sequence(0, n_blocks - 1)")
    large_groups_df = materialize(
        candidates_df.groupBy("pivot").agg(n_blocks).filter("n_blocks > 1")
    )
    target_blocks = when(col("number") == col("pivot"), all_blocks).otherwise(
        array(own_block)
    )
    sized_df = lookup(candidates_df, large_groups_df, ["pivot"], "left").fillna(
        {"n_blocks": 1}
    )
    block_edges_df = materialize(
        compare_blocks(
            sized_df.withColumn("block", explode(target_blocks)), texts_df, "block"
        )
    )

    pending_pivots_df = materialize(
        block_edges_df.filter("root != pivot")
        .select("pivot")
        .intersect(large_groups_df.select("pivot"))
    )
    if pending_pivots_df.isEmpty():
        return block_edges_df
    pending_members_df = lookup(
        block_edges_df, pending_pivots_df, ["pivot"], "left_semi"
    ).distinct()
    pending_texts_df = lookup(
        texts_df,
        pending_members_df.select("number").distinct(),
        ["number"],
        "left_semi",
    )
    members_df = _with_bounds(pending_members_df, pending_texts_df, similarity)
    bound_aggs = F.min("private").alias("fewest"), F.max("slack").alias("most")
    bands_df = members_df.groupBy("pivot", "band").agg(n_blocks, *bound_aggs)
    pivot_bands_df = bands_df.groupBy("pivot").agg(
        collect_list(struct("band", "n_blocks", "fewest", "most")).alias("bands")
    )
    own_band = F.filter("bands", lambda band_stats: band_stats["band"] == col("band"))[
        0
    ]
    visits = (
        lookup(members_df, pivot_bands_df, ["pivot"])
        .withColumn("n_blocks", own_band["n_blocks"])
        .withColumn("own", struct("band", own_block.alias("block")))
        .select("pivot", "number", "weight", "private", "slack", "own", inline("bands"))
        .filter(
            "NOT (own.band.is_reached AND band.is_reached) AND fewest <= slack AND private <= most"
        )
        .withColumn("block", explode(all_blocks))
        .withColumn("met", struct("band", "block"))
    )
    return block_edges_df.union(
        compare_blocks(
            visits, pending_texts_df, least("own", "met"), greatest("own", "met")
        )
    )


def _with_bounds(
    members_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the pruning columns ``private`` (count of shingles unique to a set in its group), ``slack`` and ``band``.

    Private shingles count towards every union but no intersection, so a set can only match another whose private count
    is at most the set's slack. Sets with negative slack cannot match anything and are filtered out.
    """
    with_texts_df = members_df.join(texts_df, "number")
    find_owners = partial(_find_shingle_owners, similarity.words)
    private_counts_df = (
        map_batches(
            with_texts_df.select("pivot", "number", "text"),
            find_owners,
            "shingle long, pivot long, number long",
        )
        .groupBy("pivot", "shingle")
        .agg(when(count("*") == 1, F.min("number")).alias("number"))
        .groupBy("pivot", "number")
        .agg(count("*").alias("private"))
    )
    size_bucket = floor(log(BAND_FACTOR, col("private") + 1))
    return materialize(
        with_texts_df.drop("text")
        .join(private_counts_df, ["pivot", "number"], "left")
        .fillna({"private": 0})
        .withColumn(
            "slack",
            expr(f"100 * (n_shingles - private) DIV {similarity.percent} - n_shingles"),
        )
        .filter("slack >= 0")
        .withColumn(
            "band",
            struct(
                (col("root") == col("pivot")).alias("is_reached"),
                size_bucket.alias("size"),
            ),
        )
    )


def _find_shingle_owners(width: int, batches: Batches) -> Batches:
    """Yield each group's distinct shingles per batch, with the owning set's number, or null if several sets have it."""
    for batch in batches:
        sets = shingle_sets(batch["text"], width)
        row_indices = np.repeat(np.arange(len(sets)), [*map(len, sets)])
        pivots, set_ids = (batch[name].to_numpy() for name in ("pivot", "number"))
        shingle_keys = (
            np.concatenate(sets) ^ mix_hash(pivots.view(np.uint64))[row_indices]
        )
        shingles, first_indices, n_owners = np.unique(
            shingle_keys, return_index=True, return_counts=True
        )
        owners = pa.array(set_ids[row_indices[first_indices]], mask=n_owners > 1)
        yield pa.record_batch(
            {
                "shingle": shingles.view(np.int64),
                "pivot": pivots[row_indices[first_indices]],
                "number": owners,
            }
        )


def _compare_texts(similarity: SimilarityConfig, visits: pa.Table) -> Columns:
    """Cluster each comparison's rows. A row's ``root`` is the pivot if connected to it, else a member of its cluster."""
    pivots, set_ids, weights, comparison_ids = (
        visits[name].to_numpy() for name in ("pivot", "number", "weight", "meeting")
    )
    offsets = np.append(
        np.unique(comparison_ids, return_index=True)[1], len(comparison_ids)
    )
    roots = np.empty_like(set_ids)
    for chunk in ragged.chunk_by_size(ragged.reduce(weights, offsets), CHUNK_BYTES):
        chunk_start = offsets[chunk.start]
        sets = shingle_sets(
            visits["text"][chunk_start : offsets[chunk.stop]].combine_chunks(),
            similarity.words,
        )
        for start, end in zip(offsets[chunk], offsets[1:][chunk]):
            rows = start + np.lexsort(
                [set_ids[start:end], set_ids[start:end] != pivots[start:end]]
            )
            roots[rows] = set_ids[rows][
                cluster_by_jaccard(
                    [sets[row - chunk_start] for row in rows], similarity.percent
                )
            ]
    return {"pivot": pivots, "number": set_ids, "weight": weights, "root": roots}
