"""Pack documents into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

A gap is a sequence's remaining capacity, and a sweep is a group of pieces and gaps matched in one pass. Each superstep

1. opens empty sequences, using a lower bound on the number that the pending pieces need,
2. range-sorts the pending pieces and the gaps by size to rank them,
3. distributes them round-robin by rank across parallel sweeps, so that each gap belongs to exactly one sweep and all
   sweeps get the same size distribution,
4. assigns each piece to the smallest gap in its sweep that fits it, and shrinks that gap. If two pieces compete for a
   gap, the higher-ranked piece gets it and the other takes the next best fit.

A piece that fits no gap is retried in the next superstep, where it can use gaps from other sweeps. Most pieces are
placed in the first superstep. Only the counts of pending pieces per length are collected to the driver.
"""

import math
from bisect import bisect_left, insort
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from meterlake.llm import ragged
from meterlake.llm.batches import temp_column_name, sanitize_text, with_computed_columns
from meterlake.llm.bpe import Encoder
from meterlake.operators.numbering import with_row_numbers
from meterlake.workspace import materialize

SEQUENCE_CAPACITY = 1024
ROWS_PER_SWEEP = 50_000

# Pending pieces have a null sequence_id, and gaps have a null item.
_STATE_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("item", "size", "sequence_id", "offset")]
)
_STATE_DDL = ", ".join(f"{name} bigint" for name in _STATE_ARROW_SCHEMA.names)


def split_into_pieces(
    df: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text and explode it into ``piece, start, length, ids`` rows, with little-endian 32-bit token ids.

    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1. Only documents
    longer than ``capacity`` are split. The first piece holds the remainder and all other pieces are full.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    temp_col = temp_column_name()
    schema = f"{temp_col} array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    split_df = with_computed_columns(
        df,
        sanitize_text(text_col),
        lambda texts: {temp_col: _split_token_ids(*encoder(texts), end_id, capacity)},
        schema,
    )
    return (
        split_df.drop(text_col, "piece", "start", "length", "ids")
        .select("*", inline(temp_col))
        .drop(temp_col)
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    rows_per_sweep: int = ROWS_PER_SWEEP,
) -> DataFrame:
    """Pack pieces contiguously by ``length``, adding each piece's ``sequence_id`` and ``offset`` in that sequence.

    Every row is placed, including duplicates, and ties on length are broken by input order. Rows with a null or
    non-positive length use no capacity and get nulls. A length greater than ``capacity`` raises ``ValueError``.
    """
    if rows_per_sweep < 4:
        raise ValueError("a sweep takes at least four rows")
    spark = pieces_df.sparkSession
    payload = struct("*").alias("payload")
    items_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("item"),
            col("length").cast("bigint").alias("size"),
            payload,
        )
    )
    size = col("size")
    needs_packing = coalesce((size > 0) & (size != capacity), lit(False))
    null_bigint = lit(None).cast("bigint")
    state_df = items_df.filter(needs_packing).select(
        "item", "size", null_bigint.alias("sequence_id"), null_bigint.alias("offset")
    )
    is_piece = col("item").isNotNull()
    has_sequence = col("sequence_id").isNotNull()
    placed_dfs, n_opened = [state_df.limit(0)], 0
    while length_counts := dict(
        state_df.filter(~has_sequence).groupBy("size").count().collect()
    ):
        if max(length_counts) > capacity:
            raise ValueError(
                f"a piece of {max(length_counts)} tokens exceeds the capacity of {capacity}"
            )
        # Shared sequences get even ids; odd ids are reserved for sequences filled by a single piece.
        first_new = n_opened
        n_opened = n_opened + sequence_count_lower_bound(length_counts, capacity)
        new_sequences_df = (
            spark.range(2 * first_new, 2 * n_opened, 2)
            .toDF("sequence_id")
            .withColumn("size", lit(capacity))
        )
        active_df = state_df.filter(
            ~has_sequence | (~is_piece & (size >= min(length_counts)))
        )
        state_df = _run_superstep(
            active_df.unionByName(new_sequences_df, allowMissingColumns=True),
            capacity,
            rows_per_sweep,
        )
        placed_dfs.append(state_df.filter(is_piece & has_sequence))

    packed_df = items_df.filter(needs_packing).join(
        reduce(lambda acc, df: acc.union(df), placed_dfs), "item"
    )
    standalone_df = items_df.filter(~needs_packing).withColumns(
        {
            "sequence_id": when(size == capacity, 2 * col("item") + 1),
            "offset": when(size == capacity, size * 0),
        }
    )
    columns = ("payload.*", "sequence_id", "offset")
    return packed_df.select(*columns).union(standalone_df.select(*columns))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, total ``length`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            aggregate(
                sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("ids"),
            F.sum("length").alias("length"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )


def sequence_count_lower_bound(length_counts: dict[int, int], capacity: int) -> int:
    """Return a lower bound on the number of sequences needed, given the piece count for each length.

    The bound accounts for both the total token count and how many long pieces can share a sequence.
    """
    lengths_desc = sorted(length_counts, reverse=True)
    cumulative_counts = accumulate(length_counts[length] for length in lengths_desc)
    count_bounds = [
        -(-n // (capacity // length))
        for length, n in zip(lengths_desc, cumulative_counts)
    ]
    return max(
        [
            -(-sum(length * n for length, n in length_counts.items()) // capacity),
            *count_bounds,
        ]
    )


def _run_superstep(
    state_df: DataFrame, capacity: int, rows_per_sweep: int
) -> DataFrame:
    is_gap = col("item").isNull()
    n_rows, n_gaps = state_df.agg(count("*"), count_if(is_gap)).first()
    ranked_df = with_row_numbers(
        state_df, [is_gap.desc(), desc("size"), "item", "sequence_id"], "rank"
    )
    # Round-robin starts at sweep 0 for both gaps and pieces, so the longest piece always has an empty sequence available.
    sweep_id = (col("rank") - when(is_gap, 1).otherwise(n_gaps + 1)) % math.ceil(
        n_rows / rows_per_sweep
    )

    def run_sweep(table: pa.Table) -> pa.Table:
        return _assign_pieces_to_gaps(table, capacity)

    return materialize(
        ranked_df.withColumn("sweep", sweep_id)
        .groupBy("sweep")
        .applyInArrow(run_sweep, _STATE_DDL)
    )


def _assign_pieces_to_gaps(table: pa.Table, capacity: int) -> pa.Table:
    """Assign pieces to their best-fit gaps in rank order. Sequences that remain empty are dropped."""
    gap_sizes: list[int] = []
    sequences_by_gap: dict[int, list[int]] = {}
    result = []

    def add_gap(gap_size: int, sequence_id: int) -> None:
        if gap_size not in sequences_by_gap:
            insort(gap_sizes, gap_size)
        sequences_by_gap.setdefault(gap_size, []).append(sequence_id)

    for item, size, sequence_id in zip(
        *table.sort_by("rank")
        .select(_STATE_ARROW_SCHEMA.names[:3])
        .to_pydict()
        .values()
    ):
        if item is None:
            add_gap(size, sequence_id)
        elif (best_fit_idx := bisect_left(gap_sizes, size)) == len(gap_sizes):
            result.append((item, size, None, None))
        else:
            gap_size = gap_sizes[best_fit_idx]
            sequence_id = sequences_by_gap[gap_size].pop()
            if not sequences_by_gap[gap_size]:
                del sequences_by_gap[gap_size], gap_sizes[best_fit_idx]
            result.append((item, size, sequence_id, capacity - gap_size))
            add_gap(gap_size - size, sequence_id)
    result += [
        (None, gap_size, sequence_id, None)
        for gap_size in gap_sizes
        if 0 < gap_size < capacity
        for sequence_id in sequences_by_gap[gap_size]
    ]
    return pa.table(
        [
            [row[col_idx] for row in result]
            for col_idx in range(len(_STATE_ARROW_SCHEMA))
        ],
        schema=_STATE_ARROW_SCHEMA,
    )


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, capacity: int
) -> pa.Array:
    doc_lengths = np.diff(offsets) + 1
    piece_idx, piece_offsets = ragged.expand_spans(
        np.zeros_like(doc_lengths), (doc_lengths - 1) // capacity + 1
    )
    first_lengths = ((doc_lengths - 1) % capacity + 1)[
        ragged.parent_indices(piece_offsets)
    ]
    piece_lengths = np.where(piece_idx == 0, first_lengths, capacity)
    fields = {
        "piece": piece_idx.astype(np.int32),
        "start": first_lengths + piece_idx * capacity - piece_lengths,
        "length": piece_lengths,
        "ids": ragged.to_binary(
            np.insert(ids, offsets[1:], end_id),
            ragged.lengths_to_offsets(piece_lengths),
        ).cast(pa.binary()),
    }
    return pa.ListArray.from_arrays(
        piece_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )
