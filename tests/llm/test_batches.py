"""Tests for chunked batch processing within Spark tasks."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql.functions import col, floor, lit, repeat, sqrt, unhex

from meterlake.llm import ragged
from meterlake.llm.batches import (
    CHUNK_BYTES,
    map_groups,
    sanitize_text,
    with_computed_columns,
)
from tests.compare import rows_of
from tests.llm.corpus import get_executed_plan


def test_oversized_item_gets_its_own_chunk():
    assert list(ragged.chunk_by_size(np.array([1, 2, 9, 0, 3, 1]), 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_chunk_size_is_bounded_and_results_align_with_rows(spark):
    def compute_sizes(texts):
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        return {"own": sizes, "slice": np.full(len(sizes), sizes.sum())}

    df = spark.range(8, numPartitions=1).withColumn(
        "text", repeat(lit("x"), (col("id") * 400_000).cast("int"))
    )
    sizes_df = with_computed_columns(
        df, sanitize_text("text"), compute_sizes, "own bigint, slice bigint"
    )
    assert all(row.own == 400_000 * row.id for row in sizes_df.drop("text").collect())
    oversized_df = sizes_df.filter(
        (col("slice") > CHUNK_BYTES) & (col("slice") != col("own"))
    )
    assert oversized_df.isEmpty()
    assert get_executed_plan(oversized_df).count("ArrowEvalPython") == 1


def test_invalid_bytes_become_replacement_characters(spark):
    # Synthetic input that is not valid UTF-8.
    assert (
        spark.range(1)
        .select(sanitize_text(unhex(lit("61FF")).cast("string")))
        .first()[0]
        == "a\ufffd"
    )


def test_groups_are_not_split_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})

    def count_by_key(table):
        return dict(
            zip(("key", "size"), np.unique(table["key"].to_numpy(), return_counts=True))
        )

    df = spark.range(100).select(floor(sqrt("id")).alias("key"))
    assert rows_of(map_groups(df, "key", count_by_key, "key bigint, size bigint")) == [
        (n, 2 * n + 1) for n in range(10)
    ]
