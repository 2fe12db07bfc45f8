"""Assign global row numbers without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from meterlake.operators.lookups import lookup
from meterlake.workspace import materialize

# monotonically_increasing_id stores the row index in its lower 33 bits and the partition id in the upper bits.
_PARTITION_ID_SHIFT = 33


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows from 1 without gaps. Tied rows get consecutive numbers.

    Rows are range-partitioned and sorted, and only the partition sizes are collected to the driver. Ties are broken by
    source partition id, so a large group of equal rows is spread over several range partitions.
    """
    # Set the partition count explicitly: equal rows compress so well that AQE would coalesce their partitions.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
        n_partitions, *order, "_origin"
    )
    sorted_rows = partitioned.drop("_origin").sortWithinPartitions(*order)
    # Range boundaries are sampled and can change on recomputation, so materialize before counting rows per partition.
    materialized = materialize(
        sorted_rows.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _PARTITION_ID_SHIFT).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = get(lit(list(offsets)).cast("array<bigint>"), partition_id)
    return materialized.withColumn(
        output_col,
        partition_offset + col(output_col).bitwiseAND(2**_PARTITION_ID_SHIFT - 1),
    )


def with_pages(
    rows: DataFrame, key: str, order: Sequence[Column | str], page_rows: int
) -> DataFrame:
    """Paginate each key's rows, adding a 0-based ``position``, a 1-based ``page`` and the page count ``pages``."""
    if page_rows < 1:
        raise ValueError("a page holds at least one row")
    numbered = with_row_numbers(rows, [key, *order], "position")
    key_stats = numbered.groupBy(key).agg(
        F.min("position").alias("first_position"),
        ceil(count("*") / page_rows).alias("pages"),
    )
    return (
        lookup(numbered, key_stats, [key])
        .withColumn("position", col("position") - col("first_position"))
        .withColumn("page", floor(col("position") / page_rows) + 1)
        .drop("first_position")
    )
