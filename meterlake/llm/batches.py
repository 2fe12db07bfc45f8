"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from meterlake.llm import ragged

# Intermediate arrays are tens of times larger than their input text.
CHUNK_BYTES = 2 * 2**20
# Spark sends Python batches of up to 64 MB and buffers several copies off-heap and in the worker.
ARROW_BATCH_SIZE_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(2 * CHUNK_BYTES),
)

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Coerce the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().int}"


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Slice a string or list array into chunks of at most ``CHUNK_BYTES``. An oversized value gets its own chunk."""
    if pa.types.is_list(values.type):
        return ragged.chunk_by_size(
            pc.list_value_length(values).to_numpy(),
            CHUNK_BYTES // values.type.value_type.byte_width,
        )
    return ragged.chunk_by_size(pc.binary_length(values).to_numpy(), CHUNK_BYTES)


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``source``. No other column leaves the JVM.

    Each task has its own copy of ``compute``, so it can cache state between chunks.
    """
    output_schema = StructType.fromDDL(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_chunk_slices(values):
                columns = compute(values[chunk])
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in output_schema.names], output_schema.names
                )
        pa.default_memory_pool().release_unused()

    _set_default_batch_size(df)
    # The explode blocks predicate pushdown, which would otherwise evaluate the UDF twice for a downstream filter.
    name = temp_column_name()
    udf_result = explode(array(arrow_udf(compute_batches, output_schema)(source)))
    return (
        df.select("*", udf_result.alias(name))
        .drop(*output_schema.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def map_batches(
    df: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused Arrow memory when each task ends."""

    def compute_and_release(batches: Batches) -> Batches:
        yield from compute(batches)
        pa.default_memory_pool().release_unused()

    _set_default_batch_size(df)
    return df.mapInArrow(compute_and_release, schema)


def map_groups(
    df: DataFrame, key: str, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to tables of multiple complete groups, sorted by ``key``. The caller must bound group size."""

    def compute_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending = table[last_group_start:].to_batches()
            if last_group_start:
                yield pa.record_batch(compute(table[:last_group_start]))
        if pending:
            yield pa.record_batch(compute(pa.Table.from_batches(pending)))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), compute_groups, schema
    )


def _set_default_batch_size(df: DataFrame) -> None:
    """Set the Arrow batch size unless already configured. Spark reads it at execution time, so it must stay set."""
    key, size = ARROW_BATCH_SIZE_CONF
    df.sparkSession.conf.set(key, df.sparkSession.conf.get(key, size))
