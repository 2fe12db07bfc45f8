"""Join potentially skewed rows to a lookup table with few rows per join key.

Adaptive query execution is not sufficient here: it splits a skewed key only if neither side was aggregated on the join
key, and it detects that a table is small only after it has started shuffling the rows.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from meterlake.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
BYTES_PER_ROW = 48
BYTES_PER_FIELD = 8

# Above the broadcast limit, the most frequent keys are salted into buckets of about ROWS_PER_SALT rows. Any key
# excluded by the cap accounts for less than 1 / MAX_SALTED_KEYS of all rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 1_000_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Compute ``rows.join(table, on, how)``, broadcasting the table if it is small and salting hot keys otherwise.

    Detecting hot keys requires a scan of ``rows``, unless ``counted_in`` names a column of ``table`` that holds the
    row count for each key.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)
    count_source, n_rows = (
        (rows, count("*")) if counted_in is None else (table, F.max(counted_in))
    )
    hot_keys = materialize(
        count_source.groupBy(on)
        .agg(ceil(n_rows / ROWS_PER_SALT).alias("_parts"))
        .filter(col("_parts") > 1)
        .orderBy(desc("_parts"))
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), on, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    # Salt by partition id rather than by row content, so that duplicate rows are distributed too.
    salted_rows = add_salt(rows, pmod(spark_partition_id(), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of a materialized table is within the broadcast limit."""
    (size_bytes,) = table.agg(
        F.sum(sum(map(_estimate_field_bytes, table.schema)) + BYTES_PER_ROW)
    ).first()
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def _estimate_field_bytes(column: StructField) -> Column:
    if isinstance(column.dataType, AtomicType) and not isinstance(
        column.dataType, StringType
    ):
        return lit(BYTES_PER_FIELD)
    return (
        coalesce(octet_length(col(column.name).cast("string")), lit(0))
        + BYTES_PER_FIELD
    )
