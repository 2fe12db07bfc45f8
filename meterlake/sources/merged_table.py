"""Copy-on-write tables: each merge reads the affected partitions and writes new versions of them.

This suits tables with one row per meter. Use a ``BatchTable`` for data that grows over time.
"""

from collections.abc import Callable, Collection
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from meterlake.sources.table import Table, collect_distinct_values
from meterlake.workspace import cached

# Part of the storage layout. It doesn't limit parallelism: a large bucket is written by several tasks.
METER_BUCKETS = 8

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


class MergedTable:
    """A Parquet table that keeps two copies of every partition.

    A merge reads the newer copy and overwrites the older one, so it is atomic per partition and an interruption never
    loses data. ``part`` is the expression that assigns each row to a partition.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, part: Column):
        self.part = part.cast("int").alias("part")
        versioned_ddl = f"{columns}, version long, part int, copy int"
        self.files = Table.declare(
            spark, path, versioned_ddl, partition_by=("part", "copy")
        )

    @classmethod
    def by_meter(cls, spark: SparkSession, path: str, columns: str) -> Self:
        """Declare a table with one row per meter, hash-partitioned by ``meter_id``."""
        return cls(spark, path, columns, pmod(xxhash64("meter_id"), METER_BUCKETS))

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        return self._current(None)[0]

    def merge(
        self, changes_df: DataFrame, merge_fn: MergeFn, version: int | None = None
    ) -> None:
        """Replace the partitions affected by ``changes_df`` with ``merge_fn(current_df, changes_df)``.

        With increasing ``version`` numbers, retrying the last merge skips the partitions it has already written.
        """
        if not self.files.exists():
            self._merge(changes_df, merge_fn, version, touched=None)
            return
        with cached(changes_df.select("*", self.part)) as cached_df:
            self._merge(
                cached_df.drop("part"),
                merge_fn,
                version,
                collect_distinct_values(cached_df, "part"),
            )

    def _merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFn,
        version: int | None,
        touched: list[int] | None,
    ) -> None:
        current_df, active_copies = self._current(touched)
        latest_version = max(
            (active.version for active in active_copies.values()), default=-1
        )
        version = latest_version + 1 if version is None else version
        if latest_version > version:
            raise RuntimeError(
                f"{self.files.path} is ahead of version {version}: it belongs to another checkpoint"
            )
        committed_partitions = [
            part for part, active in active_copies.items() if active.version == version
        ]
        merged_df = (
            merge_fn(current_df, changes_df)
            .select("*", self.part)
            .filter(~col("part").isin(committed_partitions))
        )
        metadata_cols = {
            "version": lit(version).cast("long"),
            "copy": 1 - _active_copy_index(active_copies),
        }
        self.files.replace_partitions(merged_df.withColumns(metadata_cols))

    def _current(
        self, partition_ids: Collection[int] | None
    ) -> tuple[DataFrame, dict[int, Row]]:
        """Return the rows of the active (newer) copies, and each partition's active ``version`` and ``copy``."""
        all_copies_df = (
            self.files.read()
            if partition_ids is None
            else self.files.read(part=partition_ids)
        )
        copy_versions = (
            all_copies_df.groupBy("part", "copy")
            .agg(F.max("version").alias("version"))
            .collect()
        )
        active_copies = {
            row.part: row for row in sorted(copy_versions, key=lambda row: row.version)
        }
        return (
            all_copies_df.filter(col("copy") == _active_copy_index(active_copies)).drop(
                "version", "part", "copy"
            ),
            active_copies,
        )


def _active_copy_index(active_copies: dict[int, Row]) -> Column:
    return (
        col("part")
        .isin([part for part, active in active_copies.items() if active.copy == 1])
        .cast("int")
    )
