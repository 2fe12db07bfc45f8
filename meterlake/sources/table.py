"""Partitioned file-based tables and retry-safe ways to write to them."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from meterlake.session import MIN_PARTITION_SIZE_CONF, default_setting
from meterlake.sources import folders

# CSV options that round-trip values exactly, including whitespace, quotes and line breaks.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Write tasks per partition, for tables whose partitions hold a month or a full run of hourly or finer-grained rows.
PARALLEL_WRITERS = 8


class Appendable(Protocol):
    """A store that supports appending and reading rows."""

    def exists(self) -> bool:
        """Return whether the store may contain previously written rows."""

    def read(self) -> DataFrame:
        """Read the stored rows."""

    def append(self, df: DataFrame) -> None:
        """Append rows to the store."""


@dataclass(frozen=True)
class Table:
    """A directory of data files with a declared schema.

    Writes rebalance by the partition columns to produce one file per partition, splitting oversized tasks. For a few
    large partitions, set ``writers`` to spread each across that many tasks up front. If each task already holds rows
    from only a few partitions, set ``regroup=False`` to skip the shuffle.

    For string columns declared ``not null``, empty strings that became null in CSV or a partition path are restored
    on read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    writers: int = 1
    regroup: bool = True
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def declare(
        cls, spark: SparkSession, path: str, columns: str, **layout: Any
    ) -> Self:
        """Declare a table from the DDL schema string ``columns``."""
        return cls(spark, path, StructType.fromDDL(columns), **layout)

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return folders.exists(self.spark, self.path)

    def is_built(self) -> bool:
        """Return whether an ``overwrite`` or ``append`` has been committed."""
        return folders.is_committed(self.spark, self.path)

    def read(self, **partition_filters: Collection[Any]) -> DataFrame:
        """Read the table, optionally filtered by partition values. Only matching partition directories are listed."""
        path_glob = self.path
        if partition_filters:
            patterns = {
                name: "{" + ",".join(map(_format_partition_value, values)) + "}"
                for name, values in partition_filters.items()
            }
            depth = max(map(self.partition_by.index, partition_filters)) + 1
            path_glob += "".join(
                f"/{name}={patterns.get(name, '*')}"
                for name in self.partition_by[:depth]
            )
        return self.read_paths(folders.glob_paths(self.spark, path_glob))

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given files or directories of the table."""
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .options(basePath=self.path, **self.options)
        )
        with folders.limit_listing_parallelism(self.spark):
            return reader.load(paths).select(
                [_restore_empty_string(column) for column in self.schema]
            )

    def files(self) -> dict[str, int]:
        """Return the size of each file in the table, keyed by its path as reported by ``folders.list_files``."""
        files_df = (
            folders.list_files(self.spark, self.path).select("file_path", "file_size")
            if self.exists()
            else None
        )
        with folders.lower_file_open_cost(self.spark):
            return dict(files_df.collect()) if files_df else {}

    def partition(self, value: Any) -> Self:
        """Return one top-level partition as a standalone table."""
        partition_col, *subpartition_cols = self.partition_by
        schema = StructType(
            [column for column in self.schema if column.name != partition_col]
        )
        path = f"{self.path}/{partition_col}={_format_partition_value(value)}"
        return replace(
            self, path=path, schema=schema, partition_by=tuple(subpartition_cols)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. They are replaced at commit, so ``df`` may read them."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = df.select(self.schema.names)
        if self.partition_by and self.regroup:
            salt_cols = (
                {"_writer": spark_partition_id() % self.writers}
                if self.writers > 1
                else {}
            )
            df = (
                df.withColumns(salt_cols)
                .hint("rebalance", *self.partition_by, *salt_cols)
                .drop(*salt_cols)
            )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = (
            df.write.format(self.format).mode(mode).options(**self.options, **options)
        )
        with default_setting(df.sparkSession, *MIN_PARTITION_SIZE_CONF):
            writer.partitionBy(*self.partition_by).save(self.path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .limit(0)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
    )


def collect_distinct_values(df: DataFrame, column: Column | str) -> list[Any]:
    """Collect the sorted distinct values of a partition column, such as days, months or load IDs."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _format_partition_value(value: Any) -> str:
    if not re.fullmatch(r"[\w.-]+", str(value), re.ASCII):
        raise ValueError(
            f"{value!r} can't name a folder: use letters, digits, '_', '.' and '-'"
        )
    return str(value)


def _restore_empty_string(column: StructField) -> Column:
    if column.nullable or not isinstance(column.dataType, StringType):
        return col(column.name)
    return coalesce(column.name, lit("")).alias(column.name)
