"""Idempotent appends, backed by a ledger of committed loads."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64
from pyspark.sql.types import StructField

from meterlake.sources.batch_table import BatchTable
from meterlake.sources.table import Appendable, Table, collect_distinct_values
from meterlake.workspace import get_observed_metrics


@dataclass(frozen=True)
class LoadClassification:
    """Incoming load IDs, grouped by their state in the ledger.

    ``new`` loads have no entry, ``done`` loads were committed with identical content, and ``unsure`` loads were
    started but have no matching commit. For a new load that was not fingerprinted in advance, ``tally`` is the
    observation that collects its row count and fingerprint while ``append`` writes.
    """

    load_column: StructField
    new: list
    unsure: list
    done: list
    tally: Observation | None = None

    def pending(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of loads that are already ``done``."""
        return df.filter(self._among(self.new + self.unsure)) if self.done else df

    def append(
        self, table: Appendable, df: DataFrame, narrow_by: str | None = None
    ) -> None:
        """Append ``new`` loads and any rows of ``unsure`` loads missing from the table, preserving duplicate counts.

        Only ``unsure`` loads are read back. ``narrow_by`` names a partition column used to prune that read.
        """
        if self.tally is not None:
            df = df.observe(self.tally, *_fingerprint_aggregates(df))
        append_df = df.filter(self._among(self.new)) if self.unsure or self.done else df
        if self.unsure:
            incoming_df = df.filter(self._among(self.unsure))
            existing_df = table.read(
                **(
                    {narrow_by: collect_distinct_values(incoming_df, narrow_by)}
                    if narrow_by
                    else {}
                )
            )
            missing_df = incoming_df.select(existing_df.columns).exceptAll(
                existing_df.filter(self._among(self.unsure))
            )
            append_df = append_df.select(existing_df.columns).unionByName(missing_df)
        if self.new or self.unsure or not table.exists():
            table.append(append_df)

    def _among(self, load_ids: list) -> Column:
        return col(self.load_column.name).isin(
            [lit(str(load_id)).cast(self.load_column.dataType) for load_id in load_ids]
        )


class LoadLedger:
    """A commit log with one entry per started load and one fingerprinted entry per committed version of its content."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.entries = BatchTable(
            Table.declare(spark, path, "load string, n_rows bigint, fingerprint string")
        )

    def adopt(self, table: Appendable, load_column: str) -> None:
        """Record the existing loads as started if the table predates its ledger."""
        if not self.entries.n_batches() and table.exists():
            self._note(
                [
                    (load_id, None, None)
                    for load_id in collect_distinct_values(table.read(), load_column)
                ]
            )

    @contextmanager
    def taking(
        self, df: DataFrame, load_column: str, only_load: Any = None
    ) -> Iterator[LoadClassification]:
        """Classify the loads in ``df`` and record them as committed if the block exits without an error.

        This scans ``df`` unless ``only_load`` identifies its single load and that load is new. There is then nothing
        to compare against, so fingerprinting is deferred until the block appends ``df``, which it must do exactly once.
        """
        if only_load is not None and not self._entries_around([str(only_load)]):
            observation = Observation()
            self._note([(only_load, None, None)])
            yield LoadClassification(
                df.schema[load_column], [only_load], [], [], observation
            )
            # A retried Spark task may be counted twice. If the load is redelivered, it is then compared row by row.
            if (metrics := get_observed_metrics(observation)).get("n_rows"):
                self._note([(only_load, metrics["n_rows"], metrics["fingerprint"])])
            return
        incoming_loads = (
            df.groupBy(load_column).agg(*_fingerprint_aggregates(df)).collect()
        )
        if any(load_id is None for load_id, *_ in incoming_loads):
            raise ValueError(f"every row needs a {load_column}")
        ledger_entries = self._entries_around(
            [str(load_id) for load_id, *_ in incoming_loads]
        )
        started_ids = {load_id for load_id, *_ in ledger_entries}
        classification = LoadClassification(df.schema[load_column], [], [], [])
        pending_entries = []
        for load_id, *stats in incoming_loads:
            if (str(load_id), *stats) in ledger_entries:
                classification.done.append(load_id)
            else:
                (
                    classification.unsure
                    if str(load_id) in started_ids
                    else classification.new
                ).append(load_id)
                pending_entries.append((load_id, *stats))
        self._note([(load_id, None, None) for load_id in classification.new])
        yield classification
        self._note(pending_entries)

    def _entries_around(self, load_ids: list[str]) -> set[tuple]:
        if not load_ids or not self.entries.n_batches():
            return set()
        return set(
            self.entries.read()
            .filter(col("load").between(min(load_ids), max(load_ids)))
            .collect()
        )

    def _note(self, entries: list[tuple]) -> None:
        if entries:
            load_ids, row_counts, fingerprints = zip(*entries)
            columns = [
                pa.array(map(str, load_ids)),
                pa.array(row_counts, pa.int64()),
                pa.array(fingerprints, pa.string()),
            ]
            arrow_table = pa.table(columns, self.entries.layout.schema.names)
            self.entries.add(self.spark.createDataFrame(arrow_table).coalesce(1))


def append_idempotent(
    table: Table,
    df: DataFrame,
    load_column: str,
    narrow_by: str | None = None,
    only_load: Any = None,
) -> None:
    """Append ``df`` so that every row of every load is stored exactly once, even across repeated calls.

    A load already committed with the same content is skipped without reading the table. If a load was interrupted or
    is redelivered with different content of any size, only its missing rows are appended. Rows are never deleted.
    The ledger is stored in a ``ledgers`` directory next to the table. See ``LoadLedger.taking`` for ``only_load``.
    """
    parent_dir, _, table_name = table.path.rpartition("/")
    ledger = LoadLedger(table.spark, f"{parent_dir or '.'}/ledgers/{table_name}")
    ledger.adopt(table, load_column)
    with ledger.taking(df, load_column, only_load) as classification:
        classification.append(table, df, narrow_by)


def _fingerprint_aggregates(df: DataFrame) -> tuple[Column, Column]:
    """Return the row count and checksum aggregates that identify a load's content in the ledger."""
    # Spark's hash skips nulls, so also hash each column's null flag.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return count("*").alias("n_rows"), F.sum(row_hash.cast("decimal(38)")).cast(
        "string"
    ).alias("fingerprint")
