"""Merge-on-read tables: pre-aggregated batches are stored separately, so write cost scales with the batch size."""

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from meterlake.sources import folders
from meterlake.sources.table import Table, create_empty_df

# Number of segments at one level that are compacted into one at the next. Part of the on-disk format.
FAN_IN = 16


class BatchTable:
    """A table with tiered compaction, stored as segment directories that each follow ``layout``.

    The number of segments at each level matches the corresponding base-16 digit of the batch count. A batch is
    normally written to the next level 0 segment. Every 16th batch is instead compacted with the previous 15 into a
    level 1 segment, every 256th into a level 2 segment, and so on. A row is thus rewritten once per level, and readers
    open fewer than 16 segments per level. Writes are atomic: each batch writes one segment, which readers ignore until
    its commit marker exists. Directories of compacted segments are overwritten when their slot is reused.

    ``combine`` reduces rows to a smaller, equivalent set. Its result must not depend on how rows are split across calls.
    """

    def __init__(
        self, layout: Table, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ):
        self.layout = layout
        self.combine = combine

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        return self._last_marker()[0]

    def has(self, batch_id: int) -> bool:
        """Return whether a streaming batch is already committed. Only the latest batch can be replayed."""
        last_batch_id = self._last_marker()[1]
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.layout.path} is ahead of batch {batch_id}: it belongs to another checkpoint"
            )
        return last_batch_id == batch_id

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch that the caller has pre-aggregated, unless ``batch_id`` matches the last committed batch."""
        if batch_id is not None and self.has(batch_id):
            return
        n_committed, last_batch_id = self._last_marker()
        existing, (target, *retained) = self._folders(n_committed), self._folders(
            n_committed + 1
        )
        if to_compact := existing[: len(existing) - len(retained)]:
            df = self.combine(
                _union_by_name(
                    [
                        df.select(self.layout.schema.names),
                        *[table.read() for table in to_compact],
                    ]
                )
            )
        target.overwrite(df)
        marker = f"_BATCH_{n_committed + 1}_{last_batch_id if batch_id is None else batch_id}"
        folders.write_bytes(self.layout.spark, f"{target.path}/{marker}", b"")

    def parts(self, **filters: Collection[Any]) -> DataFrame:
        """Return the union of all segments without applying ``combine``. ``filters`` are passed to ``Table.read``."""
        return _union_by_name(self.each_part(**filters))

    def each_part(self, **filters: Collection[Any]) -> list[DataFrame]:
        """Return one DataFrame per segment. The first holds the latest batch and any batches compacted with it."""
        segment_dfs = [
            table.read(**filters) for table in self._folders(self.n_batches())
        ]
        return segment_dfs or [create_empty_df(self.layout.spark, self.layout.schema)]

    def read(self, **filters: Collection[Any]) -> DataFrame:
        """Read all segments and merge them with ``combine``."""
        return self.combine(self.parts(**filters))

    def _last_marker(self) -> tuple[int, ...]:
        markers = folders.glob_paths(
            self.layout.spark, f"{self.layout.path}/level*/_BATCH_*"
        )
        return max(
            (tuple(map(int, marker.rsplit("_", 2)[1:])) for marker in markers),
            default=(0, -1),
        )

    def _folders(self, n_batches: int) -> list[Table]:
        """Return the active segments after ``n_batches`` batches, newest first."""
        names, level = [], 0
        while n_batches:
            n_batches, n_segments = divmod(n_batches, FAN_IN)
            names += [f"level{level}-{slot:02}" for slot in reversed(range(n_segments))]
            level += 1
        return [
            replace(self.layout, path=f"{self.layout.path}/{name}") for name in names
        ]


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
