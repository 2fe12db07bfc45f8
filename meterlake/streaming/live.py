"""Base class for streaming tables.

Late reads must never be dropped, so there is no watermark and Spark cannot evict state. State that grows over time is
therefore kept in Parquet rather than in Spark's state store. Each micro-batch is reduced and stored under its batch
ID, so replays are idempotent and late reads require no rewrites. See ``sources.batch_table``.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.session import small_tasks


class LiveTable(ABC):
    """A persisted result updated from a stream. Its tables and checkpoint are in ``folder`` and must stay together."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint.

        Triggers every ``trigger_interval`` (e.g. ``"5 minutes"``) if set, otherwise stops after the available data.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.update)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> Self:
        """Start the query and block until it terminates. Tasks stay small regardless of batch size."""
        with small_tasks(self.spark):
            self.start(stream, trigger_interval).awaitTermination()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of prepared rows. Spark replays the same batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""
