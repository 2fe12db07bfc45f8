"""Exactly-once streaming ingestion of landing files into the lake."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.layouts import LANDING, Layout, normalize_lines
from meterlake.sources.inputs import create_stream_reader
from meterlake.sources.lake import Lake
from meterlake.sources.text_files import with_line_numbers, scan_lines
from meterlake.streaming.live import LiveTable


class LandingIngestor(LiveTable):
    """Ingests each micro-batch of files as one load. Feeds that share a lake must have different names."""

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        layout: Layout = LANDING,
        name: str = "landing",
    ):
        super().__init__(spark, f"{lake.root}/feeds/{name}")
        self.lake = lake
        self.layout = layout

    def watch(self, landing_dir: str) -> DataFrame:
        """Return a streaming DataFrame of the lines of the files in ``landing_dir``."""
        return scan_lines(
            create_stream_reader(self.spark), landing_dir, self.layout.line_separator
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.lake.accept(
            normalize_lines(with_line_numbers(batch), self.layout),
            self.load_id(batch_id),
        )

    def read(self) -> DataFrame:
        return self.lake.clean.read()

    def load_id(self, batch_id: int) -> str:
        """Build a batch's load ID from the query ID, which is stable across restarts and unique per checkpoint."""
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:08}"


class LiveReads(LandingIngestor):
    """Also writes each batch to the reads table immediately. The lake's next ``publish`` refreshes the rollups."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        super().update(batch, batch_id)
        self.lake.file(self.lake.clean.read(load_id=[self.load_id(batch_id)]))

    def read(self) -> DataFrame:
        return self.lake.reads.read()
