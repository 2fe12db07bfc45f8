"""Streaming outage tables built from error reads: episodes per meter and an hourly outage map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from meterlake.functions.times import epoch_hour, epoch_hour_to_timestamp
from meterlake.operators.outages import (
    build_episodes,
    aggregate_error_spans,
    merge_spans,
)
from meterlake.operators.reads import READ_TIME_COL, filter_error_reads
from meterlake.operators.sites import positions
from meterlake.sources.batch_table import BatchTable
from meterlake.sources.table import Table
from meterlake.streaming.live import LiveTable

CELLS_PER_DEGREE = 100
MAP_KEY = ["hour_start", "lat_cell", "lon_cell"]


class LiveOutageEpisodes(LiveTable):
    """Outage episodes that late reads can still extend or merge.

    Each batch stores only its own spans per error code, regardless of outage duration. Spans are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        span_schema = (
            "meter_id string, first_error timestamp_ntz, last_error timestamp_ntz"
        )
        spans_table = Table.declare(
            spark,
            f"{folder}/episodes",
            f"{span_schema}, error_value string, n_errors bigint",
        )
        self.pieces = BatchTable(spans_table, merge_spans)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_error_reads(stream).select(
            "meter_id", READ_TIME_COL, "error_value", "reading_type"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.pieces.add(merge_spans(aggregate_error_spans(batch)), batch_id)

    def read(self) -> DataFrame:
        return build_episodes(self.pieces.parts())


class LiveOutageMap(LiveTable):
    """Counts of error reads and affected meters per hour and grid cell.

    Counts are stored per meter to avoid double-counting meters across batches.
    """

    def __init__(self, spark: SparkSession, folder: str, geo: DataFrame):
        super().__init__(spark, folder)
        cell_columns = {
            f"{name}_cell": floor(col(name) * CELLS_PER_DEGREE).cast("int")
            for name in ("lat", "lon")
        }
        self.cells = positions(geo).withColumns(cell_columns).drop("lat", "lon")
        schema_ddl = "hour_start timestamp_ntz, lat_cell int, lon_cell int, meter_id string, n_errors bigint"
        self.meters = BatchTable(
            Table.declare(spark, f"{folder}/map", schema_ddl, sort_by=("hour_start",)),
            _merge_error_counts,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_error_reads(stream).select(
            "meter_id",
            epoch_hour_to_timestamp(epoch_hour(READ_TIME_COL)).alias("hour_start"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        error_counts_df = batch.groupBy(batch.columns).agg(count("*").alias("n_errors"))
        self.meters.add(error_counts_df.join(self.cells, "meter_id"), batch_id)

    def read(self) -> DataFrame:
        by_hour_and_cell = self.meters.read().groupBy(MAP_KEY)
        return by_hour_and_cell.agg(
            F.sum("n_errors").alias("n_errors"), count("*").alias("n_meters")
        )


def _merge_error_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*MAP_KEY, "meter_id").agg(F.sum("n_errors").alias("n_errors"))
