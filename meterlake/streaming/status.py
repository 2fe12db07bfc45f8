"""Current status of each meter: when it last reported, its last error, and whether it is in an outage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from meterlake.operators.reads import ERROR, INTERVAL, READ_TIME_COL
from meterlake.sources.merged_table import MergedTable
from meterlake.streaming.live import LiveTable


class LiveMeterStatus(LiveTable):
    """Tracks meter status in Spark's state store, since the state is bounded at one row per meter.

    All aggregates are maxima, so late and duplicate rows cannot corrupt the result.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.status = MergedTable.by_meter(
            spark,
            f"{folder}/status",
            "meter_id string, last_seen timestamp_ntz, last_interval_time timestamp_ntz, "
            "last_error_time timestamp_ntz, last_error_value string, in_outage boolean",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        reading_type = col("reading_type")
        last_interval = F.max(
            when(
                (reading_type == INTERVAL) & col("reading_value").isNotNull(),
                col(READ_TIME_COL),
            )
        )
        last_error = F.max(
            when(reading_type == ERROR, struct(READ_TIME_COL, "error_value"))
        )
        has_recovered = coalesce(last_interval > last_error[READ_TIME_COL], lit(False))
        return stream.groupBy("meter_id").agg(
            F.max(READ_TIME_COL).alias("last_seen"),
            last_interval.alias("last_interval_time"),
            last_error[READ_TIME_COL].alias("last_error_time"),
            last_error["error_value"].alias("last_error_value"),
            (last_error.isNotNull() & ~has_recovered).alias("in_outage"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.status.merge(batch, _upsert, batch_id)

    def read(self) -> DataFrame:
        return self.status.read()


def _upsert(stored: DataFrame, changed: DataFrame) -> DataFrame:
    return stored.join(changed, "meter_id", "left_anti").unionByName(changed)
