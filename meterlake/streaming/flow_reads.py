"""Streaming table of the latest value of each half-hourly read, decoded from incoming flow files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from meterlake.operators.flows import FLOWS, HALF_HOURLY_FLOW, decode_leniently
from meterlake.operators.reads import READ_TIME_COL
from meterlake.sources.batch_table import BatchTable
from meterlake.sources.table import Table
from meterlake.streaming.live import LiveTable

READ_KEY = ["meter_id", "obis_code", READ_TIME_COL]

# Versions of a read are compared on these columns, in order, and the highest is kept.
VERSION_COLUMNS = ["received_at", "file_id", "line_no", "reading_value"]


class LiveFlowReads(LiveTable):
    """Consumes a stream of ``file_id, received_at, content``. Invalid lines are skipped without rejecting the file."""

    def __init__(self, spark: SparkSession, folder: str, file_id_type: str = "string"):
        super().__init__(spark, folder)
        schema_ddl = (
            f"meter_id string, obis_code string, {READ_TIME_COL} timestamp_ntz, reading_value double, "
            f"received_at timestamp_ntz, file_id {file_id_type}, line_no bigint"
        )
        self.reads = BatchTable(
            Table.declare(
                spark, f"{folder}/reads", schema_ddl, sort_by=(READ_TIME_COL,)
            ),
            _get_latest_versions,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        decoded_df = decode_leniently(
            batch, {HALF_HOURLY_FLOW: FLOWS[HALF_HOURLY_FLOW]}
        )
        self.reads.add(decoded_df, batch_id)

    def read(self) -> DataFrame:
        return self.reads.read().select(*READ_KEY, "reading_value", "file_id")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(READ_KEY).agg(
        F.max(struct(*VERSION_COLUMNS)).alias("newest")
    )
    return latest_df.select(*READ_KEY, "newest.*")
