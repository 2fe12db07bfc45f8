"""Table holding the current version of each meter read."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from meterlake.operators.corrections import (
    across_loads,
    once_per_load,
    deduplicate_reads,
)
from meterlake.operators.narrowing import split_by_overlap
from meterlake.operators.reads import READ_TIME_COL
from meterlake.sources.batch_table import BatchTable
from meterlake.sources.table import Table

COLUMNS = (
    f"meter_id string, obis_code string, reading_type string, {READ_TIME_COL} timestamp_ntz, reading_value double, "
    "error_value string, load_date date, n_versions bigint, load_id string"
)


class CurrentReads:
    """Stores only each load's own deduplicated reads, however old. Conflicts across loads are resolved on read."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(Table.declare(spark, path, COLUMNS), once_per_load)

    def merge(self, reads: DataFrame, load_id: str) -> None:
        """Upsert new and corrected reads. Idempotent for a given ``load_id``."""
        self.table.add(deduplicate_reads(reads).withColumn("load_id", lit(load_id)))

    def read(self) -> DataFrame:
        """Return the current reads. Rows of the largest load that overlap no other load bypass deduplication."""
        segment_dfs = [
            df.withColumn("part", lit(index))
            for index, df in enumerate(self.table.each_part())
        ]
        stored_df = reduce(DataFrame.unionByName, segment_dfs)
        columns = self.table.layout.schema.names[:-1]
        largest_load = (
            stored_df.groupBy("part", "load_id").count().orderBy(desc("count")).first()
        )
        if largest_load is None:
            return stored_df.select(columns)
        in_largest_load = (col("part") == largest_load.part) & col(
            "load_id"
        ).eqNullSafe(largest_load.load_id)
        other_loads_df = stored_df.filter(~in_largest_load)
        overlapping_df, non_overlapping_df = split_by_overlap(
            stored_df.filter(in_largest_load), other_loads_df
        )
        return non_overlapping_df.select(columns).unionByName(
            across_loads(overlapping_df.unionByName(other_loads_df))
        )
