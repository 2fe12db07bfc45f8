"""A materialized rollup that is built once and then refreshed incrementally by period."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date, lit
from pyspark.sql.types import StructType

from meterlake.operators.reads import INTERVAL
from meterlake.operators.rollups import Grain, rollup
from meterlake.sources.table import Table

# Returns the readings for the given days, or all readings if passed None.
ReadsLoader = Callable[[Collection[date] | None], DataFrame]


class RollupTable:
    """A Parquet rollup partitioned according to its grain. ``refreshed`` flags rows from an incremental refresh."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grain: Grain,
        types: Collection[str] | None = (INTERVAL,),
    ):
        period_ddl = (
            spark.range(0)
            .withColumns(grain.columns(current_date()))
            .drop("id")
            .schema.toDDL()
        )
        schema = StructType.fromDDL(
            f"meter_id string, {period_ddl}, aggregated_consumption double, refreshed boolean"
        )
        self.grain = grain
        self.types = types
        self.table = Table(
            spark, path, schema.toNullable(), grain.partition_by, sort_by=("meter_id",)
        )

    def build(self, reads_df: DataFrame) -> None:
        """Rebuild the entire rollup from ``reads_df``."""
        self.table.overwrite(
            rollup(reads_df, self.grain, self.types).withColumn("refreshed", lit(False))
        )

    def refresh(self, load_reads: ReadsLoader, affected_days: Collection[date]) -> None:
        """Recompute the partitions containing ``affected_days``, or run a full build if none has completed.

        Partitions are recomputed from the readings rather than adjusted by deltas, so a refresh is safe to retry.
        """
        if not self.table.is_built():
            self.build(load_reads(None))
        elif affected_days:
            recomputed_df = rollup(
                load_reads(self.grain.days_to_redo(affected_days)),
                self.grain,
                self.types,
            )
            self.table.replace_partitions(
                recomputed_df.withColumn("refreshed", lit(True))
            )

    def read(self) -> DataFrame:
        """Read the stored aggregates without the ``refreshed`` flag."""
        return self.table.read().drop("refreshed")
