"""The warehouse that other teams query, backed by Parquet directories or any database with a JDBC connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, when
from pyspark.sql.types import StructType

from meterlake.functions.geo import is_valid_position
from meterlake.functions.times import month_start
from meterlake.operators.customers import POSITION_FIELDS, TEXT_FIELDS, parse_customers
from meterlake.operators.reads import CALENDAR_COLUMNS, READ_COLUMNS, with_calendar
from meterlake.operators.rejects import accepted, filter_rejected
from meterlake.session import small_tasks, use_concurrent_writers
from meterlake.sources.batch_table import BatchTable
from meterlake.sources.loads import LoadLedger
from meterlake.sources.table import (
    Appendable,
    Table,
    collect_distinct_values,
    create_empty_df,
)
from meterlake.workspace import materialize

# Maximum lengths, in characters, of the warehouse's length-limited string columns.
COLUMN_WIDTHS = {"error_value": 16, "obis_code": 32, "reading_type": 32}

# Number of parallel connections used to read a database table.
JDBC_READ_PARTITIONS = 16


@dataclass(frozen=True)
class JdbcTable:
    """A database table. ``options`` are passed to Spark's JDBC source and must include ``url`` and ``dbtable``."""

    spark: SparkSession
    schema: StructType
    options: Mapping[str, str]

    def exists(self) -> bool:
        """Create the table if it is missing by appending an empty DataFrame. Always returns True."""
        self.append(create_empty_df(self.spark, self.schema))
        return True

    def read(self) -> DataFrame:
        """Read the table. Filters are pushed down to the database."""
        df = (
            self.spark.read.format("jdbc")
            .options(**{"preferTimestampNTZ": "true", **self.options})
            .load()
        )
        return df.select(
            [col(column.name).cast(column.dataType) for column in self.schema]
        )

    def append(self, df: DataFrame) -> None:
        """Insert rows using one connection per partition."""
        df.select(self.schema.names).write.format("jdbc").options(**self.options).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class Warehouse:
    """Writes tables to the database at ``jdbc_url`` if it is set, otherwise to Parquet under ``root``.

    Quarantine tables and ledgers are always stored under ``root``. ``jdbc_options`` holds extra options for Spark's
    JDBC source, keyed by table name. Redelivering a load appends only its rows that are missing from the warehouse.
    """

    spark: SparkSession
    root: str
    jdbc_url: str | None = None
    jdbc_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def export_reads(self, reads: DataFrame) -> DataFrame:
        """Append each load's missing rows and return the table. Overlong values are rejected, never truncated."""
        length_checks = [
            when(length(name) > width, f"long_{name}")
            for name, width in COLUMN_WIDTHS.items()
        ]
        source_df = reads.select(*READ_COLUMNS, "load_date")
        columns = [*READ_COLUMNS, *CALENDAR_COLUMNS, "load_date"]
        derived_columns = {
            "load_month": month_start("load_date"),
            "reject_reason": coalesce(*length_checks),
        }
        return self._load(
            "reads",
            source_df,
            with_calendar(source_df).withColumns(derived_columns),
            columns,
            "load_date",
            "load_month",
        )

    def export_new_files(self, reads: DataFrame, files: DataFrame) -> DataFrame:
        """Export the loads that have rows in a new or changed file. ``files`` lists the source files of ``reads``."""
        exported_files = BatchTable(
            Table(self.spark, f"{self.root}/ledgers/warehouse_files", files.schema)
        )
        new_files = files
        if exported_files.n_batches():
            new_files = materialize(files.subtract(exported_files.read()))
            in_new_file = col("_metadata.file_path").isin(
                collect_distinct_values(new_files, "file_path")
            )
            reads = reads.filter(
                col("load_date").isin(
                    collect_distinct_values(reads.filter(in_new_file), "load_date")
                )
            )
        warehouse_df = self.export_reads(reads)
        if not new_files.isEmpty():
            exported_files.add(new_files)
        return warehouse_df

    def import_customers(self, lines: DataFrame, load_id: str) -> DataFrame:
        """Append a load of customer lines idempotently and return the table."""
        source_df = lines.withColumn("load_id", lit(load_id))
        columns = ["file_name", "line_no", *TEXT_FIELDS, *POSITION_FIELDS, "load_id"]
        return self._load("customers", source_df, parse_customers(source_df), columns)

    def import_geo(self, geo: DataFrame, load_id: str) -> DataFrame:
        """Append a load of meter positions idempotently and return the table."""
        reject_reason = when(coalesce("meter_id", lit("")) == "", "no_meter").when(
            ~is_valid_position(col("lat"), col("lon")), "bad_position"
        )
        source_df = geo.withColumn("load_id", lit(load_id))
        columns = ["meter_id", "lat", "lon", "load_id"]
        return self._load(
            "geo",
            source_df,
            source_df.withColumn("reject_reason", reject_reason),
            columns,
        )

    def quarantined(self, table_name: str) -> DataFrame:
        """Return the rows rejected from ``table_name``, with their ``reject_reason``."""
        return self.spark.read.parquet(self._quarantine_path(table_name))

    def _load(
        self,
        table_name: str,
        source_df: DataFrame,
        validated_df: DataFrame,
        columns: list[str],
        load_column: str = "load_id",
        partition_column: str = "load_id",
    ) -> DataFrame:
        ledger = LoadLedger(self.spark, f"{self.root}/ledgers/warehouse_{table_name}")

        def get_target_table() -> Appendable:
            if self.jdbc_url is None:
                schema = validated_df.select(
                    *dict.fromkeys([*columns, partition_column])
                ).schema.toNullable()
                return Table(
                    self.spark,
                    f"{self.root}/warehouse/{table_name}",
                    schema,
                    (partition_column,),
                    regroup=False,
                )
            options = {
                "url": self.jdbc_url,
                "dbtable": f"meter_{table_name}",
                **_get_jdbc_partition_options(table_name, ledger),
            }
            schema = validated_df.select(columns).schema.toNullable()
            return JdbcTable(
                self.spark, schema, {**options, **self.jdbc_options.get(table_name, {})}
            )

        ledger.adopt(get_target_table(), load_column)
        with ledger.taking(source_df, load_column) as delivery, small_tasks(
            self.spark
        ), use_concurrent_writers(self.spark):
            delivery.append(
                Table(
                    self.spark, self._quarantine_path(table_name), validated_df.schema
                ),
                filter_rejected(validated_df),
            )
            delivery.append(
                get_target_table(),
                accepted(validated_df),
                narrow_by=None if self.jdbc_url else partition_column,
            )
        return get_target_table().read().select(columns)

    def _quarantine_path(self, table_name: str) -> str:
        return f"{self.root}/quarantine/warehouse_{table_name}"


def _get_jdbc_partition_options(table_name: str, ledger: LoadLedger) -> dict[str, str]:
    """Return the options for a partitioned JDBC read. Out-of-bounds rows go to the first or last partition."""
    first_load, last_load, max_rows = (
        ledger.entries.read().agg(F.min("load"), F.max("load"), F.max("n_rows")).first()
    )
    column, lower_bound, upper_bound = {
        "reads": (
            ("load_date", first_load, last_load)
            if first_load != last_load
            else ("hour", 0, 24)
        ),
        "customers": ("line_no", 0, max_rows or JDBC_READ_PARTITIONS),
        "geo": ("lat", -90, 90),
    }[table_name]
    return dict(
        partitionColumn=column,
        lowerBound=str(lower_bound),
        upperBound=str(upper_bound),
        numPartitions=str(JDBC_READ_PARTITIONS),
    )
