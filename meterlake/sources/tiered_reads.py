"""Two-tier storage for meter reads: a live table and an archive of old days, with the same schema and partitioning.

Data is archived file by file. A move first writes a manifest of its files, then appends their rows to the archive as
one load, and finally writes a commit marker, after which readers get those rows from the archive instead of the live
table. Small files are compacted from a staged copy, so a partition left partially overwritten by a crash can be
rewritten. Every write first completes any interrupted operation.

Obsolete files are deleted only if this instance wrote them. Those from earlier runs are left in place, are never
read, and are listed by ``spent_files`` for the storage system's own retention policy.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterlake.functions.times import DateTimeLike, format_compact_date
from meterlake.operators.reads import READ_COLUMNS, READ_TIME_COL, date_str
from meterlake.sources import folders
from meterlake.sources.loads import LoadLedger, append_idempotent
from meterlake.sources.table import Table

SMALL_FILE_BYTES = 16 * 2**20

COLUMNS = READ_COLUMNS | {
    "reading_type": "string not null",
    "load_date": "date",
    "load_id": "string",
    "move": "int",
    "date_str": "string",
}


class TieredReads:
    """Live and archive tables under ``root``. A row's ``move`` is the ID of the move that archived it, or null."""

    def __init__(self, spark: SparkSession, root: str):
        schema_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMNS.items()
        )
        self.spark = spark
        self.root = root
        self.live = Table.declare(
            spark,
            f"{root}/live",
            schema_ddl,
            partition_by=("reading_type", "date_str"),
            sort_by=("meter_id", READ_TIME_COL),
        )
        self.archive = replace(self.live, path=f"{root}/archive")
        self.moves = Table.declare(
            spark, f"{root}/moves", "file string, move int", partition_by=("move",)
        )
        self._own_files: set[str] = set()

    def add_load(self, reads: DataFrame, load_id: str) -> None:
        """Append a load to the live table idempotently.

        Late reads for already archived days stay in the live table until the next ``upkeep``.
        """
        self._resume()
        load_df = reads.withColumns(
            {
                "load_id": lit(load_id),
                "move": lit(None).cast("int"),
                "date_str": format_compact_date(READ_TIME_COL),
            }
        )
        with LoadLedger(self.spark, f"{self.root}/ledgers/live").taking(
            load_df, "load_id", load_id
        ) as delivery:
            delivery.append(self, load_df)

    def upkeep(
        self, cutoff: DateTimeLike, small_file_bytes: int = SMALL_FILE_BYTES
    ) -> int:
        """Archive the days before ``cutoff`` and compact live partitions that have multiple small files.

        Returns the ID of the latest move, or 0 if nothing has been archived.
        """
        self._resume()
        all_files = self.live.files()
        live_files = self._live_files(all_files)
        files_to_archive = {
            file
            for file in live_files
            if file.split("/")[-2] < f"date_str={date_str(cutoff)}"
        }
        if files_to_archive:
            manifest_df = self.spark.createDataFrame(
                pa.table({"file": list(map(_table_relative_path, files_to_archive))})
            )
            self.moves.partition(self._n_done("moves") + 1).overwrite(
                manifest_df.coalesce(1)
            )
            self._move(sorted(files_to_archive))
        small_file_counts = Counter(
            _parent_folder(file)
            for file in live_files.keys() - files_to_archive
            if live_files[file] < small_file_bytes
        )
        if files_to_compact := [
            file for file in live_files if small_file_counts[_parent_folder(file)] > 1
        ]:
            with self._noting_files(staging_table := self._next_staged()):
                staging_table.overwrite(self._rows_of(files_to_compact))
            self._merge(staging_table, all_files)
        return self._n_done("moves")

    def read_live(self) -> DataFrame:
        """Return the reads that have not been archived."""
        return self._rows_of(self._live_files(self.live.files()))

    def read_archive(self) -> DataFrame:
        """Return the reads archived by committed moves."""
        return self.archive.read().filter(col("move") <= self._n_done("moves"))

    def spent_files(self) -> list[str]:
        """List the obsolete files left behind by earlier runs."""
        obsolete_staged_files = (
            replace(self.live, path=f"{self.root}/staged").files().keys()
            - self._next_staged().files().keys()
        )
        all_files = self.live.files()
        return sorted(
            obsolete_staged_files
            | (all_files.keys() - self._live_files(all_files).keys())
        )

    def exists(self) -> bool:
        """Return whether any data has ever been appended."""
        return self.live.exists()

    def read(self) -> DataFrame:
        """Return the reads from both tiers as originally appended, with ``move`` set to null."""
        return self.read_live().unionByName(
            self.read_archive().withColumn("move", lit(None))
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the live table. ``df`` must contain all ``COLUMNS``."""
        with self._noting_files(self.live):
            self.live.append(df)

    def _resume(self) -> None:
        """Complete any move or compaction that was prepared but not committed."""
        if (manifest := self.moves.partition(self._n_done("moves") + 1)).is_built():
            manifest_paths = set(manifest.read().toArrow()["file"].to_pylist())
            self._move(
                [
                    file
                    for file in self.live.files()
                    if _table_relative_path(file) in manifest_paths
                ]
            )
        if (staging_table := self._next_staged()).is_built():
            self._merge(staging_table, self.live.files())

    def _move(self, files: list[str]) -> None:
        """Archive the live files listed in the next move's manifest."""
        move_id = self._n_done("moves") + 1
        archive_df = self._rows_of(files).withColumn("move", lit(move_id))
        append_idempotent(
            self.archive, archive_df, "move", narrow_by="date_str", only_load=move_id
        )
        self._finish(self.moves.partition(move_id), files)

    def _merge(self, staging_table: Table, existing_files: Collection[str]) -> None:
        """Overwrite live partitions with their staged copy. ``existing_files`` must include every live table file."""
        with self._noting_files(self.live, existing_files):
            self.live.replace_partitions(staging_table.read())
        self._finish(staging_table, staging_table.files())

    def _finish(self, step_table: Table, obsolete_files: Collection[str]) -> None:
        folders.write_bytes(self.spark, f"{step_table.path}/_DONE", b"")
        for file in self._own_files.intersection(obsolete_files):
            folders.delete_file(self.spark, file)

    def _n_done(self, subdir: str) -> int:
        return len(folders.glob_paths(self.spark, f"{self.root}/{subdir}/*/_DONE"))

    def _next_staged(self) -> Table:
        return replace(
            self.live,
            path=f"{self.root}/staged/{self._n_done('staged') + 1}",
            partition_by=(),
            sort_by=(),
        )

    def _live_files(self, file_sizes: dict[str, int]) -> dict[str, int]:
        archived_paths = (
            self.moves.read()
            .filter(col("move") <= self._n_done("moves"))
            .toArrow()["file"]
            .to_pylist()
        )
        excluded_paths = set(archived_paths)
        return {
            file: size
            for file, size in file_sizes.items()
            if _table_relative_path(file) not in excluded_paths
        }

    def _rows_of(self, files: Collection[str]) -> DataFrame:
        return self.live.read_paths([unquote(file) for file in files])

    @contextmanager
    def _noting_files(
        self, table: Table, existing_files: Collection[str] | None = None
    ) -> Iterator[None]:
        files_before = table.files() if existing_files is None else existing_files
        yield
        self._own_files |= table.files().keys() - files_before


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _table_relative_path(file: str) -> str:
    return "/".join(file.split("/")[-3:])
