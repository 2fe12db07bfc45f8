"""Helpers for building small test inputs and inspecting job output."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from meterlake.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str, **offset: float) -> datetime:
    return datetime.fromisoformat(text) + timedelta(**offset)


def on(text: str, offset_days: int = 0) -> date:
    return date.fromisoformat(text) + timedelta(days=offset_days)


def read(
    meter, time, value, kind="INT", obis="1.8.0", error=None, loaded=None
) -> tuple:
    """Build a ``readings`` row. The load date defaults to the day after the reading."""
    time = at(time) if isinstance(time, str) else time
    return (
        meter,
        obis,
        time,
        value,
        error,
        kind,
        on(loaded) if loaded else time.date() + timedelta(days=1),
    )


def make_error_read(meter, time, code="E1", loaded=None) -> tuple:
    return read(meter, time, None, "ERR", error=code, loaded=loaded)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is an input table name or comma-separated ``name type`` pairs."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(columns)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(table, SCHEMAS.get(schema, schema))


def track_row_reads(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator every time Spark reads one."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(increment_counter, "boolean").asNondeterministic()())


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write each table to a Parquet file in the directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write UTF-8 text files without newline translation."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def list_data_files(directory: Path) -> set[str]:
    """List the part files under a directory. Spark gives every file it writes a unique name."""
    return {str(file.relative_to(directory)) for file in directory.rglob("part-*")}


def read_text_lines(directory: Path) -> list[str]:
    return [
        line
        for file in sorted(directory.rglob("part-*"))
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def read_json_lines(directory: Path) -> list[dict]:
    return [json.loads(line) for line in read_text_lines(directory)]
