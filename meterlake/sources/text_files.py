"""Text file I/O for meters and other source systems. Directories are read recursively; ``file_name`` is a path."""

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    trim,
    try_element_at,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterlake.functions.parsing import (
    CLOCK_TIME_FORMAT,
    LANDING_TIME_FORMAT,
    format_time,
    parse_time,
    split_fields,
)
from meterlake.operators.layouts import LANDING
from meterlake.operators.lookups import lookup
from meterlake.operators.reads import READ_TIME_COL
from meterlake.operators.weather import MEASURES
from meterlake.sources.inputs import SCHEMAS
from meterlake.workspace import materialize, pin_partitions

Reader = DataFrameReader | DataStreamReader
CsvOptions = Mapping[str, str] | None

# With a null sentinel that no file contains, an empty field is still null but a quoted empty field stays empty.
CSV_DEFAULTS = {"escape": '"', "nullValue": "\0null\0", "recursiveFileLookup": "true"}

# Weather files may name their timestamp column "time".
WEATHER_COLUMN_ALIASES = {"time": "observed_at"}


def read_lines(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read text files as ``file_name, line_no, line``, numbered from 1. By default any line ending is accepted."""
    return with_line_numbers(
        pin_partitions(scan_lines(spark.read, folder, line_separator))
    )


def scan_lines(
    reader: Reader, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Scan text files as ``file_name, split_start, line``, using either ``spark.read`` or ``spark.readStream``."""
    return reader.text(folder, lineSep=line_separator, recursiveFileLookup=True).select(
        _file_name(),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def with_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``scan_lines`` output. Input splits must be stable, as in a pinned scan or a micro-batch.

    Large files are read in parallel splits. A split's lines are consecutive within their task, so a line's number
    is derived from its offset within the split and the line counts of the preceding splits. Only those counts are
    materialized; the text is neither copied nor shuffled.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = scanned_df.withColumn("row_id", monotonically_increasing_id())
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("n_lines")
    offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(F.min("row_id").alias("first_id"), count("*").alias("n_lines"))
        .select(*split_keys, (lines_before + 1 - col("first_id")).alias("shift"))
    )
    line_no = col("row_id") + col("shift")
    return lookup(lines_df, offsets_df, split_keys).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def read_flow_files(reader: Reader, folder: str) -> DataFrame:
    """Read each non-empty file as one ``file_id, received_at, content`` row, with its path as the ID.

    Accepts a batch or streaming reader.
    """
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        _file_name().alias("file_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("content"),
    )


def write_landing(
    reads_df: DataFrame, folder: str, time_format: str = LANDING_TIME_FORMAT
) -> None:
    """Write landing files with a header to a new directory. Only values containing the separator are quoted."""
    if time_format not in (LANDING_TIME_FORMAT, CLOCK_TIME_FORMAT):
        raise ValueError(
            f"landing files have times as {LANDING_TIME_FORMAT} or {CLOCK_TIME_FORMAT}"
        )
    landing_df = reads_df.select(
        "meter_id",
        "obis_code",
        format_time(col(READ_TIME_COL), time_format).alias("reading_time"),
        "reading_value",
        lit("").alias("error_code"),
        "reading_type",
    )
    landing_df.write.csv(
        folder,
        sep=LANDING.separator,
        header=True,
        escape='"',
        escapeQuotes=False,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_geo(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read ``meter_id, lat, lon`` and the source lines from headerless CSV. Non-numeric coordinates become null."""
    lines_df = read_lines(spark, folder, line_separator).withColumn(
        "fields", split_fields(col("line"), ",", "any")
    )
    columns = enumerate(StructType.fromDDL(SCHEMAS["meter_geo"]))
    return lines_df.withColumns(
        {c.name: get("fields", i).try_cast(c.dataType) for i, c in columns}
    ).drop("fields")


def read_site_addresses(
    spark: SparkSession, folder: str, csv_options: CsvOptions = None
) -> DataFrame:
    """Read 17-column address CSV files with a header. Postal codes are kept as strings."""
    return _read_csv(
        spark.read, folder, SCHEMAS["site_addresses"], csv_options, header=True
    )


def read_weather(
    spark: SparkSession, folder: str, csv_options: CsvOptions = None
) -> DataFrame:
    """Read weather CSV files with a header, in any column order. Missing optional columns are filled with nulls.

    Raises ``ValueError`` if a file is missing the timestamp column or a measure required by the models.
    """
    headers_df = materialize(
        _read_header_lines(spark, folder)
        .withColumn("names", _parse_column_names(col("line")))
        .drop("line")
    )
    missing_cols = array_except(lit(["observed_at", *MEASURES]), "names")
    if (
        invalid_file := headers_df.select("file_name", missing_cols.alias("missing"))
        .filter(size("missing") > 0)
        .first()
    ):
        raise ValueError(
            f"weather file {invalid_file.file_name} lacks the columns {', '.join(invalid_file.missing)}"
        )
    # Only file names are collected to the driver, as the directory listing already did. Each file is then read once.
    files_by_header = (
        headers_df.groupBy("names").agg(collect_list("file_name")).collect()
    )
    dfs = [
        _read_weather_layout(spark, [*map(unquote, files)], names, csv_options)
        for names, files in files_by_header
    ]
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else spark.createDataFrame([], SCHEMAS["weather_hourly"])
    )


def _read_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.text(folder, recursiveFileLookup=True)
        .filter(col("_metadata.file_block_start") == 0)
        .select(_file_name(), "value", monotonically_increasing_id().alias("row_id"))
        .groupBy("file_name")
        .agg(min_by("value", "row_id").alias("line"))
    )


def _parse_column_names(header: Column) -> Column:
    alias_map = create_map(
        *[lit(name) for pair in WEATHER_COLUMN_ALIASES.items() for name in pair]
    )
    names = transform(split_fields(header, ",", "any"), lambda name: lower(trim(name)))
    return transform(
        names, lambda name: coalesce(try_element_at(alias_map, name), name)
    )


def _read_weather_layout(
    spark: SparkSession, files: list[str], column_names: list[str], options: CsvOptions
) -> DataFrame:
    raw_cols = {name: col(f"field_{column_names.index(name)}") for name in column_names}
    typed_cols = {
        column.name: raw_cols.get(column.name, lit(None)).try_cast(column.dataType)
        for column in StructType.fromDDL(SCHEMAS["weather_hourly"])
    } | {"observed_at": parse_time(trim(raw_cols["observed_at"]), CLOCK_TIME_FORMAT)}
    schema = ", ".join(
        f"field_{position} string" for position in range(len(column_names))
    )
    raw_df = _read_csv(spark.read, files, schema, options, header=True)
    return raw_df.select(*[column.alias(name) for name, column in typed_cols.items()])


def _read_csv(
    reader: Reader,
    paths: str | list[str],
    schema: str,
    options: CsvOptions,
    **overrides: str | bool,
) -> DataFrame:
    return (
        reader.schema(schema)
        .options(**{**CSV_DEFAULTS, **(options or {}), **overrides})
        .csv(paths)
    )


def _file_name() -> Column:
    return col("_metadata.file_path").alias("file_name")
