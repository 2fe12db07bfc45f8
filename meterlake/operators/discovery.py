"""Schema inference for feeds whose files have differing headers and no declared schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lower,
    map_filter,
    map_from_arrays,
    transform,
    transform_values,
    trim,
    when,
)

from meterlake.functions.parsing import (
    NUMBER_PATTERN,
    is_full_match,
    non_number,
    parse_number,
    split_fields,
    trim_to_null,
)
from meterlake.operators.lookups import lookup

DEFAULT_SEPARATOR = ","
FEED_SEPARATORS: Mapping[str, str] = {"export": ";"}


def discover_schema(
    lines: DataFrame, separators: Mapping[str, str] = FEED_SEPARATORS
) -> DataFrame:
    """Profile each column of each feed: its file count, its counts of empty, numeric and text values, and its type."""
    value = col("value")
    is_data = col("is_data")
    is_number = col("is_number")
    inferred_type = (
        when(col("n_numbers") == 0, "string")
        .when(col("n_texts") > 0, "mixed")
        .when(col("n_fractions") > 0, "double")
        .otherwise("bigint")
    )
    return (
        _with_header_positions(lines, separators)
        .select("*", explode("positions").alias("column_name", "position"))
        .withColumn("value", trim_to_null(get("fields", col("position"))))
        .withColumn("is_number", when(is_data, is_full_match(value, NUMBER_PATTERN)))
        .groupBy("feed", "column_name")
        .agg(
            count_if(col("line_no") == 1).alias("n_files"),
            count_if(is_data & value.isNull()).alias("n_empty"),
            count_if(is_number).alias("n_numbers"),
            count_if(~is_number).alias("n_texts"),
            count_if(is_number & value.contains(".")).alias("n_fractions"),
        )
        .withColumn("inferred_type", inferred_type)
        .drop("n_fractions")
    )


def merge_layouts(
    lines: DataFrame, separators: Mapping[str, str] = FEED_SEPARATORS
) -> DataFrame:
    """Return every data line with its values keyed by column name, regardless of the column order in its file.

    Values are split between the ``numbers`` and ``texts`` maps, so mixed-type columns lose no data.
    """
    values = transform_values(
        "positions", lambda _, position: trim_to_null(get("fields", position))
    )

    def parse_values(parser: Callable[[Column], Column]) -> Column:
        parsed = transform_values("values", lambda _, text: parser(text))
        return map_filter(parsed, lambda _, value: value.isNotNull())

    return (
        _with_header_positions(lines, separators)
        .filter("is_data")
        .withColumn("values", values)
        .select(
            "feed",
            "file_id",
            "line_no",
            parse_values(parse_number).alias("numbers"),
            parse_values(non_number).alias("texts"),
        )
    )


def _with_header_positions(
    lines: DataFrame, separators: Mapping[str, str]
) -> DataFrame:
    """Add ``fields``, ``is_data`` and ``positions``, which maps each name in the file's header to its first index."""
    line = col("line")
    feed_splits = [
        when(col("feed") == feed, split_fields(line, separator))
        for feed, separator in separators.items()
    ]
    fields = coalesce(*feed_splits, split_fields(line, DEFAULT_SEPARATOR))
    distinct_names = array_distinct(array_remove("names", ""))
    first_positions = transform(
        distinct_names, lambda name: array_position("names", name).cast("int") - 1
    )
    headers = (
        lines.filter(col("line_no") == 1)
        .withColumn("names", transform(fields, lambda name: lower(trim(name))))
        .select(
            "feed",
            "file_id",
            line.alias("header"),
            map_from_arrays(distinct_names, first_positions).alias("positions"),
        )
    )
    with_headers = lookup(lines, headers, ["feed", "file_id"])
    return with_headers.withColumns(
        {"fields": fields, "is_data": line != col("header")}
    )
