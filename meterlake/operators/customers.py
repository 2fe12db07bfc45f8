"""Parse customer records from the lines of headerless customer files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from meterlake.functions.parsing import parse_number, split_fields, trim_to_null

SEPARATOR = ";"

# The fields of a line, in order. The coordinates are optional; zip stays a string to preserve leading zeros.
TEXT_FIELDS = (
    "customer_id",
    "name",
    "zip",
    "city",
    "state",
    "street",
    "phone",
    "meter_id",
)
POSITION_FIELDS = ("lat", "lon")


def parse_customers(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns, setting ``reject_reason`` if the field count is wrong."""
    field_names = TEXT_FIELDS + POSITION_FIELDS
    string_cols = {
        name: trim_to_null(get("fields", position))
        for position, name in enumerate(field_names)
    }
    has_valid_field_count = size("fields").isin(len(TEXT_FIELDS), len(field_names))
    return (
        lines.withColumn("fields", split_fields(col("line"), SEPARATOR))
        .withColumns(
            string_cols
            | {name: parse_number(string_cols[name]) for name in POSITION_FIELDS}
        )
        .withColumn("reject_reason", when(~has_valid_field_count, "field_count"))
        .drop("fields")
    )
