"""Normalize meter file fields to the read schema. Supporting a new file format only requires a new ``Layout``."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    lower,
    substring,
    trim,
    when,
)

from meterlake.functions import parsing
from meterlake.functions.parsing import (
    CLOCK_TIME_FORMAT,
    LANDING_TIME_FORMAT,
    Quoting,
    split_fields,
    trim_to_null,
)
from meterlake.operators.lookups import lookup
from meterlake.operators.reads import (
    INTERVAL,
    READ_COLUMNS,
    READING_TYPES,
    REGISTER,
    READ_TIME_COL,
)

PARSERS: dict[str, Callable[[Column], Column]] = {
    "text": lambda text: text,
    "number": parsing.parse_number,
    "non_number": parsing.non_number,
    "landing_time": lambda text: parsing.parse_time(text, LANDING_TIME_FORMAT),
    "clock_time": lambda text: parsing.parse_time(
        substring(text, 1, len(CLOCK_TIME_FORMAT)), CLOCK_TIME_FORMAT
    ),
}


@dataclass(frozen=True)
class Field:
    """A mapping from a 1-based field ``position`` to the read column ``name``. ``type`` is a key of ``PARSERS``."""

    position: int
    name: str
    type: str = "text"

    def __post_init__(self) -> None:
        if (
            self.position < 1
            or self.name not in READ_COLUMNS
            or self.type not in PARSERS
        ):
            raise ValueError(
                f"{self} needs a position from 1, the name of a read column and a type of {list(PARSERS)}"
            )


@dataclass(frozen=True)
class Layout:
    """A file format. Fields that share a name are coalesced in order, with ``constants`` as the fallback.

    Without a ``line_separator``, any line ending is accepted.
    """

    separator: str
    fields: tuple[Field, ...]
    constants: Mapping[str, str] = field(default_factory=dict)
    has_header: bool = True
    quoting: Quoting = "none"
    line_separator: str | None = None

    def columns(self, values: Column) -> dict[str, Column]:
        """Build the read columns from an array of a row's fields. Empty and missing fields become null."""
        return {name: self._column(name, values) for name in READ_COLUMNS}

    def _column(self, name: str, values: Column) -> Column:
        parsed = [
            PARSERS[f.type](trim_to_null(get(values, f.position - 1)))
            for f in self.fields
            if f.name == name
        ]
        return coalesce(*parsed, lit(self.constants.get(name)).cast(READ_COLUMNS[name]))


# The default landing file format. Some meters put their error code in the value field. Not every file has a header, so
# no line is skipped: a header fails validation like any other invalid row. Only fields with a semicolon are quoted.
LANDING = Layout(
    ";",
    (
        Field(1, "meter_id"),
        Field(2, "obis_code"),
        Field(3, READ_TIME_COL, "landing_time"),
        Field(4, "reading_value", "number"),
        Field(5, "error_value"),
        Field(4, "error_value", "non_number"),
        Field(6, "reading_type"),
    ),
    has_header=False,
    quoting="separator",
)

# Head-end files, whose fourth field holds either a value or an error code.
MIXED_VALUE = Layout(
    "|",
    (
        Field(1, "meter_id"),
        Field(2, "obis_code"),
        Field(3, READ_TIME_COL, "landing_time"),
        Field(4, "reading_value", "number"),
        Field(4, "error_value", "non_number"),
        Field(5, "reading_type"),
    ),
    has_header=False,
)

# A metering system's twelve-field export of register totals.
METER_EXPORT = Layout(
    ";",
    (
        Field(1, "meter_id"),
        Field(5, READ_TIME_COL, "landing_time"),
        Field(6, "reading_value", "number"),
        Field(7, "obis_code"),
    ),
    {"reading_type": REGISTER},
)

# Half-hourly household files, with and without the tariff and segment fields.
HOUSEHOLD_LONG = Layout(
    ",",
    (
        Field(1, "meter_id"),
        Field(3, READ_TIME_COL, "clock_time"),
        Field(4, "reading_value", "number"),
    ),
    {"obis_code": "", "reading_type": INTERVAL},
)
HOUSEHOLD_SHORT = Layout(
    ",",
    (
        Field(1, "meter_id"),
        Field(2, READ_TIME_COL, "clock_time"),
        Field(3, "reading_value", "number"),
    ),
    {"obis_code": "", "reading_type": INTERVAL},
)

LAYOUTS = {
    "landing": LANDING,
    "mixed_value": MIXED_VALUE,
    "meter_export": METER_EXPORT,
    "household_long": HOUSEHOLD_LONG,
    "household_short": HOUSEHOLD_SHORT,
}

# The header name that identifies the long household layout, and the positions of its fields outside the read schema.
TARIFF_HEADER_NAME = "stdortou"
TARIFF_POSITION = 2
SEGMENT_GROUP_POSITION = 6


def normalize(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the read columns and a ``reject_reason`` to rows that have a ``fields`` array."""
    return _with_reject_reason(df.withColumns(layout.columns(col("fields"))))


def normalize_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Split and normalize text lines, using ``line_no`` to skip the header if the layout has one."""
    data_lines = lines.filter(col("line_no") > 1) if layout.has_header else lines
    return normalize(
        data_lines.withColumn(
            "fields", split_fields(col("line"), layout.separator, layout.quoting)
        ),
        layout,
    )


def normalize_household(lines: DataFrame, file_key: str = "file_name") -> DataFrame:
    """Normalize household files, detecting each file's layout from its header. Adds ``has_tariff``.

    If a file has no line 1, its lines are rejected as ``no_header``.
    """
    split_lines = lines.withColumn(
        "fields", split_fields(col("line"), HOUSEHOLD_LONG.separator)
    )
    has_tariff = lower(trim(get("fields", TARIFF_POSITION - 1))).eqNullSafe(
        TARIFF_HEADER_NAME
    )
    headers = split_lines.filter(col("line_no") == 1).select(
        file_key, has_tariff.alias("has_tariff")
    )
    long_cols = HOUSEHOLD_LONG.columns(col("fields"))
    short_cols = HOUSEHOLD_SHORT.columns(col("fields"))
    read_cols = {
        name: when(col("has_tariff"), long_cols[name]).otherwise(short_cols[name])
        for name in READ_COLUMNS
    }
    reads = _with_reject_reason(
        lookup(
            split_lines.filter(col("line_no") > 1), headers, [file_key], "left"
        ).withColumns(read_cols)
    )
    return reads.withColumn(
        "reject_reason",
        when(isnull("has_tariff"), "no_header").otherwise(reads.reject_reason),
    )


def _with_reject_reason(reads: DataFrame) -> DataFrame:
    is_known_type = coalesce(col("reading_type").isin(list(READING_TYPES)), lit(False))
    return reads.withColumn(
        "reject_reason",
        when(isnull("meter_id"), "no_meter")
        .when(isnull(READ_TIME_COL), "bad_time")
        .when(~is_known_type, "bad_type"),
    )
