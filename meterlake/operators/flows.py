"""Decode industry flow files, which consist of a header, hierarchical ``|``-separated records and a trailer.

The input has one row per file, with its ``file_id`` and ``content``. Records inherit from the parent records above
them, but a top-level record resets that context, so long files are split at top-level records into chunks that are
decoded independently. Chunks are repartitioned while they are still one row each, so the windows that forward-fill
parent records onto their readings need no further shuffle.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    isnull,
    last,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring_index,
    timestamp_add,
    transform,
    try_element_at,
    upper,
    when,
)

from meterlake.functions.parsing import (
    COMPACT_DATE_FORMAT,
    COMPACT_TIME_FORMAT,
    parse_number,
    parse_time,
    split_fields,
)
from meterlake.operators.lookups import lookup
from meterlake.operators.reads import (
    ACTIVE_ENERGY,
    INTERVAL,
    REACTIVE_ENERGY,
    REGISTER,
    READ_TIME_COL,
)
from meterlake.workspace import materialize

SEPARATOR = "|"
TRAILER_CODE = "ZPT"
FLOW_NAME_POSITIONS = (1, 2)
INTERVAL_MINUTES = 30
LINES_PER_CHUNK = 2_000
DECODED_COLUMNS = (
    "meter_id",
    "obis_code",
    READ_TIME_COL,
    "reading_value",
    "reading_type",
)


@dataclass(frozen=True)
class RecordSpec:
    """A record type: its code, its field positions (the code is at 0) and the format of its ``time`` field."""

    code: str
    fields: Mapping[str, int]
    time_format: str | None = None


@dataclass(frozen=True)
class FlowSpec:
    """A flow file type. ``records`` is ordered from the top-level parent to the reading record.

    ``decode`` builds ``DECODED_COLUMNS`` from the named fields of a reading and its parents. It also receives
    ``ordinal``, the zero-based index of the reading under its parent.
    """

    records: tuple[RecordSpec, ...]
    decode: Callable[[Mapping[str, Column]], dict[str, Column]]


def _decode_half_hourly(fields: Mapping[str, Column]) -> dict[str, Column]:
    return {
        "meter_id": fields["meter"],
        "obis_code": when(
            fields["quantity"].startswith("R"), REACTIVE_ENERGY
        ).otherwise(ACTIVE_ENERGY),
        READ_TIME_COL: timestamp_add(
            "MINUTE", fields["ordinal"] * INTERVAL_MINUTES, fields["time"]
        ),
        "reading_value": fields["value"],
        "reading_type": lit(INTERVAL),
    }


def _decode_register(fields: Mapping[str, Column]) -> dict[str, Column]:
    return {
        "meter_id": concat(fields["prefix"], fields["suffix"]),
        "obis_code": lit(""),
        READ_TIME_COL: fields["time"],
        "reading_value": fields["value"],
        "reading_type": lit(REGISTER),
    }


HALF_HOURLY_FLOW = "D0275"
REGISTER_FLOW = "D0010"

# Record codes and field positions of the supported flows. If a header matches both, the first takes precedence.
FLOWS: Mapping[str, FlowSpec] = {
    HALF_HOURLY_FLOW: FlowSpec(
        (
            RecordSpec("25B", {"meter": 1, "quantity": 2}),
            RecordSpec("26B", {"time": 1}, COMPACT_DATE_FORMAT),
            RecordSpec("27B", {"value": 2}),
        ),
        _decode_half_hourly,
    ),
    REGISTER_FLOW: FlowSpec(
        (
            RecordSpec("026", {}),
            RecordSpec("028", {"prefix": 1}),
            RecordSpec(
                "029", {"suffix": 1, "time": 2, "value": 3}, COMPACT_TIME_FORMAT
            ),
        ),
        _decode_register,
    ),
}


def decode_lines(files: DataFrame, flows: Mapping[str, FlowSpec] = FLOWS) -> DataFrame:
    """Return one row per body line with ``line_no``, ``is_reading``, the decoded columns and any error in ``problem``.

    A file without a body produces one row with a null ``line_no``. Missing fields decode as empty strings.
    """
    lines = _with_parents(_explode_body_lines(files, flows), flows)
    decoded = {name: flow.decode(_named_fields(flow)) for name, flow in flows.items()}
    return lines.select(
        *files.drop("content").columns,
        "flow",
        "line_no",
        "is_reading",
        *[
            _select_by_flow({name: decoded[name][column] for name in flows}).alias(
                column
            )
            for column in DECODED_COLUMNS
        ],
        when(isnull("flow"), "unknown_flow")
        .otherwise(
            _select_by_flow({name: _line_error(flow) for name, flow in flows.items()})
        )
        .alias("problem"),
    )


def decode_strictly(
    files: DataFrame, flows: Mapping[str, FlowSpec] = FLOWS
) -> DataFrame:
    """Return the readings of valid files, plus one row per invalid file with its first error as ``reject_reason``."""
    return reject_invalid_files(decode_lines(files, flows))


def reject_invalid_files(decoded: DataFrame) -> DataFrame:
    """Apply the validation of ``decode_strictly`` to the output of ``decode_lines``. Scans the input twice."""
    has_error = col("problem").isNotNull()
    lines = decoded.filter(col("is_reading") | has_error)
    first_error = F.min(struct("line_no", col("problem").alias("reject_reason")))
    invalid_files = materialize(
        lines.filter(has_error)
        .groupBy("file_id", "flow")
        .agg(first_error.alias("flaw"))
    )
    readings = lookup(
        lines, invalid_files.select("file_id"), ["file_id"], "left_anti"
    ).drop("is_reading", "problem")
    return readings.unionByName(
        invalid_files.select("file_id", "flow", "flaw.*"), allowMissingColumns=True
    )


def decode_leniently(
    files: DataFrame, flows: Mapping[str, FlowSpec] = FLOWS
) -> DataFrame:
    """Return every reading that has its parents, a meter id, a time and a numeric value, even from invalid files."""
    return (
        decode_lines(files, flows)
        .withColumn("reading_value", parse_number(col("reading_value")))
        .filter(
            col("is_reading")
            & ~col("problem").eqNullSafe("no_parent")
            & (col("meter_id") != "")
        )
        .dropna(subset=[READ_TIME_COL, "reading_value"])
        .drop("is_reading", "problem")
    )


def audit_files(files: DataFrame, flows: Mapping[str, FlowSpec] = FLOWS) -> DataFrame:
    """Summarize each file.

    Reports its flow, its counts of body lines, readings and unknown codes, whether it has a trailer, and which file it
    duplicates, if any.
    """

    def count_records(records: Iterable[RecordSpec]) -> Column:
        return size(
            F.filter(
                "codes", lambda code: code.isin([record.code for record in records])
            )
        )

    n_readings = _select_by_flow(
        {name: count_records(flow.records[-1:]) for name, flow in flows.items()}
    )
    n_known = _select_by_flow(
        {name: count_records(flow.records) for name, flow in flows.items()}
    )
    hashed_files = files.withColumn("digest", sha2("content", 256))
    duplicate_digests = (
        hashed_files.groupBy("digest")
        .agg(F.min("file_id").alias("original"))
        .filter(count("*") > 1)
    )
    summaries = (
        _with_lines(hashed_files, flows)
        .withColumn("codes", transform("body", _record_code))
        .select(
            "digest",
            "file_id",
            "flow",
            size("codes").cast("long").alias("n_body"),
            coalesce(n_readings, lit(0)).cast("long").alias("n_readings"),
            (size("codes") - coalesce(n_known, lit(0))).cast("long").alias("n_unknown"),
            _record_code(try_element_at("lines", lit(-1)))
            .eqNullSafe(TRAILER_CODE)
            .alias("has_trailer"),
        )
    )
    copy_of = when(col("original") < col("file_id"), col("original"))
    return (
        lookup(summaries, duplicate_digests, ["digest"], "left")
        .withColumn("copy_of", copy_of)
        .drop("digest", "original")
    )


def _with_lines(files: DataFrame, flows: Mapping[str, FlowSpec]) -> DataFrame:
    """Replace ``content`` with ``lines``, ``body`` (all lines but the first and last) and the detected ``flow``."""
    header = split_fields(upper(get("lines", 0)), SEPARATOR)
    flow_matches = [
        when(get(header, position).startswith(name), name)
        for name in flows
        for position in FLOW_NAME_POSITIONS
    ]
    return (
        files.withColumn(
            "lines", split(regexp_replace("content", r"\r?\n\z", ""), r"\r?\n")
        )
        .withColumn("body", F.slice("lines", 2, greatest(size("lines") - 2, lit(0))))
        .withColumn("flow", coalesce(*flow_matches))
        .drop("content")
    )


def _split_into_chunks(files: DataFrame, flows: Mapping[str, FlowSpec]) -> DataFrame:
    """Return one row per body chunk (``piece``) with its ``first_line``.

    Each block of ``LINES_PER_CHUNK`` lines has at most one split point.
    """
    top_level_code = _select_by_flow(
        {name: lit(flow.records[0].code) for name, flow in flows.items()}
    )
    top_level_offsets = array_compact(
        transform(
            "body",
            lambda line, offset: when(_record_code(line) == top_level_code, offset),
        )
    )

    def is_chunk_boundary(offset: Column, index: Column) -> Column:
        return floor(offset / LINES_PER_CHUNK) > floor(
            get("resets", index - 1) / LINES_PER_CHUNK
        )

    def build_chunk(start: Column, index: Column) -> Column:
        length = coalesce(get("cuts", index + 1), size("body")) - start
        return struct(
            (start + 2).cast("long").alias("first_line"),
            F.slice("body", start + 1, length).alias("piece"),
        )

    return (
        _with_lines(files, flows)
        .withColumn("resets", top_level_offsets)
        .withColumn("cuts", array_prepend(F.filter("resets", is_chunk_boundary), 0))
        .select(
            *files.drop("content").columns,
            "flow",
            inline(transform("cuts", build_chunk)),
        )
    )


def _explode_body_lines(files: DataFrame, flows: Mapping[str, FlowSpec]) -> DataFrame:
    """Return one row per body line with its ``fields`` and ``level`` (0 for a top-level record, null if unknown)."""
    code = get("fields", 0)
    levels = {
        name: coalesce(
            *[
                when(code == record.code, level)
                for level, record in enumerate(flow.records)
            ]
        )
        for name, flow in flows.items()
    }
    reading_level = _select_by_flow(
        {name: lit(len(flow.records) - 1) for name, flow in flows.items()}
    )
    return (
        _split_into_chunks(files, flows)
        .repartition("file_id", "first_line")
        .select("*", posexplode_outer("piece").alias("index", "line"))
        .withColumn("line_no", col("first_line") + col("index"))
        .withColumn("fields", split_fields(col("line"), SEPARATOR))
        .withColumn("level", _select_by_flow(levels))
        .withColumn("is_reading", coalesce(col("level") == reading_level, lit(False)))
    )


def _with_parents(lines: DataFrame, flows: Mapping[str, FlowSpec]) -> DataFrame:
    """Forward-fill the most recent line of each parent level, including the current line, into ``latest_<level>``."""
    running_window = (
        Window.partitionBy("file_id", "first_line")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    line = struct("line_no", "fields", "readings_so_far")
    parent_cols = {
        f"latest_{level}": last(
            when(col("level") == level, line), ignorenulls=True
        ).over(running_window)
        for level in range(max(len(flow.records) for flow in flows.values()) - 1)
    }
    return lines.withColumn(
        "readings_so_far", count_if("is_reading").over(running_window)
    ).withColumns(parent_cols)


def _named_fields(flow: FlowSpec) -> dict[str, Column]:
    """Return a reading's own fields, its parents' fields and its ``ordinal``, keyed by name."""
    n_parents = len(flow.records) - 1
    readings_before_parent = (
        col(f"latest_{n_parents - 1}.readings_so_far") if n_parents else lit(0)
    )
    field_cols = {"ordinal": col("readings_so_far") - readings_before_parent - 1}
    for level, record in enumerate(flow.records):
        values = col("fields" if level == n_parents else f"latest_{level}.fields")
        field_cols |= {
            name: coalesce(get(values, position), lit(""))
            for name, position in record.fields.items()
        }
        if record.time_format:
            field_cols["time"] = parse_time(field_cols["time"], record.time_format)
    return field_cols


def _line_error(flow: FlowSpec) -> Column:
    """Return a line's validation error, or null. A parent is valid only if no outer record came after it."""
    has_parents, outer_line_no = lit(True), lit(0)
    for level in range(len(flow.records) - 1):
        has_parents &= col(f"latest_{level}.line_no") > outer_line_no
        outer_line_no = col(f"latest_{level}.line_no")
    error = when(isnull("level"), "unknown_code")
    error = error.when(
        col("is_reading") & ~coalesce(has_parents, lit(False)), "no_parent"
    )
    for level, record in enumerate(flow.records):
        is_at_level = col("level") == level
        error = error.when(
            is_at_level & (size("fields") <= max(record.fields.values(), default=0)),
            "missing_field",
        )
        if record.time_format:
            parsed_time = parse_time(
                get("fields", record.fields["time"]), record.time_format
            )
            error = error.when(is_at_level & parsed_time.isNull(), "bad_time")
    return error


def _select_by_flow(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *[when(col("flow") == name, value) for name, value in values.items()]
    )


def _record_code(line: Column) -> Column:
    return substring_index(line, SEPARATOR, 1)
