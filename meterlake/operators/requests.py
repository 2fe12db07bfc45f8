"""Batch processing of client requests.

Parameters arrive as strings and are only compared as values, never interpolated into SQL. Requests are joined to
pre-aggregated or time-bucketed data, so a frequently requested meter never produces a cross product of all its
requests and rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_sub,
    explode,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    lpad,
    map_from_arrays,
    month,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from meterlake.functions.arrays import collect_in_order, collect_slots
from meterlake.functions.parsing import (
    CLOCK_TIME_FORMAT,
    ISO_DATE_FORMAT,
    format_time,
    is_full_match,
    parse_time,
)
from meterlake.functions.times import (
    format_compact_date,
    day_of,
    date_sequence,
    epoch_millis,
)
from meterlake.models.forecaster import Forecaster
from meterlake.operators.anomalies import score, with_daily_weather
from meterlake.operators.contexts import contexts_in_ranges
from meterlake.operators.forecasts import forecast_document
from meterlake.operators.lookups import lookup
from meterlake.operators.narrowing import (
    narrow_bands,
    narrow_to_days,
    narrow_to_meters,
    narrow_to_years,
)
from meterlake.operators.numbering import with_pages
from meterlake.operators.reads import (
    READ_TIME_COL,
    compute_daily_totals,
    filter_error_reads,
    filter_interval_reads,
    estimate_num_partitions,
)
from meterlake.operators.rejects import accepted, filter_rejected
from meterlake.operators.rollups import aggregate_consumption_by_period
from meterlake.workspace import materialize

PAGE_SIZE = 10_000
ANOMALY_COLUMNS = [
    "meter_id",
    "ds",
    "consumption",
    "yhat_lower",
    "yhat_upper",
    "anomaly",
    "importance",
]
OUTAGE_COLUMNS = ["meter_id", READ_TIME_COL, "date_str", "error_value", "lat", "lon"]


@dataclass(frozen=True)
class Responses:
    """Results of a request batch: flat ``rows``, client ``documents``, and ``invalid`` requests with reject reasons.

    Every valid request has at least one document (``request_id, page, pages, body``); large responses are paginated.
    """

    rows: DataFrame
    documents: DataFrame
    invalid: DataFrame


def build_consumption_responses(requests: DataFrame, reads: DataFrame) -> Responses:
    """Return a meter's consumption in the requested year. Grains other than ``weekly`` and ``monthly`` mean daily."""
    is_valid_year = is_full_match(col("request_year"), "[0-9]{4}")
    validated = _validate_requests(
        requests,
        "consumption",
        meter_id=col("meter_id"),
        grain=col("grain"),
        year=when(is_valid_year, col("request_year").try_cast("int")),
    )
    join_keys = ["meter_id", "year", "grain"]
    grain = when(~col("grain").isin("weekly", "monthly"), "daily").otherwise(
        col("grain")
    )
    normalized_requests = validated.withColumn("grain", grain)
    meter_years = accepted(validated).select("meter_id", "year").distinct()
    reads_in_years = narrow_to_years(filter_interval_reads(reads), meter_years)
    daily_totals = compute_daily_totals(narrow_to_meters(reads_in_years, meter_years))
    requested_totals = daily_totals.withColumn("year", year("ds")).join(
        meter_years, meter_years.columns, "left_semi"
    )
    period_totals = (
        aggregate_consumption_by_period(
            requested_totals.repartition(
                estimate_num_partitions(reads_in_years), "meter_id"
            )
        )
        .groupBy(join_keys)
        .agg(sort_array(collect_list(struct("period", "consumption"))).alias("periods"))
    )
    status = (
        when(col("reject_reason").isNotNull(), "invalid")
        .when(isnull("periods"), "empty")
        .otherwise("ok")
    )
    results = lookup(normalized_requests, period_totals, join_keys, "left").withColumn(
        "status", status
    )

    def to_json_row(item: Column) -> Column:
        daily_row = _json_array(
            "meter_id", lpad(item["period"].cast("string"), 8, "0"), item["consumption"]
        )
        period_row = _json_array(
            "meter_id", "year", item["period"], item["consumption"]
        )
        return when(col("grain") == "daily", daily_row).otherwise(period_row)

    rows = results.select("request_id", "status", inline_outer("periods")).fillna(
        0, ["period"]
    )
    body = coalesce(transform("periods", to_json_row), array())
    return Responses(
        rows.select("request_id", "period", "status", "consumption"),
        _build_single_page_documents(results.filter(col("status") != "invalid"), body),
        _get_invalid_requests(validated, requests),
    )


def build_anomaly_responses(
    requests: DataFrame,
    bands: DataFrame,
    page_rows: int = PAGE_SIZE,
    weather: DataFrame | None = None,
) -> Responses:
    """Return a meter's scored days in ``[data_start, data_end)``, or only the anomalies if ``outlier_only`` is "1".

    If ``weather`` is given, only days with weather data are returned, along with their mean temperatures.
    """
    validated = _validate_requests(
        requests,
        "anomaly",
        meter_id=col("meter_id"),
        outlier_only=col("outlier_only"),
        start=day_of(parse_time(col("data_start"), ISO_DATE_FORMAT)),
        end=day_of(parse_time(col("data_end"), ISO_DATE_FORMAT)),
    )
    scored_days = score(narrow_bands(bands, accepted(validated))).select(
        ANOMALY_COLUMNS
    )
    scored_days = (
        scored_days if weather is None else with_daily_weather(scored_days, weather)
    )
    available_ranges = scored_days.groupBy("meter_id").agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day")
    )
    overlap_start = greatest("start", "first_day")
    overlap_end = least(date_sub("end", 1), "last_day")
    matches_outlier_filter = (col("outlier_only") != "1") | (col("anomaly") != 0)
    requested_months = (
        lookup(
            _repartition_requests(accepted(validated)), available_ranges, ["meter_id"]
        )
        .filter(overlap_start <= overlap_end)
        .withColumn(
            "month",
            explode(sequence(_month_index(overlap_start), _month_index(overlap_end))),
        )
        .select("request_id", "meter_id", "month", "start", "end", "outlier_only")
    )
    results = (
        lookup(
            requested_months,
            scored_days.withColumn("month", _month_index(col("ds"))),
            ["meter_id", "month"],
        )
        .filter(
            (col("ds") >= col("start"))
            & (col("ds") < col("end"))
            & matches_outlier_filter
        )
        .select("request_id", *scored_days.columns)
    )
    paginated = with_pages(results, "request_id", ["ds"], page_rows)
    items = col("items")
    column_maps = struct(
        *[
            map_from_arrays(items["position"], items[name]).alias(name)
            for name in scored_days.columns
        ]
    )
    documents = _build_paginated_documents(
        accepted(validated),
        paginated,
        struct("position", *scored_days.columns),
        column_maps,
    )
    return Responses(
        paginated.select(results.columns),
        documents,
        _get_invalid_requests(validated, requests),
    )


def build_outage_responses(
    requests: DataFrame, reads: DataFrame, geo: DataFrame, page_rows: int = PAGE_SIZE
) -> Responses:
    """Return the error reads of all meters in ``[data_start, data_end]``, joined with meter locations."""
    validated = _validate_requests(
        requests,
        "outage",
        start=parse_time(col("data_start"), CLOCK_TIME_FORMAT),
        end=parse_time(col("data_end"), CLOCK_TIME_FORMAT),
    )
    errors = narrow_to_days(
        filter_error_reads(reads), accepted(validated), "start", "end"
    ).withColumn("ds", day_of(READ_TIME_COL))
    error_date_range = errors.agg(
        struct(F.min("ds").alias("first"), F.max("ds").alias("last"))
    ).scalar()
    overlap_days = date_sequence(
        greatest(day_of("start"), "span.first"), least(day_of("end"), "span.last")
    )
    matches_error_code = (coalesce("error_code", lit("")) == "") | (
        col("error_value") == col("error_code")
    )
    requested_days = (
        accepted(validated)
        .withColumn("span", error_date_range)
        .withColumn("ds", explode(when(col("span.first").isNotNull(), overlap_days)))
        .select("request_id", "start", "end", "error_code", "ds")
    )
    matched_errors = lookup(errors, requested_days, ["ds"]).filter(
        col(READ_TIME_COL).between(col("start"), col("end")) & matches_error_code
    )
    located_errors = lookup(matched_errors, geo, ["meter_id"]).withColumn(
        "date_str", format_compact_date(READ_TIME_COL)
    )
    results = located_errors.select("request_id", *OUTAGE_COLUMNS)
    paginated = with_pages(
        results, "request_id", [READ_TIME_COL, "meter_id"], page_rows
    )
    millis = lpad(pmod(epoch_millis(col(READ_TIME_COL)), 1000).cast("string"), 3, "0")
    item = struct(
        "meter_id",
        concat_ws(
            ".", format_time(col(READ_TIME_COL), CLOCK_TIME_FORMAT), millis
        ).alias(READ_TIME_COL),
        "date_str",
        "error_value",
        "lat",
        col("lon").alias("long"),
    )
    documents = _build_paginated_documents(
        accepted(validated), paginated, item, struct(col("items").alias("Items"))
    )
    return Responses(
        paginated.select(results.columns),
        documents,
        _get_invalid_requests(validated, requests),
    )


def build_forecast_responses(
    requests: DataFrame,
    reads: DataFrame,
    model: Forecaster,
    weather: DataFrame | None = None,
) -> Responses:
    """Forecast the week after a meter's last read in ``[data_start, data_end)``, computing duplicate requests once."""
    validated = _validate_requests(
        requests,
        "forecast",
        meter_id=col("meter_id"),
        start=day_of(parse_time(col("data_start"), ISO_DATE_FORMAT)),
        end=day_of(parse_time(col("data_end"), ISO_DATE_FORMAT)),
    )
    join_keys = ["meter_id", "start", "end"]
    contexts = contexts_in_ranges(
        reads, materialize(accepted(validated).select(join_keys).distinct())
    )
    forecasts = (
        model.predict(contexts, weather=weather)
        .groupBy(join_keys)
        .agg(collect_slots(col("forecast_time"), col("consumption")).alias("hours"))
    )
    results = lookup(accepted(validated), forecasts, join_keys, "left")
    rows = results.select(
        "request_id", "meter_id", inline("hours").alias("forecast_time", "consumption")
    )
    points = transform(
        coalesce("hours", array()),
        lambda point: struct(epoch_millis(point["slot"]), point["value"]),
    )
    return Responses(
        rows.select("request_id", "forecast_time", "meter_id", "consumption"),
        _build_single_page_documents(results, forecast_document(points)),
        _get_invalid_requests(validated, requests),
    )


def _validate_requests(
    requests: DataFrame, route: str, **required: Column
) -> DataFrame:
    """Select a route's requests and parse their parameters. The first null parameter sets the ``reject_reason``."""
    reject_reason = coalesce(*[when(isnull(name), f"bad_{name}") for name in required])
    return (
        requests.filter(col("route") == route)
        .withColumns(required)
        .withColumn("reject_reason", reject_reason)
    )


def _repartition_requests(requests: DataFrame) -> DataFrame:
    """Repartition by ``request_id`` to avoid task skew when many requests target the same meter."""
    return requests.repartition(
        int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "request_id",
    )


def _get_invalid_requests(validated: DataFrame, requests: DataFrame) -> DataFrame:
    return filter_rejected(validated).select(*requests.columns, "reject_reason")


def _build_single_page_documents(results: DataFrame, body: Column) -> DataFrame:
    return results.select(
        "request_id", lit(1).alias("page"), lit(1).alias("pages"), body.alias("body")
    )


def _build_paginated_documents(
    valid_requests: DataFrame, paginated: DataFrame, item: Column, body: Column
) -> DataFrame:
    """Build one document per page. ``body`` can reference ``items``, which is empty for a request with no results."""
    pages = paginated.groupBy("request_id", "page", "pages").agg(
        collect_in_order(col("position"), item).alias("items")
    )
    empty_pages = valid_requests.join(
        paginated.filter(col("position") == 0), "request_id", "left_anti"
    ).select(
        "request_id",
        lit(1).alias("page"),
        lit(1).alias("pages"),
        array().alias("items"),
    )
    return pages.unionByName(empty_pages).select(
        "request_id", "page", "pages", body.alias("body")
    )


def _json_array(*values: Column | str) -> Column:
    """Build a variant array so that each element keeps its own type when serialized to JSON."""
    return array(
        *[
            (col(value) if isinstance(value, str) else value).cast("variant")
            for value in values
        ]
    )


def _month_index(day: Column) -> Column:
    return year(day) * 12 + month(day)
