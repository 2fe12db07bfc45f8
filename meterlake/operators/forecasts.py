"""Select stored forecast runs, parse model responses, and evaluate forecasts against actual consumption.

``forecasts`` have the columns ``meter_id, forecast_start, forecast_time, consumption``. A run is identified by its
``forecast_start``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    from_json,
    get,
    hour,
    inline,
    isnull,
    lit,
    map_from_entries,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    weekofyear,
    when,
)

from meterlake.functions.arrays import collect_slots, sorted_quantile
from meterlake.functions.energy import quantile_loss, round_kwh
from meterlake.functions.times import (
    HOURS_PER_WEEK,
    DateTimeLike,
    as_epoch_hour,
    epoch_millis,
    add_hours,
    seconds_between,
    epoch_hour_to_timestamp,
    weekday_name,
)
from meterlake.operators.lookups import lookup
from meterlake.operators.narrowing import narrow_to_days
from meterlake.operators.reads import (
    READ_TIME_COL,
    compute_hourly_totals,
    filter_year_range,
    filter_interval_reads,
    filter_measured_reads,
)
from meterlake.operators.series import get_hourly_history, unpack_series

# The quantile that is stored and served as a meter's forecast.
SERVED_QUANTILE = 0.9
RUN_KEY = ["meter_id", "forecast_start"]
SECONDS_PER_DAY = 86_400

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_latest_runs(forecasts: DataFrame) -> DataFrame:
    """Return the rows of the latest run for each meter."""
    latest_run_keys = forecasts.groupBy("meter_id").agg(
        F.max("forecast_start").alias("forecast_start")
    )
    return lookup(forecasts, latest_run_keys, RUN_KEY, "left_semi")


def forecast_document(points: Column) -> Column:
    """Build the client-facing document from an array of ``(epoch milliseconds, kWh)`` pairs."""
    return struct(map_from_entries(points).alias("consumption"))


def build_payloads(forecasts: DataFrame) -> DataFrame:
    """Serialize each meter's latest run to JSON, along with its point count and time range."""
    return (
        get_latest_runs(forecasts)
        .groupBy("meter_id", epoch_millis(col("forecast_time")).alias("key"))
        .agg(F.max("consumption").alias("consumption"))
        .groupBy("meter_id")
        .agg(
            count("*").alias("n_points"),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
            to_json(
                forecast_document(collect_slots(col("key"), col("consumption")))
            ).alias("payload"),
        )
    )


def parse_responses(
    responses: DataFrame,
    quantile: float = SERVED_QUANTILE,
    horizon_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Extract one quantile's ``values`` from each response's JSON ``body``, setting ``reject_reason`` if invalid."""
    # from_json ignores trailing content, so append a sentinel to the body and check that the parser reaches it.
    wrapped_body = concat(lit("["), "body", lit(',{"reached":true}]'))
    schema = f"array<struct<quantiles: struct<`{quantile}`: array<double>>, reached: boolean>>"
    is_valid_json = coalesce(
        (size("parsed") == 2) & get("parsed", 1)["reached"], lit(False)
    )
    reject_reason = (
        when(~is_valid_json, "not_json")
        .when(isnull("values"), "no_quantile")
        .when(size("values") != horizon_hours, "wrong_length")
    )
    return (
        responses.withColumn(
            "parsed", from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("values", get("parsed", 0)["quantiles"][str(quantile)])
        .withColumn("reject_reason", reject_reason)
        .drop("parsed")
    )


def responses_to_forecasts(valid_responses: DataFrame) -> DataFrame:
    """Explode the latest parsed response for each meter and run into forecast rows, keeping its ``response_id``."""
    latest_responses = valid_responses.groupBy(RUN_KEY).agg(
        F.max("response_id").alias("response_id"),
        max_by("values", "response_id").alias("values"),
    )
    return unpack_series(latest_responses, "forecast_start", "values", "forecast_time")


def upsert_runs(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by meter and run, keeping the rows with the highest ``response_id``.

    Nulls rank lowest, and ``updates`` takes precedence on ties.
    """
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        updates.withColumn("is_new", lit(True))
    )
    ranked = combined.withColumn("rank", struct("response_id", "is_new"))
    max_ranks = ranked.groupBy(RUN_KEY).agg(F.max("rank").alias("rank"))
    return lookup(ranked, max_ranks, [*RUN_KEY, "rank"], "left_semi").select(
        existing.columns
    )


def compute_path_percentiles(
    hourly_samples: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute percentiles of total and peak hourly consumption across each meter's sample paths."""
    paths = (
        hourly_samples.select("meter_id", posexplode("samples").alias("path", "kwh"))
        .groupBy("meter_id", "path")
        .agg(F.sum("kwh").alias("total_kwh"), F.max("kwh").alias("peak_kwh"))
    )
    metric_cols = ("total_kwh", "peak_kwh")
    sorted_metrics = paths.groupBy("meter_id").agg(
        *[sort_array(collect_list(name)).alias(name) for name in metric_cols]
    )

    def build_percentile_row(percentile: int) -> Column:
        quantiles = [
            round_kwh(sorted_quantile(col(name), percentile / 100)).alias(name)
            for name in metric_cols
        ]
        return struct(lit(percentile).alias("percent"), *quantiles)

    return sorted_metrics.select(
        "meter_id", inline(array(*map(build_percentile_row, percentiles)))
    )


def get_hourly_limits(forecasts: DataFrame) -> DataFrame:
    """Return ``meter_id, hour_start, forecast_kwh``, taking each hour from the latest run with a non-null value."""
    return (
        forecasts.filter(col("consumption").isNotNull())
        .groupBy("meter_id", col("forecast_time").alias("hour_start"))
        .agg(
            F.max(struct("forecast_start", "consumption"))["consumption"].alias(
                "forecast_kwh"
            )
        )
    )


def evaluate_accuracy(
    forecasts: DataFrame, reads: DataFrame, quantile: float = SERVED_QUANTILE
) -> DataFrame:
    """Compute coverage and error metrics against hourly actuals for each run and lead day."""
    points = (
        forecasts.filter(col("consumption").isNotNull())
        .groupBy(*RUN_KEY, "forecast_time")
        .agg(F.max("consumption").alias("forecast"))
    )
    lead_seconds = seconds_between(col("forecast_start"), col("forecast_time"))
    actuals = hourly_actuals(
        narrow_to_days(reads, forecasts, "forecast_time", "forecast_time")
    )
    return (
        points.join(actuals, ["meter_id", "forecast_time"])
        .groupBy(
            "forecast_start",
            (floor(lead_seconds / SECONDS_PER_DAY) + 1).cast("int").alias("lead_day"),
        )
        .agg(*error_metrics(quantile))
    )


def hourly_actuals(reads: DataFrame) -> DataFrame:
    """Return hourly consumption as ``meter_id, forecast_time, actual``, ready to join to forecasts."""
    return compute_hourly_totals(filter_measured_reads(reads)).select(
        "meter_id",
        epoch_hour_to_timestamp("hour_no").alias("forecast_time"),
        round_kwh(col("consumption")).alias("actual"),
    )


def error_metrics(quantile: float) -> list[Column]:
    """Return aggregate expressions for accuracy metrics over rows that have both an ``actual`` and a ``forecast``."""
    actual = col("actual")
    forecast = col("forecast")
    return [
        count("*").alias("n_points"),
        avg((actual <= forecast).cast("double")).alias("coverage"),
        avg(F.abs(actual - forecast)).alias("mean_abs_error"),
        avg(quantile_loss(actual, forecast, quantile)).alias("mean_quantile_loss"),
    ]


def seasonal_baseline(
    reads: DataFrame,
    start: DateTimeLike,
    lookback_weeks: int,
    quantile: float = SERVED_QUANTILE,
) -> DataFrame:
    """Forecast the week from ``start`` using a quantile of each hour of the week over the prior ``lookback_weeks``."""
    start_hour = as_epoch_hour(start)
    samples = col("samples")
    step_estimates = (
        get_hourly_history(
            reads, add_hours(start, -lookback_weeks * HOURS_PER_WEEK), start
        )
        .repartition("meter_id")
        .groupBy(
            "meter_id", pmod(col("hour_no") - start_hour, HOURS_PER_WEEK).alias("step")
        )
        .agg(sort_array(collect_list("consumption")).alias("samples"))
        .withColumn(
            "estimate",
            struct(
                size(samples).alias("n"),
                sorted_quantile(samples, quantile).alias("kwh"),
            ),
        )
    )
    estimate = try_element_at("estimates", "step")
    return (
        step_estimates.groupBy("meter_id")
        .agg(
            map_from_entries(collect_list(struct("step", "estimate"))).alias(
                "estimates"
            )
        )
        .withColumn("step", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .select(
            "meter_id",
            epoch_hour_to_timestamp(col("step") + start_hour).alias("forecast_time"),
            coalesce(estimate["n"], lit(0)).alias("n_samples"),
            coalesce(estimate["kwh"], lit(0.0)).alias("consumption"),
        )
    )


def hourly_profile(reads: DataFrame, forecasts: DataFrame, year: int) -> DataFrame:
    """Join a year's consumption to the latest forecast on meter, week number, weekday and hour, but not on year."""
    join_keys = ["meter_id", "week_of_year", "weekday", "hour"]

    def aggregate_profile(
        df: DataFrame, time_col: str, kwh_col: str, output_col: str
    ) -> DataFrame:
        calendar_cols = {
            "week_of_year": weekofyear(time_col),
            "weekday": weekday_name(time_col),
            "hour": hour(time_col),
        }
        return (
            df.withColumns(calendar_cols)
            .groupBy(join_keys)
            .agg(F.sum(kwh_col).alias(output_col))
        )

    forecast_weeks = forecasts.agg(collect_set(weekofyear("forecast_time"))).scalar()
    comparable_reads = filter_year_range(
        filter_interval_reads(reads), year, year
    ).filter(array_contains(forecast_weeks, weekofyear(READ_TIME_COL)))
    actuals = aggregate_profile(
        comparable_reads, READ_TIME_COL, "reading_value", "actual_kwh"
    )
    return actuals.join(
        aggregate_profile(
            get_latest_runs(forecasts), "forecast_time", "consumption", "forecast_kwh"
        ),
        join_keys,
    )
