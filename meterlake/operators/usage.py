"""Energy usage patterns at meter, town and fleet level."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    inline,
    lit,
    min_by,
    minute,
    month,
    percentile_approx,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    when,
    year,
)

from meterlake.functions.arrays import array_sum, collect_in_order
from meterlake.functions.energy import round_kwh
from meterlake.functions.times import (
    HOURS_PER_DAY,
    DateTimeLike,
    day_of,
    epoch_hour,
    month_start,
    epoch_hour_to_timestamp,
)
from meterlake.operators.layouts import SEGMENT_GROUP_POSITION, TARIFF_POSITION
from meterlake.operators.reads import (
    READ_TIME_COL,
    between,
    filter_interval_reads,
    filter_measured_reads,
)
from meterlake.operators.rejects import accepted
from meterlake.operators.sites import with_town
from meterlake.operators.weather import compute_daily_means

# A normal distribution has 98% of its mass within this many standard deviations of its mean.
BAND_Z_SCORE = 2.326
CLIP_Z_SCORE = 3
EPSILON = 1e-6

# The relative rank error of the quantile sketches is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def compute_sigma_clipped_bands(daily: DataFrame) -> DataFrame:
    """Compute the expected range of daily consumption per meter and year, sigma clipping until no outliers remain.

    A year has at most 366 days, so all iterations run inside one expression instead of needing a shuffle each.
    """

    def clip_once(state: Column, _: Column) -> Column:
        threshold = CLIP_Z_SCORE * state["deviation"] + EPSILON
        inliers = F.filter(
            state["kept"], lambda kwh: F.abs(kwh - state["mean"]) <= threshold
        )
        next_state = _evaluate_once(
            inliers,
            lambda arr: _build_clip_state(arr, size(state["kept"]), state["rounds"]),
        )
        return when(state["stable"], state).otherwise(next_state)

    daily_values = col("days")
    initial_state = _build_clip_state(daily_values, n_before=lit(0), rounds=lit(0))
    margin = BAND_Z_SCORE * col("final.deviation")
    return (
        daily.groupBy("meter_id", year("ds").alias("year"))
        .agg(sort_array(collect_list("consumption")).alias("days"))
        .withColumn("final", aggregate(daily_values, initial_state, clip_once))
        .select(
            "meter_id",
            "year",
            size(daily_values).cast("long").alias("n_days"),
            size("final.kept").cast("long").alias("n_kept"),
            "final.rounds",
            col("final.mean").alias("mean_kwh"),
            (col("final.mean") - margin).alias("yhat_lower"),
            (col("final.mean") + margin).alias("yhat_upper"),
        )
    )


def fit_temperature_sensitivity(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily consumption on daily mean temperature for each meter."""
    has_variance = F.max("temperature") - F.min("temperature") >= EPSILON
    return (
        daily.join(
            compute_daily_means(weather).filter(col("temperature").isNotNull()), "ds"
        )
        .groupBy("meter_id")
        .agg(
            count("*").alias("n_days"),
            when(has_variance, regr_slope("consumption", "temperature")).alias(
                "kwh_per_degree"
            ),
            when(has_variance, regr_intercept("consumption", "temperature")).alias(
                "kwh_at_zero"
            ),
        )
    )


def find_town_peaks(daily: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the peak day (earliest on ties) and the mean daily consumption per town and month."""
    peak = min_by(struct("ds", "kwh", "n_meters"), struct(-col("kwh"), "ds"))
    return (
        with_town(daily, addresses)
        .groupBy("town", "ds")
        .agg(round_kwh(F.sum("consumption")).alias("kwh"), count("*").alias("n_meters"))
        .groupBy("town", year("ds").alias("year"), month("ds").alias("month"))
        .agg(
            peak["ds"].alias("peak_day"),
            peak["kwh"].alias("peak_kwh"),
            peak["n_meters"].alias("n_meters"),
            avg("kwh").alias("mean_daily_kwh"),
        )
    )


def compute_peak_demand(reads: DataFrame) -> DataFrame:
    """Compute the peak hour (earliest on ties) and load factor (mean / peak hourly kWh) per meter and month.

    Days with reads only at midnight are excluded because they hold daily totals rather than hourly consumption. All
    other days count toward the peak, even with missing hours. The hourly mean uses complete days only, so the load
    factor is null if there are none.
    """
    kwh = round_kwh(col("consumption"))
    hour = col("hour_no")
    peak_kwh = col("peak.kwh")
    mean_kwh = col("mean_kwh")
    return (
        reads.groupBy(
            "meter_id",
            day_of(READ_TIME_COL).alias("ds"),
            epoch_hour(READ_TIME_COL).alias("hour_no"),
        )
        .agg(
            F.sum("reading_value").alias("consumption"),
            F.max(READ_TIME_COL).alias("last_time"),
        )
        .groupBy("meter_id", "ds")
        .agg(
            F.max(struct(kwh.alias("kwh"), (-hour).alias("earliness"))).alias("peak"),
            when(count("*") == HOURS_PER_DAY, avg("consumption")).alias("mean_kwh"),
            F.max("last_time").alias("last_time"),
        )
        .filter(col("last_time") > col("ds").cast("timestamp_ntz"))
        .groupBy("meter_id", month_start("ds").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            count("mean_kwh").alias("n_whole_days"),
            F.max("peak").alias("peak"),
            avg("mean_kwh").alias("mean_kwh"),
        )
        .select(
            "meter_id",
            "month_start",
            "n_days",
            "n_whole_days",
            epoch_hour_to_timestamp(-col("peak.earliness")).alias("peak_hour"),
            peak_kwh.alias("peak_kwh"),
            when(peak_kwh > 0, mean_kwh / peak_kwh).alias("load_factor"),
        )
    )


def estimate_monthly_quantiles(
    daily: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the fleet's daily totals per month, using sketches that are merged across tasks."""
    estimates = percentile_approx(
        round_kwh(col("consumption")), [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    return (
        daily.groupBy(year("ds").alias("year"), month("ds").alias("month"))
        .agg(
            count("*").alias("n_meter_days"),
            arrays_zip(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", inline("estimates").alias("percent", "approx_kwh"))
        .select("year", "month", "percent", "n_meter_days", "approx_kwh")
    )


def compute_load_shapes(
    reads: DataFrame, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Return ``meter_id, shape``: the share of consumption by hour of day, for meters with reads in all 24 hours."""
    return (
        between(filter_measured_reads(reads), start, end)
        .groupBy("meter_id", F.hour(READ_TIME_COL).alias("hour"))
        .agg(F.sum("reading_value").alias("kwh"))
        .groupBy("meter_id")
        .agg(
            collect_in_order(col("hour"), col("kwh")).alias("hours"),
            F.sum("kwh").alias("total"),
        )
        .filter((size("hours") == HOURS_PER_DAY) & (col("total") > 0))
        .select(
            "meter_id",
            transform("hours", lambda kwh: kwh / col("total")).alias("shape"),
        )
    )


def compute_tariff_profile(households: DataFrame) -> DataFrame:
    """Compute mean consumption per tariff, segment group and half-hour slot from normalized household lines."""

    def get_field(position: int) -> Column:
        return coalesce(trim(get("fields", position - 1)), lit(""))

    return (
        accepted(households)
        .filter(col("has_tariff") & col("reading_value").isNotNull())
        .groupBy(
            get_field(TARIFF_POSITION).alias("tariff"),
            get_field(SEGMENT_GROUP_POSITION).alias("segment_group"),
            (
                F.hour(READ_TIME_COL) * 2 + (minute(READ_TIME_COL) >= 30).cast("int")
            ).alias("slot"),
        )
        .agg(
            count("*").alias("n_reads"),
            count_distinct("meter_id").alias("n_homes"),
            avg("reading_value").alias("mean_kwh"),
        )
    )


def get_filter_options(reads: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the distinct year and meter pairs in the consumption and anomaly data, labeled by ``source``."""

    def get_options(df: DataFrame, source: str, time_col: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"), year(time_col).alias("year"), "meter_id"
        ).distinct()

    return get_options(
        filter_interval_reads(reads), "consumption", READ_TIME_COL
    ).unionByName(get_options(bands, "anomaly", "ds"))


def _build_clip_state(inliers: Column, n_before: Column, rounds: Column) -> Column:
    """Build the sigma clipping state for ``inliers``. ``n_before`` is the count before this pass, initially 0."""

    def build_state(mean: Column) -> Column:
        sum_of_squares = aggregate(
            inliers, lit(0.0), lambda acc, kwh: acc + F.pow(kwh - mean, 2)
        )
        return struct(
            inliers.alias("kept"),
            mean.alias("mean"),
            sqrt(sum_of_squares / size(inliers)).alias("deviation"),
            (rounds + (size(inliers) < n_before).cast("int")).alias("rounds"),
            (size(inliers) == n_before).alias("stable"),
        )

    return _evaluate_once(array_sum(inliers) / size(inliers), build_state)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)
