"""Outage analysis on error reads: location, sessionization, reliability metrics and spatial clustering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from meterlake.functions.times import (
    HOURS_PER_DAY,
    DateTimeLike,
    day_of,
    add_hours,
    epoch_minute,
    month_start,
    seconds_between,
    timestamp_ntz_lit,
)
from meterlake.operators.lookups import lookup
from meterlake.operators.proximity import with_clusters
from meterlake.operators.reads import READ_TIME_COL, between, filter_error_reads
from meterlake.operators.sites import positions, filter_valid_sites, with_town

# A meter repeats its error every half hour, so reads at most this far apart belong to the same outage.
EPISODE_GAP_MINUTES = 30
EPISODE_KEY = ["meter_id", "first_error", "last_error"]
MAX_MAP_MARKERS = 500
CLUSTER_RADIUS_M = 250.0

# Maps each outage count column to its lookback window in days.
OUTAGE_WINDOW_DAYS = {"daily_outages": 1, "weekly_outages": 7, "monthly_outages": 30}


def get_errors_with_location(
    reads: DataFrame,
    geo: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    error_code: str | None = None,
) -> DataFrame:
    """Return the error reads in ``[start, end]``, with one row per read and meter location."""
    errors = between(filter_error_reads(reads), start, end, closed="both")
    return lookup(
        errors.filter(col("error_value") == error_code) if error_code else errors,
        geo,
        ["meter_id"],
    )


def get_outage_map_meters(
    reads: DataFrame,
    geo: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    max_markers: int = MAX_MAP_MARKERS,
) -> DataFrame:
    """Return the distinct combinations of meter, error code and location in ``[start, end]``.

    The first ``max_markers`` rows, sorted by those columns with nulls last, are flagged as ``on_map``.
    """
    sort_cols = ["meter_id", "error_value", "lat", "lon"]
    meter_errors = (
        between(filter_error_reads(reads), start, end, closed="both")
        .select("meter_id", "error_value")
        .distinct()
    )
    located_errors = meter_errors.join(
        geo.select("meter_id", "lat", "lon").distinct(), "meter_id"
    )
    sort_key = struct(
        *[
            field
            for name in sort_cols
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        ]
    )
    cutoff_key = (
        located_errors.select(sort_key.alias("rank"))
        .orderBy("rank")
        .limit(max_markers)
        .agg(F.max("rank"))
        .scalar()
    )
    return located_errors.withColumn(
        "on_map", coalesce(sort_key <= cutoff_key, lit(False))
    )


def aggregate_error_spans(reads: DataFrame) -> DataFrame:
    """Aggregate error reads to ``meter_id, error_value, first_error, last_error, n_errors`` per half-hour bucket."""
    return (
        filter_error_reads(reads)
        .groupBy("meter_id", "error_value", _time_bucket(READ_TIME_COL).alias("slot"))
        .agg(
            F.min(READ_TIME_COL).alias("first_error"),
            F.max(READ_TIME_COL).alias("last_error"),
            count("*").alias("n_errors"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Merge a meter's spans that are at most ``EPISODE_GAP_MINUTES`` apart into one row per episode and error code.

    The output is also a set of spans, so late-arriving reads can be merged into it. ``within`` lists additional
    grouping columns; spans that differ in any of them are not merged.
    """
    group_cols = ["meter_id", *within]
    return (
        spans.select(
            *group_cols,
            _time_bucket("first_error").alias("slot"),
            "error_value",
            "n_errors",
        )
        .join(_sessionize_buckets(spans, group_cols), [*group_cols, "slot"])
        .groupBy(*EPISODE_KEY, *within, "error_value")
        .agg(F.sum("n_errors").alias("n_errors"))
    )


def build_episodes(spans: DataFrame) -> DataFrame:
    """Return one row per outage with its first and last error time, error read count and distinct code count."""
    return (
        merge_spans(spans)
        .groupBy(EPISODE_KEY)
        .agg(F.sum("n_errors").alias("n_errors"), count("error_value").alias("n_codes"))
    )


def get_episode_bounds(reads: DataFrame) -> DataFrame:
    """Return ``meter_id, first_error, last_error`` for each outage."""
    return (
        _sessionize_buckets(aggregate_error_spans(reads), ["meter_id"])
        .select(EPISODE_KEY)
        .distinct()
    )


def count_recent_outages(reads: DataFrame, as_of: DateTimeLike) -> DataFrame:
    """Count outages in each ``OUTAGE_WINDOW_DAYS`` window for every meter with reads in the longest window."""
    window_starts = {
        name: add_hours(as_of, -days * HOURS_PER_DAY)
        for name, days in OUTAGE_WINDOW_DAYS.items()
    }
    earliest_start = min(window_starts.values())
    # Look back one extra hour to detect whether the first errors continue an outage that began before the window.
    counts = (
        get_episode_bounds(between(reads, add_hours(earliest_start, -1), as_of))
        .groupBy("meter_id")
        .agg(
            *[
                count_if(col("first_error") >= timestamp_ntz_lit(start))
                .cast("int")
                .alias(name)
                for name, start in window_starts.items()
            ]
        )
    )
    return (
        between(reads, earliest_start, as_of)
        .select("meter_id")
        .distinct()
        .join(counts, "meter_id", "left")
        .fillna(0)
    )


def get_reported_outage_counts(addresses: DataFrame) -> DataFrame:
    """Return the outage counts reported in the address data, taking the maximum per meter."""
    return (
        filter_valid_sites(addresses)
        .groupBy("meter_id")
        .agg(*[F.max(name).alias(name) for name in OUTAGE_WINDOW_DAYS])
    )


def add_new_sites(stored: DataFrame, stated: DataFrame) -> DataFrame:
    """Append the reported counts in ``stated`` for meters that are not yet in ``stored``."""
    return stored.unionByName(
        stated.join(stored, "meter_id", "left_anti"), allowMissingColumns=True
    )


def upsert_counts(
    stored: DataFrame, counts: DataFrame, as_of: DateTimeLike
) -> DataFrame:
    """Upsert outage counts by meter, setting ``inserted_at`` on insert and ``counted_at`` on insert or update."""
    as_of_ts = timestamp_ntz_lit(as_of)
    has_new_counts = col("new").isNotNull()
    return (
        stored.withColumn("known", lit(True))
        .join(
            counts.select("meter_id", struct(*OUTAGE_WINDOW_DAYS).alias("new")),
            "meter_id",
            "full",
        )
        .select(
            "meter_id",
            *[coalesce(f"new.{name}", name).alias(name) for name in OUTAGE_WINDOW_DAYS],
            when(isnull("known"), as_of_ts)
            .otherwise(col("inserted_at"))
            .alias("inserted_at"),
            when(has_new_counts, as_of_ts)
            .otherwise(col("counted_at"))
            .alias("counted_at"),
        )
    )


def compute_reliability_indices(reads: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute SAIFI (outages per meter), SAIDI (minutes per meter) and CAIDI (minutes per outage) by town and month.

    A meter counts as served in any month in which it sent a read. An outage is attributed to the month in which it
    began, and ends half an hour after its last error, when the next error would have been due.
    """
    duration_minutes = (
        seconds_between(col("first_error"), col("last_error")).cast("double") / 60
        + EPISODE_GAP_MINUTES
    )
    monthly_outages = (
        get_episode_bounds(reads)
        .groupBy("meter_id", month_start("first_error").alias("month_start"))
        .agg(count("*").alias("n_outages"), F.sum(duration_minutes).alias("minutes"))
    )
    served_meters = reads.select(
        "meter_id", month_start(READ_TIME_COL).alias("month_start")
    ).distinct()
    return (
        with_town(
            served_meters.join(monthly_outages, served_meters.columns, "left").fillna(
                0
            ),
            addresses,
        )
        .groupBy("town", "month_start")
        .agg(
            count("*").alias("n_meters"),
            F.sum("n_outages").alias("n_outages"),
            avg("n_outages").alias("saifi"),
            avg("minutes").alias("saidi_minutes"),
            try_divide(F.sum("minutes"), F.sum("n_outages")).alias("caidi_minutes"),
        )
    )


def cluster_outages(
    reads: DataFrame, geo: DataFrame, radius_m: float = CLUSTER_RADIUS_M
) -> DataFrame:
    """Group each day's failed meters using single-linkage clustering with distance threshold ``radius_m``."""
    failed_meters = (
        filter_error_reads(reads)
        .select(day_of(READ_TIME_COL).alias("ds"), "meter_id")
        .distinct()
        .join(positions(geo), "meter_id")
    )
    clustered_meters = with_clusters(failed_meters, "ds", radius_m)
    cluster_stats = clustered_meters.groupBy("ds", "cluster").agg(
        F.min("meter_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup(clustered_meters, cluster_stats, ["ds", "cluster"]).select(
        "ds", "meter_id", "cluster_id", "cluster_size"
    )


def _time_bucket(time_col: str) -> Column:
    """Return the time bucket index. Buckets are one session gap wide, so a bucket never spans two episodes."""
    return floor(epoch_minute(time_col) / EPISODE_GAP_MINUTES)


def _sessionize_buckets(spans: DataFrame, group_cols: list[str]) -> DataFrame:
    """Map each time bucket in which a span starts to the first and last error time of its episode.

    Spans are pre-aggregated, so the window processes one row per half hour regardless of the number of reads and codes.
    """
    bucket_window = Window.partitionBy(group_cols).orderBy("slot")
    previous_end = F.max("last_error").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = (
        seconds_between(previous_end, col("first_error")) > EPISODE_GAP_MINUTES * 60
    )
    episode_window = Window.partitionBy(*group_cols, "episode")
    return (
        spans.groupBy(*group_cols, _time_bucket("first_error").alias("slot"))
        .agg(
            F.min("first_error").alias("first_error"),
            F.max("last_error").alias("last_error"),
        )
        .withColumn("opens", is_new_episode)
        .withColumn("episode", count_if("opens").over(bucket_window))
        .select(
            *group_cols,
            "slot",
            F.min("first_error").over(episode_window).alias("first_error"),
            F.max("last_error").over(episode_window).alias("last_error"),
        )
    )
