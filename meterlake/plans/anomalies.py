"""Daily anomaly detection and spike/dip reports. ``meter_id`` and ``year`` filter a report to a single panel."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.energy import CHART_PRICE, Price
from meterlake.functions.times import as_datetime
from meterlake.models import bands
from meterlake.operators import anomalies
from meterlake.operators.panels import Selection
from meterlake.plans.defaults import DATA_END
from meterlake.sources.inputs import load
from meterlake.sources.results import anomaly_store
from meterlake.workspace import resolve_output_dir


def detect_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, end: str = DATA_END
) -> DataFrame:
    """Fit each meter's band on the year up to ``end`` and overwrite that run date's partition with the scored days."""
    run_partition = anomaly_store(spark, resolve_output_dir(spark, out_dir)).partition(
        as_datetime(end).date()
    )
    run_partition.overwrite(bands.detect(load(spark, data_dir, "readings"), end))
    return run_partition.read().drop("new_meter")


def detect_anomalies_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, end: str = DATA_END
) -> DataFrame:
    """Score only the days not yet in the band history or the anomaly store, and return this run's rows."""
    reads = load(spark, data_dir, "readings")
    history = load(spark, data_dir, "band_history")
    return append_new_days(reads, resolve_output_dir(spark, out_dir), end, history)


def append_new_days(
    reads: DataFrame,
    root_dir: str,
    end: str,
    history: DataFrame | None = None,
    whole_days: bool = False,
) -> DataFrame:
    """Append the days after each meter's last stored day to the run partition for ``end``, and return that partition.

    Each meter's new days are written to a single file, so an interrupted run omits whole meters, which the next run
    adds. Rerunning a completed run is a no-op. With ``whole_days``, the day of ``end`` is deferred to the next run.
    """
    store = anomaly_store(reads.sparkSession, root_dir)
    existing_keys = store.read().select("meter_id", "ds")
    if history is not None:
        existing_keys = existing_keys.unionByName(history.select(existing_keys.columns))
    run_partition = store.partition(as_datetime(end).date())
    previous_day_end = datetime.combine(
        as_datetime(end).date() - timedelta(days=1), time.max
    )
    run_partition.append(
        bands.detect(reads, previous_day_end if whole_days else end, existing_keys)
    )
    return run_partition.read()


def score_anomalies(
    spark: SparkSession,
    data_dir: str,
    meter_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
    outliers_only: bool = False,
) -> DataFrame:
    """Flag stored days that fall outside their band and score the deviation, optionally within ``[start, end)``."""
    columns = ["meter_id", "ds", "run_date", "consumption", "yhat_lower", "yhat_upper"]
    return anomalies.scored_days(
        _load_bands(spark, data_dir, meter_id).select(columns),
        start,
        end,
        outliers_only,
    )


def anomalies_with_weather(
    spark: SparkSession,
    data_dir: str,
    meter_id: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Join daily mean temperatures to the scored days to help identify weather-driven anomalies."""
    scored = anomalies.score(_load_bands(spark, data_dir, meter_id, year)).drop(
        "yhat_lower", "yhat_upper", "run_date"
    )
    return anomalies.with_daily_weather(scored, load(spark, data_dir, "weather_hourly"))


def anomaly_summary(
    spark: SparkSession,
    data_dir: str,
    price: Price = CHART_PRICE,
    meter_id: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the count, mean energy and mean cost of spikes and of dips per meter and year."""
    return anomalies.yearly_summary(_load_bands(spark, data_dir, meter_id, year), price)


def anomalies_by_weekday(
    spark: SparkSession,
    data_dir: str,
    meter_id: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Break down each meter's spikes and dips by day of week."""
    return anomalies.by_weekday(_load_bands(spark, data_dir, meter_id, year))


def weekly_anomaly_cost(
    spark: SparkSession,
    data_dir: str,
    price: Price = CHART_PRICE,
    meter_id: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the weekly cost of each meter's spike days and dip days."""
    return anomalies.weekly_cost(_load_bands(spark, data_dir, meter_id, year), price)


def top_anomalies_per_month(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Rank each month's most important spikes and dips across the fleet, for follow-up."""
    return anomalies.top_per_month(load(spark, data_dir, "band_history"), top_n)


def dips_with_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dips as explained by an outage or requiring a site visit."""
    return anomalies.explain_dips(
        load(spark, data_dir, "band_history"), load(spark, data_dir, "readings")
    )


def _load_bands(
    spark: SparkSession, data_dir: str, meter_id: str | None, year: int | None = None
) -> DataFrame:
    return Selection(meter_id, year).of_days(load(spark, data_dir, "band_history"))
