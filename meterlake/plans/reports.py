"""Reports on cost, weather and usage patterns.

``meter_id`` and ``year`` filter a report for a single dashboard panel. If ``rollup_dir`` is given, the weekly rollup
stored there is used instead of the raw reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from meterlake.functions.energy import CHART_PRICE, DEFAULT_PRICE, Price
from meterlake.models.segments import cluster_meters
from meterlake.operators import costs, usage
from meterlake.operators.corrections import billable_reads
from meterlake.operators.customers import parse_customers
from meterlake.operators.layouts import normalize_household
from meterlake.operators.numbering import with_row_numbers
from meterlake.operators.panels import Selection
from meterlake.operators.reads import (
    READ_TIME_COL,
    between,
    compute_daily_totals,
    filter_measured_reads,
)
from meterlake.operators.rejects import accepted
from meterlake.operators.rollups import WEEKLY, rollup
from meterlake.operators.weather import compute_yearly_apparent_temperature
from meterlake.plans.defaults import DATA_END, LAST_MONTH_START, REPORT_YEAR
from meterlake.sources.inputs import load
from meterlake.sources.rollup_table import RollupTable


def readings_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2013-12-01 08:00:00",
    end: str = "2014-01-11 07:59:59",
    meter_id: str | None = None,
) -> DataFrame:
    """Return the reads from ``start`` to ``end`` inclusive. ``seq`` is the row number, ordered by time and value."""
    meter_reads = Selection(meter_id).of_meter(load(spark, data_dir, "readings"))
    reads = between(meter_reads, start, end, closed="both").select(
        READ_TIME_COL, "reading_value"
    )
    return with_row_numbers(
        reads, [READ_TIME_COL, asc_nulls_last("reading_value")], "seq"
    ).select("seq", *reads.columns)


def dashboard_filter_values(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """List the years and meters available as dashboard filters."""
    selection = Selection(year=year)
    reads = load(spark, data_dir, "readings")
    bands = load(spark, data_dir, "band_history")
    return usage.get_filter_options(selection.of_reads(reads), selection.of_days(bands))


def forecast_cost_change(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    price: Price = CHART_PRICE,
    meter_id: str | None = None,
) -> DataFrame:
    """Compare the cost of each meter's forecast week with its average weekly cost in ``year``."""
    return costs.forecast_change(
        *_load_reads_and_forecasts(spark, data_dir, meter_id), year, price
    )


def daily_costs(
    spark: SparkSession,
    data_dir: str,
    start: str = LAST_MONTH_START,
    end: str = DATA_END,
    price: Price = CHART_PRICE,
    meter_id: str | None = None,
) -> DataFrame:
    """Return each meter's actual and forecast daily consumption and cost, combined for a single chart."""
    return costs.daily_costs(
        *_load_reads_and_forecasts(spark, data_dir, meter_id), start, end, price
    )


def weekly_cost_trend(
    spark: SparkSession,
    data_dir: str,
    price: Price = CHART_PRICE,
    meter_id: str | None = None,
    year: int | None = None,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Return each meter's cost for the weeks with scored days, used as the background series in anomaly charts."""
    selection = Selection(meter_id, year)
    bands = selection.of_days(load(spark, data_dir, "band_history"))
    return costs.scored_week_costs(
        _load_week_parts(spark, data_dir, rollup_dir, selection), bands, price
    )


def weekly_cost_vs_temperature(
    spark: SparkSession,
    data_dir: str,
    price: Price = DEFAULT_PRICE,
    meter_id: str | None = None,
    year: int | None = None,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Set each meter's weekly cost beside the week's mean apparent temperature in Fahrenheit."""
    week_parts = _load_week_parts(
        spark, data_dir, rollup_dir, Selection(meter_id, year)
    )
    return costs.cost_vs_temperature(
        week_parts, load(spark, data_dir, "weather_hourly"), price
    )


def yoy_consumption_cost(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    price: Price = DEFAULT_PRICE,
    meter_id: str | None = None,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Compare each meter's mean weekly consumption and cost with the previous year."""
    week_parts = _load_week_parts(
        spark, data_dir, rollup_dir, Selection(meter_id, year), years_before=1
    )
    return costs.year_on_year(
        week_parts, load(spark, data_dir, "weather_hourly"), year, price
    )


def yoy_temperature(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare a year's mean apparent temperature in Fahrenheit with the year before."""
    return compute_yearly_apparent_temperature(
        load(spark, data_dir, "weather_hourly"), year
    )


def customer_monthly_cost(
    spark: SparkSession, data_dir: str, price: Price = DEFAULT_PRICE
) -> DataFrame:
    """Aggregate each customer's monthly consumption and cost across all their meters."""
    customers = accepted(parse_customers(load(spark, data_dir, "customer_lines")))
    return costs.customer_months(customers, load(spark, data_dir, "readings"), price)


def tariff_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-hourly load profiles by tariff and segment group, directly from the raw household files."""
    lines = load(spark, data_dir, "feed_lines").filter(col("feed") == "household")
    return usage.compute_tariff_profile(normalize_household(lines, "file_id"))


def town_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each town's peak consumption day per month."""
    return usage.find_town_peaks(
        _load_daily_totals(spark, data_dir), load(spark, data_dir, "site_addresses")
    )


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly peak hour and load factor, used for capacity charges and grid planning.

    Resent reads are deduplicated, and corrections replace the original reads.
    """
    return usage.compute_peak_demand(billable_reads(load(spark, data_dir, "readings")))


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each meter's change in daily usage per degree Celsius, an indicator of electric heating and cooling."""
    return usage.fit_temperature_sensitivity(
        _load_daily_totals(spark, data_dir), load(spark, data_dir, "weather_hourly")
    )


def clipped_usage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's normal daily usage range per year, excluding outliers by sigma clipping."""
    return usage.compute_sigma_clipped_bands(_load_daily_totals(spark, data_dir))


def approx_daily_usage_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate fleet-wide quantiles of daily usage per month, for benchmarking individual meters."""
    return usage.estimate_monthly_quantiles(
        _load_daily_totals(spark, data_dir), percents
    )


def load_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    start: str = LAST_MONTH_START,
    end: str = DATA_END,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster meters by daily load shape, including only those with reads for every hour of the day."""
    return cluster_meters(
        usage.compute_load_shapes(load(spark, data_dir, "readings"), start, end),
        n_clusters,
    )


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_totals(
        filter_measured_reads(load(spark, data_dir, "readings"))
    )


def _load_reads_and_forecasts(
    spark: SparkSession, data_dir: str, meter_id: str | None
) -> list[DataFrame]:
    return [
        Selection(meter_id).of_meter(load(spark, data_dir, name))
        for name in ("readings", "forecast_history")
    ]


def _load_week_parts(
    spark: SparkSession,
    data_dir: str,
    rollup_dir: str | None,
    selection: Selection,
    years_before: int = 0,
) -> DataFrame:
    if rollup_dir is None:
        return costs.week_parts(
            rollup(
                selection.of_reads(load(spark, data_dir, "readings"), years_before),
                WEEKLY,
            )
        )
    rollup_table = RollupTable(spark, rollup_dir, WEEKLY)
    if not rollup_table.table.is_built():
        raise FileNotFoundError(f"{rollup_dir} holds no finished weekly rollup")
    return costs.week_parts(selection.of_years(rollup_table.read(), years_before))
