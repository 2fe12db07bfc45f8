"""Prediction intervals for daily consumption, fitted per meter on its trailing year.

Consumption is modelled as a piecewise-linear trend with multiplicative weekday, weekend, seasonal and holiday effects,
following Taylor and Letham, "Forecasting at Scale" (2018). Trend and effects are fitted by alternating ridge regression,
initialized at the meter's median. Outliers are excluded from both the fit and the noise estimate that sizes the interval.
Residuals are rarely symmetric, so each bound is then widened to cover recurring residuals on its side, up to
``HABIT_DEVIATIONS``. Days beyond that are flagged regardless of their number or magnitude, provided most days are normal.

Each meter is aggregated into one row of at most 367 days. All meters share the same design matrices, so a task fits
hundreds of them with a few matrix multiplications.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    isnull,
    lit,
    size,
    struct,
)

from meterlake.functions.times import (
    DAYS_PER_WEEK,
    SATURDAY,
    DateTimeLike,
    as_datetime,
    one_year_before,
)
from meterlake.models.holidays import uk_holidays
from meterlake.operators.anomalies import score
from meterlake.operators.reads import filter_measured_reads
from meterlake.operators.series import get_trailing_year_daily_totals
from meterlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

INTERVAL_WIDTH = 0.98
MIN_DAYS = 2

# Trend changepoints are evenly spaced over the first 80% of the year.
N_CHANGEPOINTS = 10
CHANGEPOINT_RANGE = 0.8
YEARLY_HARMONICS = 6
DAYS_PER_YEAR = 365.25

# Ridge penalties, in equivalent days of data. With few days the fit shrinks to the meter's mean.
SLOPE_PENALTY = 0.05
EFFECT_PENALTY = 1.0
SEASON_PENALTY = 2.0

N_FIT_ITERATIONS = 6
METERS_PER_SOLVE = 512
EPSILON = 1e-9

# Residual thresholds, in standard deviations of the noise, above which a day is downweighted or excluded, respectively.
HUBER_DEVIATIONS = 1.5
OUTLIER_DEVIATIONS = 10.0
# Largest deviation at which a recurring pattern, such as weekly laundry, can still count as normal.
HABIT_DEVIATIONS = 18.0
# Early iterations only downweight outliers, so the fit can converge to a season or level shift far from the median.
HUBER_ITERATIONS = 3
# Noise floor as a fraction of consumption, so that rounding is not flagged as an anomaly on a near-constant meter.
MIN_NOISE_SCALE = 1e-3


@dataclass(frozen=True)
class Regressors:
    """A design matrix with one row per day of the year, and the ridge penalty for each column."""

    values: np.ndarray
    penalties: np.ndarray

    def fit(
        self, target: np.ndarray, factor: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit ``target ~ factor * curve`` per meter by weighted ridge. Return the curves and their degrees of freedom."""
        n_days, n_terms = self.values.shape
        outer_products = (self.values[:, :, None] * self.values[:, None, :]).reshape(
            n_days, -1
        )
        gram = ((weights * factor**2) @ outer_products).reshape(-1, n_terms, n_terms)
        inverse = np.linalg.inv(gram + np.diag(self.penalties))
        coefficients = np.einsum(
            "mij,mj->mi", inverse, (weights * factor * target) @ self.values
        )
        return (
            coefficients @ self.values.T,
            np.einsum("mij,mji->m", inverse, gram)[:, None],
        )


def detect(
    reads: DataFrame,
    end: DateTimeLike,
    stored_df: DataFrame | None = None,
    width: float = INTERVAL_WIDTH,
    holidays: Collection[date] | None = None,
) -> DataFrame:
    """Fit and score daily consumption over the year up to ``end``, for every meter with at least two days of data.

    If ``stored_df`` is given, the run is incremental: only days after each meter's last stored day are returned, and
    meters with no new days are skipped. ``new_meter`` flags meters with no stored days.
    """
    if not 0 < width < 1:
        raise ValueError("the band's width is a probability between 0 and 1")
    start_date = one_year_before(end).date()
    end_date = as_datetime(end).date()
    day_index = datediff("ds", lit(start_date))
    meters = (
        get_trailing_year_daily_totals(filter_measured_reads(reads), end)
        .groupBy("meter_id")
        .agg(
            collect_list(struct(day_index.alias("day"), "consumption")).alias("days"),
            F.max(day_index).alias("last_day"),
        )
        .filter(size("days") >= MIN_DAYS)
    )
    if stored_df is None:
        meters = meters.withColumn("last_stored", lit(None).cast("int"))
    else:
        meters = meters.join(
            stored_df.groupBy("meter_id").agg(F.max(day_index).alias("last_stored")),
            "meter_id",
            "left",
        )
    fit_partition = partial(
        _fit_batches,
        trend=build_trend_regressors((end_date - start_date).days + 1),
        effects=build_calendar_regressors(
            start_date,
            end_date,
            uk_holidays(start_date, end_date) if holidays is None else holidays,
        ),
        width=width,
    )
    schema = "meter_id string, last_stored int, day int, consumption double, yhat_lower double, yhat_upper double"
    high_water_mark = coalesce("last_stored", lit(-1))
    return score(
        meters.filter(col("last_day") > high_water_mark)
        .mapInArrow(fit_partition, schema)
        .filter(col("day") > high_water_mark)
        .select(
            "meter_id",
            date_add(lit(start_date), "day").alias("ds"),
            isnull("last_stored").alias("new_meter"),
            "consumption",
            "yhat_lower",
            "yhat_upper",
        )
    )


def build_trend_regressors(n_days: int) -> Regressors:
    """Build regressors for the intercept, the slope, and a slope change at each changepoint."""
    elapsed = np.linspace(0, 1, n_days)[:, None]
    slopes = np.maximum(
        elapsed - np.linspace(0, CHANGEPOINT_RANGE, N_CHANGEPOINTS + 1), 0
    )
    return _stack_regressors((np.ones_like(elapsed), EPSILON), (slopes, SLOPE_PENALTY))


def build_calendar_regressors(
    start_date: date, end_date: date, holidays: Collection[date]
) -> Regressors:
    """Build day-of-week, weekend and holiday indicators, and Fourier terms for yearly seasonality."""
    ordinals = np.arange(start_date.toordinal(), end_date.toordinal() + 1)[:, None]
    weekday = (ordinals - 1) % DAYS_PER_WEEK
    angles = 2 * np.pi * ordinals / DAYS_PER_YEAR * np.arange(1, YEARLY_HARMONICS + 1)
    return _stack_regressors(
        (weekday == np.arange(DAYS_PER_WEEK), EFFECT_PENALTY),
        (weekday >= SATURDAY, EFFECT_PENALTY),
        (np.isin(ordinals, [day.toordinal() for day in holidays]), EFFECT_PENALTY),
        (np.sin(angles), SEASON_PENALTY),
        (np.cos(angles), SEASON_PENALTY),
    )


def fit_bands(
    usage: np.ndarray, trend: Regressors, effects: Regressors, width: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper prediction bounds for a meters-by-days ``usage`` matrix in which missing days are NaN."""
    is_observed = ~np.isnan(usage)
    scale = np.ma.median(
        np.ma.masked_where(~is_observed | (usage == 0), np.abs(usage)),
        axis=1,
        keepdims=True,
    ).filled(EPSILON)
    scaled = np.nan_to_num(usage / scale)
    expected = np.nanmedian(usage / scale, axis=1, keepdims=True)
    multiplier = np.ones_like(scaled)
    residual_dof_ratio = 1.0
    for iteration in range(N_FIT_ITERATIONS + 1):
        # Noise is heteroscedastic: partly constant and partly proportional to consumption.
        spread = (1 + np.abs(expected)) / 2
        residuals = (usage / scale - expected) / spread
        robust_std = (
            np.nanmedian(np.abs(residuals), axis=1, keepdims=True)
            / NormalDist().inv_cdf(0.75)
            / residual_dof_ratio
        )
        abs_z_scores = np.nan_to_num(
            np.abs(residuals) / np.maximum(robust_std, MIN_NOISE_SCALE), nan=np.inf
        )
        is_inlier = abs_z_scores <= OUTLIER_DEVIATIONS
        if iteration == N_FIT_ITERATIONS:
            break
        weights = (
            is_observed if iteration < HUBER_ITERATIONS else is_inlier
        ) / np.maximum(abs_z_scores / HUBER_DEVIATIONS, 1)
        level, trend_dof = trend.fit(scaled, multiplier, weights)
        effect, effect_dof = effects.fit(scaled - level, level, weights)
        expected = level * (1 + effect)
        multiplier = 1 + effect
        n_fitted = np.count_nonzero(weights, axis=1, keepdims=True)
        residual_dof_ratio = np.maximum(n_fitted - trend_dof - effect_dof, 1) / n_fitted

    residual_dof = np.maximum(
        is_inlier.sum(axis=1, keepdims=True) * residual_dof_ratio, 1
    )
    noise_std = np.sqrt(
        (residuals**2).sum(axis=1, keepdims=True, where=is_inlier) / residual_dof
    )
    # Prediction error combines observation noise with estimation error, given by the model's degrees of freedom per day.
    margin = (
        _student_quantile((1 + width) / 2, residual_dof)
        * np.maximum(noise_std, MIN_NOISE_SCALE)
        * np.sqrt(2 - residual_dof_ratio)
    )
    trimmed_residuals = np.where(abs_z_scores <= HABIT_DEVIATIONS, residuals, np.nan)
    lower_margin, upper_margin = (
        np.nanquantile(side, width, axis=1, keepdims=True, method="lower")
        for side in (-trimmed_residuals, trimmed_residuals)
    )
    lower = expected - np.maximum(margin, lower_margin) * spread
    upper = expected + np.maximum(margin, upper_margin) * spread
    return lower * scale, upper * scale


def _student_quantile(probability: float, dof: np.ndarray) -> np.ndarray:
    """Approximate a Student's t quantile by Cornish-Fisher expansion. It widens the interval for meters with few days."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def _stack_regressors(*blocks: tuple[np.ndarray, float]) -> Regressors:
    penalties = [np.full(values.shape[1], penalty) for values, penalty in blocks]
    return Regressors(
        np.hstack([values for values, _ in blocks]).astype(float),
        np.concatenate(penalties),
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch],
    trend: Regressors,
    effects: Regressors,
    width: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, METERS_PER_SOLVE):
            meters = batch.slice(offset, METERS_PER_SOLVE)
            meter_indices = np.repeat(
                np.arange(meters.num_rows), meters["days"].value_lengths()
            )
            day, consumption = meters["days"].flatten().flatten()
            cell_indices = meter_indices, day.to_numpy()
            usage = np.full((meters.num_rows, len(trend.values)), np.nan)
            usage[cell_indices] = consumption.to_numpy()
            lower, upper = fit_bands(usage, trend, effects, width)
            yield pa.record_batch(
                {
                    "meter_id": meters["meter_id"].take(meter_indices),
                    "last_stored": meters["last_stored"].take(meter_indices),
                    "day": day,
                    "consumption": consumption,
                    "yhat_lower": lower[cell_indices],
                    "yhat_upper": upper[cell_indices],
                }
            )
