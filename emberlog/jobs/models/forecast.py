"""Seven-day sales forecast."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    lit,
    struct,
    when,
)

from emberlog.functions import zero_if_null
from emberlog.functions.time import DAY, period_index
from emberlog.plans.lineage import materialize
from emberlog.plans.sizing import collect_metadata
from emberlog.sources.tables import read_table

_WEEK = 7
# Half-life of the exponential decay applied to daily sales when estimating a category's level.
_HALF_LIFE_DAYS = 21


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the latest week from earlier sales, alongside the actuals.

    Small categories are too noisy to model individually, so only the recent level is estimated per
    category. Weekly seasonality and trend are estimated from total sales.
    """
    daily_sales = (
        read_table(spark, data_dir, "sales_transactions")
        .groupBy("category", period_index("inserted_at", DAY).cast("int").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .transform(materialize)
    )
    units_by_day = dict(
        collect_metadata(daily_sales.groupBy("day").sum("units"), "days with sales")
    )
    week_start = max(units_by_day, default=0) - _WEEK + 1
    past_days = np.arange(min(units_by_day, default=0), week_start)
    past_units = np.array([units_by_day.get(day, 0) for day in past_days], float)
    factors = _forecast_factors(past_days - week_start, past_units)

    age_days = week_start - col("day")
    # Sum decimals so that the forecast does not depend on partitioning.
    weighted_units = when(age_days > 0, col("units") * _decay_weight(age_days)).cast(
        "decimal(28,9)"
    )
    forecast_structs = [
        struct(
            date_from_unix_date(lit(day)).alias("sale_date"),
            zero_if_null(F.sum(when(col("day") == day, col("units")))).alias("units"),
            (F.sum(weighted_units) * factor).alias("forecast_units"),
        )
        for day, factor in enumerate(factors.tolist(), start=week_start)
    ]
    forecasts = daily_sales.groupBy("category").agg(
        array(*forecast_structs).alias("week")
    )
    return forecasts.select("category", inline("week")).dropna(subset="forecast_units")


def _decay_weight(age_days):
    return 0.5 ** (age_days / _HALF_LIFE_DAYS)


def _forecast_factors(day_offsets: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Return the multipliers that convert decay-weighted past sales into forecasts for days 0 to 6.

    `day_offsets` are negative, relative to the first forecast day.
    """
    weights = _decay_weight(-day_offsets)
    if len(day_offsets) < 2 * _WEEK or weights @ units <= 0:
        return np.full(_WEEK, 1 / (weights.sum() or 1))
    weekdays = day_offsets % _WEEK
    weekday_means = np.bincount(weekdays, units) / np.bincount(weekdays)
    design_matrix = np.column_stack(
        [weekday_means[weekdays], weekday_means[weekdays] * day_offsets]
    )
    level, trend = np.linalg.lstsq(design_matrix, units)[0]
    return (
        weekday_means
        * np.maximum(level + trend * np.arange(_WEEK), 0)
        / (weights @ units)
    )
