"""Daily order forecasts per restaurant."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    element_at,
    lit,
    posexplode,
    to_date,
    try_divide,
)

from tiffin.model.orders import closed_orders
from tiffin.prediction.features import TRAINING_END
from tiffin.sources.feeds import ORDERS
from tiffin.storage.folders import materialize

# All history is used, with exponentially decaying weights that halve every eight weeks.
_HALF_LIFE_DAYS = 56

# Prior scale of weekly growth, as a fraction of total order volume.
_TYPICAL_GROWTH = 0.03
_FIT_ITERATIONS = 20


def forecast_total_orders(
    orders_by_day: Mapping[int, int], horizon: int
) -> list[float]:
    """Forecast total orders across restaurants for days 0 to ``horizon`` - 1 from earlier days.

    The model is a weekly linear trend times a weekday factor, fitted by alternating least squares.
    Days are weighted by recency and trailing seven-day volume, so an isolated order long before
    launch does not skew the fit. The slope is shrunk toward zero when history is short or noisy.
    """
    past_days = np.arange(min(orders_by_day, default=-1), 0)
    orders = np.array([orders_by_day.get(day, 0) for day in past_days], dtype=float)
    weights = np.convolve(orders, np.ones(7))[: len(past_days)] * 2 ** (
        past_days / _HALF_LIFE_DAYS
    )
    if not weights @ orders:
        return [0.0] * horizon
    weights /= weights.max()
    mean_week = np.average(past_days // 7, weights=weights)
    centered_weeks = past_days // 7 - mean_week
    weekdays = past_days % 7
    level = np.average(orders, weights=weights)
    slope = 0.0
    slope_prior_std = _TYPICAL_GROWTH * level
    for _ in range(_FIT_ITERATIONS):
        trend = level + slope * centered_weeks
        scale = np.bincount(weekdays, weights * trend * trend, 7)
        seasonality = np.bincount(weekdays, weights * trend * orders, 7) / np.where(
            scale, scale, 1
        )
        regressors = seasonality[weekdays] * np.stack(
            [np.ones(len(past_days)), centered_weeks]
        )
        residual_var = np.average(
            (orders - seasonality[weekdays] * trend) ** 2, weights=weights
        )
        normal_matrix = weights * regressors @ regressors.T + np.diag(
            [0, residual_var / slope_prior_std**2 + 1e-9]
        )
        level, slope = np.linalg.solve(normal_matrix, weights * regressors @ orders)
    days = np.arange(horizon)
    return np.maximum(
        (level + slope * (days // 7 - mean_week)) * seasonality[days % 7], 0.0
    ).tolist()


def restaurant_demand_forecast(
    spark: SparkSession,
    source: str,
    first_day: date = TRAINING_END.date(),
    horizon: int = 31,
) -> DataFrame:
    """Forecast each restaurant's closed orders for ``horizon`` days, alongside the actual counts.

    Per-restaurant history is too sparse to estimate weekly seasonality or trend, so the forecast is
    top-down: the market total is allocated by each restaurant's recent market share.
    """
    day_offset = datediff(to_date("order_date"), lit(first_day)).alias("day")
    orders = closed_orders(ORDERS.read(spark, source))
    daily_counts = materialize(
        orders.groupBy("restaurant_id", day_offset).agg(count("*").alias("orders"))
    )
    history = daily_counts.filter("day < 0")
    daily_totals = dict(history.groupBy("day").sum("orders").collect())

    # Measure market share from each restaurant's first order, so newer ones are not understated.
    past_days = range(-1, min(daily_totals, default=-1) - 1, -1)
    cumulative_totals = np.cumsum(
        [daily_totals.get(d, 0) * 2 ** (d / _HALF_LIFE_DAYS) for d in past_days]
    )
    weighted_orders = col("orders") * F.pow(2, col("day") / _HALF_LIFE_DAYS)
    share = try_divide(
        F.sum(weighted_orders), element_at(lit(cumulative_totals), -F.min("day"))
    )
    shares = history.groupBy("restaurant_id").agg(share.alias("share"))

    market_forecast = lit(np.array(forecast_total_orders(daily_totals, horizon)))
    restaurant_days = shares.select(
        "*", posexplode(market_forecast).alias("day", "market")
    )
    return restaurant_days.join(daily_counts, ["restaurant_id", "day"], "left").select(
        "restaurant_id",
        date_add(lit(first_day), "day").alias("forecast_date"),
        coalesce("orders", lit(0)).alias("actual_orders"),
        coalesce(col("share") * col("market"), lit(0.0)).alias("predicted_orders"),
    )
