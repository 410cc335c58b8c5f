"""Daily demand forecasting per product category."""

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.marts.sales import weight_lines_by_order, weight_lines_by_product
from tillhouse.operators.grouping import sum_by_key
from tillhouse.operators.joins import left_join_fill_zero
from tillhouse.storage.scratch import materialize

_LEVEL_DAYS = 28
_YEAR = timedelta(weeks=52)
_SHARE_HALF_LIFE_DAYS = 56
# Damp the seasonal change, since a single prior year gives a noisy estimate.
_SEASONALITY_WEIGHT = 0.75


def forecast_demand(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start: date,
    days: int = 28,
) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` for ``days`` days from ``start``, per category with prior sales.

    Daily sales per category are too noisy to estimate weekly and yearly seasonality, so the forecast is top-down:
    the shop total is forecast and then allocated to categories by their recent share of units.
    """
    lines = weight_lines_by_product(
        weight_lines_by_order(order_items, orders, "order_date"),
        products,
        "category_id",
    )
    daily_units = materialize(
        sum_by_key(lines, ["category_id", "order_date"], actual_units="units")
    )
    history = daily_units.filter(F.col("order_date") < start)
    # Only one total per day for the last thirteen months is collected to the driver.
    lookback = history.filter(
        F.col("order_date") >= start - _YEAR - timedelta(_LEVEL_DAYS)
    )
    shop_units = dict(
        sum_by_key(lookback, "order_date", units="actual_units").collect()
    )

    shop_forecast = F.posexplode(F.lit(forecast_series(shop_units, start, days))).alias(
        "days_ahead", "shop_units"
    )
    forecasts = _recent_shares(history, start).select("*", shop_forecast)
    forecasts = forecasts.withColumn(
        "order_date", F.date_add(F.lit(start), "days_ahead")
    )
    return left_join_fill_zero(
        forecasts, daily_units, ["category_id", "order_date"]
    ).select(
        "category_id",
        "order_date",
        "actual_units",
        (F.col("share") * F.col("shop_units")).alias("forecast_units"),
    )


def forecast_series(units: Mapping[date, int], start: date, days: int) -> list[float]:
    """Forecast a daily series from ``start`` as the product of its recent level, seasonal factor and weekday factor."""
    first_day = min(units, default=start)
    history = _slice_series(units, first_day, (start - first_day).days)
    if not any(history.values()):
        return [0.0] * days
    factors = _weekday_factors(history)
    recent_days = list(history)[-_LEVEL_DAYS:]
    # The median is robust to outliers such as bulk orders.
    level = median(
        history[day] / factors[day.weekday()]
        for day in recent_days
        if factors[day.weekday()]
    )
    level *= _season_factor(history, start, days)
    return [
        level * factors[(start + timedelta(offset)).weekday()] for offset in range(days)
    ]


def _recent_shares(history: DataFrame, start: date) -> DataFrame:
    """Compute each category's ``share`` of units sold, weighted by exponential time decay."""
    decay = F.pow(0.5, F.datediff(F.lit(start), "order_date") / _SHARE_HALF_LIFE_DAYS)
    weight = F.greatest(F.sum(decay * F.col("actual_units")), F.lit(0))
    weights = history.groupBy("category_id").agg(weight.alias("weight"))
    share = safe_divide(F.col("weight"), weights.agg(F.sum("weight")).scalar())
    return weights.select("category_id", F.coalesce(share, F.lit(0)).alias("share"))


def _slice_series(units: Mapping[date, int], start: date, days: int) -> dict[date, int]:
    return {
        day: max(units.get(day, 0), 0)
        for day in (start + timedelta(offset) for offset in range(days))
    }


def _weekday_factors(history: Mapping[date, int]) -> list[float]:
    by_weekday = [
        [units for day, units in history.items() if day.weekday() == weekday]
        for weekday in range(7)
    ]
    return [
        fmean(sales) / fmean(history.values()) if sales else 1.0 for sales in by_weekday
    ]


def _season_factor(history: Mapping[date, int], start: date, days: int) -> float:
    """Estimate the ratio of upcoming to recent demand from last year's data, or return 1 if it is unavailable."""
    baseline = _slice_series(
        history, start - _YEAR - timedelta(_LEVEL_DAYS), _LEVEL_DAYS
    )
    if min(history) >= min(baseline) + timedelta(weeks=1) or not any(baseline.values()):
        return 1.0
    seasonal_ratio = fmean(
        _slice_series(history, start - _YEAR, days).values()
    ) / fmean(baseline.values())
    return 1 + _SEASONALITY_WEIGHT * (seasonal_ratio - 1)
