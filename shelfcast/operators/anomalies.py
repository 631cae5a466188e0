"""Moving-average baseline forecast, forecast accuracy metrics and z-score anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal, month_start
from shelfcast.functions.keys import SERIES_DAY_KEY, all_not_null
from shelfcast.functions.numbers import safe_divide
from shelfcast.functions.windows import (
    TrailingWindow,
    ordered_series_window,
    series_window,
)

BASELINE_ROWS = 7
STDDEV_ROWS = 28
Z_THRESHOLD = 3
# A smaller standard deviation is floating-point noise around a constant series.
MIN_STDDEV = 1e-6


def baseline_forecast(
    daily_sales: DataFrame, window: WindowSpec | None = None
) -> DataFrame:
    """Add `forecast`, the mean quantity of the previous `n_prior` (up to seven) sales days."""
    trailing = TrailingWindow(
        window or ordered_series_window(), oldest=BASELINE_ROWS, newest=1
    )
    return daily_sales.withColumns(
        {"forecast": trailing.mean("qty"), "n_prior": trailing.count("qty").cast("int")}
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute error and bias metrics per store and month for any DataFrame with `qty` and `forecast`."""
    errors = forecasts.filter(all_not_null("forecast")).withColumn(
        "error", F.expr("forecast - qty")
    )
    return errors.groupBy("store_id", month_start("d").alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        safe_divide(F.expr("sum(abs(error))"), F.expr("sum(abs(qty))")).alias("wape"),
        safe_divide(F.sum("forecast"), F.sum("qty")).alias("forecast_ratio"),
    )


def with_z_score(daily_sales: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the baseline `forecast` and `z`, its residual divided by the standard deviation of the previous 28 residuals."""
    residuals = baseline_forecast(daily_sales, window).withColumn(
        "residual", F.expr("qty - forecast")
    )
    stddev = F.stddev_samp("residual").over(window.rowsBetween(-STDDEV_ROWS, -1))
    return residuals.withColumn("z", _z_score(stddev)).drop("n_prior", "residual")


def baseline_anomalies(daily_sales: DataFrame) -> DataFrame:
    """Return every sales day with its baseline forecast, z-score and anomaly flag."""
    scored = with_z_score(daily_sales, ordered_series_window())
    # Small counts often give a z of exactly 3; round so that floating-point error can't flip the flag.
    return scored.select(
        *SERIES_DAY_KEY, "qty", "forecast", "z", _is_anomaly(F.round("z", 6))
    )


def residual_anomalies(forecasts: DataFrame, monitor_start: date) -> DataFrame:
    """Score residuals from `monitor_start` onward against the standard deviation of the series' earlier residuals."""
    is_monitored = F.col("d") >= day_literal(monitor_start)
    residuals = forecasts.withColumn("residual", F.expr("qty - forecast"))
    stddev = F.stddev_samp(F.when(~is_monitored, F.col("residual"))).over(
        series_window()
    )
    scored = residuals.withColumn("z", F.when(is_monitored, _z_score(stddev)))
    return scored.select(
        *SERIES_DAY_KEY, "qty", "forecast", "z", _is_anomaly(F.col("z"))
    )


def _z_score(stddev: Column) -> Column:
    return F.when(stddev >= MIN_STDDEV, F.col("residual") / stddev)


def _is_anomaly(z: Column) -> Column:
    return F.coalesce(F.abs(z) > Z_THRESHOLD, F.lit(False)).alias("is_anomaly")
