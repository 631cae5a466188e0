"""Demand forecasting, forecast evaluation and anomaly detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_on_or_before, day_literal
from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.functions.rows import union_by_name
from shelfcast.models import classical, pooled
from shelfcast.models.pooled import PooledModel
from shelfcast.models.series import MIN_HISTORY
from shelfcast.models.store import save_pipeline
from shelfcast.operators import anomalies
from shelfcast.operators.calendar import calendar_days
from shelfcast.operators.features import densify_daily_sales
from shelfcast.operators.sales import aggregate_daily_sales, selling_days
from shelfcast.plans.period import AS_OF, ORIGIN, month_start
from shelfcast.session import cached, run_in_parallel
from shelfcast.sources.inputs import Inputs, open_workspace

_ONE_DAY = timedelta(1)


def _read_selling_days(inputs: Inputs) -> DataFrame:
    return selling_days(aggregate_daily_sales(inputs.sales))


def _history(inputs: Inputs) -> DataFrame:
    return pooled.with_history_features(
        densify_daily_sales(inputs.sales, inputs.promotions, inputs.calendar)
    )


def forecast_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each selling day as the moving average of the previous seven selling days."""
    return anomalies.baseline_forecast(_read_selling_days(Inputs(spark, source)))


def forecast_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute the baseline forecast's error and bias per store and month."""
    return anomalies.forecast_accuracy(forecast_baseline(spark, source))


def forecast_global_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    through: date = ORIGIN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit one model to all series up to `through`, and produce one-day-ahead forecasts up to `as_of`.

    New and short series are included. Forecasts are written to `ml.pooled_forecasts` and the model to the model store.
    """
    inputs, warehouse = open_workspace(spark, source, output)
    with cached(_history(inputs)) as history:
        model = PooledModel.fit(history, through)
        holdout = history.filter(
            F.col("d").between(day_literal(through + _ONE_DAY), day_literal(as_of))
        )
        forecasts = model.forecast(holdout).select(
            *SERIES_DAY_KEY, "qty", "baseline", "forecast"
        )
        metadata = {"model": save_pipeline(warehouse, "pooled_demand", model.pipeline)}
        return warehouse.table("ml", "pooled_forecasts").replace(forecasts, metadata)


def forecast_horizon(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    origin: date = ORIGIN,
    n_days: int = 14,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Forecast the `n_days` after `origin` for each series with enough history, for use in replenishment.

    Sales after `origin` are not read. `ml.horizon_forecasts` keeps one set of forecasts per origin.
    """
    inputs, warehouse = open_workspace(spark, source, output)
    first_day = origin + _ONE_DAY
    last_day = origin + timedelta(n_days)
    past_calendar = inputs.calendar.filter(F.col("d") <= day_literal(origin))
    calendar = union_by_name(
        [past_calendar, calendar_days(inputs.calendar, first_day, last_day)]
    )
    dense_sales = densify_daily_sales(
        inputs.sales.filter(is_on_or_before("txn_ts", origin)),
        inputs.promotions,
        calendar,
    )
    with cached(
        pooled.history_as_of_origins(
            pooled.with_history_features(dense_sales), origin, n_days
        )
    ) as history:
        model = PooledModel.fit(history.filter(F.col("n_earlier") >= n_days), origin)
        predictions = model.forecast(
            pooled.filter_by_min_history(history, first_day, last_day, min_history)
        )
        forecasts = predictions.select(
            *SERIES_KEY,
            "horizon",
            "d",
            "baseline",
            "forecast",
            day_literal(origin).alias("origin"),
        )
        table = warehouse.table("ml", "horizon_forecasts")
        return table.put_slice(origin.isoformat(), forecasts).drop("origin")


def forecast_trend_seasonal(
    spark: SparkSession,
    source: str,
    through: date = ORIGIN,
    as_of: date = AS_OF,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Fit trend, weekday and holiday effects to each series up to `through`, and forecast up to `as_of`."""
    inputs = Inputs(spark, source)
    dense_sales = densify_daily_sales(inputs.sales, None, inputs.calendar)
    return classical.trend_seasonal_forecast(dense_sales, through, as_of, min_history)


def forecast_smoothing(spark: SparkSession, source: str) -> DataFrame:
    """Forecast all series, including short and sparse ones, by exponential smoothing with a per-series smoothing factor."""
    inputs = Inputs(spark, source)
    return classical.smoothing_forecast(
        densify_daily_sales(inputs.sales, None, inputs.calendar)
    )


def forecast_backtest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    n_folds: int = 3,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Backtest the pooled model against the baseline on each of the last `n_folds` months, training on earlier days.

    Each fold's daily forecasts are written to `ml.backtest_forecasts`.
    """
    inputs, warehouse = open_workspace(spark, source, output)
    table = warehouse.table("ml", "backtest_forecasts")
    fold_starts = [month_start(as_of, -offset) for offset in range(n_folds)]
    with cached(_history(inputs)) as history:

        def forecast_fold(fold_start: date) -> DataFrame:
            holdout = pooled.filter_by_min_history(
                history, fold_start, month_start(fold_start, 1) - _ONE_DAY, min_history
            )
            forecasts = (
                PooledModel.fit(history, fold_start - _ONE_DAY)
                .forecast(holdout)
                .withColumn("fold", day_literal(fold_start))
            )
            return forecasts.select(
                "fold", *SERIES_DAY_KEY, "n_train", "qty", "baseline", "forecast"
            )

        return pooled.rmse_by_fold(
            table.replace(
                union_by_name(run_in_parallel(spark, forecast_fold, fold_starts))
            )
        )


def anomaly_zscore(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag anomalous selling days by the rolling z-score of their residuals and write to `ml.baseline_anomalies`."""
    inputs, warehouse = open_workspace(spark, source, output)
    scored = anomalies.baseline_anomalies(_read_selling_days(inputs))
    return warehouse.table("ml", "baseline_anomalies").replace(scored)


def anomaly_model_residuals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Flag demand not explained by weekday, holiday, promotion or recent sales and write to `ml.model_anomalies`.

    The month of `as_of` is scored against each series' typical error, calibrated on the previous month.
    The model is trained on the days before that calibration month.
    """
    inputs, warehouse = open_workspace(spark, source, output)
    calibration_start = month_start(as_of, -1)
    scoring_start = month_start(as_of)
    with cached(_history(inputs)) as history:
        model = PooledModel.fit(history, calibration_start - _ONE_DAY)
        forecasts = model.forecast(
            pooled.filter_by_min_history(history, calibration_start, as_of, min_history)
        )
        scored = anomalies.residual_anomalies(forecasts, scoring_start)
        return warehouse.table("ml", "model_anomalies").replace(scored)
