"""A pooled linear demand model shared by all series.

Rolling means capture each series' level, while weekday, holiday and promotion effects on that level are
learned across all series. A series therefore needs no history of its own to get a forecast, and fitting
is a single pass that aggregates a small matrix, regardless of the row count.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal
from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.functions.numbers import zero_if_null, safe_divide
from shelfcast.functions.windows import (
    TrailingWindow,
    ordered_series_window,
    series_window,
)

RIDGE_PENALTY = 1e-4
# A day above this multiple of a series' typical daily quantity is a bulk purchase, a poor predictor of future demand.
BULK_FACTOR = 6
HISTORY_COLUMNS = [
    "n_earlier",
    "baseline",
    "mean7",
    "mean28",
    "mean91",
    "promo7",
    "promo28",
]

_TERMS = {
    "recent": "mean7",
    "level": "mean28",
    "long_run": "mean91",
    **{
        f"weekday_{weekday}": f"if(weekday(d) = {weekday}, mean28, 0)"
        for weekday in range(1, 7)
    },
    "holiday": "if(is_holiday, mean28, 0)",
    "promotion": "if(promo_active, mean28, 0)",
    # Correct for past promotions, which inflate the rolling means.
    "promoted_week": "promo7 * mean7",
    "promoted_month": "promo28 * mean28",
}
# The variance of count data grows with its mean, so rows with a higher level are down-weighted.
_WEIGHT = "damping / (1 + greatest(abs(mean7), abs(mean28), abs(mean91)))"


def with_history_features(
    dense_days: DataFrame, bulk_factor: float = BULK_FACTOR
) -> DataFrame:
    """Add features computed from prior days only: `baseline` (the simple 7-day mean) and robust rolling means.

    The robust means clip bulk purchases and returns to `bulk_factor` times the typical daily quantity, and exclude a
    series' first sales day, which has no reference value. `qty` itself is not clipped. `damping` is a Huber weight
    (1 for non-bulk rows) that limits a row's influence on the fit to that of the largest non-bulk day.
    """
    window = series_window().orderBy("day_no")

    def trailing_mean(value: Column | str, n_days: int) -> Column:
        return zero_if_null(
            TrailingWindow(window, oldest=n_days, newest=1, by_range=True).mean(value)
        )

    daily = dense_days.withColumns({"day_no": F.unix_date("d"), "log_qty": F.ln("qty")})
    daily = daily.withColumn("most", bulk_factor * _typical_sale_qty(window))
    daily = daily.withColumn(
        "units", F.expr("CASE WHEN most > 0 THEN least(greatest(qty, -most), most) END")
    )
    return daily.select(
        *SERIES_DAY_KEY,
        "qty",
        F.expr(f"1 / greatest(abs(qty) / coalesce(most, {bulk_factor}), 1) AS damping"),
        "is_holiday",
        "promo_active",
        (F.row_number().over(window) - 1).cast("long").alias("n_earlier"),
        trailing_mean("qty", 7).alias("baseline"),
        *(
            trailing_mean("units", n_days).alias(f"mean{n_days}")
            for n_days in (7, 28, 91)
        ),
        *(
            trailing_mean(F.col("promo_active").cast("int"), n_days).alias(
                f"promo{n_days}"
            )
            for n_days in (7, 28)
        ),
    )


def _typical_sale_qty(window: WindowSpec) -> Column:
    """Return the geometric mean quantity of prior sales days, excluding the largest.

    Uses a 28-day window to track level shifts, falling back to the full history if that has too few sales days.
    """
    recent, expanding = (
        window.rangeBetween(start, -1) for start in (-28, Window.unboundedPreceding)
    )
    total = F.sum("log_qty")
    largest = F.max("log_qty")
    count = F.count("log_qty")
    trimmed = (
        safe_divide(total.over(frame) - largest.over(frame), count.over(frame) - 1)
        for frame in (recent, expanding)
    )
    return F.exp(F.coalesce(*trimmed, largest.over(expanding)))


def history_as_of_origins(history: DataFrame, origin: date, n_days: int) -> DataFrame:
    """Freeze each row's `with_history_features` features as of the latest forecast origin before it.

    Origins are spaced every `n_days` days back from `origin`, so historical rows match the forecasting
    task at every `horizon` while keeping one row per day.
    """
    day_offset = F.datediff("d", day_literal(origin)) - 1
    blocks = history.withColumns(
        {
            "block": F.floor(day_offset / n_days),
            "horizon": F.pmod(day_offset, n_days) + 1,
        }
    )
    block_window = ordered_series_window("block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return blocks.withColumns(
        {name: F.first(name).over(block_window) for name in HISTORY_COLUMNS}
    ).drop("block")


def filter_by_min_history(
    history: DataFrame, start_date: date, end_date: date, min_history: int
) -> DataFrame:
    """Keep rows in the inclusive date range for series with at least `min_history` earlier rows (`n_train`)."""
    period = history.filter(
        F.col("d").between(day_literal(start_date), day_literal(end_date))
    )
    with_train_size = period.withColumn(
        "n_train", F.min("n_earlier").over(series_window())
    )
    return with_train_size.filter(F.col("n_train") >= min_history)


@dataclass(frozen=True)
class PooledModel:
    """A fitted pooled model. With no training rows, `pipeline` is None and forecasts fall back to the baseline."""

    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, history: DataFrame, train_end: date) -> PooledModel:
        """Fit weighted least squares on all `with_history_features` rows up to and including `train_end`."""
        train_df = _with_terms(history.filter(F.col("d") <= day_literal(train_end)))
        if train_df.isEmpty():
            return cls(None)
        assembler = VectorAssembler(inputCols=list(_TERMS), outputCol="features")
        # Unlike LinearRegression, this estimator doesn't rescan the data to build a training summary.
        regression = GeneralizedLinearRegression(
            labelCol="qty", weightCol="weight", regParam=RIDGE_PENALTY
        )
        return cls(
            PipelineModel([assembler, regression.fit(assembler.transform(train_df))])
        )

    def forecast(self, history: DataFrame) -> DataFrame:
        """Add a non-negative `forecast`, rounded to hide floating-point noise from summation order in the fit."""
        if self.pipeline is None:
            predictions = history.withColumn("prediction", F.col("baseline"))
        else:
            predictions = self.pipeline.transform(_with_terms(history))
        return predictions.selectExpr(
            *history.columns, "greatest(round(prediction, 4), 0D) AS forecast"
        )


def _with_terms(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "*",
        f"{_WEIGHT} AS weight",
        *(f"{term} AS {name}" for name, term in _TERMS.items()),
    )


def rmse_by_fold(forecasts: DataFrame) -> DataFrame:
    """Compute the baseline and model RMSE per backtest fold and series."""
    return forecasts.groupBy("fold", *SERIES_KEY).agg(
        F.min("n_train").alias("n_train"),
        F.count("*").alias("n_test"),
        F.expr("sqrt(avg(pow(baseline - qty, 2))) AS baseline_rmse"),
        F.expr("sqrt(avg(pow(forecast - qty, 2))) AS model_rmse"),
    )
