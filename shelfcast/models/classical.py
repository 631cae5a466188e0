"""Per-series forecasts simple enough to be fitted by aggregates alone, without leaving the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal
from shelfcast.functions.keys import SERIES_KEY
from shelfcast.functions.windows import series_window

SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5)
# A smaller forecast is rounding noise or negative, and counts as 0.
MIN_FORECAST = 1e-6
RELATIVE_TOLERANCE = 1e-9


def _clip_forecast_sql(forecast: str) -> str:
    return f"if({forecast} < {MIN_FORECAST}, 0D, {forecast}) AS forecast"


def trend_seasonal_forecast(
    dense: DataFrame, through: date, last: date, min_history: int
) -> DataFrame:
    """Forecast the days after `through` up to `last` as weekday level + slope x day + holiday effect.

    Centring day number `t`, holiday `h` and quantity `y` within each weekday takes the seven levels out
    of the least-squares problem. Slope and effect then solve two equations whose terms are plain sums.
    Where the holidays tell nothing apart from weekday and trend, their effect is 0. Series with fewer
    than `min_history` days to learn from are left out.
    """
    days = dense.filter(F.col("d") <= day_literal(last)).select(
        *SERIES_KEY,
        "d",
        F.datediff("d", day_literal(through)).cast("long").alias("t"),
        F.expr("if(is_holiday, 1L, 0L) AS h"),
        F.col("qty").alias("y"),
    )
    pairs = ("tt", "th", "hh", "ty", "hy")
    sums = {
        "n": "1",
        "t": "t",
        "h": "h",
        "y": "y",
        **{pair: " * ".join(pair) for pair in pairs},
    }
    weekdays = days.groupBy(*SERIES_KEY, F.weekday("d")).agg(
        *(
            F.expr(f"double(sum({term}) FILTER (WHERE t <= 0)) AS sum_{name}")
            for name, term in sums.items()
        ),
        F.expr("collect_list(struct(d, t, h, y)) FILTER (WHERE t > 0) AS ahead"),
    )
    series = series_window()
    centred = {
        pair: F.expr(f"sum(sum_{pair} - sum_{pair[0]} * sum_{pair[1]} / sum_n)").over(
            series
        )
        for pair in pairs
    }
    # A weekday that the training days lack is given the series' overall means.
    means = {
        f"mean_{name}": F.coalesce(
            F.expr(f"sum_{name} / sum_n"),
            F.sum(f"sum_{name}").over(series) / F.sum("sum_n").over(series),
        )
        for name in "thy"
    }
    moments = weekdays.withColumns(
        {**centred, **means, "n_train": F.sum("sum_n").over(series)}
    )
    fitted = moments.filter(F.col("n_train") >= min_history).selectExpr(
        "*",
        "tt * hh - th * th AS determinant",
        f"if(determinant > {RELATIVE_TOLERANCE} * tt * hh, (tt * hy - th * ty) / determinant, 0) AS effect",
        "if(tt > 0, (ty - effect * th) / tt, 0) AS slope",
    )
    return fitted.withColumn("day", F.explode("ahead")).selectExpr(
        "day.d",
        *SERIES_KEY,
        "day.y AS qty",
        _clip_forecast_sql(
            "mean_y + slope * (day.t - mean_t) + effect * (day.h - mean_h)"
        ),
    )


def smoothing_forecast(
    dense: DataFrame, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Per series, the next day's units by exponential smoothing with the weight that erred least.

    Of weights that did equally well, the smallest is kept.
    """
    series = dense.groupBy(*SERIES_KEY).agg(
        F.expr("sort_array(collect_list(struct(d, double(qty) AS y))).y AS units")
    )
    fits = f"""transform(
        array({", ".join(f"{weight}D" for weight in sorted(weights))}),
        alpha -> aggregate(
            units,
            struct(alpha AS alpha, 0D AS sse, units[0] AS level),
            (fit, y) -> struct(
                alpha AS alpha,
                fit.sse + (y - fit.level) * (y - fit.level) AS sse,
                fit.level + alpha * (y - fit.level) AS level)))"""
    best = f"filter(fits, fit -> fit.sse <= array_min(fits.sse) * (1 + {RELATIVE_TOLERANCE}))[0]"
    chosen = series.withColumn("fits", F.expr(fits)).withColumn("best", F.expr(best))
    return chosen.selectExpr(
        *SERIES_KEY,
        "bigint(size(units)) AS n_days",
        "best.alpha",
        "best.sse",
        _clip_forecast_sql("best.level"),
    )
