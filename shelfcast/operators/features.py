"""Three variants of the demand features.

`demand_features` is the training table for the per-series models. Its windows are row-based rather than
date-based, each day is duplicated once per inventory position row, and its rolling mean includes the current day.
`prior_features` removes the duplicates and the target leakage; `dense_features` also zero-fills days without sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal, explode_date_range
from shelfcast.functions.keys import SERIES_KEY, SERIES_DAY_KEY, all_not_null
from shelfcast.functions.numbers import UNITS_TYPE
from shelfcast.functions.rows import (
    COPIES_PER_CHUNK,
    repartition_evenly,
    repeat_rows,
    union_by_name,
    task_count,
    with_copies,
)
from shelfcast.functions.windows import (
    TrailingWindow,
    ordered_series_window,
    series_range_window,
    series_window,
)
from shelfcast.operators.calendar import calendar_days, day_span, join_calendar
from shelfcast.operators.ledger import (
    POSITION_ROWS,
    keyed_series_days,
    sale_day_sql,
    series_days,
)
from shelfcast.operators.promotions import build_promo_coverage
from shelfcast.session import materialise

WEEK_ROWS = 7
LEVEL_ROWS = 28
# Weight of the series' model in the next-day forecast; the remaining weight goes to its recent level.
MODEL_WEIGHT = 0.25
DAY_FEATURES = ["dow", "is_holiday", "promo_active"]
MODEL_FEATURES = ["qty_lag1", "qty_lag7", "qty_avg7", *DAY_FEATURES]


def feature_days(
    sales: DataFrame, snapshots: DataFrame, promotions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute `feature_days_from_silver` from the raw fact tables, without building the inventory position."""
    position = materialise(position_days(snapshots, promotions, calendar))
    return feature_days_from_silver(
        sales.withColumn("d", F.to_date("txn_ts")), position, calendar
    )


def position_days(
    snapshots: DataFrame, promotions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the promoted or duplicated days of the inventory position, the only ones the features need."""
    days = series_days(
        snapshots=snapshots, promo_cover=build_promo_coverage(promotions, calendar)
    ).filter("n_snapshots > 0")
    flagged = days.selectExpr(
        *SERIES_DAY_KEY, "n_promos > 0 AS promo_active", f"{POSITION_ROWS} AS copies"
    )
    return flagged.filter("promo_active OR copies > 1")


def feature_days_from_silver(
    daily_sales: DataFrame, position: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per series and calendar day with sales, with its feature row count in `copies`.

    A day's sales may span several input rows. `position` is the inventory position or the output of `position_days`.
    """
    sales_rows = daily_sales.selectExpr(*SERIES_DAY_KEY, "true AS has_sales", "qty")
    position_rows = (
        with_copies(position)
        .filter(all_not_null(*SERIES_DAY_KEY))
        .select(*SERIES_DAY_KEY, "promo_active", "copies")
    )
    days = repartition_evenly(
        union_by_name([sales_rows, position_rows]), SERIES_KEY
    ).groupBy(*SERIES_DAY_KEY)
    days = days.agg(
        F.bool_or("has_sales").alias("has_sales"),
        F.sum("qty").cast(UNITS_TYPE).alias("qty"),
        F.expr("count_if(promo_active) > 0 AS promo_active"),
        F.expr("coalesce(sum(copies), 1) AS copies"),
    )
    days = join_calendar(days.filter("has_sales"), calendar, "dow", "is_holiday")
    return days.select(*SERIES_DAY_KEY, "qty", *DAY_FEATURES, "copies")


def demand_features(
    days: DataFrame, chunk: int = COPIES_PER_CHUNK, at_most: int | None = None
) -> DataFrame:
    """Repeat each `feature_days` row `copies` times and add 1-row and 7-row lags and a 7-row rolling mean.

    Days with a null quantity count towards the lag offsets before they are dropped. Any additional
    columns of `days` are preserved.

    No feature looks back more than seven rows, so a day's copies after the seventh are identical and independent
    of other rows. They are shuffled as chunks, each in its own window partition. This limits skew: a series
    has at most seven rows per day in one task, however many snapshots and promotions duplicate it.
    The extra shuffle is skipped if `at_most`, a known upper bound on `copies`, fits in one chunk.
    """
    if at_most is not None and at_most <= chunk:
        return repeat_rows(weighted_features(days), at_most=at_most, chunk=chunk)
    n_chunks = f"ceil(greatest(copies - {WEEK_ROWS}, 0) / {chunk})"
    remaining_copies = f"copies - {WEEK_ROWS} - (piece - {WEEK_ROWS + 1}) * {chunk}"
    exploded = days.withColumn(
        "piece",
        F.expr(f"explode(sequence(1L, least(copies, {WEEK_ROWS}) + {n_chunks}))"),
    )
    exploded = exploded.withColumns(
        {
            "copies": F.expr(
                f"if(piece <= {WEEK_ROWS}, 1, least({remaining_copies}, {chunk}))"
            ),
            "lane": F.expr(f"if(piece <= {WEEK_ROWS}, NULL, hash(d, piece))"),
        }
    )
    # Chunks are tiny until they are expanded, so Spark must not coalesce these shuffle partitions by size.
    repartitioned = exploded.repartition(
        task_count(days.sparkSession), *SERIES_KEY, "lane"
    )
    return repeat_rows(
        _with_lag_features(repartitioned, "lane").drop("lane"),
        at_most=chunk,
        chunk=chunk,
    )


def weighted_features(days: DataFrame) -> DataFrame:
    """Return `demand_features` in weighted form: at most eight rows per day, each representing `copies` equal rows."""
    exploded = days.withColumn(
        "piece", F.expr(f"explode(sequence(1L, least(copies, {WEEK_ROWS + 1})))")
    )
    return _with_lag_features(
        exploded.withColumn(
            "copies", F.expr(f"if(piece <= {WEEK_ROWS}, 1, copies - {WEEK_ROWS})")
        )
    )


def _with_lag_features(exploded: DataFrame, *extra_keys: str) -> DataFrame:
    """Add the lags and rolling mean. Where `piece` exceeds seven, they all equal that day's own quantity."""
    window = series_window(*extra_keys).orderBy("d", "piece")
    window_features = {
        "qty_lag1": F.lag("qty").over(window),
        "qty_lag7": F.lag("qty", WEEK_ROWS).over(window),
        "qty_avg7": TrailingWindow(window, oldest=WEEK_ROWS - 1, newest=0).mean("qty"),
    }
    same_day_qty = F.when(F.col("piece") > WEEK_ROWS, F.col("qty"))
    lag_cols = (
        same_day_qty.otherwise(value).alias(name)
        for name, value in window_features.items()
    )
    other_cols = exploded.drop(*SERIES_DAY_KEY, "qty", "piece").columns
    return exploded.select(*SERIES_DAY_KEY, "qty", *lag_cols, *other_cols).filter(
        all_not_null("qty")
    )


def history_sizes(days: DataFrame) -> DataFrame:
    """Count the `demand_features` rows per series as `n_rows`, without generating them."""
    return (
        days.filter(all_not_null("qty"))
        .groupBy(*SERIES_KEY)
        .agg(F.sum("copies").alias("n_rows"))
    )


def next_day_features(
    features: DataFrame, promotions: DataFrame, calendar: DataFrame, forecast_date: date
) -> DataFrame:
    """Build one feature row per series for `forecast_date` from its feature rows before that date.

    Models are trained on a `qty_avg7` that includes the current day's quantity. That is unknown at prediction time,
    so it is imputed with the series' `level`, the median of its last 28 rows.
    """
    history = repartition_evenly(
        features.filter(all_not_null(*SERIES_KEY)).select(*SERIES_DAY_KEY, "qty"),
        SERIES_KEY,
    )
    days = history.groupBy(*SERIES_DAY_KEY, "qty").agg(F.count("*").alias("copies"))
    exploded = days.withColumn(
        "copies", F.expr(f"explode(sequence(1, least(copies, {LEVEL_ROWS})))")
    )
    is_past = F.col("d") < day_literal(forecast_date)
    recency_rank = F.row_number().over(
        series_window().orderBy(is_past.desc(), F.desc("d"))
    )
    ranked = exploded.select(
        *SERIES_KEY,
        F.when(is_past, F.col("qty")).alias("qty"),
        recency_rank.alias("back"),
    )
    lags = ranked.filter(F.col("back") <= LEVEL_ROWS).groupBy(*SERIES_KEY)
    lags = lags.agg(
        F.expr("max(qty) FILTER (WHERE back = 1) AS qty_lag1"),
        F.expr(f"max(qty) FILTER (WHERE back = {WEEK_ROWS}) AS qty_lag7"),
        F.expr(f"coalesce(sum(qty) FILTER (WHERE back < {WEEK_ROWS}), 0) AS known_qty"),
        F.expr(f"count(qty) FILTER (WHERE back < {WEEK_ROWS}) AS n_known"),
        F.median("qty").alias("level"),
    ).withColumn("qty_avg7", F.expr("(known_qty + level) / (n_known + 1)"))
    forecast_calendar = calendar_days(calendar, forecast_date, forecast_date)
    promoted = (
        build_promo_coverage(promotions, forecast_calendar)
        .selectExpr(*SERIES_KEY, "true AS promoted")
        .distinct()
    )
    next_day = join_calendar(
        lags.withColumn("d", day_literal(forecast_date)),
        forecast_calendar,
        "dow",
        "is_holiday",
    )
    flagged = next_day.join(promoted, SERIES_KEY, "left").withColumn(
        "promo_active", all_not_null("promoted")
    )
    return flagged.selectExpr(
        *SERIES_DAY_KEY, f"CAST(NULL AS {UNITS_TYPE}) AS qty", *MODEL_FEATURES, "level"
    )


def shrink_to_level(
    forecasts: DataFrame, features: DataFrame, model_weight: float = MODEL_WEIGHT
) -> DataFrame:
    """Blend the `forecasts` for `next_day_features` with each series' level, keeping the original as `model_forecast`.

    Deep trees trained on a few hundred rows fit noise along with weekday and promotion effects. On their own they
    underperform a simple mean; as a correction to the level they outperform it.
    """
    joined = forecasts.join(features.select(*SERIES_DAY_KEY, "level"), SERIES_DAY_KEY)
    blend = model_weight * F.col("forecast") + (1 - model_weight) * F.coalesce(
        "level", "forecast"
    )
    return joined.select(
        *SERIES_DAY_KEY,
        "qty",
        blend.alias("forecast"),
        F.col("forecast").alias("model_forecast"),
    )


def prior_features(
    sales: DataFrame, promotions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per series and selling day, with lags and a rolling mean over earlier selling days only."""
    days = keyed_series_days(
        sales, promo_cover=build_promo_coverage(promotions, calendar)
    ).filter(all_not_null("qty"))
    window = ordered_series_window()
    return join_calendar(days, calendar, "dow", "is_holiday").select(
        *SERIES_DAY_KEY,
        "qty",
        F.lag("qty").over(window).alias("qty_lag1"),
        F.lag("qty", WEEK_ROWS).over(window).alias("qty_lag7"),
        TrailingWindow(window, oldest=WEEK_ROWS, newest=1)
        .mean("qty")
        .alias("qty_prior7"),
        "dow",
        "is_holiday",
        F.expr("n_promos > 0 AS promo_active"),
    )


def densify_daily_sales(
    sales: DataFrame, promotions: DataFrame | None, calendar: DataFrame
) -> DataFrame:
    """Return every calendar day from each series' first sale onwards, zero-filling `qty` on days without sales.

    Each observed day is exploded up to the next within the series' partition, so the filled rows, which far
    outnumber the observed ones, are never shuffled. Downstream windows sort them in that partition, so tasks are
    sized by the dense row count: a single transaction line can expand to a year of rows.
    If `promotions` is None, `promo_active` is always false.
    """
    last_day = day_literal(day_span(calendar)[1])
    n_filled = _filled_day_count(sales, calendar, last_day)
    if promotions is None:
        days = keyed_series_days(sales, n_expanded=n_filled).withColumn(
            "n_promos", F.lit(0)
        )
    else:
        days = keyed_series_days(
            sales,
            promo_cover=build_promo_coverage(promotions, calendar),
            n_expanded=n_filled,
        )
    window = ordered_series_window()
    observed = join_calendar(days, calendar).select(
        *SERIES_KEY,
        "qty",
        "n_promos",
        F.col("d").alias("known_day"),
        F.coalesce(F.date_sub(F.lead("d").over(window), 1), last_day).alias("until"),
        F.bool_or("has_sales")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("has_begun"),
    )
    exploded = observed.filter("has_begun").withColumn(
        "d", explode_date_range(F.col("known_day"), F.col("until"))
    )
    return join_calendar(exploded, calendar, "dow", "is_holiday").selectExpr(
        *SERIES_DAY_KEY,
        "if(d = known_day, coalesce(qty, 0), 0) AS qty",
        "dow",
        "is_holiday",
        "d = known_day AND n_promos > 0 AS promo_active",
    )


def _filled_day_count(sales: DataFrame, calendar: DataFrame, last_day: Column) -> int:
    """Count the total days from each series' first sale within the calendar to `last_day`, without generating them."""
    sale_days = join_calendar(
        sales.selectExpr(sale_day_sql(sales), *SERIES_KEY).filter(
            all_not_null(*SERIES_KEY)
        ),
        calendar,
    )
    spans = sale_days.groupBy(*SERIES_KEY).agg(
        (F.datediff(last_day, F.min("d")) + 1).alias("n_days")
    )
    return spans.agg(F.sum("n_days")).first()[0] or 0


def dense_features(dense_sales: DataFrame) -> DataFrame:
    """Add calendar-day lags and the mean of the previous seven days to the output of `densify_daily_sales`."""
    window = series_range_window()
    return dense_sales.select(
        *SERIES_DAY_KEY,
        "qty",
        F.first("qty").over(window.rangeBetween(-1, -1)).alias("qty_lag1"),
        F.first("qty")
        .over(window.rangeBetween(-WEEK_ROWS, -WEEK_ROWS))
        .alias("qty_lag7"),
        TrailingWindow(window, oldest=WEEK_ROWS, newest=1, by_range=True)
        .mean("qty")
        .alias("qty_prior7"),
        *DAY_FEATURES,
    )
