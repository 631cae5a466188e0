"""Tests for forecast models, which should beat the baseline on holdout days without leaking future data."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from shelfcast.functions.keys import SERIES_KEY
from shelfcast.models.classical import trend_seasonal_forecast
from shelfcast.plans import delivery, forecasts
from shelfcast.sources.schemas import CALENDAR, ORDERS, SALES
from tests.awkward import generate_edge_case_tables
from tests.building import make_calendar_rows, day, days, make_df, values, write_source
from tests.comparing import assert_same_rows, data_folder

NEW_YEAR = day("2025-01-01")


def join_with_expected(
    result_df, expected_pdf: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    """Join the result with the expected rows, asserting that their keys match one-to-one."""
    joined_pdf = result_df.toPandas().merge(
        expected_pdf, on=join_keys, how="outer", validate="1:1", indicator=True
    )
    assert (joined_pdf._merge == "both").all()
    return joined_pdf


def sum_squared_errors(pdf: pd.DataFrame, forecast_col: str) -> float:
    assert len(pdf) >= 2000
    assert np.isfinite(pdf[forecast_col]).all()
    return ((pdf[forecast_col] - pdf.actual) ** 2).sum()


@pytest.fixture(scope="module")
def source():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def other_january(tmp_path_factory):
    """Write the edge-case tables with different sales quantities from 2025-01-01 onward."""
    tables = generate_edge_case_tables()
    tables[SALES] = [
        (*row[:3], 77, *row[4:]) if row[0] and row[0] >= datetime(2025, 1, 1) else row
        for row in tables[SALES]
    ]
    return write_source(tmp_path_factory.mktemp("other_january"), tables)


def test_forecast_ignores_sales_on_or_after_forecast_date(
    spark, awkward_source, other_january
):
    original_df, modified_df = (
        forecasts.forecast_global_model(spark, source)
        for source in (awkward_source, other_january)
    )
    assert values(original_df, "qty") != values(modified_df, "qty")
    assert_same_rows(
        *(
            df.where("d = DATE '2025-01-01'").drop("qty")
            for df in (original_df, modified_df)
        )
    )


def test_global_model_is_robust_to_extreme_sales_outlier(spark, tmp_path):
    def compute_mean_forecasts(outlier_qty: int) -> pd.Series:
        tables = generate_edge_case_tables()
        tables[SALES].append(("2024-12-10", "S2", "K1", outlier_qty, 0))
        forecast_df = forecasts.forecast_global_model(
            spark, write_source(tmp_path / str(outlier_qty), tables)
        )
        return forecast_df.toPandas().groupby(SERIES_KEY).forecast.mean()

    assert (
        (compute_mean_forecasts(5_000_000) / compute_mean_forecasts(200))
        .between(0.9, 1.1)
        .all()
    )


def test_horizon_forecast_ignores_sales_after_origin_and_overwrites_on_rerun(
    spark, awkward_source, other_january, warehouse
):
    original_df, modified_df = (
        forecasts.forecast_horizon(spark, source, warehouse.root.path)
        for source in (awkward_source, other_january)
    )
    assert_same_rows(original_df, modified_df)
    assert set(values(original_df, *SERIES_KEY).values()) == {14}
    assert_same_rows(
        warehouse.table("ml", "horizon_forecasts").read().drop("origin"), original_df
    )


@pytest.mark.parametrize(
    "holiday",
    [lambda d: d.year == 2025, lambda d: d.weekday() == 6],
    ids=["unseen", "Sundays"],
)
def test_unseen_or_collinear_holidays_do_not_affect_forecast(spark, holiday):
    def compute_qty(d) -> int:
        return 200 + (d - NEW_YEAR).days + 10 * d.weekday()

    schema = (
        "d date, store_id string, sku_id string, qty decimal(22,3), is_holiday boolean"
    )
    dense_df = make_df(
        spark,
        schema,
        [
            (d, "S1", "K1", compute_qty(d), holiday(d))
            for d in days("2024-10-01", "2025-01-09")
        ],
    )
    rows = trend_seasonal_forecast(
        dense_df, day("2024-12-31"), day("2025-01-08"), 60
    ).collect()
    assert len(rows) == 8
    assert all(row.forecast == pytest.approx(compute_qty(row.d)) for row in rows)


def test_miss_probabilities_ignore_holdout_outcomes(spark, tmp_path):
    def predict_miss_probabilities(source_name: str, delivered_date: str | None):
        train_rows = [
            (
                f"P{i}",
                f"S{i % 3}",
                "K1",
                5,
                "2024-10-01",
                5,
                None,
                None if i % 6 == 0 else "2024-10-01",
            )
            for i in range(120)
        ]
        holdout_rows = [
            ("P999", store, "K1", 5, "2024-11-05", 5, None, delivered_date)
            for store in ("S0", "S1", "new")
        ]
        predictions_df = delivery.late_delivery_model(
            spark,
            write_source(tmp_path / source_name, {ORDERS: train_rows + holdout_rows}),
        )
        return dict(values(predictions_df, "store_id", "miss_probability").keys())

    probabilities = predict_miss_probabilities("punctual", "2024-11-04")
    assert probabilities == predict_miss_probabilities("undelivered", None)
    assert probabilities["S0"] > probabilities["new"] > probabilities["S1"]


@pytest.mark.parametrize(
    "sold",
    [
        dict.fromkeys(days("2024-12-01", "2025-01-05"), 3),
        dict.fromkeys(days("2024-12-01", "2025-01-05"), 0),
        dict.fromkeys(days("2024-12-01", "2025-01-05"), -2),
        {day("2024-12-30"): 3},
        {day("2025-01-02"): 3},
    ],
    ids=["constant", "zeros", "returns", "one day to learn from", "none to learn from"],
)
def test_global_model_forecasts_stay_bounded_with_degenerate_training_data(
    spark, tmp_path, sold
):
    tables = {
        SALES: [(str(d), "S1", "K1", qty, 0) for d, qty in sold.items()],
        CALENDAR: make_calendar_rows(days("2024-12-01", "2025-01-05")),
    }
    rows = forecasts.forecast_global_model(
        spark, write_source(tmp_path, tables)
    ).collect()
    assert rows and all(0 <= row.forecast <= 3 for row in rows)
