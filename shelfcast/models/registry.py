"""Model registry table logic: upserting training runs and auditing entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.functions.keys import SERIES_KEY, all_not_null, join_null_safe
from shelfcast.functions.rows import max_per_key, union_by_name


def filter_trainable_series(row_counts: DataFrame, min_history: int) -> DataFrame:
    """Return the series with non-null keys and at least `min_history` feature rows."""
    return row_counts.filter(
        all_not_null(*SERIES_KEY) & (F.col("n_rows") >= min_history)
    ).select(*SERIES_KEY)


def build_registry_rows(
    registry: DataFrame, trained: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the registry rows to upsert for the `trained` series, which have one `model_uri` each.

    Every existing row keeps its `created_at`, even if null; a new series gets one row.
    """
    run_ts = timestamp_ntz_literal(run_time)
    updated = join_null_safe(
        registry.select(*SERIES_KEY, "created_at"), trained, SERIES_KEY, "inner"
    )
    inserted = trained.join(
        registry.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_anti"
    ).withColumn("created_at", run_ts)
    return union_by_name([updated, inserted]).select(
        *SERIES_KEY, "model_uri", "created_at", run_ts.alias("updated_at")
    )


def latest_entries(registry: DataFrame) -> DataFrame:
    """Return the `model_uri` and `updated_at` of each series' latest entry with a non-null model URI."""
    return max_per_key(
        registry.filter(all_not_null(*SERIES_KEY, "model_uri")),
        SERIES_KEY,
        ["updated_at", "model_uri"],
    )


def with_last_sales_load(series: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `last_loaded_at`, the latest load timestamp of the series' sales lines."""
    return series.join(
        sales.groupBy(*SERIES_KEY).agg(F.max("loaded_at").alias("last_loaded_at")),
        SERIES_KEY,
        "left",
    )


def with_model_state(series: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `trained_at` and the model's `state`: 'new', 'changed' (sales loaded since training) or 'current'."""
    trained = latest_entries(registry).selectExpr(
        *SERIES_KEY, "updated_at AS trained_at"
    )
    state_sql = """CASE WHEN trained_at IS NULL THEN 'new'
                    WHEN last_loaded_at > trained_at THEN 'changed'
                    ELSE 'current' END"""
    return series.join(trained, SERIES_KEY, "left").withColumn(
        "state", F.expr(state_sql)
    )


def audit_registry(
    row_counts: DataFrame,
    registry: DataFrame,
    min_history: int,
    freshness_cutoff: datetime,
) -> DataFrame:
    """Report trainability and model status for each series with feature rows or registry entries."""
    series_stats = (
        union_by_name([row_counts, registry.withColumn("is_entry", F.lit(True))])
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
            F.count("is_entry").alias("n_entries"),
            F.count("model_uri").alias("n_models"),
            F.expr(
                "max(updated_at) FILTER (WHERE model_uri IS NOT NULL) AS trained_at"
            ),
        )
        .withColumn(
            "trainable", all_not_null(*SERIES_KEY) & (F.col("n_rows") >= min_history)
        )
    )
    status = (
        F.when(F.expr("NOT trainable AND n_entries > 0"), "orphan")
        .when(F.expr("NOT trainable"), "too_short")
        .when(F.expr("n_models = 0"), "missing")
        .when(F.col("trained_at") >= timestamp_ntz_literal(freshness_cutoff), "fresh")
        .otherwise("stale")
    )
    return series_stats.select(
        *SERIES_KEY,
        "n_rows",
        "n_entries",
        "trainable",
        "trained_at",
        status.alias("status"),
    )
