"""Predict the probability that an order line misses its promised date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_literal
from shelfcast.functions.keys import ORDER_LINE_KEY, all_not_null, join_null_safe
from shelfcast.session import cached
from shelfcast.sources.tables import Table

CATEGORICAL_COLUMNS = ("store_id", "sku_id", "category", "weekday")
N_FOLDS = 5
# Smoothing strength: with this many lines, a value's own miss rate has the same weight as the overall rate.
PRIOR_LINES = 30
RIDGE_PENALTY = 1e-3

_FEATURES = [f"{column}_record" for column in CATEGORICAL_COLUMNS]


def label_order_lines(lines: DataFrame, skus: DataFrame, train_end: date) -> DataFrame:
    """Return order lines that have a promised date, with the `missed` label and categorical features.

    Lines due on or before `train_end` get a training `fold`. Folds are assigned per order, because
    lines of the same order have correlated outcomes.
    """
    is_training = F.col("promised_date") <= day_literal(train_end)
    return (
        lines.filter(all_not_null("promised_date"))
        .join(skus, "sku_id", "left")
        .select(
            *ORDER_LINE_KEY,
            "promised_date",
            F.expr("if(delivered_date <= promised_date, 0, 1) AS missed"),
            F.expr("lower(trim(category)) AS category"),
            F.dayname("promised_date").alias("weekday"),
            F.when(is_training, F.pmod(F.xxhash64("po_id"), N_FOLDS)).alias("fold"),
        )
    )


def fit_target_encodings(training_lines: DataFrame, overall_rate: float) -> DataFrame:
    """Compute the smoothed miss rate minus `overall_rate` for each categorical column (`trait`) and `value`.

    One feature per column keeps the classifier small regardless of SKU cardinality. Each `fold` is
    encoded out-of-fold to prevent target leakage. Rows with a null fold use all training lines
    and apply to lines after the training period.
    """
    key = ["trait", "value"]
    unpivoted = training_lines.unpivot(
        ["fold", "missed"], list(CATEGORICAL_COLUMNS), *key
    )
    counts = unpivoted.groupingSets([[*key, "fold"], key], *key, "fold").agg(
        F.count("*").alias("n"), F.sum("missed").alias("n_missed")
    )
    n, n_missed = (
        F.max(name).over(Window.partitionBy(*key))
        - F.expr(f"if(fold IS NULL, 0, {name})")
        for name in ("n", "n_missed")
    )
    return counts.select(
        *key,
        "fold",
        ((n_missed - n * overall_rate) / (n + PRIOR_LINES)).alias("record"),
    )


def _apply_target_encodings(lines: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add the target encoding of each categorical column, defaulting to 0 for values unseen in training."""
    for column, feature in zip(CATEGORICAL_COLUMNS, _FEATURES):
        column_encodings = encodings.filter(F.col("trait") == column).selectExpr(
            f"value AS {column}", "fold", f"record AS {feature}"
        )
        lines = join_null_safe(lines, column_encodings, [column, "fold"], "left")
    return lines.fillna(0.0, _FEATURES)


@dataclass(frozen=True)
class LatenessModel:
    """Logistic regression on target encodings; predicts the `overall` rate unless training has both classes."""

    overall: float
    records: DataFrame
    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, lines: DataFrame, encoding_table: Table) -> LatenessModel:
        """Fit on the `label_order_lines` rows that have a fold, saving the target encodings to `encoding_table`."""
        training_lines = lines.filter(all_not_null("fold"))
        n_lines, overall_rate = training_lines.selectExpr(
            "count(*)", "coalesce(avg(missed), 0.5)"
        ).first()
        encodings = encoding_table.replace(
            fit_target_encodings(training_lines, overall_rate),
            {"overall": overall_rate},
        )
        if not n_lines or overall_rate in (0, 1):
            return cls(overall_rate, encodings, None)
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        regression = GeneralizedLinearRegression(
            labelCol="missed", family="binomial", regParam=RIDGE_PENALTY
        )
        with cached(
            assembler.transform(
                _apply_target_encodings(training_lines, encodings)
            ).select("features", "missed")
        ) as training_data:
            return cls(
                overall_rate,
                encodings,
                PipelineModel([assembler, regression.fit(training_data)]),
            )

    def score(self, lines: DataFrame) -> DataFrame:
        """Predict `miss_probability` for the `label_order_lines` rows after the training period."""
        scoring_lines = lines.filter(~all_not_null("fold"))
        if self.pipeline is None:
            predictions = scoring_lines.withColumn("prediction", F.lit(self.overall))
        else:
            predictions = self.pipeline.transform(
                _apply_target_encodings(scoring_lines, self.records)
            )
        return predictions.selectExpr(
            *ORDER_LINE_KEY,
            "promised_date",
            "missed",
            "round(prediction, 6) AS miss_probability",
        )
