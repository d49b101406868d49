"""Impute building heights and classes with models trained on labelled buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, sqrt, zeroifnull

from terracut.functions.attributes import valid_floors, valid_height
from terracut.functions.shapes import with_measures
from terracut.operators.features import deduplicate_by_id
from terracut.operators.joins import prepare_lookup_table, null_safe_join
from terracut.plans.models.holdout import (
    FitResult,
    fit_classifier,
    evaluate_predictions,
    assign_split,
)
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint, store_with_metrics
from terracut.sources.tables import read_table

# Initial prediction (two storeys), also used as the fallback when there is no training data.
DEFAULT_HEIGHT_M = 6.0

# Grouping keys for each stage of the height model. Each stage fits the residuals of the previous ones.
HEIGHT_STAGES = (
    ["floors"],
    ["has_floors", "class"],
    ["has_floors", "class", "area_band"],
    ["provider"],
)

# Regularization: shrink each group's correction as if it had this many extra rows with zero residual.
_DAMPING = 2

# Store logarithms as fixed-point integers so that sums are deterministic regardless of partitioning.
_FIXED_POINT_SCALE = 1_000_000


def _extract_model_features(buildings: DataFrame) -> DataFrame:
    """Return one row of model features per building, with invalid values set to null."""
    area = expr("IF(area_m2 > 0 AND NOT isnan(area_m2), area_m2, NULL)")
    return deduplicate_by_id(
        with_measures(buildings),
        "class",
        "provider",
        valid_height().alias("height"),
        valid_floors().alias("floors"),
        area.alias("area"),
        (col("perimeter_m") / sqrt(area)).alias("elongation"),
    )


def fit_heights(buildings: DataFrame) -> FitResult:
    """Predict each building's height as a product of factors for its floors, class, footprint and provider.

    The factors are fitted in stages on log height, so that very tall buildings don't skew them
    upwards. Each stage is one aggregation and one lookup join, for any number of classes and providers.
    """
    model_features = _extract_model_features(buildings).selectExpr(
        "*",
        "height AS label",
        "floors IS NOT NULL AS has_floors",
        "floor(2 * ln(area)) AS area_band",
    )
    median = expr("percentile_approx(IF(split = 'train', label, NULL), 0.5)")
    df, metrics = store_with_metrics(
        checkpoint,
        model_features.withColumn("split", assign_split(col("label"))),
        median=median,
    )

    df = df.withColumn("fitted", lit(0))
    residual = (
        f"bigint({_FIXED_POINT_SCALE} * ln(label / {DEFAULT_HEIGHT_M}D)) - fitted"
    )
    for keys in HEIGHT_STAGES:
        groups = df.filter("split = 'train'").groupBy(keys)
        corrections = groups.agg(
            expr(f"sum({residual}) div (count(*) + {_DAMPING}) AS correction")
        )
        df = null_safe_join(df, prepare_lookup_table(corrections), keys, "left")
        df = df.withColumn("fitted", col("fitted") + zeroifnull("correction")).drop(
            "correction"
        )

    predictions = df.withColumn(
        "predicted", DEFAULT_HEIGHT_M * exp(col("fitted") / _FIXED_POINT_SCALE)
    )
    errors = (
        F.abs(col("label") - prediction)
        for prediction in (col("predicted"), metrics["median"] or DEFAULT_HEIGHT_M)
    )
    return evaluate_predictions(
        predictions, "predicted_height", "mean absolute error", *errors
    )


def fit_classes(buildings: DataFrame) -> FitResult:
    """Predict each building's class using naive Bayes on binned area, elongation, height and floors."""
    bins_per_log_unit = {"area": 3, "elongation": 8, "height": 4, "floors": 3}
    tokens_sql = ", ".join(
        f"concat('{name} ', floor({bins} * ln({name})))"
        for name, bins in bins_per_log_unit.items()
    )
    df = _extract_model_features(buildings).selectExpr(
        "id", "class AS label", f"array_compact(array({tokens_sql})) AS tokens"
    )
    return fit_classifier(df, "predicted_class")


def predict_building_height(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict a height for every building, training on those with a known height."""
    return fit_heights(read_table(spark, data_dir, "buildings")).predictions


def predict_building_class(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict a class for every building, training on the size and height of those with a known class."""
    return fit_classes(read_table(spark, data_dir, "buildings")).predictions
