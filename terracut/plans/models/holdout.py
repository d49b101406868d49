"""Train/test splitting and holdout evaluation against a constant baseline."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, nullif, substring, when

from terracut.operators.classifier import classify
from terracut.sources.scratch import checkpoint, store_with_metrics

log = logging.getLogger(__name__)

# IDs are random hex strings, so these suffixes deterministically hold out about 3/16 of the rows.
TEST_ID_SUFFIXES = ("0", "1", "2")


@dataclass(frozen=True)
class FitResult:
    """Predictions for all rows, with test set scores for the model and a constant baseline."""

    predictions: DataFrame = field(repr=False)
    metric: str
    test_rows: int
    score: float | None
    baseline_score: float | None


def assign_split(label: Column) -> Column:
    """Return 'unlabelled' if the label is null, otherwise 'test' or 'train' based on the ID suffix."""
    is_test = substring("id", -1, 1).isin(*TEST_ID_SUFFIXES)
    return when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")


def evaluate_predictions(
    predictions: DataFrame,
    output_column: str,
    metric: str,
    score: Column,
    baseline_score: Column,
) -> FitResult:
    """Checkpoint the ``predicted`` values and average both scores over the test set in the same pass."""
    is_test = col("split") == "test"
    checkpointed, metrics = store_with_metrics(
        checkpoint,
        predictions.select("id", "split", "label", "predicted"),
        test_rows=count_if(is_test),
        score=avg(when(is_test, score.cast("double"))),
        baseline_score=avg(when(is_test, baseline_score.cast("double"))),
    )
    result = FitResult(
        checkpointed.select("id", "split", col("predicted").alias(output_column)),
        metric,
        **metrics,
    )
    log.info(
        "%s: %s %s on %d test rows, baseline %s",
        output_column,
        metric,
        result.score,
        result.test_rows,
        result.baseline_score,
    )
    return result


def fit_classifier(df: DataFrame, output_column: str) -> FitResult:
    """Fit a classifier from ``tokens`` to a string ``label`` on the train split. Empty labels count as null."""
    normalized = df.withColumn("label", nullif("label", lit("")))
    checkpointed = checkpoint(
        normalized.withColumn("split", assign_split(col("label")))
    )
    predictions, majority_label = classify(
        checkpointed, checkpointed.filter("split = 'train'")
    )
    label = col("label")
    return evaluate_predictions(
        predictions,
        output_column,
        "accuracy",
        label == col("predicted"),
        label == lit(majority_label),
    )
