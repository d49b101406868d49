"""Naive Bayes implemented as two aggregations and a join. The model is a DataFrame, so it has no size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit

from terracut.operators.joins import prepare_lookup_table
from terracut.sources.scratch import materialize, store_with_metrics

# Pseudo-count that smooths each token's label counts toward the class priors.
SMOOTHING = 10


def classify(df: DataFrame, train_df: DataFrame) -> tuple[DataFrame, str | None]:
    """Add a ``predicted`` label based on each row's ``tokens``, training on ``tokens`` and ``label`` in ``train_df``.

    Also returns the most frequent label, which is the fallback for rows with no known tokens. It is
    None if the training set is empty. Each distinct token list is scored once, and only against the
    labels that its tokens occurred with in training.
    """
    label_counts, metrics = store_with_metrics(
        materialize,
        train_df.groupBy("label").agg(count("*").alias("label_count")),
        examples=F.sum("label_count"),
        commonest=expr("min(struct(-label_count, label)).label"),
    )
    prior_expr = f"(label_count / {metrics['examples'] or 1})"
    # Use fixed-point integers: their sums are order-independent, so predictions are deterministic across task retries.
    token_weights = (
        train_df.select("label", explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
        .join(label_counts, "label")
        .selectExpr(
            "token",
            "label",
            f"bigint(1e9 * ln({prior_expr})) AS prior",
            f"bigint(1e9 * ln(1 + count / ({SMOOTHING} * {prior_expr}))) AS weight",
        )
    )
    best_labels = (
        df.select("tokens")
        .distinct()
        .withColumn("token", explode("tokens"))
        .join(token_weights, "token")
        .groupBy("tokens", "label")
        .agg(expr("max(prior) + sum(weight) AS score"))
        .groupBy("tokens")
        .agg(expr("min(struct(-score, label)).label AS predicted"))
    )
    fallback = lit(metrics["commonest"]).cast("string")
    predictions = df.join(prepare_lookup_table(best_labels), "tokens", "left")
    return (
        predictions.withColumn("predicted", coalesce("predicted", fallback)),
        metrics["commonest"],
    )
