"""Validate sketches against exact values and evaluate models on held-out rows."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from terracut.plans.models.buildings import (
    fit_classes,
    fit_heights,
    predict_building_class,
    predict_building_height,
)
from terracut.plans.models.places import (
    fit_categories,
    place_hubs,
    predict_place_category,
)
from terracut.plans.reports.buildings import approx_height_quantiles
from terracut.sources.tables import read_table
from tests.support import brute_force
from tests.support.awkward_data import feature, write_tables
from tests.support.compare import assert_same_rows, to_tuples


def test_height_quantile_rank_error_is_within_one_percent(spark, data_dir):
    heights = defaultdict(list)
    for building in brute_force.read_unique_rows(data_dir, "buildings"):
        if brute_force.plausible(building["height"]):
            heights[building["provider"]].append(building["height"])
    quantiles = approx_height_quantiles(spark, data_dir).collect()

    assert Counter(row.provider for row in quantiles) == dict.fromkeys(heights, 4)
    for provider, percentile, count, height in quantiles:
        ranks = [
            rank
            for rank, value in enumerate(sorted(heights[provider]), 1)
            if value == height
        ]
        assert count == len(heights[provider])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.01 * count + 1
        )


def get_predictions_by_split(fit_result, labels):
    """Check each row's split assignment and return (label, prediction) pairs by split. Empties `labels`."""
    pairs = defaultdict(list)
    for row_id, split, predicted in fit_result.predictions.collect():
        label = labels.pop(row_id)
        assert split == (
            "unlabelled" if not label else "test" if row_id[-1] in "012" else "train"
        )
        pairs[split].append((label, predicted))
    assert not labels and len(pairs["test"]) == fit_result.test_rows
    return pairs


def test_height_model_beats_median_baseline(spark, data_dir):
    fit_result = fit_heights(read_table(spark, data_dir, "buildings"))
    buildings = brute_force.read_unique_rows(data_dir, "buildings")
    pairs = get_predictions_by_split(
        fit_result,
        {
            row["id"]: brute_force.plausible(row["height"]) and row["height"]
            for row in buildings
        },
    )

    assert all(
        0 < predicted < math.inf for split in pairs.values() for _, predicted in split
    )
    if fit_result.test_rows >= 300:
        median = statistics.median(height for height, _ in pairs["train"])
        mae = statistics.mean(
            abs(height - predicted) for height, predicted in pairs["test"]
        )
        baseline_mae = statistics.mean(
            abs(height - median) for height, _ in pairs["test"]
        )
        assert (fit_result.score, fit_result.baseline_score) == pytest.approx(
            (mae, baseline_mae), rel=0.01
        )
        assert mae <= 0.6 * baseline_mae


def assert_beats_majority_baseline(fit_result, labels, margin):
    pairs = get_predictions_by_split(fit_result, labels)
    label_counts = Counter(label for label, _ in pairs["train"])
    assert all(
        predicted in label_counts for split in pairs.values() for _, predicted in split
    )
    if fit_result.test_rows >= 300:
        accuracy = statistics.mean(
            label == predicted for label, predicted in pairs["test"]
        )
        baseline_accuracy = statistics.mean(
            label == max(label_counts, key=label_counts.get)
            for label, _ in pairs["test"]
        )
        assert (fit_result.score, fit_result.baseline_score) == pytest.approx(
            (accuracy, baseline_accuracy)
        )
        assert accuracy >= baseline_accuracy + margin


def test_class_model_beats_majority_baseline(spark, data_dir):
    labels = {
        row["id"]: row["class"]
        for row in brute_force.read_unique_rows(data_dir, "buildings")
    }
    assert_beats_majority_baseline(
        fit_classes(read_table(spark, data_dir, "buildings")), labels, margin=0.3
    )


def test_category_model_beats_majority_baseline(spark, data_dir):
    named_places = (
        row
        for row in brute_force.read_unique_rows(data_dir, "places")
        if brute_force.primary(row, "names") is not None
    )
    labels = {row["id"]: brute_force.primary(row, "categories") for row in named_places}
    assert_beats_majority_baseline(
        fit_categories(read_table(spark, data_dir, "places")), labels, margin=0.6
    )


@pytest.mark.parametrize(
    "fit, label, other",
    [(fit_heights, "height", 500.0), (fit_classes, "class", "shed")],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, awkward_dir, fit, label, other
):
    buildings_df = read_table(spark, awkward_dir, "buildings")
    relabelled_df = buildings_df.withColumn(
        label, when(col("id").rlike("[012]$"), other).otherwise(col(label))
    )
    expected = to_tuples(fit(buildings_df).predictions.drop("split"))
    assert_same_rows(
        fit(relabelled_df.repartition(5)).predictions.drop("split"), expected
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, buildings=[feature("a0", None, height=30.0, **{"class": "house"})]
    )
    buildings_df = read_table(spark, input_dir, "buildings")
    assert fit_heights(buildings_df).predictions.collect() == [("a0", "test", 6.0)]
    assert fit_classes(buildings_df).predictions.collect() == [("a0", "test", None)]


def test_assigned_hubs_are_nearest_and_explain_most_variance(spark, data_dir):
    positions = {
        row["id"]: point
        for row, point in zip(*brute_force.read_place_points(data_dir))
        if brute_force.in_region(row)
    }
    assignments = place_hubs(spark, data_dir).collect()
    assert sorted(row.id for row in assignments) == sorted(positions)
    if assignments:
        hubs = np.array(list({row[1:] for row in assignments}))
        assert len(hubs) == len(set(hubs[:, 0])) and set(hubs[:, 0]) <= set(range(20))
        points = np.array([positions[row.id] for row in assignments])
        squared_distances = ((points - [row[2:] for row in assignments]) ** 2).sum(
            axis=1
        )
        assert squared_distances == pytest.approx(
            ((points[:, None] - hubs[:, 1:]) ** 2).sum(axis=2).min(axis=1)
        )
        assert (
            squared_distances.sum()
            <= 0.06 * ((points - points.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (predict_building_height, "buildings"),
        (predict_building_class, "buildings"),
        (predict_place_category, "places"),
    ],
)
def test_every_building_and_every_named_place_gets_one_prediction(
    spark, sample_dir, query, table
):
    predictions = query(spark, sample_dir).collect()
    rows = brute_force.read_unique_rows(sample_dir, table)
    rows = [
        row
        for row in rows
        if table == "buildings" or brute_force.primary(row, "names") is not None
    ]
    assert sorted(row.id for row in predictions) == sorted(row["id"] for row in rows)
    assert {row.split for row in predictions} == {"train", "test", "unlabelled"}
    assert all(predicted is not None for _, _, predicted in predictions)
