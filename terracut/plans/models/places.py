"""Predict place categories and cluster places around service hubs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, avg, col, count, expr, floor

from terracut.functions.attributes import primary_category, primary_name
from terracut.functions.boxes import in_region
from terracut.functions.names import folded_words
from terracut.model import DEFAULT_REGION, Region
from terracut.operators.features import get_valid_points, deduplicate_by_id
from terracut.plans.models.holdout import FitResult, fit_classifier
from terracut.sources.folders import Location
from terracut.sources.scratch import checkpoint, store_with_metrics
from terracut.sources.tables import read_table

# K-means trains on per-cell centroids. This is the grid cell width as a fraction of the places' spread.
_CELL_SIZE_FRACTION = 1 / 500
_SEED = 7


def fit_categories(places: DataFrame) -> FitResult:
    """Predict each named place's category using naive Bayes on its name tokens."""
    named_places = deduplicate_by_id(
        places.filter("names.primary IS NOT NULL"), primary_name(), primary_category()
    )
    tokens = array_distinct(folded_words("name")).alias("tokens")
    return fit_classifier(
        named_places.select("id", col("category").alias("label"), tokens),
        "predicted_category",
    )


def assign_hubs(places: DataFrame, num_hubs: int = 20) -> DataFrame:
    """Fit hubs with k-means on planar lon/lat, and assign each place with a valid point to the nearest hub.

    K-means iterates over weighted grid cells, whose count barely grows with the number of places.
    """
    points, metrics = store_with_metrics(
        checkpoint,
        get_valid_points(places),
        spread=expr("sqrt(var_pop(lon) + var_pop(lat))"),
    )
    if not metrics["spread"]:
        return points.selectExpr("id", "0 AS hub", "lon AS hub_lon", "lat AS hub_lat")
    cells = points.groupBy(
        *(
            floor(col(axis) / (metrics["spread"] * _CELL_SIZE_FRACTION))
            for axis in ("lon", "lat")
        )
    ).agg(
        array_to_vector(array(avg("lon"), avg("lat"))).alias("features"),
        count("*").alias("weight"),
    )
    model = KMeans(k=num_hubs, weightCol="weight", seed=_SEED).fit(cells)
    candidates_sql = ", ".join(
        f"struct(pow(lon - {x!r}D, 2) + pow(lat - {y!r}D, 2) AS squared, "
        f"{hub} AS hub, {x!r}D AS hub_lon, {y!r}D AS hub_lat)"
        for hub, (x, y) in enumerate(
            centroid.tolist() for centroid in model.clusterCenters()
        )
    )
    return (
        points.selectExpr("id", f"array_min(array({candidates_sql})) AS nearest")
        .select("id", "nearest.*")
        .drop("squared")
    )


def predict_place_category(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict a category for every named place, training on the names of those with a known category."""
    return fit_categories(read_table(spark, data_dir, "places")).predictions


def place_hubs(
    spark: SparkSession, data_dir: Location, *, region: Region = DEFAULT_REGION
) -> DataFrame:
    """Cluster the region's places into service territories around twenty hubs."""
    return assign_hubs(in_region(read_table(spark, data_dir, "places"), region))
