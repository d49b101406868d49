"""Attribute validation and accessor expressions. Invalid values evaluate to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

MAX_HEIGHT_M = 1000
MAX_FLOORS = 200


def valid_height() -> Column:
    return expr(f"IF(height > 0 AND height <= {MAX_HEIGHT_M}, height, NULL)")


def valid_floors() -> Column:
    return expr(f"IF(num_floors >= 1 AND num_floors <= {MAX_FLOORS}, num_floors, NULL)")


def valid_confidence() -> Column:
    return expr("IF(confidence >= 0 AND confidence <= 1, confidence, NULL)")


def primary_name() -> Column:
    return col("names.primary").alias("name")


def primary_category() -> Column:
    return col("categories.primary").alias("category")
