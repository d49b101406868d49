"""Pre-merge heavily overlapping polygons to limit the number of pairs generated downstream.

Polygons with a similar size and centre share a spatial bucket (``spot``). In a dense bucket, those that
cover the same probe point (``pin``, one of nine per bucket) are guaranteed to overlap. They can therefore
be unioned iteratively in small batches, which takes linear work instead of the quadratic work of pairing them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, struct

from terracut.functions import planar
from terracut.functions.columns import with_struct_fields
from terracut.functions.shapes import IS_POLYGONAL, with_geometry_summary
from terracut.operators.features import union_by_name
from terracut.operators.joins import with_join_hint, estimate_row_bytes
from terracut.operators.outlines import outlines
from terracut.operators.overlay import union_polygons
from terracut.sources.scratch import checkpoint, materialize, store_with_metrics

MAX_POLYGONS_PER_BUCKET = 16
UNION_BATCH_SIZE = 6

_GRID_STEP = "pow(2, floor(log2(greatest(xmax - xmin, ymax - ymin))))"
_SPATIAL_BUCKET = f"""struct(
    {_GRID_STEP} / 3 AS reach,
    rint((xmin + xmax) / {_GRID_STEP}) * {_GRID_STEP} / 2 AS x,
    rint((ymin + ymax) / {_GRID_STEP}) * {_GRID_STEP} / 2 AS y)"""
_PROBE_POINTS = ", ".join(
    f"struct(spot.x + {dx} * spot.reach AS x, spot.y + {dy} * spot.reach AS y)"
    for dx, dy in product((0, -1, 1), repeat=2)
)


def _with_spatial_bucket(polygons: DataFrame) -> DataFrame:
    return (
        with_geometry_summary(polygons)
        .filter(f"{IS_POLYGONAL} AND finite")
        .selectExpr(*polygons.columns, f"{_SPATIAL_BUCKET} AS spot")
    )


def _assign_union_batches(polygons: DataFrame) -> DataFrame:
    """Keep polygons that cover a probe point and assign each a batch (``lot``). ``count`` is the bucket size."""
    covered_points_sql = f"filter(array({_PROBE_POINTS}), pin -> {planar.covers('edges', 'pin.x', 'pin.y')})"
    covering_polygons = with_struct_fields(
        outlines(polygons), expr(f"struct(get({covered_points_sql}, 0) AS pin)")
    ).filter("pin IS NOT NULL")
    return covering_polygons.withColumn(
        "lot",
        expr(
            f"struct(spot, pin, pmod(xxhash64(id, count), ceil(count / {UNION_BATCH_SIZE})))"
        ),
    )


def merge_stacked_polygons(polygons: DataFrame, weight_col: str) -> DataFrame:
    """Return the polygonal rows (``id``, ``geometry``, weight), merging each dense stack into a few polygons.

    A merged polygon takes the minimum ID and total weight of its inputs. The result is materialized.
    """
    bucketed = checkpoint(_with_spatial_bucket(polygons))
    while True:
        dense_buckets = (
            bucketed.filter("spot.reach > 0")
            .groupBy("spot")
            .count()
            .filter(f"count > {MAX_POLYGONS_PER_BUCKET}")
        )
        dense_buckets, metrics = store_with_metrics(
            checkpoint, dense_buckets, size=F.sum(estimate_row_bytes(dense_buckets))
        )
        if not metrics["size"]:
            break
        batched = checkpoint(
            _assign_union_batches(
                bucketed.join(with_join_hint(dense_buckets, metrics["size"]), "spot")
            )
        )
        batch_summaries = batched.groupBy("lot").agg(
            F.min("id").alias("id"),
            F.sum(weight_col).alias(weight_col),
            F.min("geometry").alias("if_no_area"),
            count("*").alias("size"),
        )
        batch_summaries, metrics = store_with_metrics(
            checkpoint, batch_summaries, mean_size=avg("size")
        )
        if (metrics["mean_size"] or 0) < 2:
            break
        left, right = (
            batched.select("lot", struct("id", "edges").alias(side)) for side in "ab"
        )
        merged = batch_summaries.join(
            union_polygons(left.join(right, "lot"), ["lot"]), "lot", "left"
        )
        merged = merged.select(
            "id", weight_col, coalesce("geometry", "if_no_area").alias("geometry")
        )
        bucketed = materialize(
            union_by_name(
                [bucketed.join(batched, "id", "anti"), _with_spatial_bucket(merged)]
            )
        )
    return bucketed.drop("spot")
