"""Layered vector tiles for web maps.

Spark projects the features, assigns them to the tiles they intersect, clips them and groups them
by tile; Python only encodes the bytes. There is no feature thinning or per-tile limit: a feature
too small to render at a zoom level becomes a point, and a polygon fills every tile it covers.

Web Mercator coordinates are normalized to [0, 1], so each zoom level's tiles are regular grid cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    when,
)

from terracut.functions import planar
from terracut.functions.attributes import valid_height, primary_category, primary_name
from terracut.functions.boxes import BBOX_FIELDS, in_region, region_bounds_sql
from terracut.functions.points import is_point_sql, with_point_coordinates
from terracut.functions.shapes import MAX_COORDINATE, with_geometry_paths
from terracut.functions.tile_format import (
    EXTENT,
    drawing,
    encode_property_value,
    encode_tile,
)
from terracut.functions.tiles import mercator_x_sql, mercator_y_sql
from terracut.functions.wkb import HOLE, LINE, POSITION, SHELL
from terracut.model import DEFAULT_REGION, Region
from terracut.operators.features import union_by_name, with_source_labels
from terracut.operators.grid import along_edge, cell_of, in_cells, point_box
from terracut.operators.outlines import cut_into_patches
from terracut.sources.folders import Location
from terracut.sources.parquet import write_parquet
from terracut.sources.scratch import checkpoint, scratch_folder
from terracut.sources.tables import read_features

DEFAULT_ZOOMS = range(10, 15)

# Geometry is kept this many tile units beyond a tile's edge, so that strokes join up across tiles.
BUFFER = 64

_TILE_COLUMNS = ["zoom", "cell_x", "cell_y"]
_FEATURE_COLUMNS = ["layer", "properties"]
_MARGIN = f"cell_width * {BUFFER / EXTENT}D"
_BUFFERED_TILE = (
    f"(cell_x * cell_width - {_MARGIN})",
    f"(cell_y * cell_width - {_MARGIN})",
    f"((cell_x + 1) * cell_width + {_MARGIN})",
    f"((cell_y + 1) * cell_width + {_MARGIN})",
)


def _bbox_to_mercator(bbox: Sequence[str]) -> list[str]:
    west, south, east, north = bbox
    return [
        mercator_x_sql(west),
        mercator_y_sql(north),
        mercator_x_sql(east),
        mercator_y_sql(south),
    ]


def _to_layer_features(
    features: DataFrame, layer: str, property_keys: Sequence[str]
) -> DataFrame:
    properties = array([encode_property_value(key) for key in property_keys]).alias(
        "properties"
    )
    return with_source_labels(
        features.select("id", "geometry", properties), layer=layer
    )


def _project_points(features: DataFrame) -> DataFrame:
    """Project single-point features like ``_project_geometries``, without the WKB decoder."""
    points = with_point_coordinates(features).filter(
        f"greatest(abs(lon), abs(lat)) < {MAX_COORDINATE}"
    )
    return points.selectExpr(
        *_FEATURE_COLUMNS,
        f"{mercator_x_sql('lon')} AS x",
        f"{mercator_y_sql('lat')} AS y",
    ).selectExpr(
        *_FEATURE_COLUMNS,
        "0 AS figure",
        f"array({POSITION}) AS roles",
        "array(array(struct(x AS x1, y AS y1, x AS x2, y AS y2))) AS paths",
        *(f"{bound[0]} AS {bound}" for bound in BBOX_FIELDS),
    )


def _project_geometries(features: DataFrame) -> DataFrame:
    """Return one row per point, line or polygon, with its ``roles``, projected ``paths`` and bounding box."""
    geometries = with_geometry_paths(features).filter("finite")
    endpoints_sql = ", ".join(
        f"{mercator_x_sql(f'e.x{n}')} AS x{n}, {mercator_y_sql(f'e.y{n}')} AS y{n}"
        for n in (1, 2)
    )
    parts = geometries.withColumn(
        "figure", F.expr(f"explode(filter(paths, p -> p.role != {HOLE}).part)")
    )
    projected = parts.filter("size(paths[figure].edges) > 0").selectExpr(
        *_FEATURE_COLUMNS,
        "figure",
        "filter(paths, p -> p.part = figure).role AS roles",
        f"transform(filter(paths, p -> p.part = figure), p -> transform(p.edges, e -> struct({endpoints_sql}))) AS paths",
    )
    bounds = (
        f"array_{bound[1:]}(flatten(paths).{bound[0]}1 || flatten(paths).{bound[0]}2)"
        for bound in BBOX_FIELDS
    )
    return projected.withColumns(dict(zip(BBOX_FIELDS, map(F.expr, bounds))))


def _tile_lines_by_edges(lines: DataFrame, region_bbox: Sequence[str]) -> DataFrame:
    """Assign each tile only the edges that intersect it, to avoid copying a long line to all its tiles."""
    edges = lines.selectExpr(
        "*", f"posexplode({planar.clip('paths[0]', region_bbox)}) AS (number, edge)"
    )
    return (
        along_edge(edges.drop("paths"), "edge", _MARGIN)
        .groupBy(*_TILE_COLUMNS, "cell_width", *_FEATURE_COLUMNS, "figure", "roles")
        .agg(F.expr("sort_array(collect_list(struct(number, edge))).edge AS edges"))
        .withColumn("paths", array(F.expr(planar.clip("edges", _BUFFERED_TILE))))
    )


def _tile_large_polygons(polygons: DataFrame, region_bbox: Sequence[str]) -> DataFrame:
    """Clip large polygons only in their boundary tiles, and fill each interior tile with a full square."""
    keys = [*_FEATURE_COLUMNS, "figure", "zoom"]
    padded_bbox = [
        f"({bound} {sign} 2 * cell_width)" for bound, sign in zip(region_bbox, "--++")
    ]
    rings_sql = (
        f"flatten(transform(paths, path -> {planar.confine('path', padded_bbox)}))"
    )
    patches = cut_into_patches(
        polygons.withColumns({"level": col("zoom"), "edges": F.expr(rings_sql)}), keys
    )
    tiled = patches.selectExpr(
        *keys, "cell_x", "cell_y", "size(edges) > 0 AS is_rim"
    ).join(polygons, keys)

    west, north, east, south = _BUFFERED_TILE
    corner_pairs = pairwise(
        [(west, north), (east, north), (east, south), (west, south), (west, north)]
    )
    square_sql = ", ".join(
        f"struct({x1} AS x1, {y1} AS y1, {x2} AS x2, {y2} AS y2)"
        for (x1, y1), (x2, y2) in corner_pairs
    )
    clip_sql = f"transform(paths, path -> {planar.confine('path', _BUFFERED_TILE)})"
    column_exprs = {
        "roles": f"IF(is_rim, roles, array({SHELL}))",
        "paths": f"IF(is_rim, {clip_sql}, array(array({square_sql})))",
    }
    return tiled.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def _tile_by_bbox(geometries: DataFrame) -> DataFrame:
    """Assign each geometry to the buffered tiles its bounding box intersects, clipping it where needed."""
    tiled = in_cells(
        geometries,
        [f"{bound} {sign} {_MARGIN}" for bound, sign in zip(BBOX_FIELDS, "--++")],
    )
    clip_sql = f"IF(roles[0] = {LINE}, {planar.clip('path', _BUFFERED_TILE)}, {planar.confine('path', _BUFFERED_TILE)})"
    within_tile = planar.box_within(BBOX_FIELDS, _BUFFERED_TILE)
    return tiled.withColumn(
        "paths",
        F.expr(f"IF({within_tile}, paths, transform(paths, path -> {clip_sql}))"),
    )


def _assemble_tiles(
    encoded_features: DataFrame, property_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate the already encoded features into one binary value per tile."""
    feature = when(col("drawing").isNotNull(), struct(*_FEATURE_COLUMNS, "drawing"))
    return (
        encoded_features.groupBy(_TILE_COLUMNS)
        .agg(collect_list(feature).alias("features"))
        .filter("size(features) > 0")
        .select(
            "zoom",
            col("cell_x").cast("int").alias("tile_x"),
            col("cell_y").cast("int").alias("tile_y"),
            size("features").alias("feature_count"),
            encode_tile(sort_array("features"), property_keys).alias("tile"),
        )
    )


def vector_tiles(
    layers: Mapping[str, DataFrame],
    zooms: range = DEFAULT_ZOOMS,
    region: Region = DEFAULT_REGION,
) -> DataFrame:
    """Build the region's tiles, with columns ``zoom``, ``tile_x``, ``tile_y``, ``feature_count`` and ``tile``.

    Each layer must have ``id``, ``geometry`` and ``bbox``; ``id`` and any extra columns become properties.
    """
    west, south, east, north = region_bounds_sql(region)
    region_bbox = _bbox_to_mercator(
        ["-180D", south, "180D", north]
        if region.crosses_antimeridian
        else [west, south, east, north]
    )
    grids_sql = ", ".join(
        f"struct({zoom} AS zoom, {2.0**-zoom!r}D AS cell_width)" for zoom in zooms
    )

    property_keys = {
        layer: df.drop("geometry", "bbox").columns for layer, df in layers.items()
    }
    features = union_by_name(
        _to_layer_features(in_region(df, region), layer, property_keys[layer])
        for layer, df in layers.items()
    )
    features = features.dropDuplicates(["layer", "id"])
    is_point = f"({is_point_sql('geometry')}) IS TRUE"
    geometries = checkpoint(
        union_by_name(
            [
                _project_points(features.filter(is_point)),
                _project_geometries(features.filter(f"NOT {is_point}")),
            ]
        )
    )
    per_zoom = geometries.selectExpr("*", f"inline(array({grids_sql}))")
    is_long_line = F.expr(
        f"roles[0] = {LINE} AND greatest(xmax - xmin, ymax - ymin) > cell_width"
    )
    is_large_polygon = F.expr(
        f"roles[0] = {SHELL} AND least(xmax - xmin, ymax - ymin) > 2 * cell_width"
    )
    tiled_by_bbox = _tile_by_bbox(per_zoom.filter(~is_long_line & ~is_large_polygon))
    tiled = union_by_name(
        [
            tiled_by_bbox,
            _tile_lines_by_edges(per_zoom.filter(is_long_line), region_bbox),
            _tile_large_polygons(per_zoom.filter(is_large_polygon), region_bbox),
        ]
    )

    tile_in_region = planar.boxes_meet(
        point_box("cell_x", "cell_y"), [cell_of(bound) for bound in region_bbox]
    )
    region_features = tiled.filter(
        f"{tile_in_region} AND greatest(cell_x, cell_y) * cell_width < 1"
    )
    return _assemble_tiles(
        region_features.select(
            *_TILE_COLUMNS,
            *_FEATURE_COLUMNS,
            drawing("roles", "paths", *_TILE_COLUMNS).alias("drawing"),
        ),
        property_keys,
    )


def export_vector_tiles(
    spark: SparkSession,
    data_dir: Location,
    *,
    region: Region = DEFAULT_REGION,
    output: Location | None = None,
) -> DataFrame:
    """Write the region's places, buildings and boundaries as a table of tiles for zoom levels 10 to 14."""
    places, buildings, boundaries = read_features(spark, data_dir).values()
    common_columns = ["id", "geometry", "bbox"]
    layers = {
        "places": places.select(*common_columns, primary_name(), primary_category()),
        "buildings": buildings.select(
            *common_columns, "class", valid_height().alias("height")
        ),
        "boundaries": boundaries.select(*common_columns, "admin_level", "maritime"),
    }
    tiles = vector_tiles(layers, region=region)
    return write_parquet(
        tiles, output or scratch_folder(spark, "exports"), "vector_tiles.parquet"
    ).read()
