"""Serialize geometry to WKT and GeoJSON, using Arrow to format and concatenate coordinates."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from terracut.functions.runs import concat_runs
from terracut.functions.wkb import (
    COLLECTION,
    GEOMETRY_TYPE_NAMES,
    LINESTRING,
    DIMENSION_SUFFIXES,
    MULTIPOINT,
    POINT,
    POLYGON,
    GeometryBatch,
)


def _format_floats(values: np.ndarray) -> pa.Array:
    """Format each value as its shortest round-trip string, e.g. 45, 0.0001 or 1e-07."""
    # Arrow's scientific notation differs from Python's, so use repr for very small and large numbers.
    needs_repr = ~((np.abs(values) >= 1e-4) & (np.abs(values) < 1e9))
    reprs = pa.array(
        [repr(value).removesuffix(".0") for value in values[needs_repr].tolist()],
        pa.string(),
    )
    return pc.replace_with_mask(pa.array(values).cast(pa.string()), needs_repr, reprs)


def _format_geometries(
    batch: GeometryBatch,
    path_texts: pa.Array,
    formatter: Callable,
    row_mask: np.ndarray,
) -> pa.Array:
    """Format selected rows: vectorized for points, lines and single-ring polygons, row by row if nested or empty."""
    first_path = batch.first_path[:-1]
    is_flat = row_mask.copy()
    is_flat[list(batch.trees)] = False
    is_flat[is_flat] = batch.size[first_path[is_flat]] > 0

    templates = [
        (kind, dim_code, (0,))
        for kind in (POINT, LINESTRING, POLYGON)
        for dim_code in range(len(DIMENSION_SUFFIXES))
    ]
    template_idx = pa.array(
        (batch.kind - POINT) * len(DIMENSION_SUFFIXES) + batch.mark, mask=~is_flat
    )
    prefixes, suffixes = (
        pa.array(affixes).take(template_idx)
        for affixes in zip(*(formatter(tree, ["|"]).split("|") for tree in templates))
    )
    texts = pc.binary_join_element_wise(
        prefixes, path_texts.take(pa.array(first_path, mask=~is_flat)), suffixes, ""
    )

    is_nested = row_mask & ~is_flat
    nested_texts = [
        formatter(
            batch.trees.get(row) or (batch.kind[row], batch.mark[row], (0,)),
            path_texts[batch.first_path[row] : batch.first_path[row + 1]].to_pylist(),
        )
        for row in np.flatnonzero(is_nested).tolist()
    ]
    return pc.replace_with_mask(texts, is_nested, pa.array(nested_texts, pa.string()))


def _parenthesize_or_empty(text: str) -> str:
    return f"({text})" if text else "EMPTY"


def _format_wkt_body(tree: tuple, paths: list[str]) -> str:
    kind, _, children = tree
    if kind < POLYGON:
        return _parenthesize_or_empty(paths[children[0]])
    if kind == POLYGON:
        members = [_parenthesize_or_empty(paths[ring]) for ring in children]
    elif kind == MULTIPOINT:
        members = [paths[path] or "EMPTY" for _, _, (path,) in children]
    else:
        members = [
            (_format_wkt if kind == COLLECTION else _format_wkt_body)(child, paths)
            for child in children
        ]
    return _parenthesize_or_empty(", ".join(members))


def _format_wkt(tree: tuple, paths: list[str]) -> str:
    return f"{GEOMETRY_TYPE_NAMES[tree[0]].upper()}{DIMENSION_SUFFIXES[tree[1]]} {_format_wkt_body(tree, paths)}"


def _format_geojson_coordinates(tree: tuple, paths: list[str]) -> str:
    kind, _, children = tree
    if kind > POLYGON:
        members = (_format_geojson_coordinates(child, paths) for child in children)
        return "[" + ",".join(member for member in members if member != "[]") + "]"
    if kind == POINT:
        return f"[{paths[children[0]]}]"
    lines = ",".join(f"[[{paths[path]}]]" if paths[path] else "[]" for path in children)
    return f"[{lines}]" if kind == POLYGON else lines


def _format_geojson(tree: tuple, paths: list[str]) -> str:
    kind, _, children = tree
    if kind == COLLECTION:
        content = (
            '"geometries":['
            + ",".join(_format_geojson(child, paths) for child in children)
            + "]"
        )
    else:
        content = f'"coordinates":{_format_geojson_coordinates(tree, paths)}'
    return f'{{"type":"{GEOMETRY_TYPE_NAMES[kind]}",{content}}}'


def as_wkt(geometry: Column | str, null_if_unreadable: bool = False) -> Column:
    """Convert WKB to WKT exactly as stored, without closing rings, reorienting them or repairing geometry.

    Null input returns null. Malformed WKB fails the job unless ``null_if_unreadable`` is set.
    """

    def render_wkt(values: pa.Array) -> pa.Array:
        batch = GeometryBatch(values)
        is_parsed = batch.kind > 0
        if not null_if_unreadable and len(
            malformed := values.filter(~is_parsed).drop_null()
        ):
            raise ValueError(
                f"unreadable geometry, beginning {malformed[0].as_py()[:32].hex()!r}"
            )
        ordinate_texts = _format_floats(batch.ordinates(batch.width))
        vertex_texts = concat_runs(
            ordinate_texts, np.repeat(batch.width, batch.size), " "
        )
        return _format_geometries(
            batch, concat_runs(vertex_texts, batch.size, ", "), _format_wkt, is_parsed
        )

    return arrow_udf(render_wkt, "string")(geometry)


def as_geojson(geometry: Column | str) -> Column:
    """Convert WKB to a GeoJSON geometry object, keeping Z and dropping M.

    Returns null for null, empty or malformed geometry, and for non-finite coordinates, which JSON can't represent.
    """

    def render_geojson(values: pa.Array) -> pa.Array:
        batch = GeometryBatch(values)
        output_dims = np.take(
            [2 + ("Z" in suffix) for suffix in DIMENSION_SUFFIXES], batch.path_mark
        )
        ordinates = batch.ordinates(output_dims)
        row_idx = np.repeat(batch.row, batch.size * output_dims)
        is_serializable = np.bincount(row_idx, minlength=len(values)) > 0
        is_serializable[row_idx[~np.isfinite(ordinates)]] = False
        vertex_texts = concat_runs(
            _format_floats(ordinates), np.repeat(output_dims, batch.size), ","
        )
        return _format_geometries(
            batch,
            concat_runs(vertex_texts, batch.size, "],["),
            _format_geojson,
            is_serializable,
        )

    return arrow_udf(render_geojson, "string")(geometry)
