"""Vectorized encoding of vector tiles (Mapbox Vector Tile specification 2.1)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from terracut.functions.runs import (
    concat_runs,
    run_offsets,
    run_indices,
    positions_in_runs,
)
from terracut.functions.shapes import to_edge_matrix
from terracut.functions.wkb import LINE, POSITION, SHELL

EXTENT = 4096

# MVT geometry command IDs. The MVT geometry types have the same values as the roles POSITION, LINE and SHELL.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7

# Protobuf field numbers of the MVT Tile, Layer, Feature and Value messages.
_LAYERS_FIELD = 3
_NAME = 1
_FEATURES = 2
_KEYS = 3
_VALUES = 4
_EXTENT = 5
_VERSION = 15
_TAGS, _TYPE, _GEOMETRY = 2, 3, 4
_STRING, _DOUBLE, _SINT, _BOOL = 1, 3, 6, 7


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    numbers = np.asarray(numbers).astype(np.uint64)
    sizes = (
        np.searchsorted(
            np.array([128**n for n in range(1, 10)], np.uint64), numbers, "right"
        )
        + 1
    )
    shifted = np.repeat(numbers, sizes) >> (7 * positions_in_runs(sizes)).astype(
        np.uint64
    )
    packed = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)
    buffers = [
        None,
        pa.py_buffer(run_offsets(sizes).astype(np.int32)),
        pa.py_buffer(packed),
    ]
    return pa.Array.from_buffers(pa.binary(), len(numbers), buffers)


def _encode_zigzag(numbers: np.ndarray) -> np.ndarray:
    return numbers << 1 ^ numbers >> 63


def _concat_bytes(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _concat_by_group(
    parts: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Concatenate the parts in each group. ``group_ids`` must be sorted in ascending order."""
    return concat_runs(parts, np.bincount(group_ids, minlength=num_groups), b"")


def _encode_varint_field(field: int, numbers: np.ndarray) -> pa.Array:
    return _concat_bytes(bytes([field << 3]), _encode_varints(numbers))


def _encode_bytes_field(field: int, payloads: pa.Array) -> pa.Array:
    return _concat_bytes(
        bytes([field << 3 | 2]),
        _encode_varints(pc.binary_length(payloads)),
        payloads.cast(pa.binary()),
    )


def _encode_values(values: pa.Array) -> pa.Array:
    non_null = values.drop_null()
    if pa.types.is_floating(values.type):
        encoded = _concat_bytes(
            bytes([_DOUBLE << 3 | 1]),
            non_null.cast(pa.float64()).view(pa.binary(8)).cast(pa.binary()),
        )
    elif pa.types.is_integer(values.type):
        encoded = _encode_varint_field(
            _SINT, _encode_zigzag(np.asarray(non_null, np.int64))
        )
    elif pa.types.is_boolean(values.type):
        encoded = _encode_varint_field(_BOOL, non_null)
    else:
        encoded = _encode_bytes_field(_STRING, non_null.cast(pa.string()))
    return pc.replace_with_mask(
        pa.nulls(len(values), pa.binary()), values.is_valid(), encoded
    )


def _orient_visible_edges(
    edges: np.ndarray,
    path_ids: np.ndarray,
    path_roles: np.ndarray,
    first_path: np.ndarray,
) -> tuple:
    """Return the visible edges and their path ids, with shells wound clockwise on screen and holes counter-clockwise."""
    x1, y1, x2, y2 = edges.T
    signed_area = np.bincount(path_ids, x1 * y2 - x2 * y1, len(path_roles))
    is_visible = (path_roles == LINE) | (
        (signed_area != 0) & (signed_area[first_path] != 0)
    )
    is_reversed = (
        (path_roles >= SHELL) & ((signed_area > 0) != (path_roles == SHELL))
    )[path_ids]
    order = np.lexsort(
        [np.where(is_reversed, -1, 1) * np.arange(len(path_ids)), path_ids]
    )
    order = order[(is_visible[path_ids] & ((x1 != x2) | (y1 != y2)))[order]]
    return (
        np.where(is_reversed[:, None], edges[:, [2, 3, 0, 1]], edges)[order],
        path_ids[order],
    )


def _encode_commands(
    edges: np.ndarray,
    path_ids: np.ndarray,
    geom_ids: np.ndarray,
    is_ring: np.ndarray,
    figures: int,
) -> pa.Array:
    """Encode each geometry's commands. Each edge gets seven slots for MoveTo, LineTo and ClosePath, used as needed."""
    start, end = edges[:, :2], edges[:, 2:]
    opens = (np.diff(path_ids, prepend=-1) != 0) | (
        start != np.roll(end, 1, axis=0)
    ).any(axis=1)
    closes = is_ring & np.roll(opens, -1)
    subpath_ids = np.cumsum(opens) - 1
    cursor = (
        np.roll(np.where(closes[:, None], start, end), 1, axis=0)
        * (np.diff(geom_ids, prepend=-1) == 0)[:, None]
    )
    unit_count = np.full(len(path_ids), 1 << 3)
    line_count = (np.bincount(subpath_ids)[subpath_ids] - is_ring) << 3
    slots = [
        unit_count | _MOVE_TO,
        _encode_zigzag(start - cursor),
        line_count | _LINE_TO,
        _encode_zigzag(end - start),
        unit_count | _CLOSE_PATH,
    ]
    slot_mask = np.column_stack([opens, opens, opens, opens, ~closes, ~closes, closes])
    return _concat_by_group(
        _encode_varints(np.column_stack(slots)[slot_mask]),
        np.repeat(geom_ids, slot_mask.sum(axis=1)),
        figures,
    )


def _encode_geometries(
    roles: pa.Array, figures: pa.Array, zooms: pa.Array, xs: pa.Array, ys: pa.Array
) -> pa.Array:
    edges, offsets = to_edge_matrix(figures.flatten())
    path_roles = roles.flatten().to_numpy()
    geom_ids = run_indices(roles.value_lengths())
    path_ids = run_indices(np.diff(offsets))
    first_path = run_offsets(roles.value_lengths())[:-1]
    tile_coords = (
        edges * 2.0 ** zooms.to_numpy()[geom_ids[path_ids], None]
        - np.column_stack([xs, ys, xs, ys])[geom_ids[path_ids]]
    )
    edges = np.rint(tile_coords * EXTENT).astype(np.int64)

    # A geometry with no visible edges falls back to a point at one of its vertices, if that lies within the tile.
    fallback_points = np.full((len(roles), 2), -1)
    fallback_points[geom_ids[path_ids]] = edges[:, :2]
    point_commands = _concat_bytes(
        bytes([1 << 3 | _MOVE_TO]),
        *map(_encode_varints, _encode_zigzag(fallback_points).T),
    )
    edges, path_ids = _orient_visible_edges(
        edges, path_ids, path_roles, first_path[geom_ids]
    )
    has_edges = np.bincount(geom_ids[path_ids], minlength=len(roles)) > 0
    commands = pc.if_else(
        has_edges,
        _encode_commands(
            edges,
            path_ids,
            geom_ids[path_ids],
            path_roles[path_ids] >= SHELL,
            len(roles),
        ),
        point_commands,
    )
    type_field = _encode_varint_field(
        _TYPE, np.where(has_edges, path_roles[first_path], POSITION)
    )
    is_visible = has_edges | ((fallback_points >= 0) & (fallback_points <= EXTENT)).all(
        axis=1
    )
    return pc.if_else(
        is_visible,
        _concat_bytes(type_field, _encode_bytes_field(_GEOMETRY, commands)),
        None,
    )


def _encode_layer(
    name: str,
    keys: Sequence[str],
    features: pa.Array,
    tile_ids: np.ndarray,
    num_tiles: int,
) -> pa.Array:
    """Encode one layer per tile, deduplicating property values. Tiles with no features in the layer get empty bytes."""
    values = features.field("properties").flatten().dictionary_encode()
    feature_ids, key_ids = np.divmod(np.flatnonzero(values.is_valid()), len(keys))
    num_values = len(values.dictionary)
    tile_values, value_ids = np.unique(
        tile_ids[feature_ids] * num_values + values.indices.drop_null().to_numpy(),
        return_inverse=True,
    )
    value_ids -= np.searchsorted(tile_values // num_values, tile_ids[feature_ids])

    tags = _encode_bytes_field(
        _TAGS,
        _concat_by_group(
            _concat_bytes(_encode_varints(key_ids), _encode_varints(value_ids)),
            feature_ids,
            len(features),
        ),
    )
    header = [
        _encode_varint_field(_VERSION, [2]),
        _encode_varint_field(_EXTENT, [EXTENT]),
    ]
    header += [
        _encode_bytes_field(_NAME, pa.array([name])),
        _encode_bytes_field(_KEYS, pa.array(keys)),
    ]
    payload = _concat_bytes(
        b"".join(pa.concat_arrays(header).to_pylist()),
        _concat_by_group(
            _encode_bytes_field(
                _FEATURES, _concat_bytes(tags, features.field("drawing"))
            ),
            tile_ids,
            num_tiles,
        ),
        _concat_by_group(
            _encode_bytes_field(
                _VALUES, values.dictionary.take(tile_values % num_values)
            ),
            tile_values // num_values,
            num_tiles,
        ),
    )
    return pc.if_else(
        np.bincount(tile_ids, minlength=num_tiles) > 0,
        _encode_bytes_field(_LAYERS_FIELD, payload),
        b"",
    )


def encode_property_value(column: Column | str) -> Column:
    """Encode a numeric, boolean or string column as MVT property values, preserving nulls."""
    return arrow_udf(_encode_values, "binary")(column)


def drawing(roles: str, paths: str, zoom: str, tile_x: str, tile_y: str) -> Column:
    """Encode a geometry's type and commands for a tile, or return null if it is not visible in that tile.

    ``paths`` holds the geometry's edges in map coordinates normalized to [0, 1], and ``roles`` the role of each path.
    """
    return arrow_udf(_encode_geometries, "binary")(roles, paths, zoom, tile_x, tile_y)


def encode_tile(
    features: Column | str, layer_keys: Mapping[str, Sequence[str]]
) -> Column:
    """Encode a tile from structs of ``layer``, ``drawing`` and ``properties`` (the values for ``layer_keys[layer]``)."""

    def encode(tiles: pa.Array) -> pa.Array:
        flat_features = tiles.flatten()
        tile_ids = run_indices(tiles.value_lengths())
        layer_masks = {
            name: np.asarray(pc.equal(flat_features.field("layer"), name))
            for name in layer_keys
        }
        layers = (
            _encode_layer(
                name,
                layer_keys[name],
                flat_features.filter(mask),
                tile_ids[mask],
                len(tiles),
            )
            for name, mask in layer_masks.items()
        )
        return _concat_bytes(*layers)

    return arrow_udf(encode, "binary")(features)
