"""Web Mercator tile coordinates, and a Hilbert curve index that preserves spatial locality."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

_BITS_PER_STEP = 4
_CURVE_STEPS = 7


def mercator_x_sql(lon: str) -> str:
    """Return SQL for a longitude's Web Mercator x, normalized from 0 (west) to 1 (east)."""
    return f"least(1D, greatest(0D, ({lon} + 180) / 360))"


def mercator_y_sql(lat: str) -> str:
    """Return SQL for a latitude's Web Mercator y, normalized from 0 (north) to 1 (south) and clamped near the poles."""
    # Spark's asinh loses precision on negative numbers, so apply the sign separately.
    projected_y = f"sign({lat}) * asinh(tan(radians(least(90D, abs({lat})))))"
    return f"least(1D, greatest(0D, (1 - {projected_y} / pi()) / 2))"


def with_tile(points: DataFrame, zoom: int) -> DataFrame:
    """Add ``tile_x`` and ``tile_y`` computed from ``lon`` and ``lat``. Both are -1 for rows without coordinates."""
    tiles_per_axis = 2**zoom

    def to_tile_index(coord_sql: str) -> Column:
        return expr(
            f"IF(lon IS NULL, -1, int(least(floor({tiles_per_axis} * {coord_sql}), {tiles_per_axis - 1})))"
        )

    return points.withColumns(
        {
            "tile_x": to_tile_index(mercator_x_sql("lon")),
            "tile_y": to_tile_index(mercator_y_sql("lat")),
        }
    )


def _build_hilbert_lookup() -> list[int]:
    """Build a table mapping an orientation and one step's x and y bits to Hilbert digits and the next orientation."""
    lookup = []
    for flipped, swapped, x, y in product(
        (0, 1), (0, 1), *[range(1 << _BITS_PER_STEP)] * 2
    ):
        digits = 0
        for bit in reversed(range(_BITS_PER_STEP)):
            x_bit, y_bit = (
                ((value >> bit) & 1) ^ flipped
                for value in ((y, x) if swapped else (x, y))
            )
            digits = digits << 2 | (3 * x_bit) ^ y_bit
            if not y_bit:
                flipped, swapped = flipped ^ x_bit, swapped ^ 1
        lookup.append(digits << 2 | flipped << 1 | swapped)
    return lookup


def with_hilbert_index(points: DataFrame, output_column: str) -> DataFrame:
    """Add the global Hilbert curve index of ``lon`` and ``lat``. It is null for rows without coordinates."""
    bits = _BITS_PER_STEP
    max_cell = (1 << _BITS_PER_STEP * _CURVE_STEPS) - 1
    indexed_df = points.selectExpr(
        "*",
        f"int((lon + 180) / 360 * {max_cell}) AS _east",
        f"int((lat + 90) / 180 * {max_cell}) AS _north",
        "0L AS _walk",
    )
    lookup_sql = f"from_json('{_build_hilbert_lookup()}', 'array<int>')"
    for shift in range(bits * (_CURVE_STEPS - 1), -1, -bits):
        x, y = (
            f"(shiftright({axis}, {shift}) & {(1 << bits) - 1})"
            for axis in ("_east", "_north")
        )
        entry_sql = f"{lookup_sql}[shiftleft(int(_walk & 3), {2 * bits}) | shiftleft({x}, {bits}) | {y}]"
        indexed_df = indexed_df.withColumn(
            "_walk", expr(f"shiftleft(_walk & ~3, {2 * bits}) | {entry_sql}")
        )
    return indexed_df.withColumn(output_column, shiftright("_walk", 2)).drop(
        "_east", "_north", "_walk"
    )
