"""Reading WKB points with built-in functions, so that jobs on places never leave the JVM."""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from terracut.functions.columns import with_struct_fields
from terracut.functions.wkb import ORDINATE_COUNTS, POINT

VALID_LON_LAT_SQL = "abs(lon) <= 180 AND abs(lat) <= 90"


def is_point_sql(geometry: str) -> str:
    """SQL: true if WKB is one readable point, and else false or null."""
    lengths = " ".join(
        f"WHEN X'{struct.pack(order + 'BI', flag, 1000 * mark + POINT).hex()}' THEN {5 + 8 * ordinates}"
        for mark, ordinates in enumerate(ORDINATE_COUNTS)
        for order, flag in (("<", 1), (">", 0))
    )
    return f"length({geometry}) = CASE substring({geometry}, 1, 5) {lengths} END"


def _read_int64_sql(geometry: str, start: int) -> str:
    backwards = ", ".join(
        f"substring({geometry}, {start + step}, 1)" for step in range(7, -1, -1)
    )
    stored = f"substring({geometry}, {start}, 8)"
    ordered = f"IF(substring({geometry}, 1, 1) = X'01', concat({backwards}), {stored})"
    return f"bigint(conv(hex({ordered}), 16, -10))"


def _bits_to_double_sql(bits: str) -> str:
    """The IEEE 754 value of 64 bits. Scaling the significand by a power of two is exact."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    fraction = f"({bits} & {2**52 - 1})"
    return f"""
        IF({bits} < 0, -1D, 1D) * CASE {exponent}
            WHEN 2047 THEN double(IF({fraction} = 0, 'Infinity', 'NaN'))
            WHEN 0 THEN {fraction} * pow(2, -1074)
            ELSE ({fraction} + {2**52}) * pow(2, {exponent} - 1075)
        END"""


def with_point_coordinates(features: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat``, unchecked, where ``geometry`` is a readable point that isn't empty."""
    bits = f"struct({_read_int64_sql('geometry', 6)} AS _x_bits, {_read_int64_sql('geometry', 14)} AS _y_bits)"
    read = with_struct_fields(
        features, expr(f"IF({is_point_sql('geometry')}, {bits}, NULL)")
    )
    read = with_struct_fields(
        read,
        expr(
            f"struct({_bits_to_double_sql('_x_bits')} AS lon, {_bits_to_double_sql('_y_bits')} AS lat)"
        ),
    )
    return read.drop("_x_bits", "_y_bits").withColumns(
        {
            axis: expr(f"IF(isnan(lon) AND isnan(lat), NULL, {axis})")
            for axis in ("lon", "lat")
        }
    )
