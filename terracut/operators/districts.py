"""Grid joins that shuffle each wide row once, rather than once per cell, level and join side.

A *district* is a coarse grid cell used as the partition key; every finer cell belongs to exactly one.
Each row is shuffled to the districts it overlaps (almost always one) and only then exploded into cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, struct

from terracut.functions import planar
from terracut.functions.boxes import BBOX_FIELDS
from terracut.functions.columns import with_struct_fields
from terracut.operators.features import union_by_name
from terracut.operators.grid import (
    CELL,
    FINEST_LEVEL,
    CellIndex,
    at_level,
    cell_of,
    point_box,
    visits,
)
from terracut.operators.joins import (
    SALT_LOT_ROWS,
    prepare_lookup_table,
    estimate_row_bytes,
    salted_join,
)
from terracut.sources.scratch import checkpoint

# Districts span 1.7 km from south to north: much larger than a building, much smaller than a city.
DISTRICT_LEVEL = -2

# Each district is processed by one task, so districts above this size fall back to a per-cell join.
MAX_DISTRICT_BYTES = 8 * 1024 * 1024

_SEARCH_BOUNDS_COLUMNS = [f"reach_{bound}" for bound in BBOX_FIELDS]


def _district_axis_index_sql(coordinate: str) -> str:
    """Return SQL for a coordinate's district index along one axis. The outermost districts are unbounded."""
    return (
        f"floor(least(greatest({coordinate}, -360D), 360D) / {8.0**DISTRICT_LEVEL!r}D)"
    )


def _district_id_sql(x_index: str, y_index: str) -> str:
    """Return SQL for a unique district ID. The multiplier exceeds the number of grid rows to avoid collisions."""
    return f"{x_index} * {1000 * 8**-DISTRICT_LEVEL} + {y_index}"


_CELL_DISTRICT_SQL = _district_id_sql(
    *(_district_axis_index_sql(f"cell_{axis} * pow(8, level)") for axis in "xy")
)


def _explode_districts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``district`` that its search bounds overlap."""
    west, south, east, north = map(_district_axis_index_sql, _SEARCH_BOUNDS_COLUMNS)
    return (
        df.withColumn("_column", expr(f"explode(sequence({west}, {east}))"))
        .withColumn("_row", expr(f"explode(sequence({south}, {north}))"))
        .selectExpr(*df.columns, f"{_district_id_sql('_column', '_row')} AS district")
    )


def _reach(bbox: Sequence[str]) -> list[str]:
    return [f"{bound} AS {name}" for bound, name in zip(bbox, _SEARCH_BOUNDS_COLUMNS)]


class DistrictIndex(CellIndex):
    """A ``CellIndex`` for wide rows, each indexed in every cell that its ``bbox`` intersects.

    Fine levels that are too large to broadcast are shuffled by district. Skewed districts and coarse
    levels use the regular per-cell join, so hot keys are still distributed across tasks.
    Joins return candidates: every pair in a cell whose bounding boxes intersect, plus some false positives.
    """

    def __init__(self, entries: DataFrame, bbox: Sequence[str], stored: bool = False):
        super().__init__(entries, stored)
        self._box = bbox
        self._district_levels = [
            level for level in self._shuffled_levels if level <= DISTRICT_LEVEL
        ]
        self._shuffled_levels = [
            level for level in self._shuffled_levels if level > DISTRICT_LEVEL
        ]
        entry = struct(*entries.drop(*CELL, "cell_width").columns)
        unique_entries = at_level(self.entries, "level").filter(
            f"cell_x = {cell_of(bbox[0])} AND cell_y = {cell_of(bbox[1])}"
        )
        self._rows = unique_entries.withColumn("entry", entry).selectExpr(
            "entry", "level AS own_level", *_reach(bbox)
        )

    def self_join(self) -> DataFrame:
        """Join each row, as the ``visitor`` struct, to the entries in its cells at ``own_level`` and coarser levels."""
        bboxes = (
            [f"{prefix}.{bound}" for bound in self._box]
            for prefix in ("probe.visitor", "entry")
        )
        return self._pairs(
            self._rows, "struct(entry AS visitor)", planar.boxes_meet(*bboxes)
        )

    def join_points(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Join each point to the entries in its cell at every level. Entries must have bounds in ``BBOX_FIELDS``."""
        if self._district_levels:
            # Checkpoint because the points are read to measure district sizes and again for the shuffle.
            points = checkpoint(points)
        probes = points.selectExpr(
            "struct(*) AS probe",
            f"{FINEST_LEVEL} AS own_level",
            *_reach(point_box(x, y)),
        )
        bbox_filter = planar.boxes_meet(
            [f"entry.{bound}" for bound in BBOX_FIELDS],
            point_box(f"probe.{x}", f"probe.{y}"),
        )
        return self._pairs(
            union_by_name([self._rows, probes]), "probe", bbox_filter
        ).drop("own_level")

    def _pairs(self, df: DataFrame, probe_sql: str, bbox_filter: str) -> DataFrame:
        """Join the fields of the ``probe_sql`` struct to the entries. ``df`` must include the index's own rows."""
        is_probe = f"{probe_sql} IS NOT NULL"
        level_filter = "level >= own_level"
        probes = (
            df.filter(is_probe)
            .withColumn("probe", expr(probe_sql))
            .select("own_level", *_SEARCH_BOUNDS_COLUMNS, "probe.*")
        )
        joined_dfs = (
            [self.join(probes, _SEARCH_BOUNDS_COLUMNS, level_filter)]
            if self._broadcast_levels or self._shuffled_levels
            else []
        )
        if levels := self._district_levels:
            needs_district_join = col("own_level").isin(levels) | expr(
                f"{is_probe} AND own_level < {max(levels)}"
            )
            district_rows = df.filter(needs_district_join)
            entries = self._entries_at(levels)
            skewed_districts = _find_skewed_districts(district_rows, entries)
            joined_dfs.append(
                _find_pairs_by_district(
                    _explode_districts(district_rows).join(
                        skewed_districts, "district", "anti"
                    ),
                    probe_sql,
                    levels,
                    bbox_filter,
                )
            )
            in_district = expr(f"district = {_CELL_DISTRICT_SQL}")
            skewed_sides = (
                side.join(skewed_districts, in_district, "semi")
                for side in (
                    visits(probes, _SEARCH_BOUNDS_COLUMNS, levels, level_filter),
                    entries,
                )
            )
            joined_dfs.append(salted_join(*skewed_sides, CELL))
        return union_by_name(joined_dfs).drop(*_SEARCH_BOUNDS_COLUMNS)


def _find_skewed_districts(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the districts that are too large for one task or contain a cell that produces too many pairs."""
    row_sizes = _explode_districts(
        df.select(*_SEARCH_BOUNDS_COLUMNS, estimate_row_bytes(df).alias("size"))
    )
    oversized_districts = (
        row_sizes.groupBy("district")
        .agg(F.sum("size").alias("size"))
        .filter(f"size > {MAX_DISTRICT_BYTES}")
    )
    hot_cells = entries.groupBy(CELL).count().filter(f"count > {SALT_LOT_ROWS}")
    return prepare_lookup_table(
        oversized_districts.select("district")
        .union(hot_cells.selectExpr(_CELL_DISTRICT_SQL))
        .distinct()
    )


def _find_pairs_by_district(
    df: DataFrame, probe_sql: str, levels: Sequence[int], bbox_filter: str
) -> DataFrame:
    """Return each cell's pairs that satisfy ``bbox_filter``, using a window to avoid a join's extra shuffle."""
    level_filter = f"level = own_level OR level > own_level AND {probe_sql} IS NOT NULL"
    cells = visits(
        df.repartition("district"), _SEARCH_BOUNDS_COLUMNS, levels, level_filter
    ).filter(f"district = {_CELL_DISTRICT_SQL}")
    entries = expr("collect_list(IF(level = own_level, entry, NULL))").over(
        Window.partitionBy("district", *CELL)
    )
    candidates = cells.select(
        *CELL, "own_level", expr(probe_sql).alias("probe"), entries.alias("entries")
    )
    # This filter drops most pairs before the wide output rows are built.
    candidates = (
        candidates.filter("probe IS NOT NULL")
        .withColumn("entry", explode("entries"))
        .filter(bbox_filter)
    )
    # Pass both structs through intact: Catalyst loses columns when it prunes nested fields across generators.
    pairs = with_struct_fields(
        candidates, expr("struct(probe AS left, entry AS right)")
    )
    return at_level(pairs.select(*CELL, "own_level", "left.*", "right.*"), "level")
