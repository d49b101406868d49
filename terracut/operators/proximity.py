"""Cluster points into connected components by distance, without enumerating all close pairs.

Points with identical coordinates are deduplicated into one *site*. Space is partitioned into cubes
small enough that all sites in a cube are within the distance of each other; such a *clique* needs
no distance checks. It remains to find which neighbouring cliques are connected, for which one close
pair is sufficient. (The grid follows Gunawan, "A faster algorithm for DBSCAN", 2013.)
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from terracut.functions.sphere import (
    AXES,
    MARGIN_M,
    arc_to_chord_m,
    distance_m,
    chord_distance_sql,
    with_xyz,
)
from terracut.operators.components import with_component
from terracut.operators.features import POSITION_COLUMNS
from terracut.operators.joins import prepare_lookup_table, salted_join
from terracut.operators.point_tree import nearest
from terracut.sources.scratch import checkpoint, store_with_metrics

# Cliques with more sites than this are dense and use a tree search instead of pairwise comparison.
MAX_SITES_COMPARED = 64

_CLIQUES_PER_BLOCK = 6
_BLOCK_COLUMNS = [f"block_{axis}" for axis in AXES]
_OTHER_AXES = [f"other.{axis}" for axis in AXES]


class ProximityIndex:
    """Grid index of points (``id``, ``lon``, ``lat``) for a fixed radius. Neighbours must have equal ``keys``.

    ``sites`` contains each site's keys, coordinates, minimum ``id``, ``weight`` (point count) and
    ``clique``, plus that clique's ``clique_weight`` and ``clique_sites``.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_m: float,
        keys: Sequence[str] = (),
        max_sites_compared: int = MAX_SITES_COMPARED,
    ):
        if radius_m <= 2 * MARGIN_M:
            raise ValueError(f"the distance must be positive: {radius_m}")
        self._metres, self._keys = radius_m, list(keys)
        self._reach = arc_to_chord_m(radius_m) + MARGIN_M
        cube_size = (arc_to_chord_m(radius_m) - MARGIN_M) / math.sqrt(3)
        self._block = cube_size * _CLIQUES_PER_BLOCK
        self.site_keys = [*keys, *POSITION_COLUMNS]

        sites = with_xyz(
            points.groupBy(self.site_keys).agg(
                F.min("id").alias("id"), count("*").alias("weight")
            )
        )
        cube_cols = {
            f"cube_{axis}": expr(f"floor({axis} / {cube_size}D)") for axis in AXES
        }
        sites = checkpoint(sites.withColumns(cube_cols))
        cliques = sites.groupBy(*keys, *cube_cols).agg(
            F.min("id").alias("clique"),
            F.sum("weight").alias("clique_weight"),
            count("*").alias("clique_sites"),
        )
        self._crowded = f"clique_sites > {max_sites_compared}"
        sites = sites.join(prepare_lookup_table(cliques), [*keys, *cube_cols]).drop(
            *cube_cols
        )
        self.sites, metrics = store_with_metrics(
            checkpoint, sites, crowded=expr(f"count_if({self._crowded})")
        )
        self._any_crowded = metrics["crowded"] > 0

    def _around(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Join each probe to the targets in the blocks within range (at most eight), as the struct ``other``."""
        for axis, name in zip(AXES, _BLOCK_COLUMNS):
            low, high = (
                f"floor(({axis} {sign} {self._reach}D) / {self._block}D)"
                for sign in "-+"
            )
            probes = probes.withColumn(name, expr(f"explode(sequence({low}, {high}))"))
        block_exprs = (
            f"floor({axis} / {self._block}D) AS {name}"
            for axis, name in zip(AXES, _BLOCK_COLUMNS)
        )
        keyed_targets = targets.selectExpr(
            *self._keys, *block_exprs, "struct(*) AS other"
        )
        join_keys = [*self._keys, *_BLOCK_COLUMNS]
        return (
            salted_join(probes, keyed_targets, join_keys)
            if self._any_crowded
            else probes.join(keyed_targets, join_keys)
        )

    def close_pairs(self, sparse_sites: DataFrame, targets: DataFrame) -> DataFrame:
        """Pair each of ``sparse_sites`` with every target (``other``) within the radius, including self-pairs.

        The cost is linear provided ``sparse_sites`` has only a few sites per clique: each target is
        then in range of a bounded number of them, however dense its own clique is.
        """
        chord_distance = chord_distance_sql(AXES, _OTHER_AXES)
        exact_check = (
            f"{distance_m('lon', 'lat', 'other.lon', 'other.lat')} <= {self._metres}D"
        )
        within_inner_radius = f"{chord_distance} <= {self._reach - 2 * MARGIN_M}D"
        return self._around(sparse_sites, targets).filter(
            f"{chord_distance} <= {self._reach}D AND ({within_inner_radius} OR {exact_check})"
        )

    def _missed_links(self, dense_sites: DataFrame) -> DataFrame:
        """Find edges between the ``group``s of dense cliques, using only a site's nearest neighbour per nearby clique."""
        block_exprs = [expr(f"floor({axis} / {self._block}D)") for axis in AXES]
        min_corners = dense_sites.groupBy(
            *self._keys, "clique", "group", *block_exprs
        ).agg(*(F.min(a).alias(a) for a in AXES))
        probes = self._around(
            dense_sites, min_corners.select(*self._keys, "clique", "group", *AXES)
        )
        probes = probes.filter(
            f"group < other.group AND {chord_distance_sql(AXES, _OTHER_AXES)} <= {2 * self._reach}D"
        )
        probes = probes.selectExpr(
            "struct(id, other.clique) AS id",
            "lon",
            "lat",
            "other.clique",
            "group",
            "other.group AS other_group",
        )
        return nearest(
            probes.distinct(), dense_sites, 1, self._metres, ["clique"]
        ).select("group", "other_group")

    def chained(self, sites: DataFrame) -> DataFrame:
        """Add each site's connected ``component``, where edges link the given sites within the radius.

        The first pass probes from one representative site per dense clique. That connects most of a
        dense area, and only the cliques still disconnected are searched in full.
        """
        pairs = self.close_pairs(
            sites.filter(f"NOT {self._crowded} OR id = clique"), sites
        )
        edges = pairs.selectExpr(
            "least(clique, other.clique) AS a", "greatest(clique, other.clique) AS b"
        )
        components = with_component(sites, "clique", edges.filter("a != b").distinct())
        if not self._any_crowded:
            return components
        grouped = checkpoint(components.withColumnRenamed("component", "group"))
        return with_component(
            grouped, "group", self._missed_links(grouped.filter(self._crowded))
        ).drop("group")
