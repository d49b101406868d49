"""Tests for export output: GeoJSON, tiling, clustering, and line clipping and simplification."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from terracut.functions.boxes import in_region
from terracut.model import Region
from terracut.plans.exports.geojson import export_geojson
from terracut.plans.exports.layout import cluster_table, read_tiles, write_tiles
from terracut.plans.exports.lines import clip_lines, simplify_lines
from terracut.sources.tables import read_table
from tests.support import brute_force
from tests.support.awkward_data import feature, write_tables
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.files import get_compression_codecs, names_in
from tests.support.geometry import bounding_box, parse, wkb


def flatten_coordinates(coordinates):
    if coordinates and not isinstance(coordinates[0], list):
        return [tuple(coordinates[:2])]
    return [
        position for member in coordinates for position in flatten_coordinates(member)
    ]


def test_geojson_export_matches_source_features(spark, data_dir):
    buildings = list(
        filter(brute_force.in_region, brute_force.rows(data_dir, "buildings"))
    )
    buildings_by_id = {building["id"]: building for building in buildings}
    rows = export_geojson(spark, data_dir).collect()

    assert Counter(row.id for row in rows) == Counter(
        building["id"] for building in buildings
    )
    for row in rows:
        source = buildings_by_id[row.id]
        exported = json.loads(row.feature)
        height = source["height"] if math.isfinite(source["height"] or 0) else None
        properties = {
            "height": height,
            "num_floors": source["num_floors"],
            "class": source["class"],
        }
        assert (exported["type"], exported["id"], exported["properties"]) == (
            "Feature",
            row.id,
            properties,
        )
        assert {name: row[name] for name in properties} == properties

        shape = parse(source["geometry"])
        geometry = exported["geometry"] or {"type": None, "coordinates": []}
        assert flatten_coordinates(geometry["coordinates"]) == (
            shape.positions if shape else []
        )
        assert (row.geometry_type, row.position_count) == (
            geometry["type"],
            len(flatten_coordinates(geometry["coordinates"])),
        )


def test_tile_overwrite_removes_stale_tiles_and_is_readable_by_index(
    spark, awkward_dir, tmp_path
):
    buildings_df = in_region(read_table(spark, awkward_dir, "buildings"))
    write_tiles(buildings_df, tmp_path, zoom=8)
    tile_index = write_tiles(buildings_df, tmp_path).collect()

    partition_dirs = {
        path.relative_to(tmp_path / "tiles").as_posix()
        for path in tmp_path.glob("tiles/*/*")
    }
    assert partition_dirs == {
        f"tile_x={tile.tile_x}/tile_y={tile.tile_y}" for tile in tile_index
    }
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    region = Region(-80, 46, -79, 47)
    assert_same_rows(
        read_tiles(spark, tmp_path, region), to_tuples(in_region(buildings_df, region))
    )


def assert_clustered(spark, data_dir):
    buildings = brute_force.rows(data_dir, "buildings")
    assignments = to_tuples(cluster_table(spark, data_dir))
    rows_per_file = Counter(file_id for _, file_id in assignments)
    assert Counter(building_id for building_id, _ in assignments) == Counter(
        building["id"] for building in buildings
    )
    assert (
        sorted(rows_per_file) == list(range(16))
        and max(rows_per_file.values()) <= len(buildings) / 8
    )

    centres_by_id = {row["id"]: brute_force.centre(row) for row in buildings}
    centres_by_file = defaultdict(list)
    for building_id, file_id in assignments:
        if centres_by_id[building_id]:
            centres_by_file[file_id].append(centres_by_id[building_id])
    all_centres = np.concatenate(list(centres_by_file.values()))
    assert sum(
        len(brute_force.indices_in_bbox(all_centres, bounding_box(centres)))
        for centres in centres_by_file.values()
    ) <= 5 * len(all_centres)


def test_clustered_files_are_balanced_with_low_overlap(spark, sample_dir):
    assert_clustered(spark, sample_dir)


def test_clustering_splits_duplicates_across_files(spark, tmp_path):
    scattered_points = [
        feature(str(n), wkb("POINT", (n * 37 % 360 - 180, n * 53 % 170 - 85)))
        for n in range(1000)
    ]
    assert_clustered(
        spark,
        write_tables(
            tmp_path, buildings=scattered_points + scattered_points[400:401] * 500
        ),
    )


def test_clipping_is_idempotent(spark, awkward_dir):
    boundaries_df = read_table(spark, awkward_dir, "boundaries")
    clipped_df = clip_lines(boundaries_df).select(boundaries_df.columns)
    assert_same_rows(
        clip_lines(clipped_df).select(boundaries_df.columns), to_tuples(clipped_df)
    )


def test_simplification_preserves_endpoints_and_recomputes_bbox(spark, awkward_dir):
    sources = {
        row["id"]: row
        for row in brute_force.read_unique_rows(awkward_dir, "boundaries")
    }
    for row in simplify_lines(read_table(spark, awkward_dir, "boundaries")).collect():
        before, after = parse(sources[row.id]["geometry"]), parse(row.geometry)
        assert [line[:1] + line[-1:] for line in after.lines] == [
            line[:1] + line[-1:] for line in before.lines
        ]
        assert (tuple(row.bbox), row.admin_level) == (
            after.box,
            sources[row.id]["admin_level"],
        )
