"""Tests for region filter boundary cases and job configuration values."""

import pytest

from terracut.functions.boxes import in_region, region_relation
from terracut.model import (
    DEFAULT_DATASETS,
    DEFAULT_REGION,
    Dataset,
    Region,
    resolve_datasets,
)
from terracut.session import create_local_dataframe
from tests.support.awkward_data import NAN, BBOX_FIELDS
from tests.support.compare import to_tuples

RELATIONS = {
    (-75.7, 45.4, -75.7, 45.4): "inside",
    (-141, 41.7, -52.6, 83.1): "inside",
    (-142, 60, -140, 61): "straddling",
    (-170, 30, -40, 89): "straddling",
    (-142, 60, -141, 61): "touching",
    (-52.6, 50, -52.6, 50): "touching",
    (-100, 41.7, -100, 41.7): "touching",
    (-100, 83.1, -100, 83.1): "touching",
    (2, 48, 2, 48): "outside",
    (-100, 50, NAN, 51): "no_box",
    (-100, 50, -99, None): "no_box",
    None: "no_box",
}
ACROSS_ANTIMERIDIAN = {
    (175, 0, 176, 1): "inside",
    (-176, 0, -175, 1): "inside",
    (169, 0, 171, 1): "straddling",
    (-170, 0, 0, 1): "touching",
    (0, 0, 1, 1): "outside",
    (175, 20, 176, 21): "outside",
}


@pytest.mark.parametrize("precision", ["float", "double"])
@pytest.mark.parametrize(
    "region, relations",
    [(DEFAULT_REGION, RELATIONS), (Region(170, -10, -170, 10), ACROSS_ANTIMERIDIAN)],
)
def test_region_filter_keeps_only_overlapping_bboxes(
    spark, tmp_path, precision, region, relations
):
    rows = [
        (bbox and dict(zip(BBOX_FIELDS, bbox)), relation)
        for bbox, relation in relations.items()
    ]
    schema = f"bbox struct<{', '.join(f'{field}: {precision}' for field in BBOX_FIELDS)}>, expected string"
    create_local_dataframe(spark, rows, schema).write.parquet(str(tmp_path / "boxes"))
    df = spark.read.parquet(str(tmp_path / "boxes"))

    assert to_tuples(df.select(region_relation(df, region))) == to_tuples(
        df.select("expected")
    )
    actual = sorted(row.expected for row in in_region(df, region).collect())
    assert actual == sorted(
        relation
        for relation in relations.values()
        if relation in ("inside", "straddling")
    )


def test_rejects_unknown_bbox_schema(spark):
    with pytest.raises(ValueError, match="no known convention"):
        in_region(create_local_dataframe(spark, [], "bbox struct<left: float>"))


@pytest.mark.parametrize("text", ["1,2,3", "0,5,1,4", "0,0,nan,1", "a,b,c,d"])
def test_rejects_invalid_regions(text):
    with pytest.raises(ValueError):
        Region.parse(text)


def test_resolves_default_and_explicit_datasets():
    assert resolve_datasets(None) == list(DEFAULT_DATASETS)
    assert resolve_datasets(["base:land_use"]) == [Dataset("base", "land_use")]


@pytest.mark.parametrize(
    "datasets",
    [[], ["a_b:c", "a:b_c"], ["a:b", "A:B"], ["places"], ["../up:x"], ["a:"]],
)
def test_rejects_invalid_dataset_lists(datasets):
    with pytest.raises(ValueError):
        resolve_datasets(datasets)
