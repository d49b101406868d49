"""Properties of the physical plans that matter at scale but don't show in small results."""

import math
import re

import pytest

from terracut.functions.boxes import in_region
from terracut.model import BUILDINGS, DEFAULT_RELEASE
from terracut.plans.named import discover_queries
from terracut.sources.release import read_release
from terracut.sources.tables import read_table
from tests.support.compare import get_executed_plan, to_tuples
from tests.support.files import create_release_layout


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_executed_plan(discover_queries()[name](spark, awkward_dir))


def test_extract_pushes_down_filters_and_avoids_shuffle(spark, awkward_dir, tmp_path):
    plan = get_executed_plan(
        in_region(
            read_release(
                spark,
                create_release_layout(awkward_dir, tmp_path),
                DEFAULT_RELEASE,
                BUILDINGS,
            )
        )
    )
    pushed_filters = set(re.findall(r"\w+Than\(bbox[^)]*\)", plan))
    assert pushed_filters == {
        "LessThan(bbox.xmin,-52.6)",
        "GreaterThan(bbox.xmax,-141.0)",
        "LessThan(bbox.ymin,83.1)",
        "GreaterThan(bbox.ymax,41.7)",
    }
    assert "Exchange" not in plan


def test_preview_applies_limit_before_udf(plan):
    preview_plan = plan("preview_buildings")
    assert preview_plan.index("ArrowEvalPython") < preview_plan.index(
        "TakeOrderedAndProject"
    )
    assert "rangepartitioning" not in preview_plan


@pytest.mark.parametrize(
    "name", ["check_footprints", "measure_footprints", "boundary_length_by_level"]
)
def test_geometry_is_decoded_once(plan, name):
    assert plan(name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "locate_places",
        "match_legacy_buildings",
        "nearest_pharmacy",
        "overlapping_footprints",
        "places_around_buildings",
    ],
)
def test_spatial_joins_are_equi_joins(plan, name):
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plan(name))
