"""End-to-end CLI tests, from reading a release to storing the result."""

import pytest

from terracut.cli import main
from terracut.sources.folders import unique_name
from tests.support.files import create_release_layout, names_in


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def test_runs_pipeline_stages_individually(run, awkward_dir, tmp_path):
    source = create_release_layout(awkward_dir, tmp_path)
    database = unique_name("test")
    dataset_arg = "--dataset=places:place"
    region_arg = "--region=-80,46,-79,47"

    assert "cnt" in run("count", source, dataset_arg, region_arg)
    assert (
        run("extract", source, tmp_path / "staging", dataset_arg, region_arg)
        == f"{tmp_path}/staging/places_place.parquet\n"
    )
    assert (
        run("publish", tmp_path / "staging", tmp_path)
        == f"{tmp_path}/raw/places_place.parquet\n"
    )
    assert "created" in run("crawl", tmp_path / "raw", database)
    assert "places_place" in run(
        "load", tmp_path / "raw", tmp_path / "warehouse", database, dataset_arg
    )
    assert "POINT (-79.5 46.5)" in run(
        "saved", "preview-places", database, "--warehouse", tmp_path / "warehouse"
    )
    table_args = (tmp_path / "warehouse", database, "places_place")
    assert "file_bytes" in run("maintain", *table_args, "--keep-versions", 1)
    run("roll-back", *table_args, "2020-01-01T00:00Z", status=1)


def test_failure_logs_dataset_name_and_sets_exit_status(run, tmp_path, caplog):
    run("extract", tmp_path, tmp_path / "out", status=1)
    assert "could not extract places_place" in caplog.text


def test_invalid_arguments_print_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["extract", "in", "out", "--dataset", "places"])
    assert "expected theme:type" in capsys.readouterr().err
