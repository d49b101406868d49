"""Helpers for setting up input files and inspecting output files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq

DATASET_FOLDERS = {
    "places": "theme=places/type=place",
    "buildings": "theme=buildings/type=building",
    "boundaries": "theme=admins/type=administrative_boundary",
}


def create_release_layout(data_dir: str, source_root: Path) -> Path:
    for table, partition_path in DATASET_FOLDERS.items():
        dataset_dir = source_root / "release/2025-01-22.0" / partition_path
        dataset_dir.mkdir(parents=True)
        shutil.copy(f"{data_dir}/{table}.parquet", dataset_dir / "part-0.parquet")
        (dataset_dir / "checksums.txt").write_text("not data")
    return source_root


def names_in(directory: Path) -> list[str]:
    return sorted(
        path.name
        for path in directory.iterdir()
        if not path.name.startswith(("_", "."))
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file in a directory tree."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_compression_codecs(directory: Path | str) -> set[str]:
    footers = map(pq.read_metadata, Path(directory).rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
