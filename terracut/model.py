"""Configuration values shared by all jobs: region, datasets and release."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime, timezone


@dataclass(frozen=True)
class Region:
    """A WGS-84 bounding box in degrees. It crosses the antimeridian if ``min_lon > max_lon``."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def __post_init__(self) -> None:
        if not all(math.isfinite(bound) for bound in self.bounds):
            raise ValueError(f"the bounds of a region must be finite: {self}")
        if self.min_lat > self.max_lat:
            raise ValueError(f"the latitudes of the region are swapped: {self}")

    @classmethod
    def parse(cls, text: str) -> Region:
        """Parse a ``west,south,east,north`` string."""
        bounds = text.split(",")
        if len(bounds) != 4:
            raise ValueError(f"expected west,south,east,north but got {text!r}")
        return cls(*map(float, bounds))

    @property
    def bounds(self) -> tuple[float, ...]:
        """The bounds as ``(west, south, east, north)``."""
        return tuple(map(float, astuple(self)))

    @property
    def crosses_antimeridian(self) -> bool:
        return self.min_lon > self.max_lon


@dataclass(frozen=True)
class Dataset:
    """A feature type in a release, such as the type ``place`` of the theme ``places``."""

    theme: str
    type: str

    def __post_init__(self) -> None:
        for part in (self.theme, self.type):
            if not re.fullmatch(r"\w+", part, re.ASCII):
                raise ValueError(
                    f"a theme or type has only letters, digits and '_': {part!r}"
                )

    @classmethod
    def parse(cls, text: str) -> Dataset:
        """Parse a ``theme:type`` string."""
        theme, separator, feature_type = text.partition(":")
        if not separator:
            raise ValueError(f"expected theme:type but got {text!r}")
        return cls(theme, feature_type)

    @property
    def name(self) -> str:
        """The name of the dataset's table."""
        return f"{self.theme}_{self.type}"

    @property
    def file_name(self) -> str:
        """The file name of the dataset's Parquet extract."""
        return f"{self.name}.parquet"


PLACES = Dataset("places", "place")
BUILDINGS = Dataset("buildings", "building")
BOUNDARIES = Dataset("admins", "administrative_boundary")

# Default job configuration.
DEFAULT_RELEASE = "2025-01-22.0"
PRIOR_RELEASE = "2024-12-11.0"
DEFAULT_REGION = Region(-141.0, 41.7, -52.6, 83.1)
DEFAULT_DATASETS = (PLACES, BUILDINGS, BOUNDARIES)

DatasetSelection = Iterable[Dataset | str] | None


def release_time(release: str) -> datetime:
    """Return midnight UTC on the date in the release name."""
    return datetime.fromisoformat(release.partition(".")[0]).replace(
        tzinfo=timezone.utc
    )


def resolve_datasets(datasets: DatasetSelection) -> list[Dataset]:
    """Parse and validate ``Dataset`` objects or ``theme:type`` strings. ``None`` selects the defaults."""
    if datasets is None:
        return list(DEFAULT_DATASETS)
    resolved = [
        Dataset.parse(item) if isinstance(item, str) else item for item in datasets
    ]
    if not resolved:
        raise ValueError("the dataset list is empty")
    # Catalogs are case-insensitive, so names that differ only in case would share a table.
    name_counts = Counter(dataset.name.lower() for dataset in resolved)
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"datasets collide in their output names: {', '.join(duplicates)}"
        )
    return resolved


class DatasetError(RuntimeError):
    """Raised when a step fails for a dataset. Work completed before the failure is not rolled back."""

    def __init__(self, step: str, dataset: str, reason: str = ""):
        super().__init__(f"could not {step} {dataset}{reason and ': '}{reason}")
        self.step = step
        self.dataset = dataset


@contextmanager
def naming_failures(step: str, dataset: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a ``DatasetError``, chaining the original as its cause."""
    try:
        yield
    except Exception as error:
        raise DatasetError(step, dataset) from error
