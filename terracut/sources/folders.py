"""Path utilities for any file system that Spark supports. Reads metadata and small text files, never table data."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing
from datetime import datetime, timezone
from os import PathLike
from typing import ClassVar
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

Location = str | PathLike


def join(base: Location, *parts: str) -> str:
    """Join path segments with single slashes, ignoring their leading and trailing slashes."""
    return "/".join(
        [str(base).rstrip("/"), *filter(None, (part.strip("/") for part in parts))]
    )


def child(folder: Location, name: str) -> str:
    """Return ``<folder>/<name>``, rejecting names that would not resolve to a direct child of the folder."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"not a plain output name: {name!r}")
    return join(folder, name)


def unique_name(label: str) -> str:
    """Generate a folder or table name that sorts by creation time and is unique across runs."""
    return f"{label}_{datetime.now(timezone.utc):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:12]}"


def _resolve_hadoop_path(spark: SparkSession, location: Location):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def to_qualified_uri(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified URI of a location, so that equivalent paths compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def any_within(spark: SparkSession, uris: Iterable[str], folder: Location) -> bool:
    """Return whether any of the URIs, as reported by Spark, is the folder or a path under it."""
    root = urlsplit(to_qualified_uri(spark, folder), allow_fragments=False)
    parsed_uris = (urlsplit(uri) for uri in uris)
    return any(
        uri.netloc == root.netloc
        and f"{unquote(uri.path)}/".startswith(f"{root.path}/")
        for uri in parsed_uris
    )


def exists(spark: SparkSession, location: Location) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: Location) -> list[str]:
    """List the folder's direct children in code-point order, excluding those that Spark treats as hidden."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, location: Location) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: Location) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, location: Location, target: Location) -> None:
    """Move a file or folder to a target that must not already exist."""
    (file_system, src), (_, dst) = _resolve_hadoop_path(
        spark, location
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"could not rename {location} to {target}")


class OwnedPath:
    """A uniquely named file or folder created by this run. The library never deletes any other kind of path."""

    _made: ClassVar[dict[str, OwnedPath]] = {}

    def __init__(self, spark: SparkSession, parent: Location, label: str):
        self._spark = spark
        self.name = unique_name(label)
        self._settle(join(parent, self.name))

    def _settle(self, location: str) -> None:
        self.location = location
        self._file_system, self._path = _resolve_hadoop_path(self._spark, location)
        self._made[location] = self

    def write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, location: str) -> None:
        rename(self._spark, self.location, location)
        del self._made[self.location]
        self._settle(location)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        del self._made[self.location]

    @classmethod
    def remove_if_own(cls, location: str) -> bool:
        """Delete a path if this run created it, and return whether it was deleted."""
        if owned_path := cls._made.get(location):
            owned_path.remove()
        return owned_path is not None
