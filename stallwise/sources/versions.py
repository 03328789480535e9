"""Atomic publishing of versioned datasets, so that readers see either all of a run's output or none of it.

Each dataset in a folder is a subfolder that holds its versions. A run writes all its output under the same version,
and commits by creating a single empty marker file named after that version.
"""

import uuid

from pyspark.sql import SparkSession

from stallwise.sources.files import HadoopFileSystem

_VERSION_MARKERS_DIR = "_versions"


class VersionSnapshot:
    """A point-in-time view of the dataset versions published in a folder, taken at construction."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark)
        self._folder = self._files.qualified(folder)
        self._published = set(
            self._files.names(f"{self._folder}/{_VERSION_MARKERS_DIR}")
        )

    def current(self, name: str) -> str | None:
        """Return the path of a dataset's latest published version, or None if there is none."""
        return max(self._paths(name), default=None)

    def superseded(self) -> list[str]:
        """Return the paths of all older versions, for a retention job to delete once their readers have finished."""
        return [
            path
            for name in self._files.names(self._folder)
            if name != _VERSION_MARKERS_DIR
            for path in self._paths(name)[:-1]
        ]

    def _paths(self, name: str) -> list[str]:
        versions = (
            self._files.names(f"{self._folder}/{name}") if self._published else []
        )
        return [
            f"{self._folder}/{name}/{version}"
            for version in versions
            if version in self._published
        ]


class Release:
    """Context manager that publishes new dataset versions atomically on success and discards them on failure."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._paths = []
        self._version = f"{len(self._files.names(f'{folder}/{_VERSION_MARKERS_DIR}')):06d}_{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        """Return an unused, fully qualified output path for the dataset `name`."""
        path = self._files.claim(f"{self._folder}/{name}/{self._version}")
        self._paths.append(path)
        return path

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type is None:
            self._files.write(f"{self._folder}/{_VERSION_MARKERS_DIR}/{self._version}")
        else:
            for path in self._paths:
                self._files.discard(path)
