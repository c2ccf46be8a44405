"""Versioned outputs that are replaced atomically, without deleting any data.

Each write goes to a new ``output_version=<n>`` folder and is committed by creating a marker file. Readers
therefore never see partial output, and a failed job leaves the previous version intact.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from formbook.sources.folders import Folder

COMMIT_MARKER_FOLDER = "_complete"
_VERSION_PREFIX = "output_version="
_FULL_OUTPUT_LABEL = "whole"


class Version(NamedTuple):
    number: int
    label: str

    @classmethod
    def from_marker(cls, marker: str) -> "Version":
        number, label = marker.split(".", 1)
        return cls(int(number), label)

    @property
    def marker(self) -> str:
        return f"{self.number}.{self.label}"

    @property
    def folder(self) -> str:
        return f"{_VERSION_PREFIX}{self.number}"


def list_committed_versions(spark: SparkSession, path: str) -> list[Version]:
    """List the committed versions of an output, oldest first."""
    return sorted(
        map(
            Version.from_marker, Folder(spark, f"{path}/{COMMIT_MARKER_FOLDER}").names()
        )
    )


def write_version(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    label: str = _FULL_OUTPUT_LABEL,
) -> Version:
    """Call ``write_fn`` to create a new version folder, then commit it as the current version."""
    version = Version(max(_list_started_versions(spark, path), default=0) + 1, label)
    write_fn(f"{path}/{version.folder}")
    Folder(spark, f"{path}/{COMMIT_MARKER_FOLDER}").write_text(version.marker)
    return version


def get_current_folder(spark: SparkSession, path: str) -> str:
    """Return the current version's folder, or ``path`` itself for unversioned data written by other tools."""
    if versions := list_committed_versions(spark, path):
        if versions[-1].label != _FULL_OUTPUT_LABEL:
            raise ValueError(f"{path} is kept up by upserts; read it as a KeyedTable")
        return f"{path}/{versions[-1].folder}"
    if _list_started_versions(spark, path):
        raise FileNotFoundError(f"no write to {path} has finished")
    return path


def _list_started_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name.removeprefix(_VERSION_PREFIX))
        for name in Folder(spark, path).names(f"{_VERSION_PREFIX}[0-9]*")
    ]
