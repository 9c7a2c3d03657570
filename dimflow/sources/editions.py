"""Versioned output directories for exports and text reports.

Each run writes the next numbered version under the location. The current version is the highest one
with a Spark `_SUCCESS` marker, so a new version supersedes the old one only once it is complete, and
a failed run leaves the old one in place. Superseded versions are then deleted if this run created
them; the library never deletes output from an earlier run.
"""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from dimflow import files

_VERSION_PATTERN = re.compile(r"edition-([0-9]+)")


def _list_versions(spark: SparkSession, location: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, files.list_names(spark, location))
    return sorted(int(match[1]) for match in matches if match)


def _version_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/edition-{version:06d}"


def publish_version(
    spark: SparkSession, location: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next version using `write_fn` and return its path."""
    previous_versions = _list_versions(spark, location)
    path = _version_path(location, max(previous_versions, default=0) + 1)
    files.write_folder(spark, path, write_fn)
    files.remove_created_folders(
        spark, [_version_path(location, version) for version in previous_versions]
    )
    return path


def get_latest_version_path(spark: SparkSession, location: str) -> str:
    for version in reversed(_list_versions(spark, location)):
        if files.exists(spark, f"{_version_path(location, version)}/_SUCCESS"):
            return _version_path(location, version)
    raise FileNotFoundError(f"Nothing has been published at {location}")
