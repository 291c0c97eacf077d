"""Versioned outputs, stored as numbered folders where each version supersedes the previous one.

Versions are immutable: a failed run leaves the last committed version in place, and a job can read
the version it is about to replace. Removing old versions is left to the owner's retention policy.
"""

from __future__ import annotations

import posixpath
import re
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from reelwise import files

_VERSION_NAME = re.compile(r"version=([0-9]+)")


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """List the committed version numbers under ``path``, oldest first."""
    matches = map(_VERSION_NAME.fullmatch, files.list_names(spark, path))
    return sorted(int(match[1]) for match in matches if match)


def version_path(path: str, version: int) -> str:
    """Return the folder of the given version."""
    return posixpath.join(path, f"version={version}")


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest version."""
    versions = list_versions(spark, path)
    if not versions:
        raise files.MissingTableError(f"nothing has been written to {path} yet")
    return version_path(path, versions[-1])


def stage_new_version(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Provide a staging folder that is committed as the next version if the block succeeds."""
    next_version = max(list_versions(spark, path), default=0) + 1
    return files.staged_folder(spark, version_path(path, next_version))
