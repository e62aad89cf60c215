"""Copy-on-write table versions, stored as numbered folders under the table root.

Files are never rewritten in place, so failures leave data intact and running queries are unaffected.
Commit markers identify valid versions, so a table missing from the catalog can be registered again.
Manifests list each version's replaced files, so files written late to an old location are not lost.
"""

import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom import folders

# Scans of the table root skip subfolders that start with an underscore.
_VERSIONS_FOLDER = "_versions"
_COMMIT_MARKER = "_committed"
_REPLACED_MANIFEST = "_replaced/files"


def get_table_root(location: str) -> str:
    """Return a table's root path, given its current location."""
    return location.rsplit(f"/{_VERSIONS_FOLDER}/", 1)[0]


def list_all(spark: SparkSession, root: str) -> list[str]:
    """List all version paths, including uncommitted ones, oldest first."""
    parent = _versions_folder(spark, root)
    return [folders.join(parent, name) for name in folders.names(spark, parent)]


def next_version_path(spark: SparkSession, root: str) -> str:
    """Return a unique path that sorts after all existing versions."""
    numbers = (
        int(posixpath.basename(path).partition("-")[0])
        for path in list_all(spark, root)
    )
    name = f"{max(numbers, default=0) + 1:010d}-{uuid.uuid4().hex}"
    return folders.join(_versions_folder(spark, root), name)


def commit(spark: SparkSession, version_path: str) -> None:
    """Create the commit marker recording that the table has switched to this version."""
    folders.create(spark, folders.join(version_path, _COMMIT_MARKER))


def list_committed(spark: SparkSession, root: str) -> list[str]:
    """List committed version paths, oldest first."""
    return [
        v
        for v in list_all(spark, root)
        if folders.exists(spark, folders.join(v, _COMMIT_MARKER))
    ]


def replaced_manifest_path(version_path: str) -> str:
    """Return the location of the Parquet manifest listing each replaced file's ``path``."""
    return folders.join(version_path, _REPLACED_MANIFEST)


def list_data_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
    return spark.read.load(list(paths), "binaryFile", **options).drop("content")


def list_unreplaced_files(spark: SparkSession, root: str) -> DataFrame:
    """List files from a rewritten table's full history that no committed version has replaced."""
    version_paths = list_committed(spark, root)
    manifests = [replaced_manifest_path(version_path) for version_path in version_paths]
    if not manifests or not all(folders.exists(spark, path) for path in manifests):
        return list_data_files(spark, [])
    # List the root separately so that a streaming sink's uncommitted files are excluded.
    all_files_df = list_data_files(spark, [root]).union(
        list_data_files(spark, version_paths)
    )
    return all_files_df.join(
        spark.read.schema("path string").parquet(*manifests), "path", "left_anti"
    )


def _versions_folder(spark: SparkSession, root: str) -> str:
    return folders.qualify_path(spark, folders.join(root, _VERSIONS_FOLDER))
