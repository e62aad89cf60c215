"""Folder operations on any file system that Spark is configured for (HDFS, S3, local, etc.)."""

import posixpath
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *parts: object) -> str:
    """Join path components onto a folder path."""
    return posixpath.join(folder, *map(str, parts))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so the catalog doesn't resolve it against the warehouse directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in epoch seconds."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def set_modification_time(spark: SparkSession, path: str, seconds: int) -> None:
    """Set a file's modification time in epoch seconds. Not every file system supports this."""
    fs, hadoop_path = _resolve(spark, path)
    fs.setTimes(hadoop_path, seconds * 1000, -1)
    if get_modification_time(spark, path) != seconds:
        raise OSError(f"the store of {path} doesn't let modification times be set")


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or [] if it doesn't exist.

    Entries that Spark treats as hidden, such as marker and checksum files, are excluded.
    """
    return sorted(_iter_visible_names(spark, folder))


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count a folder's entries, including hidden ones, without fetching names from the JVM."""
    fs, hadoop_path = _resolve(spark, folder)
    return len(fs.listStatus(hadoop_path))


def first_entry_name(spark: SparkSession, folder: str) -> str | None:
    """Return the first visible entry name found, or None, without listing the whole folder."""
    return next(_iter_visible_names(spark, folder), None)


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file. Use only for the library's own metadata files."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def get_or_create_marker(spark: SparkSession, marker_folder: str, default: str) -> str:
    """Return the value stored as the name of a folder's only entry, storing ``default`` if unset."""
    if not names(spark, marker_folder):
        create(spark, join(marker_folder, default))
    return names(spark, marker_folder)[0]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _hadoop_path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move a completed write's files to another folder, preserving ``column=value`` partitions."""
    for name in names(spark, source):
        if "=" in name:
            create(spark, join(target, name))
            move_files(spark, join(source, name), join(target, name))
        else:
            move(spark, join(source, name), join(target, name))


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only for folders the caller created in the same run."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
