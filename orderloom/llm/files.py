"""Files that tasks write and read by themselves, on any store that Arrow reaches (HDFS, S3...)."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow.fs


def write(path: str, content: bytes | bytearray) -> None:
    """Write a file so that it appears whole or not at all."""
    system, inner = _resolve(path)
    folder = posixpath.dirname(inner)
    hidden = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
    system.create_dir(folder)
    with system.open_output_stream(hidden, compression=None) as stream:
        stream.write(content)
    system.move(hidden, inner)


def write_content_addressed(
    folder: str, suffix: str, content: bytes | bytearray
) -> str:
    """Write a file that is named by its digest, so a repeated task writes the same file again."""
    name = hashlib.sha256(content).hexdigest()[:32] + suffix
    write(posixpath.join(folder, name), content)
    return name


def read(path: str) -> bytes:
    """A whole file."""
    system, inner = _resolve(path)
    with system.open_input_file(inner) as file:
        return file.read()


def read_ranges(folder: str, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes of each (file name, offset, length). Neighbours in one file share its opening."""
    system, inner = _resolve(folder)
    for name, own in groupby(ranges, key=lambda one: one[0]):
        with system.open_input_file(posixpath.join(inner, name)) as file:
            yield from (file.read_at(length, offset) for _, offset, length in own)


def _resolve(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Hadoop's way of writing a path, in Arrow's terms."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
