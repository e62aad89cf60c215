"""A two-level index from URLs to the locations of their WARC records.

Lines of ``key page_id file offset length`` are sorted by reversed-host key and stored in gzip blocks.
Each index file has a sparse block index as a sidecar, with one line per block. A lookup
binary-searches the files' key ranges, then a block index, and reads only the blocks that can match.
"""

import gzip
import posixpath
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from orderloom.llm import files

CAPTURE_COLUMNS = ["url_key", "page_id", "file", "offset", "length"]

_BLOCKS_PER_FILE = 1024
_LINES_PER_BATCH = 8192
_PARTS_SCHEMA = "name string, first_key string, last_key string"

# Scheme, user, host, port, path and query.
_URL_PATTERN = r"^([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)\??([^#]*)"
_DEFAULT_PORTS = ["http:80", "https:443", "http:", "https:"]


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL to a SURT-style key that sorts by domain: ``com,example)/a?x=1&y=2``.

    Ignores case, scheme, user, a leading ``www``, the default port, query parameter order and the
    fragment. A non-URL value is used as its own key, and null or empty becomes ``-``.
    """
    url = regexp_replace(lower(trim(make_valid_utf8(url))), r"[\x00-\x20\x7F]", "%20")
    scheme, host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, n) for n in range(1, 6)
    )
    host_labels = split(regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat_ws(
        "",
        array_join(reverse(host_labels), ","),
        when(~concat(scheme, port).isin(_DEFAULT_PORTS), port),
        lit(")"),
        coalesce(nullif(path, lit("")), lit("/")),
        nullif(concat(lit("?"), sorted_query), lit("?")),
    )
    return when(scheme != "", key).when(url != "", url).otherwise("-")


def write_index(captures: DataFrame, folder: str, lines_per_block: int) -> None:
    """Write an index of ``CAPTURE_COLUMNS``.

    Range-partitions on the whole line, so a hot host or URL is spread across tasks.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        blocks = (
            (
                _key(block[0]),
                _key(block[-1]),
                gzip.compress(_encode_lines(block), 6, mtime=0),
            )
            for block in batched(lines, lines_per_block)
        )
        for part in batched(blocks, _BLOCKS_PER_FILE):
            name = files.write_content_addressed(
                folder, ".cdx.gz", b"".join(data for *_, data in part)
            )
            block_index, offset = [], 0
            for first_key, last_key, data in part:
                block_index.append(f"{first_key} {last_key} {offset} {len(data)}")
                offset += len(data)
            files.write(_block_index_path(folder, name), _encode_lines(block_index))
            yield pa.record_batch(
                {"name": [name], "first_key": [part[0][0]], "last_key": [last_key]}
            )

    fields = [coalesce(col(name).cast("string"), lit("-")) for name in CAPTURE_COLUMNS]
    lines = captures.select(concat_ws(" ", *fields).alias("line"))
    parts = (
        lines.repartitionByRange("line")
        .sortWithinPartitions("line")
        .mapInArrow(write_partition, _PARTS_SCHEMA)
    )
    parts.write.parquet(posixpath.join(folder, "parts"))


def lookup_captures(keys: DataFrame, folder: str) -> DataFrame:
    """Return ``CAPTURE_COLUMNS`` for every capture of each distinct ``url_key``."""
    # Small enough to collect: one row per index file, each with up to 1,024 blocks from one sort task.
    parts = (
        keys.sparkSession.read.schema(_PARTS_SCHEMA)
        .parquet(posixpath.join(folder, "parts"))
        .collect()
    )
    parts.sort(key=lambda part: (part.first_key, part.last_key))
    names, first_keys, last_keys = (
        [part[field] for part in parts] for field in range(3)
    )

    @arrow_udf("array<string>")
    def find_index_files(url_keys: pa.Array) -> pa.Array:
        matches = [
            names[_find_covering_ranges(first_keys, last_keys, key)]
            for key in url_keys.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string()))

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for name, file_requests in groupby(requests, key=lambda request: request[0]):
            lines = matching_lines(folder, name, (key for _, key in file_requests))
            yield from (
                pa.record_batch({"line": chunk})
                for chunk in batched(lines, _LINES_PER_BATCH)
            )

    fields = split("line", " ")
    return (
        keys.select("url_key")
        .distinct()
        .select(explode(find_index_files("url_key")).alias("name"), "url_key")
        .repartition("name")
        .sortWithinPartitions("name", "url_key")
        .mapInArrow(lookup_partition, "line string")
        .select(
            fields[0],
            fields[1].try_cast("long"),
            fields[2],
            fields[3].cast("long"),
            fields[4].cast("long"),
        )
        .toDF(*CAPTURE_COLUMNS)
    )


def matching_lines(folder: str, name: str, keys: Iterable[str]) -> Iterator[str]:
    """Yield one index file's lines that match ``keys``. With sorted keys, no block is read twice."""
    entries = [
        line.split(" ")
        for line in _decode_lines(files.read(_block_index_path(folder, name)))
    ]
    first_keys = [entry[0] for entry in entries]
    last_keys = [entry[1] for entry in entries]
    byte_ranges = [(name, int(offset), int(length)) for *_, offset, length in entries]
    cached_range, lines = None, []
    for key in keys:
        for byte_range in byte_ranges[
            _find_covering_ranges(first_keys, last_keys, key)
        ]:
            if byte_range != cached_range:
                (block,) = files.read_ranges(folder, [byte_range])
                cached_range = byte_range
                lines = _decode_lines(zlib.decompress(block, wbits=31))
            # Keys contain no character at or below a space, and "!" sorts right after a space.
            yield from lines[
                bisect_left(lines, key + " ") : bisect_left(lines, key + "!")
            ]


def _find_covering_ranges(
    first_keys: Sequence[str], last_keys: Sequence[str], key: str
) -> slice:
    """Return the slice of sorted key ranges that contain ``key``. A hot key can span several."""
    return slice(bisect_left(last_keys, key), bisect_right(first_keys, key))


def _block_index_path(folder: str, name: str) -> str:
    return posixpath.join(folder, name.removesuffix(".cdx.gz") + ".idx")


def _key(line: str) -> str:
    return line.partition(" ")[0]


def _encode_lines(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _decode_lines(data: bytes) -> list[str]:
    return data.decode().split("\n")[:-1]
