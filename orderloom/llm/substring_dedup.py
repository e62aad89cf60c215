"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes only need sorting by their first ``window`` bytes: ties are exactly the duplicate windows.
The first radix digit is the window's anchor, and that pass is implemented as a Spark shuffle.
Consecutive windows with the same anchor are shuffled as one slice of text, an anchor run. Runs
whose anchor occurs only once are filtered out before any text is shuffled. The remaining passes
run within each partition.

Skewed anchors are split into shards. Each shard marks its local duplicates and emits one
representative per distinct window; the representatives are sorted again with longer anchors.
Hashes are only used to partition windows; equality is checked by comparing their bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from orderloom.llm import windows
from orderloom.llm.batches import (
    byte_slices,
    group_boundaries,
    concat_ranges,
    flatten_bytes,
    slices_by_bytes,
    slices_by_size,
    align_batches_to_groups,
)
from orderloom.llm.buckets import in_shared_buckets, assign_shard
from orderloom.llm.columns import (
    slices_between_spans,
    pack_columns,
    concat_bytes,
    content_hash,
    let,
    merge_spans,
    text_bytes,
    unpack_columns,
)
from orderloom.scratch import materialize, temporary_folder

# A passage is all or part of a text, starting at byte offset ``origin``. ``start`` is relative to it.
_LOCATED_SCHEMA = (
    "text_id binary, origin int, start int, windows int, anchor long, recurs boolean"
)
_FETCHED_SCHEMA = "text_id binary, origin int, has_copy boolean, anchor long, shards int, bytes binary"
_SORTED_SCHEMA = "text_id binary, origin int, end int, bytes binary"

_PASSAGE = ["text_id", "origin"]
_SHARD = ["anchor", "shard"]
_SCAN_BYTES, _SORT_BYTES = 4 << 20, 1 << 17


def remove_repeats(
    docs: DataFrame, window: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same text. Matches
    never cross document boundaries. Adds or replaces two columns: ``removed``, the maximal spans of
    removed bytes as ``start`` and ``end``, and ``kept``, the remaining UTF-8 bytes, which may begin
    or end mid-character. Null is treated as empty text, and texts shorter than the window are kept
    intact. Each row is a separate document regardless of its id, so duplicate rows match each other.
    Empty input produces empty output.

    ``shard_bytes`` is the approximate maximum amount of text sorted in one shard of an anchor.
    """
    rows = _with_removed_spans(
        pack_columns(docs, ["removed", "kept"]), window, shard_bytes
    )
    kept_bytes = concat_bytes(
        slices_between_spans(text_bytes("row.text"), col("removed"))
    )
    return unpack_columns(rows, "removed", kept_bytes.alias("kept"))


def strip_duplicate_substrings(
    docs: DataFrame, window: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Strip the spans found by ``remove_repeats`` from ``text``, preserving all rows and columns.

    Partially removed characters are dropped entirely to keep the text valid UTF-8. Nulls are preserved.
    """

    def strip_spans(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            def skip_continuation_byte(pos: Column, _: Column) -> Column:
                is_continuation = substring(data, pos + 1, 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )
                return when(is_continuation, pos + step).otherwise(pos)

            return aggregate(sequence(lit(1), lit(3)), offset, skip_continuation_byte)

        def expand_span(span: Column) -> Column:
            start = align_to_char_boundary(span["start"], -1)
            end = align_to_char_boundary(span["end"], 1)
            return struct(start.alias("start"), end.alias("end"))

        kept_bytes = concat_bytes(
            slices_between_spans(data, transform("removed", expand_span))
        )
        return when(data.isNotNull(), kept_bytes.cast("string"))

    rows = _with_removed_spans(pack_columns(docs, []), window, shard_bytes)
    text = let(col("row.text").cast("binary"), strip_spans)
    return unpack_columns(rows.withColumn("row", col("row").withField("text", text)))


def _with_removed_spans(rows: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Add the ``removed`` spans for each packed row's text. Identical texts share one result."""
    if not windows.DIGIT_BYTES <= window <= min(shard_bytes // 4, 1 << 20):
        raise ValueError(
            "window must be from 8 bytes to a quarter of shard_bytes, 1 MiB at most"
        )
    content = text_bytes("row.text")
    rows = rows.withColumn("text_id", content_hash(content))
    texts = rows.select("text_id", content.alias("bytes"))
    with temporary_folder(rows.sparkSession) as folder:
        runs = collect_list(struct(col("origin").alias("start"), "end")).alias("runs")
        spans = (
            reduce(
                DataFrame.union,
                _find_duplicate_runs(texts, window, shard_bytes, folder),
            )
            .groupBy("text_id")
            .agg(runs)
            .select("text_id", merge_spans(col("runs")).alias("spans"))
        )
        spans = materialize(spans, drop_shuffle_files=True)
    return rows.join(spans, "text_id", "left").withColumn(
        "removed", coalesce("spans", array())
    )


def _find_duplicate_runs(
    texts: DataFrame, window: int, shard_bytes: int, folder: str
) -> Iterator[DataFrame]:
    """Yield the duplicate runs from each sort pass until no anchor needs sharding.

    Once the anchor covers the whole window, each shard emits a single representative.
    """
    has_copy = (F.count("*") > 1).alias("has_copy")
    deduped = texts.groupBy("text_id").agg(first("bytes").alias("bytes"), has_copy)
    # Add ``origin`` after grouping: a constant grouping key would prevent shuffle reuse in the next join.
    passages, deduped = (df.withColumn("origin", lit(0)) for df in (texts, deduped))
    for anchor_length in chain([window // 4, window - window // 8], repeat(window)):
        anchor = max(anchor_length, windows.DIGIT_BYTES)
        candidates = _find_shared_anchor_runs(
            passages, window, anchor, shard_bytes, folder
        )
        result = _sort_anchor_runs(
            _fetch_anchor_runs(deduped, candidates, window), window
        )
        result = materialize(result, folder, drop_shuffle_files=True)
        yield result.filter(col("end").isNotNull())
        representatives = result.filter(col("end").isNull()).drop("end")
        if representatives.isEmpty():
            return
        passages, deduped = representatives, representatives.withColumn(
            "has_copy", lit(False)
        )


def _find_shared_anchor_runs(
    passages: DataFrame, window: int, anchor: int, shard_bytes: int, folder: str
) -> DataFrame:
    """Collect into ``stretches`` each passage's runs whose anchor occurs more than once in the corpus."""

    def locate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            runs = windows.split_by_anchor(
                *flatten_bytes(batch["bytes"]), window, anchor
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(runs.text) for name in _PASSAGE},
                    "start": runs.start.astype(np.int32),
                    "windows": runs.windows.astype(np.int32),
                    "anchor": runs.anchor,
                    "recurs": runs.recurs,
                }
            )

    anchor_runs = passages.select(*_PASSAGE, "bytes").mapInArrow(
        locate_runs, _LOCATED_SCHEMA
    )
    runs_agg = collect_set(struct("start", "windows", "anchor", "shards")).alias(
        "stretches"
    )
    with temporary_folder(passages.sparkSession) as temp_folder:
        shared_runs = in_shared_buckets(
            materialize(anchor_runs, temp_folder),
            ["anchor"],
            shard_bytes,
            temp_folder,
            occurrences=1 + col("recurs").cast("int"),
            size=col("windows") + (window - 1),
        )
        return materialize(
            shared_runs.groupBy(_PASSAGE).agg(runs_agg), folder, drop_shuffle_files=True
        )


def _fetch_anchor_runs(
    deduped: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the candidate anchor runs from deduplicated passages, each as a new passage."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            data, offsets = flatten_bytes(batch["bytes"])
            row_idx = np.repeat(
                np.arange(len(batch)), batch["stretches"].value_lengths()
            )
            start, count, anchor, shards = map(
                np.asarray, batch["stretches"].flatten().flatten()
            )
            # Identical texts may have been split at different offsets, so emit each window only once.
            end = offsets[row_idx] + start + count
            clipped_start = np.maximum(
                end - count, np.append(0, np.maximum.accumulate(end)[:-1])
            )
            origin = (
                batch["origin"].to_numpy()[row_idx] + clipped_start - offsets[row_idx]
            )
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(row_idx),
                    "origin": origin.astype(np.int32),
                    "has_copy": batch["has_copy"].take(row_idx),
                    "anchor": anchor,
                    "shards": shards,
                    "bytes": byte_slices(data, clipped_start, end + window - 1),
                }
            ).filter(clipped_start < end)

    joined = deduped.join(candidates, _PASSAGE).withColumn(
        "stretches", sort_array("stretches")
    )
    return joined.mapInArrow(extract_runs, _FETCHED_SCHEMA)


def _sort_anchor_runs(anchor_runs: DataFrame, window: int) -> DataFrame:
    """Sort each shard and return duplicate runs (``end`` set) and representatives (``bytes`` set)."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _SHARD):
            shard_bounds = group_boundaries(batch, _SHARD)
            chunks = slices_by_size(
                np.diff(flatten_bytes(batch["bytes"])[1][shard_bounds]), _SORT_BYTES
            )
            chunks = (
                batch[shard_bounds[chunk.start] : shard_bounds[chunk.stop]]
                for chunk in chunks
            )
            yield pa.concat_batches(
                [rows for chunk in chunks for rows in _sort_shards(chunk, window)]
            )

    return (
        anchor_runs.withColumn("shard", assign_shard(*_PASSAGE))
        .repartition(*_SHARD)
        .sortWithinPartitions(*_SHARD)
        .mapInArrow(sort_partition, _SORTED_SCHEMA)
    )


def _sort_shards(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(batch["bytes"])
    counts = np.diff(offsets) - window + 1
    shard_starts = (np.cumsum(counts) - counts)[group_boundaries(batch, _SHARD)[:-1]]
    suffixes, groups = windows.radix_sort(
        data, concat_ranges(offsets[:-1], counts), shard_starts, window
    )

    def repeat_per_byte(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(offsets))

    group_sizes = np.diff(groups)
    first_suffixes = suffixes[groups[:-1]]
    has_copy = repeat_per_byte(batch["has_copy"].to_numpy(zero_copy_only=False))
    duplicates = suffixes[np.repeat(group_sizes > 1, group_sizes) | has_copy[suffixes]]
    representatives = first_suffixes[
        repeat_per_byte(batch["shards"].to_numpy() > 1)[first_suffixes]
    ]

    for positions in (duplicates, representatives):
        starts, ends = windows.consecutive_runs(positions, len(data))
        ends = ends + window - 1
        row_idx = offsets.searchsorted(starts, "right") - 1
        shift = batch["origin"].to_numpy()[row_idx] - offsets[row_idx]
        runs = {
            "text_id": batch["text_id"].take(row_idx),
            "origin": pa.array(starts + shift, pa.int32()),
            "end": pa.nulls(len(starts), pa.int32()),
            "bytes": pa.nulls(len(starts), pa.binary()),
        }
        if positions is duplicates:
            runs["end"] = pa.array(ends + shift, pa.int32())
        else:
            runs["bytes"] = byte_slices(data, starts, ends)
        yield pa.record_batch(runs)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk] for chunk in slices_by_bytes(batch["bytes"], _SCAN_BYTES)
        )
