"""Pack documents into training sequences, splitting only those that exceed the capacity.

A single packing plan is built from the length histogram of the whole corpus. Each piece is assigned
a slot by its rank among pieces of the same length, so no space is wasted at partition boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.llm.batches import flatten_lists, concat_ranges, slices_by_bytes
from orderloom.llm.columns import pack_columns, concat_bytes, unpack_columns, valid_text
from orderloom.llm.packing_plan import Pattern, plan_patterns
from orderloom.llm.ranking import count_stripes, with_ranks
from orderloom.llm.vocabularies import Vocabulary
from orderloom.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
]

# Tokenization uses about 12x the memory of the input text.
_ENCODING_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize, split and pack documents (``doc_id``, ``text``) into training sequences.

    A full-length piece is already a sequence, so only the tokens of shorter pieces are shuffled.
    ``sequence_id`` is unique but otherwise arbitrary. Empty input produces empty output.
    """
    pieces = materialize(
        tokenize_and_split(docs, vocabulary, end_id, capacity), compression="zstd"
    )
    is_full = col("length") == capacity
    packed = assemble_sequences(
        assign_pieces_to_sequences(pieces.filter(~is_full), capacity)
    ).drop("sequence_id")
    full_pieces = pieces.filter(is_full).select(
        "length", "ids", array("doc_id"), lit([0])
    )
    return packed.union(full_pieces).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into pieces that fit the capacity.

    Only a document's first piece may be shorter than the capacity. Each row has ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text produces just ``end_id``. Duplicate rows and rows
    with a null id are treated as regular documents. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or vocabulary.encoder()
            for row_slice in slices_by_bytes(batch["text"], _ENCODING_BYTES):
                token_ids, lengths = flatten_lists(
                    encoder.encode_array(batch["text"][row_slice])
                )
                terminated_ids = np.insert(
                    token_ids, np.cumsum(lengths), end_id
                ).astype("<u4", copy=False)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], terminated_ids, lengths + 1, capacity
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), valid_text("text")).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = 1024, seed: int = 0
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence, leaving no gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, and is read twice. Other columns are kept
    unless an output column overwrites them. The seed breaks ties between pieces of equal length,
    duplicate rows get separate slots, and empty input produces empty output. Raises ``ValueError``
    if a length is null, below 1 or above the capacity.
    """
    rows = pack_columns(
        pieces,
        ["sequence_id", "offset"],
        group=least(greatest("length", lit(0)), lit(capacity + 1)),
        lot=xxhash64(lit(seed), "doc_id", "piece"),
    )
    stripes = materialize(count_stripes(rows))
    counts = dict(stripes.groupBy("group").sum("count").collect())
    if 0 in counts or capacity + 1 in counts:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")

    # Safe to broadcast: the plan has only a few patterns per length, regardless of piece count.
    patterns = plan_patterns(counts, capacity)
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(patterns)))
    rank = col("rank")
    rank_in_slot = col("rank") - col("first_rank")
    join_condition = (
        (col("group") == col("slot_length"))
        & (rank_in_slot >= 0)
        & (rank < col("end_rank"))
    )
    # Assign round-robin so adjacent ranks, such as copies of a document, go to different sequences.
    num_sequences = call_function(
        "div", col("end_rank") - col("first_rank"), col("each")
    )
    sequence_id = col("first_sequence") + rank_in_slot % num_sequences
    offset = col("first_offset") + call_function(
        "div", rank_in_slot, num_sequences
    ) * col("slot_length")
    assigned_pieces = with_ranks(rows, stripes).join(slots, join_condition)
    return unpack_columns(
        assigned_pieces, sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into sequences with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            concat_bytes(col("parts.ids")).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    byte_offsets = pa.array(
        np.append(0, np.cumsum(lengths)) * token_ids.itemsize, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table of the rank range, first sequence and offset per pattern and length."""
    slots, next_rank, first_sequence = [], {}, 0
    for contents, num_sequences in patterns:
        offset = 0
        for length, per_sequence in contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
