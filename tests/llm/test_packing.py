import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from orderloom.llm.packing import (
    tokenize_and_split,
    pack_documents,
    assign_pieces_to_sequences,
)
from orderloom.llm.packing_plan import plan_patterns
from orderloom.llm.vocabularies import Vocabulary
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import load_reference_encoder

TOKENIZER_NAME = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, piece int, length long"


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def unpack_pieces(sequences):
    return sorted(
        (doc_id, unpack_token_ids(row.ids)[start:end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    )


def reference_pieces(texts, capacity):
    encode = load_reference_encoder(TOKENIZER_NAME)
    for doc_id, text in enumerate(texts):
        token_ids = [*encode(text or ""), 2]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[start:end]


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return len(remaining_capacities)


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "piece", "length"
    )
    pieces = tokenize_and_split(
        docs, Vocabulary.load(TOKENIZER_NAME), end_id=2, capacity=64
    ).collect()
    assert sorted((*row[:4], unpack_token_ids(row.ids)) for row in pieces) == list(
        reference_pieces(texts, 64)
    )


def test_packs_each_piece_exactly_once(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n % 70) for n in range(200))]
    sequences = pack_documents(
        make_documents_df(spark, texts), Vocabulary.load(TOKENIZER_NAME), 2, 128
    ).collect()
    assert unpack_pieces(sequences) == sorted(
        (piece[0], piece[4]) for piece in reference_pieces(texts, 128)
    )
    assert all(len(unpack_token_ids(row.ids)) == row.length <= 128 for row in sequences)
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_packs_skewed_lengths_and_duplicate_rows_without_gaps(spark, as_if_large):
    rng = random.Random(2)
    rows = [(n, 0, rng.choice([100, 7, rng.randint(1, 100)])) for n in range(6000)]
    rows += [(1, 0, 30)] * 5 + [(None, None, 9)] * 2
    assignments = assign_pieces_to_sequences(
        with_conflicting_columns(make_df(spark, rows, PIECE_SCHEMA), "offset", "each"),
        capacity=100,
    )
    assignments = assignments.withColumn("task", spark_partition_id()).collect()

    sequence_lengths = Counter()
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] and row.each == "decoy"
        sequence_lengths[row.sequence_id] += row.length
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert (
        max(sequence_lengths.values()) == 100
        and len(sequence_lengths) <= 1.002 * sequence_lengths.total() / 100
    )
    hot_key_rows_per_task = Counter(
        row.task for row in assignments if row.length == 100
    )
    assert max(hot_key_rows_per_task.values()) < 0.4 * hot_key_rows_per_task.total()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        assign_pieces_to_sequences(
            make_df(spark, [(1, 0, length)], PIECE_SCHEMA), capacity=10
        )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(
        make_documents_df(spark, []), Vocabulary.load(TOKENIZER_NAME), 2
    ).isEmpty()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_plan_covers_all_pieces_and_is_no_worse_than_best_fit(lengths):
    patterns = plan_patterns(Counter(lengths), 40)
    packed_counts = Counter()
    for contents, num_sequences in patterns:
        assert sum(length * count for length, count in contents) <= 40
        for length, count in contents:
            packed_counts[length] += count * num_sequences
    assert packed_counts == Counter(lengths)
    assert sum(pattern.sequences for pattern in patterns) <= best_fit_decreasing(
        lengths, 40
    )


@pytest.mark.parametrize("sequence", [(44, 28, 28), (37, 21, 21, 21)])
def test_pairs_and_triples_fill_gaps_left_by_best_fit(sequence):
    patterns = plan_patterns(
        {n: count * 10**9 for n, count in Counter(sequence).items()}, 100
    )
    assert sum(pattern.sequences for pattern in patterns) == 10**9
    assert best_fit_decreasing(sequence * 60, 100) > 60
