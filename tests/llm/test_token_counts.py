import os

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import vocabularies
from orderloom.llm.batches import slices_by_size
from orderloom.llm.token_counts import token_count, with_token_counts
from orderloom.llm.vocabularies import Vocabulary
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

# Fragments that trigger tokenizer edge cases at their boundaries.
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "　",
    "a",
    "the",
    "é",
    "'s",
    "'",
    "1",
    ".",
    "中",
]
FRAGMENTS += ["<|endoftext|>", "<", "▁", "😀", "—", "\x1c", "\r", ",", "!", "\n", "s"]


def load_reference_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_matches_reference_count(spark, name):
    triples = [a + b + c for a in FRAGMENTS for b in (" ", "\n") for c in FRAGMENTS]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        "x" * 5000,
        "".join(triples),
        *triples,
    ]
    count_col = token_count(
        "text", Vocabulary.load(name), batch_bytes=500, segment_chars=1
    )
    rows = collect_sorted_by_id(
        make_documents_df(spark, texts).withColumn("n", count_col)
    )
    encode = load_reference_encoder(name)
    assert [row.n for row in rows] == [len(encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def byte_level():
    return Vocabulary.load("byte_bpe_50k.json").encoder(), load_reference_encoder(
        "byte_bpe_50k.json"
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_encoding_deduplicated_words_matches_reference_ids(byte_level, texts):
    encoder, encode = byte_level
    assert encoder.encode_array(pa.array(texts, pa.string())).to_pylist() == [
        *map(encode, texts)
    ]


def test_trailing_whitespace_is_not_merged_with_next_text(byte_level):
    encoder, encode = byte_level
    texts = ["", "\n\n", "a", "the end.\n\n", "", "b", "\n", "c\n\n"]
    assert encoder.encode_array(pa.array(texts)).to_pylist() == [*map(encode, texts)]


def test_encoding_matches_reference_when_word_cache_overflows(byte_level, monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 2000)
    encoder = Vocabulary.load("byte_bpe_50k.json").encoder()
    encode = byte_level[1]
    for text in [
        generate_text(1, 20),
        generate_text(2, 2000),
        generate_text(1, 20),
        generate_text(2, 2000),
    ]:
        assert encoder.encode_array(pa.array([text])).to_pylist() == [encode(text)]


def test_preserves_edge_case_rows_without_shuffle(spark):
    rows = [(1, "één"), (1, "één"), (None, None), (2, "a b c d e f")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "n_tokens", "over_limit"
    )
    counts_df = with_token_counts(docs, Vocabulary.load("piece_bpe_32k.model"), limit=5)
    actual = [
        (row.doc_id, row.n_bytes, row.over_limit)
        for row in collect_sorted_by_id(counts_df)
    ]
    assert actual == [(None, 0, False), (1, 5, False), (1, 5, False), (2, 11, True)]
    assert counts_df.first()["a.b"] == "decoy"
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_counts(spark):
    assert with_token_counts(
        make_documents_df(spark, []), Vocabulary.load("byte_bpe_50k.json")
    ).isEmpty()


def test_rejects_unknown_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load("byte_bpe_50k.tiktoken")


@settings(database=None)
@given(st.lists(st.integers(0, 300)), st.integers(1, 200))
def test_batches_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes, limit):
    batches = [sizes[batch_slice] for batch_slice in slices_by_size(sizes, limit)]
    assert [size for batch in batches for size in batch] == sizes
    assert all(batch and sum(batch[:-1]) < limit for batch in batches)
