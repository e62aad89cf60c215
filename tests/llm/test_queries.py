"""Tests for the LLM queries and the corpus pipeline against the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from orderloom.llm import queries
from orderloom.scratch import materialize
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import unpack_token_ids, unpack_pieces, reference_pieces
from tests.llm.test_pii import plain_spans
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_token_counts import load_reference_encoder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return [
        row.text for row in collect_sorted_by_id(table(spark, sample_dir, "documents"))
    ]


def run_stages(spark, docs, data_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not outputs or outputs[-1].dtypes == docs.dtypes
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs, data_dir))
        )
    return [output.collect() for output in outputs]


def test_pii_summary_counts_and_hashes_certain_spans(spark, sample_dir, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.pii_summary(spark, sample_dir)), texts, strict=True
    ):
        spans = plain_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.startswith(",".join(serialized_spans))


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    counts = [
        len(ids) for ids in load_reference_encoder(queries.COUNTING_VOCABULARY)(texts)
    ]
    expected = [
        (len(text.encode()), count, count > 4096) for text, count in zip(texts, counts)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.document_tokens(spark, sample_dir))
    ] == expected


def test_repeated_passages_counts_removals_and_hashes_remaining_bytes(
    spark, sample_dir, texts
):
    assert [
        row[2:]
        for row in collect_sorted_by_id(queries.repeated_passages(spark, sample_dir))
    ] == [
        (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for spans, deduped in reference_substring_dedup(texts, 200)
    ]


def test_archived_pages_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).order("page_id")
        result = queries.archived_pages(spark, sample_dir)
        assert result.columns == expected.columns
        assert [
            tuple(row) for row in collect_sorted_by_id(result, "page_id")
        ] == expected.fetchall()


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, sample_dir):
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = held_out.join(table(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def test_packed_pieces_include_token_id_checksum(spark, sample_dir, texts):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == [
        (
            *piece,
            zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids)),
        )
        for *piece, ids in reference_pieces(texts, 1024)
    ]
    assert (
        len({row.sequence_id for row in rows})
        < 1.005 * sum(row.length for row in rows) / 1024
    )


@pytest.mark.parametrize(
    ("query", "source", "key"),
    [
        (queries.document_tokens, "documents", "doc_id"),
        (queries.source_mix, "documents", "doc_id"),
        (queries.repeated_passages, "documents", "doc_id"),
        (queries.simhash_groups, "documents", "doc_id"),
        (queries.embedding_groups, "embeddings", "vec_id"),
    ],
)
def test_query_returns_one_row_per_input_row_without_nulls(
    spark, sample_dir, query, source, key
):
    rows = collect_sorted_by_id(query(spark, sample_dir), key)
    input_rows = collect_sorted_by_id(table(spark, sample_dir, source), key)
    assert [row[0] for row in rows] == [row[0] for row in input_rows]
    assert all(None not in tuple(row) for row in rows)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, texts):
    docs = table(spark, sample_dir, "documents")
    clean, deduped, redacted, mixed, sequences = run_stages(spark, docs, sample_dir)
    assert len(texts) > len(clean) > len(deduped) == len(redacted) > 0.7 * len(texts)
    assert len({row.text for row in deduped}) == len(deduped) and set(deduped) < set(
        clean
    )
    assert any(plain_spans(row.text) for row in deduped)
    assert not any(
        plain_spans(row.text) or row.n_chars != len(row.text) for row in redacted
    )

    words_in, words_out = (
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    )
    assert words_out == pytest.approx(1.5 * words_in, rel=0.001) and set(mixed) <= set(
        redacted
    )
    pieces = reference_pieces([row.text for row in mixed], 1024)
    assert unpack_pieces(sequences) == sorted(
        (mixed[i].doc_id, ids) for i, *_, ids in pieces
    )
    rerun = corpus_pipeline.run(spark, sample_dir).collect()
    assert sorted(row[1:] for row in rerun) == sorted(row[1:] for row in sequences)


@pytest.mark.parametrize("name", ["simhash_near_dedup", "source_mixing"])
def test_stage_shuffles_texts_and_decisions_once_each(
    spark, sample_dir, as_if_large, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_df(
        spark,
        [(n, generate_text(n, 9), "en", "a", 0) for n in range(9)],
        DOCUMENT_SCHEMA,
    )
    assert (
        get_physical_plan(stage(spark, materialize(docs), sample_dir)).count("Exchange")
        == 2
    )


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, sample_dir):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    ]
    rows += [(None, generate_text(2, 50), "en", "a", 3)] * 2
    rows += [(None,) * 5, (3, generate_text(3, 50), "en", "a", 0)]
    names = [
        "score",
        "fingerprint",
        "spans",
        "size",
        "document",
        "copies",
        "copy",
        "length",
        "ids",
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA), *names)
    clean, deduped, redacted, mixed, sequences = run_stages(spark, docs, sample_dir)
    assert (len(clean), len(deduped), len(redacted)) == (
        len(rows),
        len(rows) - 5,
        len(rows) - 5,
    )
    assert {row[name] for row in mixed for name in names} == {"decoy"}
    assert sum(
        unpack_token_ids(row.ids).count(queries.END_ID) for row in sequences
    ) == len(mixed)


def test_stages_handle_empty_input(spark, sample_dir):
    assert (
        run_stages(spark, make_df(spark, [], DOCUMENT_SCHEMA), sample_dir) == [[]] * 5
    )
