"""Queries that run each operator with its production settings on a full input table.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as
``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from orderloom.llm import (
    embedding_dedup,
    mixing,
    packing,
    simhash,
    substring_dedup,
    toxicity,
)
from orderloom.llm.batches import with_arrow_batch_limit
from orderloom.llm.columns import null_to_empty, word_count
from orderloom.llm.pii.kinds import DETERMINISTIC_KINDS
from orderloom.llm.pii.model import fit_span_classifier
from orderloom.llm.pii.spans import with_pii_spans
from orderloom.llm.token_counts import with_token_counts
from orderloom.llm.vocabularies import Vocabulary
from orderloom.llm.warc import WebArchive
from orderloom.plans.workspace import Dataset
from orderloom.scratch import fresh_folder, materialize, temporary_folder

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
REPEAT_BYTES = 200
MIN_COSINE = 0.93
MIN_REVISIT_BYTES = 100
TOXIC_SCORE = 0.7

# DuckDB reference query for the expected output of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM ranked
"""


def pii_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a hash of ``is_certain`` spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    docs = _read_documents(spark, sf_dir)
    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    return with_pii_spans(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in DETERMINISTIC_KINDS
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    vocabulary = Vocabulary.load(COUNTING_VOCABULARY)
    counts = with_token_counts(
        _read_documents(spark, sf_dir), vocabulary, CONTEXT_TOKENS
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sizes = _read_documents(spark, sf_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sizes = materialize(sizes)
    with temporary_folder(spark) as temp_dir:
        weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHTS, temp_dir)
        mixed = mixing.mix_sources(sizes, weights, MIX_SCALE, MAX_COPIES)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's removed and remaining bytes after substring deduplication."""
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return substring_dedup.remove_repeats(
        _read_documents(spark, sf_dir), REPEAT_BYTES
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its component id and whether it is kept."""
    vectors = Dataset(spark, sf_dir).read("embeddings")
    clustered = embedding_dedup.with_near_duplicates(vectors, MIN_COSINE)
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read them back through the index and return each record's metadata."""
    pages = Dataset(spark, sf_dir).read("pages")
    archive = WebArchive(spark, fresh_folder(spark))
    archive.write(pages, MIN_REVISIT_BYTES)
    digest = coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest")
    records = archive.fetch(pages)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = _read_documents(spark, sf_dir)
    scored = toxicity.with_toxicity(
        docs, train_toxicity_model(docs, sf_dir), TOXIC_SCORE
    )
    n_passages = size("passages").cast("long").alias("n_passages")
    held_out = _is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", n_passages)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    vocabulary = Vocabulary.load(PACKING_VOCABULARY)
    pieces = packing.tokenize_and_split(
        _read_documents(spark, sf_dir), vocabulary, END_ID, SEQUENCE_TOKENS
    )
    summaries = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_pieces_to_sequences(materialize(summaries), SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    docs = _read_documents(spark, sf_dir)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a model on ``docs`` with the labels in ``sf_dir``, holding out a third of the ids."""
    labels = Dataset(docs.sparkSession, sf_dir).read("labels")
    return toxicity.fit_toxicity(docs, labels.filter(~_is_held_out()))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Return the documents in the training mix described by ``source_mix``."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS, temp_dir)
        return mixing.mix_documents(
            docs, word_count("text"), weights, MIX_SCALE, MAX_COPIES
        )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents and pack the token ids into training sequences."""
    vocabulary = Vocabulary.load(PACKING_VOCABULARY)
    return packing.pack_documents(docs, vocabulary, END_ID, SEQUENCE_TOKENS)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_arrow_batch_limit(Dataset(spark, sf_dir).read("documents"))


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
