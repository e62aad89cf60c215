"""Tests for large-cluster conditions: task failures and skew (a third of rows are duplicates)."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, lit, sha2, when

from orderloom.llm import embedding_dedup, queries, simhash, substring_dedup, warc
from tests.builders import session_setting
from tests.llm.helpers import collect_sorted_by_id


def make_corpus(spark, num_rows):
    """Build rows with document, vector and page columns; a third share the first row's content."""
    row_id = col("id")
    content_id = when(row_id % 3 == 0, 0).otherwise(row_id)
    text = concat_ws(
        " ", *(sha2(concat(content_id, lit(suffix)), 512) for suffix in "abc")
    )
    return spark.range(num_rows, numPartitions=4).select(
        *(row_id.alias(name) for name in ("doc_id", "vec_id", "page_id")),
        *(text.alias(name) for name in ("text", "html")),
        array(*(F.hash(content_id, lit(axis)) / 2**31 for axis in range(32))).alias(
            "embedding"
        ),
        lit(0).alias("label"),
        (content_id % 5).cast("string").alias("source"),
        concat(lit("http://hot.example/"), sha2(row_id.cast("string"), 512)).alias(
            "url"
        ),
    )


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all of them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planted failure")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        simhash.near_duplicate_groups,
        substring_dedup.remove_repeats,
        embedding_dedup.with_near_duplicates,
    ],
)
def test_skewed_join_on_duplicates_is_split_across_tasks(
    spark, splits_a_hot_join, operator
):
    assert splits_a_hot_join(operator(make_corpus(spark, 3000)))


def test_skewed_join_on_revisited_payload_is_split_across_tasks(
    spark, tmp_path, splits_a_hot_join
):
    assert splits_a_hot_join(
        warc._with_originals(make_corpus(spark, 3000), 100, str(tmp_path))
    )


@pytest.mark.parametrize(
    "operator", [queries.mixed_documents, queries.training_sequences]
)
def test_seeded_operators_are_deterministic_under_task_retries(spark, operator):
    docs = make_corpus(spark, 200).select("doc_id", "text", "source")
    retried_df, baseline_df = (
        operator(df).drop("sequence_id") for df in (fail_first_attempt(docs), docs)
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())


def test_archive_ignores_files_from_failed_task_attempts(spark, tmp_path):
    pages = make_corpus(spark, 200)
    archive = warc.WebArchive(spark, str(tmp_path))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        archive.write(fail_first_attempt(pages), file_bytes=2000)
    records = collect_sorted_by_id(
        archive.with_revisited_payloads(archive.fetch(pages)), "page_id"
    )
    assert [row.payload.decode() for row in records] == [
        row.html for row in collect_sorted_by_id(pages)
    ]
