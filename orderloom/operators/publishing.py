"""Publish order file lines as messages keyed by customer, and track each line's outcome."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from orderloom.functions.amounts import sum_or_zero
from orderloom.functions.documents import (
    with_pushdown_barrier,
    matches_schema,
    is_integer_text,
    json_type,
    parse_json_permissive,
)
from orderloom.scratch import cached, materialize, temporary_folder
from orderloom.sources.order_files import sort_by_file_position, with_line_numbers
from orderloom.sources.tables import Table
from orderloom.sources.topics import FolderTopic, Topic

_log = logging.getLogger(__name__)

_LINE_COLUMNS = ["file_name", "line_no", "line"]


class RejectedLinesError(ValueError):
    """Raised in strict mode when the input contains lines that can't be published."""


@dataclass(frozen=True)
class PublishCounts:
    """Counts of published and rejected lines."""

    published: int
    rejected: int


def with_message_key(lines: DataFrame) -> DataFrame:
    """Add ``readable`` (whether the line is a JSON object) and ``key``.

    The key is the text of ``customer_id`` if that is a JSON integer or string, otherwise null.
    """
    line, parsed = col("line"), col("_parsed")
    # Any JSON value parses as a string, so with this schema a corrupt record means malformed JSON.
    key_schema = StructType().add("customer_id", StringType())
    customer_id = parsed["customer_id"]
    is_json_string = (
        json_type(from_json(line, "customer_id variant")["customer_id"]) == "STRING"
    )
    is_valid_key = matches_schema(parsed) & (
        is_integer_text(customer_id) | is_json_string
    )
    return (
        lines.withColumn(
            "_parsed", with_pushdown_barrier(parse_json_permissive(line, key_schema))
        )
        .withColumns(
            {"readable": matches_schema(parsed), "key": when(is_valid_key, customer_id)}
        )
        .drop("_parsed")
    )


def publish_lines(
    lines: DataFrame, topic: Topic, strict: bool = False
) -> PublishCounts:
    """Publish each ``line`` that has a key, unchanged, and count the lines in the same pass.

    Blocks until all messages are written; write errors propagate from the sink.
    With ``strict``, any line without a key fails the job before anything is sent. A folder topic
    receives the lines ordered by file name and position in the file.
    """
    if strict and (rejected := with_message_key(lines).filter(~_has_key()).count()):
        raise RejectedLinesError(
            f"{rejected} lines are unreadable or have no usable customer_id"
        )
    return _publish_keyed(_prepare_keyed_lines(topic, lines), topic)


def publish_with_report(lines: DataFrame, topic: Topic) -> DataFrame:
    """Publish lines and report the published count and rejections by reason per ``file_name``.

    Lines are read and parsed once, and the report is reconciled against the written count.
    """
    has_key = _has_key()
    is_readable = col("readable")
    with cached(_prepare_keyed_lines(topic, lines)) as keyed_lines:
        written_count = _publish_keyed(keyed_lines, topic).published
        report = materialize(
            keyed_lines.groupBy("file_name").agg(
                count("*").alias("lines"),
                count_if(has_key).alias("published"),
                count_if(is_readable & ~has_key).alias("null_keys"),
                count_if(~is_readable).alias("unreadable"),
                sum_or_zero(when(has_key, octet_length("line"))).alias(
                    "published_bytes"
                ),
            )
        )
    reported_count = report.agg(sum_or_zero("published")).first()[0]
    if reported_count != written_count:
        raise RuntimeError(
            f"the files changed meanwhile: {written_count} lines sent, {reported_count} found"
        )
    return report


def publish_with_outcomes(
    lines: DataFrame, topic: FolderTopic, outcomes_table: Table
) -> None:
    """Publish lines and append each one's partition and offset, or rejection reason, to a table.

    ``line_no`` is added if missing. The ``outcome`` is published, null_key or unreadable. Outcomes
    are written only after the messages, so a failed write is never recorded as published.
    """
    if not isinstance(topic, FolderTopic):
        raise ValueError("Spark's Kafka writer doesn't tell where a message landed")
    rejection_reason = when(col("readable"), "null_key").otherwise("unreadable")
    outcome = when(_has_key(), "published").otherwise(rejection_reason).alias("outcome")
    with temporary_folder(lines.sparkSession) as scratch_dir:
        numbered_lines = (
            lines
            if "line_no" in lines.columns
            else with_line_numbers(lines, scratch_dir)
        )
        with cached(
            _prepare_keyed_lines(topic, numbered_lines.select(_LINE_COLUMNS))
        ) as keyed_lines:
            messages = keyed_lines.filter(_has_key()).withColumnRenamed("line", "value")
            published_lines = topic.publish_and_locate(
                messages, scratch_dir
            ).withColumnRenamed("value", "line")
            all_lines = published_lines.unionByName(
                keyed_lines.filter(~_has_key()), allowMissingColumns=True
            )
            outcomes = all_lines.select(
                *_LINE_COLUMNS, outcome, "key", "partition", "offset"
            )
            outcomes_table.ensure(outcomes.schema)
            outcomes_table.append(outcomes)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines as another, in any order; ``copy_of`` is the lowest name.

    The fingerprint sums two 64-bit hashes per line, which avoids collecting a file in one task.
    """
    hashes = (xxhash64(lit(seed), "line").cast("decimal(38)") for seed in range(2))
    files = materialize(
        lines.groupBy("file_name").agg(
            count("*").alias("lines"), array(*map(F.sum, hashes)).alias("fingerprint")
        )
    )
    join_keys = ["lines", "fingerprint"]
    originals = materialize(
        files.groupBy(join_keys).agg(F.min("file_name").alias("copy_of"))
    )
    duplicates = files.join(originals, join_keys).filter(
        col("file_name") != col("copy_of")
    )
    return duplicates.select("file_name", "lines", "copy_of")


def _has_key() -> Column:
    return col("key").isNotNull()


def _prepare_keyed_lines(topic: Topic, lines: DataFrame) -> DataFrame:
    """Add message keys, sorting only for folder topics since Kafka offsets follow arrival order."""
    return with_message_key(
        sort_by_file_position(lines) if isinstance(topic, FolderTopic) else lines
    )


def _publish_keyed(keyed_lines: DataFrame, topic: Topic) -> PublishCounts:
    observation, has_key = Observation(), _has_key()
    observed_lines = keyed_lines.observe(
        observation,
        count_if(has_key).alias("published"),
        count_if(~has_key).alias("rejected"),
    )
    topic.publish(
        observed_lines.filter(has_key).select("key", col("line").alias("value"))
    )
    counts = PublishCounts(**observation.get)
    _log.info(
        "%s: %d published, %d rejected", topic.name, counts.published, counts.rejected
    )
    return counts
