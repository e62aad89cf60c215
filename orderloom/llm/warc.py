"""A web archive: WARC files with deduplicated payloads, and an index for random access to pages.

Tasks write and read the files directly. A file is visible only once the index references it, and
Spark commits the index, so orphaned files from a lost executor are never read.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    shiftright,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.taskcontext import TaskContext

from orderloom import folders
from orderloom.llm import capture_index, files, warc_records
from orderloom.llm.batches import slices_by_bytes, slices_by_size
from orderloom.llm.columns import text_bytes
from orderloom.scratch import materialize, temporary_folder

_CAPTURES_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "page_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 2 << 20
# Records in the same 2^20-byte bucket of a file are read sequentially by one task.
_OFFSET_BUCKET_BITS = 20


class WebArchive:
    """A WARC archive in a folder accessible to every node in the cluster."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._records = folders.join(folders.qualify_path(spark, folder), "records")
        self._index = folders.join(folders.qualify_path(spark, folder), "index")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
        file_bytes: int = 64 << 20,
        block_lines: int = 3000,
    ) -> None:
        """Archive each row of ``page_id``, ``url`` and ``html``. The archive must not exist yet.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        lowest ID gets a response record and the rest get revisit records. Null IDs sort last and
        ties go to the lower URL; duplicate rows each get a record, but only one is the response.
        Null HTML is treated as empty, and a null or empty URL becomes ``about:blank``. Other
        columns are ignored. Empty input produces an empty archive.

        Files roll over once they reach ``file_bytes``, but records are never split, regardless of
        size. Each index block holds ``block_lines`` captures.
        """
        if folders.exists(self._spark, self._index):
            raise FileExistsError(f"{self._index} exists already")
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        with temporary_folder(self._spark) as temp_dir:
            deduplicated = _with_originals(pages, min_revisit_bytes, temp_dir)
            captures = materialize(
                _write_warc_files(deduplicated, self._records, date, file_bytes),
                temp_dir,
            )
            keyed_captures = captures.withColumn(
                "url_key", capture_index.url_key("url")
            )
            capture_index.write_index(keyed_captures, self._index, block_lines)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch all records matching the key of any ``url``, using index lookups and range reads.

        The schema matches ``warc_records.Record``. Unknown URLs return no rows, and duplicate
        URLs are fetched once.
        """
        keys = urls.select(capture_index.url_key(_target_uri("url")).alias("url_key"))
        return _read_warc_records(
            capture_index.lookup_captures(keys, self._index), self._records
        )

    def with_revisited_payloads(self, records: DataFrame) -> DataFrame:
        """Fill in each revisit record's ``payload`` from the response it references."""
        revisits = records.where(col("record_type") == "revisit")
        responses = (
            self.fetch(revisits.select(col("refers_to_url").alias("url")))
            .where(col("record_type") == "response")
            .select("payload_digest", "payload")
            .dropDuplicates(["payload_digest"])
        )
        resolved = revisits.drop("payload").join(
            materialize(responses), "payload_digest", "left"
        )
        return records.where(col("record_type") != "revisit").unionByName(resolved)


def _with_originals(pages: DataFrame, min_bytes: int, temp_dir: str) -> DataFrame:
    """Build ``warc_records.Page`` rows, linking each duplicate payload to its original page.

    The right side of the join contains only the digests of duplicated payloads.
    """
    page_id = col("page_id").cast("long")
    payload = text_bytes("html")
    page_key = struct(
        page_id.isNull().alias("unnamed"),
        page_id.alias("page_id"),
        make_valid_utf8("url").alias("url"),
    )
    pages = pages.select(
        page_key.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        pages.where(length("payload") >= min_bytes)
        .groupBy("digest", "page")
        .count()
        .groupBy("digest")
        .agg(
            F.min(struct("page", "count")).alias("first"),
            F.sum("count").alias("records"),
        )
        .where(col("records") > 1)
        .select(
            "digest",
            col("first.page").alias("original"),
            col("first.count").alias("ties"),
        )
    )
    originals = materialize(originals, temp_dir)
    flagged_pages = pages.join(originals, "digest", "left").select(
        "page.page_id",
        "page.url",
        "payload",
        "digest",
        coalesce(col("page") != col("original"), lit(False)).alias("is_revisit"),
        col("original.page_id").alias("original_id"),
        col("original.url").alias("original_url"),
        "ties",
    )
    if not originals.where(col("ties") > 1).isEmpty():
        flagged_pages = _deduplicate_responses(flagged_pages)
    return flagged_pages.select(*warc_records.Page._fields)


def _deduplicate_responses(pages: DataFrame) -> DataFrame:
    """Keep one response when an original row is duplicated, and regenerate the rest as revisits."""
    is_tied = ~col("is_revisit") & (zeroifnull("ties") > 1)
    max_block_rows = 1 << 16
    block_rows = least(lit(max_block_rows), col("ties") - col("block"))
    exploded = (
        pages.where(is_tied)
        .dropDuplicates(["digest"])
        .withColumn(
            "block", explode(sequence(lit(0), col("ties") - 1, lit(max_block_rows)))
        )
        .repartition("digest", "block")
        .withColumn("repeat", explode(sequence(lit(0), block_rows - 1)))
        .withColumn("is_revisit", col("block") + col("repeat") > 0)
    )
    return pages.where(~is_tied).unionByName(exploded.drop("block", "repeat"))


def _write_warc_files(
    pages: DataFrame, folder: str, date: str, file_bytes: int
) -> DataFrame:
    def flush_file(
        buffer: bytearray, captures: list[tuple], file_index: int
    ) -> pa.RecordBatch:
        suffix = f"-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
        file_name = files.write_content_addressed(folder, suffix, buffer)
        return pa.record_batch(
            [*zip(*captures), [file_name] * len(captures)], schema=_CAPTURES_SCHEMA
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, captures, file_index = bytearray(), [], 0
        for batch in batches:
            for row_slice in slices_by_bytes(batch["payload"], _BATCH_BYTES):
                for page in map(
                    warc_records.Page, *batch[row_slice].to_pydict().values()
                ):
                    record = warc_records.encode(page, date)
                    uri = warc_records.target_uri(page.url)
                    captures.append((uri, page.page_id, len(buffer), len(record)))
                    buffer += record
                    if len(buffer) >= file_bytes:
                        yield flush_file(buffer, captures, file_index)
                        buffer = bytearray()
                        captures = []
                        file_index = file_index + 1
        if captures:
            yield flush_file(buffer, captures, file_index)

    return pages.mapInArrow(write_partition, from_arrow_schema(_CAPTURES_SCHEMA))


def _read_warc_records(captures: DataFrame, folder: str) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(batch["length"].to_numpy(), _BATCH_BYTES):
                ranges = zip(*batch[row_slice].to_pydict().values())
                records = map(warc_records.decode, files.read_ranges(folder, ranges))
                yield pa.record_batch(list(zip(*records)), schema=_RECORDS_SCHEMA)

    # Rows are small but each triggers a range read, so AQE must not coalesce partitions by size.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        captures.select("file", "offset", "length")
        .repartition(num_partitions, "file", shiftright("offset", _OFFSET_BUCKET_BITS))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _target_uri(url_col: str) -> Column:
    @arrow_udf("string")
    def target_uris(urls: pa.Array) -> pa.Array:
        return pa.array(map(warc_records.target_uri, urls.to_pylist()), pa.string())

    return target_uris(make_valid_utf8(url_col))
