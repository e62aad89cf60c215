"""Builders for small test inputs. All names, places and numbers are synthetic."""

import datetime
import json
import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.plans.workspace import ORDER_TOPIC
from orderloom.sources.keyed_tables import is_keyed, get_backing_table
from orderloom.sources.topics import FolderTopic

START_TIME = datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC)
NAN, INFINITY = float("nan"), float("inf")

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_FLOAT = pa.float32()
_TIMESTAMP = pa.timestamp("us", "UTC")
_SAMPLE_SCHEMA = {"id": _LONG, "value": _TEXT}
EXPORT_SCHEMAS = {
    "order_messages": {
        "key": pa.binary(),
        "value": pa.binary(),
        "topic": _TEXT,
        "partition": _INT,
        "offset": _LONG,
        "timestamp": _TIMESTAMP,
        "timestampType": _INT,
    },
    "order_file_lines": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "round_no": _INT,
        "line": _TEXT,
    },
    "delivery_reports": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "topic": _TEXT,
        "partition": _INT,
        "offset": _LONG,
        "error": _TEXT,
        "reported_at": _TIMESTAMP,
    },
    "offset_commits": {
        "query_name": _TEXT,
        "batch_id": _LONG,
        "topic": _TEXT,
        "partition": _INT,
        "next_offset": _LONG,
        "committed_at": _TIMESTAMP,
    },
    "stored_order_lines": {
        "order_id": _LONG,
        "customer_id": _LONG,
        "customer_fname": _TEXT,
        "customer_lname": _TEXT,
        "city": _TEXT,
        "state": _TEXT,
        "pincode": _LONG,
        "item_id": _LONG,
        "product_id": _LONG,
        "quantity": _LONG,
        "price": _FLOAT,
        "subtotal": _FLOAT,
    },
    "sample_first_load": _SAMPLE_SCHEMA,
    "sample_next_load": _SAMPLE_SCHEMA,
}
DEFAULT_CUSTOMER_DETAILS = {
    "customer_fname": "Ida",
    "customer_lname": "Voss",
    "city": "Elm",
    "state": "AA",
    "pincode": 1000,
}


def at(seconds: float) -> datetime.datetime:
    return START_TIME + datetime.timedelta(seconds=seconds)


def make_item(
    item_id=1, product=10, quantity=1, price=2.5, subtotal=2.5, **extra
) -> dict:
    return {
        "order_item_id": item_id,
        "order_item_product_id": product,
        "order_item_quantity": quantity,
        "order_item_product_price": price,
        "order_item_subtotal": subtotal,
        **extra,
    }


def order(order_id=1, customer=7, items=(make_item(),), **fields) -> str:
    payload = {
        "order_id": order_id,
        "customer_id": customer,
        **DEFAULT_CUSTOMER_DETAILS,
        "line_items": items,
    }
    return json.dumps(payload | fields, ensure_ascii=False)


def line(
    order_id=1, customer=7, item_id=1, product=10, quantity=1, price=2.5, **fields
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer,
        **DEFAULT_CUSTOMER_DETAILS,
        "item_id": item_id,
        "product_id": product,
        "quantity": quantity,
        "price": price,
        "subtotal": price,
    } | fields


def message(value, seconds=0, key=b"7", partition=0, **fields) -> dict:
    return {
        "key": key,
        "value": value.encode() if isinstance(value, str) else value,
        "topic": ORDER_TOPIC,
        "partition": partition,
        "timestamp": at(seconds),
        "timestampType": 0,
    } | fields


def assign_offsets(messages, first_offset=0) -> list[dict]:
    """Assign increasing offsets to messages that don't already have one."""
    return [
        {"offset": offset} | msg for offset, msg in enumerate(messages, first_offset)
    ]


def make_report(
    line_no, seconds, offset=None, error=None, file_name="a.json", **fields
) -> dict:
    return {
        "file_name": file_name,
        "line_no": line_no,
        "topic": ORDER_TOPIC,
        "partition": None if offset is None else 0,
        "offset": offset,
        "error": error,
        "reported_at": at(seconds),
    } | fields


def make_commit(
    batch_id, partition, next_offset, query_name="order_ingest", topic=ORDER_TOPIC
) -> dict:
    return {
        "query_name": query_name,
        "batch_id": batch_id,
        "topic": topic,
        "partition": partition,
        "next_offset": next_offset,
        "committed_at": at(batch_id),
    }


def make_file_lines(file_name, round_no, lines) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "round_no": round_no, "line": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_arrow_table(export_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(EXPORT_SCHEMAS[export_name]))


def make_df(spark, export_name: str, rows):
    return spark.createDataFrame(make_arrow_table(export_name, rows))


def make_messages_df(spark, messages):
    return make_df(spark, "order_messages", assign_offsets(messages))


def make_lines_df(spark, lines):
    return make_df(spark, "stored_order_lines", lines)


def add_parquet_file(folder, table: pa.Table, name: str | None = None) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / "_writing")
    (folder / "_writing").rename(folder / f"{name or uuid.uuid4().hex}.parquet")


def write_dataset(folder, **exports) -> str:
    """Write one Parquet file per export and return the folder. Omitted exports are empty."""
    for export_name in EXPORT_SCHEMAS:
        pq.write_table(
            make_arrow_table(export_name, exports.get(export_name, [])),
            Path(folder) / f"{export_name}.parquet",
        )
    return str(folder)


class TopicFixture:
    """A folder-backed test topic that writes one Parquet file per ``send`` call."""

    def __init__(self, spark, folder):
        Path(folder).mkdir(parents=True)
        self.topic = FolderTopic(spark, ORDER_TOPIC, str(folder))
        self._next_offset = 0

    def send(self, *messages) -> None:
        add_parquet_file(
            self.topic.folder,
            make_arrow_table(
                "order_messages", assign_offsets(messages, self._next_offset)
            ),
        )
        self._next_offset += len(messages)


@contextmanager
def session_setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def local_path(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def unregister_table(table) -> None:
    """Drop a table but keep its files, simulating a restart with Spark's default catalog."""
    if is_keyed(table):
        table.sql("DROP VIEW IDENTIFIER(:table)")
    get_backing_table(table).sql("DROP TABLE IDENTIFIER(:table)")


def delete_last_commit(settings) -> None:
    """Delete the last checkpoint commit to simulate a crash after writing that micro-batch."""
    [commits_dir] = local_path(settings.checkpoint).rglob("commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in list(commits_dir.iterdir()):
        if entry.name.lstrip(".").split(".")[0] == str(last_batch_id):
            entry.unlink()
