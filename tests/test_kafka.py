"""Options and records passed to the Kafka connector, tested with a fake that echoes them."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import datasource

from orderloom.operators.publishing import PublishCounts, publish_lines
from orderloom.schemas import MESSAGE_SCHEMA
from orderloom.sources import topics
from orderloom.sources.topics import KafkaTopic
from orderloom.streaming.sinks import append_stream
from tests.builders import make_file_lines, make_df, order

# Dummy broker address and password, used only in these tests.
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.jaas.config": 'password="not-a-real-one"',
}


@pytest.fixture
def topic(spark, monkeypatch):
    def serialize_options(options):
        return json.dumps(dict(options)).encode()

    class Reader(datasource.DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            yield None, serialize_options(self.options), self.options[
                "subscribe"
            ], 0, 0, None, 0

    class StreamReader(Reader, datasource.DataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": 1}

        def partitions(self, start, end):
            return [datasource.InputPartition(0)]

    class Writer(datasource.DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, iterator):
            records = [row.key + b"=" + row.value for row in iterator]
            Path(self.options["outbox"]).write_bytes(
                b"\n".join([serialize_options(self.options), *records])
            )
            return datasource.WriterCommitMessage()

    class EchoConnector(datasource.DataSource):
        def schema(self):
            return MESSAGE_SCHEMA

        def reader(self, schema):
            return Reader(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(EchoConnector)
    monkeypatch.setattr(topics, "_CONNECTOR", EchoConnector.name())
    return KafkaTopic(spark, "orders", CONNECTION_OPTIONS)


def test_stream_starts_at_earliest_offsets_with_rate_limit(topic, table, settings):
    rate_limited_topic = replace(topic, fail_on_data_loss=False).limited()
    append_stream(rate_limited_topic.stream(), table, settings).awaitTermination()
    assert json.loads(table.read().first().value) == CONNECTION_OPTIONS | {
        "subscribe": "orders",
        "startingoffsets": "earliest",
        "failondataloss": "false",
        "maxoffsetspertrigger": "50",
        "maxrecordsperpartition": "250000",
    }


def test_offset_range_specifies_every_partition(topic):
    with pytest.raises(ValueError, match="number of partitions"):
        topic.read(start={1: 5})
    options = json.loads(
        replace(topic, partitions=2).read({1: 5}, {0: 9}).first().value
    )

    assert json.loads(options["startingoffsets"]) == {"orders": {"0": -2, "1": 5}}
    assert json.loads(options["endingoffsets"]) == {"orders": {"0": 9, "1": -1}}
    assert options["failondataloss"] == "true"


def test_publish_sends_bytes_with_acks_all(spark, topic, tmp_path):
    connection_options = CONNECTION_OPTIONS | {"outbox": str(tmp_path / "sent")}
    payload = order(customer=7, city="Zoë")
    lines_df = make_df(
        spark, "order_file_lines", make_file_lines("a.json", 1, [payload, ""])
    ).coalesce(1)
    assert publish_lines(
        lines_df, replace(topic, options=connection_options)
    ) == PublishCounts(1, 1)

    options, record = (tmp_path / "sent").read_text(encoding="utf-8").splitlines()
    assert json.loads(options) == connection_options | {
        "topic": "orders",
        "kafka.acks": "all",
    }
    assert record == f"7={payload}"


def test_topic_repr_omits_secrets(spark):
    assert "password" not in repr(KafkaTopic(spark, "orders", CONNECTION_OPTIONS))
