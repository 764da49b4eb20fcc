"""Test the options and rows passed to the Kafka and Cassandra connectors, using a fake data source.

The host names are placeholders; no connections are made.
"""

import json
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from botsieve.settings import Timing
from botsieve.sinks.blocklists import CassandraBlocklist
from botsieve.sinks.detections import DetectorSink
from botsieve.sources.tables import SCHEMAS
from botsieve.sources.topics import KafkaTopic, ReadProgress
from botsieve.streaming.chain import Chain
from tests.support.events import (
    BASE_UNIX_TIME,
    at,
    serialize_event,
    create_blocklist_writes_df,
)
from tests.support.rows import from_spark, to_spark


@pytest.fixture
def written(spark, tmp_path):
    """Register the 'stand_in' data source and return a getter for its last write's options and rows."""
    last_write_path = str(tmp_path / "written.json")
    broker_path = str(tmp_path / "broker.json")

    class FakeReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield 2, 7, datetime(2024, 1, 1, tzinfo=UTC), json.dumps(
                self.options
            ).encode()

        def write(self, rows):
            if row_dicts := [row.asDict() for row in rows]:
                Path(last_write_path).write_text(json.dumps([self.options, row_dicts]))
            return WriterCommitMessage()

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(json.loads(Path(broker_path).read_text()))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            messages = enumerate(json.loads(Path(broker_path).read_text()))
            rows = [
                (0, offset, datetime.fromtimestamp(ts, UTC), payload.encode())
                for offset, (ts, payload) in messages
            ]
            return iter(rows[start["next"] : end["next"]])

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            return FakeReaderWriter(self.options)

    spark.dataSource.register(FakeDataSource)
    return lambda: json.loads(Path(last_write_path).read_text())


def test_kafka_read_maps_messages_to_topic_records(spark, written):
    records_df = KafkaTopic(
        spark, "broker:9092", "events", {"minPartitions": "64"}, "stand_in"
    ).read()
    assert records_df.dtypes == to_spark(spark, SCHEMAS["topic_records"], []).dtypes
    (record,) = from_spark(records_df)
    assert json.loads(record.pop("payload")) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingoffsets": "earliest",
        "minpartitions": "64",
    }
    assert record == {"partition_id": 2, "record_offset": 7, "arrival_ts": at(0)}


def test_kafka_publish_writes_lines_unchanged(spark, written):
    lines_df = to_spark(spark, "line_text STRING", [(" a ",), ("",)]).coalesce(1)
    KafkaTopic(spark, "broker:9092", "events", data_source="stand_in").publish(
        lines_df, 0
    )
    options = {"kafka.bootstrap.servers": "broker:9092", "topic": "events"}
    assert written() == [options, [{"value": " a "}, {"value": ""}]]


def test_cassandra_upsert_writes_unexpired_blocks_with_ttl(spark, written):
    blocklist = CassandraBlocklist(spark, "store", "ads", data_source="stand_in")
    writes_df = create_blocklist_writes_df(
        spark, [("a", int(time.time()) - BASE_UNIX_TIME, 21), ("long expired", 0, 21)]
    )
    blocklist.upsert(writes_df.coalesce(1))
    options, rows = written()
    assert options == {
        "spark.cassandra.connection.host": "store",
        "spark.cassandra.connection.port": "9042",
        "keyspace": "ads",
        "table": "blocked_ips",
        "ttl": "600",
    }
    assert rows == [
        {"ip": "a", "request_count": 21, "click_view_ratio": 0, "categories_count": 1}
    ]


def test_kafka_reports_backlog_only_for_full_batches():
    topic = KafkaTopic(None, "broker:9092", "events", {"maxOffsetsPerTrigger": "100"})
    assert topic.earliest_unread(ReadProgress(500, 98, [7, 3, 9])) == 3
    assert topic.earliest_unread(ReadProgress(500, 60, [7, 3, 9])) is None
    assert topic.earliest_unread(ReadProgress(500, 0, [])) is None


@pytest.mark.parametrize("detector", ["trailing", "windowed"])
def test_kafka_to_cassandra_pipeline_resumes_after_restart(
    spark, written, tmp_path, detector
):
    topic = KafkaTopic(spark, "broker:9092", "events", data_source="stand_in")
    blocklist = CassandraBlocklist(spark, "store", "ads", data_source="stand_in")
    sink = DetectorSink(spark, str(tmp_path), blocklist)
    messages = []
    pipeline = Chain(
        spark, None, topic, sink, f"{tmp_path}/checkpoint", timing=Timing(slide_s=1)
    )
    for _ in range(2):
        messages += [
            (int(time.time()) - 1, serialize_event("a", int(time.time()) - 2))
        ] * 11
        (tmp_path / "broker.json").write_text(json.dumps(messages))
        pipeline.catch_up(detector)
    expected_row = {
        "ip": "a",
        "request_count": 22,
        "click_view_ratio": 0,
        "categories_count": 1,
    }
    assert written()[1] == [expected_row]
