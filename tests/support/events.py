"""Builders for test events. Times are given in seconds after ``BASE_UNIX_TIME``."""

import json

from botsieve.sources.tables import SCHEMAS
from tests.support.rows import MICROS_PER_SECOND, to_spark

BASE_UNIX_TIME = 1_704_067_200


def at(seconds):
    return round((BASE_UNIX_TIME + seconds) * MICROS_PER_SECOND)


def event(ip, ts, arrival=None, category_id=1000, event_type="view", event_id=0):
    return {
        "event_id": event_id,
        "ip": ip,
        "ts": at(ts),
        "category_id": category_id,
        "event_type": event_type,
        "arrival_ts": at(ts if arrival is None else arrival),
    }


def create_events_df(spark, events):
    return to_spark(spark, SCHEMAS["ad_events"], events)


def serialize_event(ip, unix_time, category_id=1000):
    return json.dumps(
        {"unix_time": unix_time, "category_id": category_id, "ip": ip, "type": "view"}
    )


def create_kafka_records_df(spark, messages):
    """Create a DataFrame of topic records from (arrival time, payload text) pairs."""
    rows = [
        (0, offset, at(arrival), payload.encode())
        for offset, (arrival, payload) in enumerate(messages)
    ]
    return to_spark(spark, SCHEMAS["topic_records"], rows)


def create_blocklist_writes_df(spark, writes):
    """Create a DataFrame of blocklist writes from (IP, block time, request count) tuples."""
    rows = [
        (write_id, ip, count, 0.0, 1, at(ts), None)
        for write_id, (ip, ts, count) in enumerate(writes)
    ]
    return to_spark(spark, SCHEMAS["block_writes"], rows)
