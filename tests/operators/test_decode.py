"""Tests for event decoding. All payloads, including the malformed ones, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from botsieve.functions.wire import TimeUnit, serialize_event
from botsieve.operators.decode import (
    filter_valid_records,
    decode_lines,
    decode_records,
    rejected,
)
from botsieve.operators.events import EVENT_FIELDS
from tests.support import brute_force
from tests.support.events import event, create_events_df
from tests.support.rows import from_spark, to_spark, collect_sorted_tuples


def line(unix_time="5", category_id="1000", ip='"a"', event_type='"view"', more=""):
    fields = f'"unix_time": {unix_time}, "category_id": {category_id}, "ip": {ip}'
    return f'{{{fields}, "type": {event_type}{more}}}'


EXPECTED_REJECT_REASONS = {
    line(): None,
    line(category_id="1000.0"): None,
    line(category_id="1e3"): None,
    line(category_id="-2147483648"): None,
    line(ip='""'): None,
    line(ip="7", more=', "ip": "a"'): None,
    line(more=', "extra": {"ip": 1, "ip": [2]}'): None,
    line(unix_time="253402300799"): None,
    line(unix_time="-62135596800"): None,
    f" \t{line()} and more": None,
    line(category_id='"1000"'): "category_id",
    line(category_id="1000.5"): "category_id",
    line(category_id="1000.00000000000000000001"): "category_id",
    line(category_id="1.0005e3"): "category_id",
    line(category_id="1.0000000000000000001e3"): "category_id",
    line(category_id="1e-400"): "category_id",
    line(category_id="0.0e-400", unix_time="50000E-4"): None,
    line(category_id="2147483648"): "category_id",
    line(category_id="true"): "category_id",
    line(category_id="null", ip="null"): "category_id",
    line(unix_time="253402300800"): "unix_time",
    line(unix_time="-62135596801"): "unix_time",
    line(unix_time="9223372036854775807"): "unix_time",
    line(unix_time="1e400"): "unix_time",
    line(ip="17"): "ip",
    line(more=', "ip": null'): "ip",
    line(event_type='{"name": "view"}'): "type",
    line(more=","): "json",
    line(category_id="NaN"): "json",
    line(category_id="01"): "json",
    line(ip='"a\tb"'): "json",
    line().replace('"', "'"): "json",
    line()[:-1]: "json",
    f"[{line()}]": "json",
    "": "json",
}


def test_assigns_reject_reason_to_each_invalid_record(spark):
    decoded_df = decode_lines(
        to_spark(
            spark, "line_text STRING", [(text,) for text in EXPECTED_REJECT_REASONS]
        )
    )
    assert (
        dict(collect_sorted_tuples(decoded_df, "line_text", "reason"))
        == EXPECTED_REJECT_REASONS
    )
    assert filter_valid_records(decoded_df).count() + rejected(
        decoded_df
    ).count() == len(EXPECTED_REJECT_REASONS)


def test_decodes_valid_json_exceeding_parser_limits(spark):
    oversized_fields = [
        f'"x": {"[" * 1100}{"]" * 1100}',
        f'"x": {"9" * 1100}',
        f'"{"k" * 60_000}": 1',
    ]
    expected = {
        text.replace("{", f"{{{field}, ", 1): reason
        for text, reason in EXPECTED_REJECT_REASONS.items()
        for field in oversized_fields
    }
    expected[line(category_id=f"1000.{'0' * 1100}")] = None
    expected[line(more=f', "x": {"[" * 1100}{"]" * 1099}}}')] = "json"
    decoded_df = decode_lines(
        to_spark(spark, "line_text STRING", [(text,) for text in expected])
    )
    assert dict(collect_sorted_tuples(decoded_df, "line_text", "reason")) == expected


@pytest.mark.parametrize("unit", TimeUnit)
def test_fuzzed_payloads_match_python_reference_decoder(spark, unit):
    rng = random.Random(unit.value)
    replacements = [
        b"",
        *(bytes([byte]) for byte in b'{}[]",:.-+eE09 \\\t\x00\x7f\xff\xc3'),
    ]
    payloads = []
    for i in range(5000):
        payload = bytearray(rng.choice(list(EXPECTED_REJECT_REASONS)[:-1]).encode())
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload))
            payload[start : start + rng.randint(0, 1)] = rng.choice(replacements)
        payloads.append((i, bytes(payload)))

    for row in from_spark(
        decode_records(to_spark(spark, "number INT, payload BINARY", payloads), unit)
    ):
        expected, reason = brute_force.decode(row["payload"], unit.value)
        assert row["reason"] == reason, row
        assert expected is None or expected.items() <= row.items(), row


def test_serialize_decode_round_trip(spark):
    strings = [
        "",
        " padded ",
        'quote" back\\slash',
        "line\nbreak\r\u2028",
        "\x00",
        "grün \U0001f916",
    ]
    events_df = create_events_df(
        spark, [event(text, 0.125, event_type=text) for text in strings]
    )
    lines_df = events_df.select(
        serialize_event(TimeUnit.MILLISECONDS.from_timestamp("ts")).alias("line_text")
    )
    decoded_df = decode_lines(lines_df, TimeUnit.MILLISECONDS)
    assert collect_sorted_tuples(decoded_df, *EVENT_FIELDS) == collect_sorted_tuples(
        events_df, *EVENT_FIELDS
    )


def test_json_is_parsed_once_regardless_of_filters(spark):
    lines_df = spark.range(1).select(F.col("id").cast("string").alias("line_text"))
    decoded_df = decode_lines(lines_df)
    filtered_df = filter_valid_records(decoded_df).filter(
        "ip <> '' AND category_id > 0"
    )
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (decoded_df, filtered_df)
    ]
    assert plans[0].count("parseJson") == plans[1].count("parseJson")
    assert plans[1].count("parseJson(_text") == 1
