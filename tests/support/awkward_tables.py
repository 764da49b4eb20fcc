"""Generate small test tables that cover edge cases and boundary conditions.

All rows, including the corrupt ones, are synthetic.
"""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rows import MICROS_PER_SECOND

DAY_1_START = 1_709_510_400 * MICROS_PER_SECOND
HOUR = 3600 * MICROS_PER_SECOND
SNAPSHOT_TIME = DAY_1_START + 60 * HOUR

# Events are clustered around the cutoff and snapshot times used by the queries.
_BOUNDARY_TIMES = [DAY_1_START + hours * HOUR for hours in (24, 48, 60, 72)]
_IPS = [
    *(f"192.0.2.{host}" for host in range(14)),
    *(f"198.51.100.{host}" for host in (1, 99, 255)),
    *("192.0.2.01", "192.0.2.256", "192.0.2.1\n", " 192.0.2.1"),
    *("", "2001:db8::1", "\uff11.2", "\U0001f916"),
]
_EVENT_TYPE_MIXES = [
    ["click"],
    ["view"],
    ["click"] * 7 + ["view"],
    ["click"] * 6 + ["purchase"],
    ["click", "view", "view", "Click", "click ", "", 'vi"ew\\\n\u2028'],
]
_DELAYS_S = [1] * 12 + [
    30,
    0,
    -30,
    -7200,
    599,
    600,
    601,
    659,
    660,
    900,
    1230,
    86_400,
    129_600,
]

EDGE_CASE_LINES = [
    "",
    "   ",
    "null",
    "17",
    '"text"',
    "{}",
    "collector restarted",
    '[{"unix_time": 5, "category_id": 1, "ip": "a", "type": "b"}]',
    "{'unix_time': 5, 'category_id': 1, 'ip': 'a', 'type': 'b'}",
    '\ufeff{"unix_time": 5, "category_id": 1, "ip": "a", "type": "b"}',
    '{"unix_time": 5, "category_id": 1, "ip": "a", "type": "b",}',
    '{"unix_time": 5, "category_id": 1, "ip": "a", "type": "b"',
    '{"unix_time": 5, "category_id": 1, "ip": "a", "type": "b", "x": NaN}',
    '{"unix_time": 5, "category_id": 1.5, "ip": 7, "type": "b"}',
    '{"unix_time": "5", "category_id": 1, "ip": "a", "type": "b"}',
    '{"unix_time": -9223372036854775808, "category_id": 1, "ip": "a", "type": "b"}',
    '{"unix_time": 100000000000000, "category_id": 1, "ip": "a", "type": "b"}',
    '{"unix_time": -99999999999, "category_id": 1, "ip": "a", "type": "b"}',
    '{"unix_time": 99999999999999999, "category_id": 1, "ip": "a", "type": "b"}',
    '{"unix_time": 5, "category_id": 1, "IP": "a", "type": "b", "": true}',
    '{"unix_time": 5, "category_id": 1, "ip": "a", "type": {"k": {"n": 1, "n": 2}, "type": "b"}}',
    ' {"ip": 1, "unix_time": 5.0, "category_id": 1e3, "ip": "a",'
    ' "\\u0074ype": "b", "x": [null]} tail',
]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    timestamp = pa.timestamp("us", "UTC")
    string = pa.string()
    int64 = pa.int64()
    int32 = pa.int32()
    metric_fields = {
        "request_count": int32,
        "click_view_ratio": pa.float32(),
        "categories_count": int32,
    }

    def write_table(name, rows, **columns):
        row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
        rng.shuffle(row_dicts)
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(columns)),
            f"{data_dir}/{name}.parquet",
        )

    writes = _generate_block_writes(rng)
    event_fields = {
        "ip": string,
        "ts": timestamp,
        "category_id": int32,
        "event_type": string,
        "arrival_ts": timestamp,
    }
    record_fields = {
        "partition_id": int64,
        "record_offset": int64,
        "arrival_ts": timestamp,
        "payload": pa.binary(),
    }
    commit_fields = {
        "consumer_group": string,
        "partition_id": int64,
        "next_offset": int64,
        "committed_at": timestamp,
    }
    threshold_fields = {
        "max_requests": int32,
        "max_categories": int32,
        "max_ratio": int32,
    }
    site_event_fields = {
        "ts": pa.timestamp("us"),
        "user_id": int64,
        "event_type": string,
        "props": string,
    }
    write_table("ad_events", _generate_ad_events(rng), event_id=int64, **event_fields)
    write_table("topic_records", _records(rng), **record_fields)
    write_table(
        "log_lines",
        _generate_log_lines(rng),
        file_id=int64,
        line_no=int64,
        line_text=string,
    )
    write_table(
        "block_writes",
        writes,
        write_id=int64,
        ip=string,
        **metric_fields,
        blocked_at=timestamp,
        detector=string,
    )
    write_table(
        "blocked_ips",
        _generate_blocked_ips(rng, writes),
        ip=string,
        **metric_fields,
        blocked_at=timestamp,
    )
    write_table(
        "ip_labels",
        _generate_labels(rng),
        ip=string,
        is_bot=pa.bool_(),
        labelled_at=timestamp,
    )
    write_table("offset_commits", _generate_offset_commits(rng), **commit_fields)
    write_table(
        "rule_sets",
        [(1, 20, 5, 5), (2, None, None, None), (3, None, 2, 0)],
        rule_set_id=int64,
        **threshold_fields,
    )
    write_table("events", _generate_site_events(rng), **site_event_fields)


def _random_time_near(rng, center_ts, max_offset_s):
    """Return a random timestamp on a 30-second tick, 1 ms from a tick, or between two ticks."""
    tick = (
        center_ts
        + rng.randint(-max_offset_s // 30, max_offset_s // 30) * 30 * MICROS_PER_SECOND
    )
    return tick + rng.choice([0, 0, 1000, -1000, rng.randrange(30_000) * 1000])


def _events(rng):
    events = []
    for boundary_ts in _BOUNDARY_TIMES:
        for ip in _IPS:
            event_types = rng.choice(_EVENT_TYPE_MIXES)
            categories = rng.sample(
                [-(2**31), 0, 2**31 - 1, *range(1000, 1006)], rng.choice([1, 2, 7])
            )
            for _ in range(rng.choice([0, 1, 8, 20, 60])):
                arrival_ts = _random_time_near(rng, boundary_ts, 900)
                ts = arrival_ts - rng.choice(_DELAYS_S) * MICROS_PER_SECOND
                events.append(
                    (
                        ip,
                        ts,
                        rng.choice(categories),
                        rng.choice(event_types),
                        arrival_ts,
                    )
                )
    events += [
        (*event[:4], event[4] + 30 * MICROS_PER_SECOND)
        for event in rng.sample(events, 150)
    ]
    for _ in range(70):
        events.append(
            (
                "clock-at-1970",
                _random_time_near(rng, 0, 600),
                1000,
                "view",
                _random_time_near(rng, _BOUNDARY_TIMES[0], 90),
            )
        )
    for step in range(90):
        ts = SNAPSHOT_TIME + (step * 34 + step // 60 * 400) * MICROS_PER_SECOND
        events.append(("paced", ts, 1000, "view", ts + MICROS_PER_SECOND))
    for bot_index in range(9):
        for offset_s in range(bot_index * 2, bot_index * 2 + 7):
            events.append(
                (
                    f"ring-{bot_index * 4 % 9}",
                    SNAPSHOT_TIME + offset_s * MICROS_PER_SECOND,
                    1001,
                    "click",
                    SNAPSHOT_TIME + HOUR,
                )
            )
    return events


def _generate_ad_events(rng):
    rows = [[event_id, *event] for event_id, event in enumerate(_events(rng))]
    for row in rng.sample(rows, 40):
        row[rng.randint(1, 4)] = None
    hot_key_duplicates = [
        [-1, _IPS[0], SNAPSHOT_TIME - MICROS_PER_SECOND, 1000, "click", SNAPSHOT_TIME]
    ] * (len(rows) // 2)
    return rows + rng.choices(rows, k=100) + hot_key_duplicates


def _serialize_event(event, unit_micros):
    ip, ts, category_id, event_type, _ = event
    fields = {
        "unix_time": ts // unit_micros,
        "category_id": category_id,
        "ip": ip,
        "type": event_type,
    }
    return json.dumps(fields, ensure_ascii=False)


def _records(rng):
    time_units = [1000] * 30 + [1, MICROS_PER_SECOND]
    messages = [
        (event[4], _serialize_event(event, rng.choice(time_units)).encode())
        for event in _events(rng)
    ]
    invalid_utf8 = (
        b'{"unix_time":5,"category_id":1,"ip":"\xff\xe2\x82","type":"\xed\xa0\x80"}'
    )
    edge_case_payloads = [
        None,
        b"\x1f\x8b\x00",
        invalid_utf8,
        *(line.encode() for line in EDGE_CASE_LINES),
    ]
    messages += [
        (DAY_1_START + i // 4, payload) for i, payload in enumerate(edge_case_payloads)
    ]
    messages.sort(key=lambda message: message[0])
    return [
        (rng.choice([0, 0, 1, 7]), 2**33 + 2 * i, *message)
        for i, message in enumerate(messages)
    ]


def _generate_log_lines(rng):
    lines = [_serialize_event(event, MICROS_PER_SECOND) for event in _events(rng)]
    rng.shuffle(lines)
    rows = [(i % 3, i // 3 + 1, line) for i, line in enumerate(lines)]
    return rows + [(-5, 2 * i + 1, line) for i, line in enumerate(EDGE_CASE_LINES)]


def _generate_block_writes(rng):
    ip_boundary_pairs = [
        (ip, boundary_ts) for ip in _IPS for boundary_ts in _BOUNDARY_TIMES
    ]
    blocks = [
        (ip, _random_time_near(rng, ts, 1500))
        for ip, ts in ip_boundary_pairs
        for _ in range(rng.choice([0, 2, 9]))
    ]
    blocks += [
        (ip, ts + rng.choice([0, 600, 1800]) * MICROS_PER_SECOND)
        for ip, ts in rng.sample(blocks, 90)
    ]
    rng.shuffle(blocks)
    detectors = ["trailing", "windowed", "unknown", None]
    rows = [
        (write_id, ip, rng.randint(1, 99), rng.random(), 3, ts, rng.choice(detectors))
        for write_id, (ip, ts) in enumerate(blocks, start=-5)
    ]
    return rows + rng.choices(rows, k=40)


def _generate_blocked_ips(rng, writes):
    snapshot_by_ip = {
        row[1]: row[2:6]
        for row in sorted(writes, key=lambda row: row[5])
        if row[5] <= SNAPSHOT_TIME
    }
    rows = [
        ("by-hand", None, None, None, SNAPSHOT_TIME),
        ("ahead-of-time", 1, 1.0, 1, SNAPSHOT_TIME + 1),
    ]
    for ip, (request_count, ratio, categories_count, blocked_at) in list(
        snapshot_by_ip.items()
    )[3:]:
        offset_micros = rng.choice([0, 0, -MICROS_PER_SECOND, MICROS_PER_SECOND])
        rows.append(
            (
                ip,
                rng.choice([request_count, None]),
                ratio,
                categories_count,
                blocked_at + offset_micros,
            )
        )
    return rows


def _generate_labels(rng):
    label_times = [DAY_1_START + day * 24 * HOUR for day in (4, 9, 10)]
    return [
        (ip, rng.choice([True, False, False, None]), rng.choice(label_times))
        for ip in [*_IPS[2:], "idle"]
    ]


def _generate_offset_commits(rng):
    offsets = [0, 2**33 + 1, 2**33 + 500, 2**40]
    rows = [
        (
            rng.choice("aAb"),
            rng.choice([0, 1]),
            rng.choice(offsets),
            rng.choice(_BOUNDARY_TIMES),
        )
        for _ in range(30)
    ]
    return [*rows, ("elsewhere", 99, 5, SNAPSHOT_TIME)]


def _generate_site_events(rng):
    edge_case_props = [
        None,
        "",
        "[3]",
        '{"k": -1}',
        '{"k": 3.0}',
        '{"k": "3"}',
        '{"k": 9223372036854775808}',
    ]
    props = [
        *edge_case_props,
        *(json.dumps({"k": k}) for k in [*range(15, 30), 2**63 - 1]),
    ]
    timestamps = [
        None,
        *range(DAY_1_START, DAY_1_START + 200 * HOUR, 4320 * MICROS_PER_SECOND),
    ]
    user_ids = [None, -1, 0, 254, 255, 70_000]
    event_types = ["click", "click", "view", "error", None]
    return [
        [rng.choice(values) for values in (timestamps, user_ids, event_types, props)]
        for _ in range(500)
    ]
