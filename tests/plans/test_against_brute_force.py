"""Compare typed-event queries that have no SQL equivalent with brute-force implementations."""

import math
from collections import Counter, defaultdict
from statistics import fmean

from botsieve.operators.events import EVENT_FIELDS
from botsieve.plans import blocklist, feeds, rings
from tests.support import brute_force
from tests.support.rows import (
    MICROS_PER_SECOND,
    assert_same_rows,
    index_by_key,
    from_spark,
    from_table,
)


def load_events(data_dir):
    return brute_force.drop_incomplete_rows(from_table(data_dir, "ad_events"))


def load_clicks(data_dir):
    return [event for event in load_events(data_dir) if event["event_type"] == "click"]


def test_inline_blocking(spark, data_dir):
    expected = brute_force.blocked_ip_totals(load_events(data_dir))
    assert_same_rows(
        from_spark(blocklist.inline_blocking_stream(spark, data_dir)), expected
    )


def test_deduplication_keeps_one_on_time_event_per_key(spark, data_dir):
    event_ids_by_key = defaultdict(set)
    for event in load_events(data_dir):
        if 0 < event["arrival_ts"] - event["ts"] < 660 * MICROS_PER_SECOND:
            event_ids_by_key[tuple(event[name] for name in EVENT_FIELDS)].add(
                event["event_id"]
            )
    deduplicated = index_by_key(
        from_spark(feeds.dedup_events_stream(spark, data_dir)), *EVENT_FIELDS
    )
    assert deduplicated.keys() == event_ids_by_key.keys()
    assert all(
        row["event_id"] in event_ids_by_key[key] for key, row in deduplicated.items()
    )


def test_lockstep_core(spark, data_dir):
    edges = {
        (click["ip"], (click["category_id"], click["ts"] // MICROS_PER_SECOND))
        for click in load_clicks(data_dir)
    }
    core, previous_core = edges, None
    while core != previous_core:
        previous_core = core
        ip_degrees, slot_degrees = Counter(ip for ip, _ in core), Counter(
            slot for _, slot in core
        )
        core = {
            (ip, slot)
            for ip, slot in core
            if ip_degrees[ip] >= 3 and slot_degrees[slot] >= 3
        }
    total_slots = Counter(ip for ip, _ in edges)
    expected = [
        {"ip": ip, "core_slots": n, "all_slots": total_slots[ip]}
        for ip, n in ip_degrees.items()
    ]
    assert expected
    assert_same_rows(from_spark(rings.lockstep_core(spark, data_dir)), expected)


def test_suspicion_propagation(spark, data_dir):
    bots = {
        label["ip"] for label in from_table(data_dir, "ip_labels") if label["is_bot"]
    }
    categories_by_ip = defaultdict(set)
    ips_by_category = defaultdict(set)
    for click in load_clicks(data_dir):
        categories_by_ip[click["ip"]].add(click["category_id"])
        ips_by_category[click["category_id"]].add(click["ip"])
    scores = {ip: float(ip in bots) for ip in categories_by_ip}
    for _ in range(10):
        means = {
            category: fmean(scores[ip] for ip in ips)
            for category, ips in ips_by_category.items()
        }
        scores = {
            ip: 0.15 * (ip in bots)
            + 0.85 * fmean(means[c] for c in categories_by_ip[ip])
            for ip in categories_by_ip
        }
    expected = [
        {"ip": ip, "known_bot": ip in bots, "score": score}
        for ip, score in scores.items()
    ]
    assert_same_rows(from_spark(rings.suspicion_propagation(spark, data_dir)), expected)


def test_load_test_table_matches_feed_size(spark, data_dir):
    duration_s = math.ceil(len(from_table(data_dir, "ad_events")) / 20)
    rows_by_key = index_by_key(
        from_spark(feeds.load_test_table(spark, data_dir)),
        "unix_time",
        "is_bot",
        "slot",
    )
    assert rows_by_key.keys() == {
        (1_709_510_400 + second, is_bot, slot)
        for second in range(duration_s)
        for is_bot in (False, True)
        for slot in range(10)
    }
