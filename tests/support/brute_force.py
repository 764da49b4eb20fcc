"""Naive pure-Python reference implementations of the decoder, detectors and IP blocking."""

import json
from collections import defaultdict
from decimal import Decimal

from botsieve.settings import DEFAULT_THRESHOLDS, DEFAULT_TIMING
from tests.support.rows import MICROS_PER_SECOND

YEAR_1 = -62_135_596_800 * MICROS_PER_SECOND
YEAR_10000 = 253_402_300_800 * MICROS_PER_SECOND


def _reject_json_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_json_constant
)


def parse_json_object(raw):
    text = raw.decode(errors="replace") if isinstance(raw, bytes) else raw or ""
    try:
        value, _ = _DECODER.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_bounded_int(value, low, high):
    is_valid = (
        isinstance(value, Decimal) and low <= value < high and value == int(value)
    )
    return int(value) if is_valid else None


def decode(raw, unit_micros):
    """Return ``(event, None)`` for a valid payload, or ``(None, reason)`` for an invalid one."""
    fields = parse_json_object(raw)
    if fields is None:
        return None, "json"
    category_id = to_bounded_int(fields.get("category_id"), -(2**31), 2**31)
    unix_time = to_bounded_int(
        fields.get("unix_time"), YEAR_1 // unit_micros, YEAR_10000 // unit_micros
    )
    ip = fields.get("ip")
    event_type = fields.get("type")
    checks = {
        "category_id": category_id is not None,
        "unix_time": unix_time is not None,
        "ip": isinstance(ip, str),
        "type": isinstance(event_type, str),
    }
    for key, passed in checks.items():
        if not passed:
            return None, key
    ts = unix_time * unit_micros
    return {
        "ip": ip,
        "ts": ts,
        "category_id": category_id,
        "event_type": event_type,
    }, None


def decode_valid_events(rows, column, unit_micros):
    decoded = ((row, decode(row[column], unit_micros)[0]) for row in rows)
    return [
        {k: v for k, v in row.items() if k != column} | event
        for row, event in decoded
        if event
    ]


def drop_incomplete_rows(rows):
    return [row for row in rows if None not in row.values()]


def figures(events, whole_ratio):
    event_types = [event["event_type"] for event in events]
    clicks = event_types.count("click")
    views = event_types.count("view")
    if whole_ratio:
        ratio = clicks // views if views else 0
    else:
        ratio = clicks / (len(event_types) - clicks) if clicks < len(event_types) else 0
    return {
        "request_count": len(events),
        "categories_count": len({event["category_id"] for event in events}),
        "click_view_ratio": float(ratio),
    }


def is_bot(metrics, thresholds=DEFAULT_THRESHOLDS):
    limits = (thresholds.max_requests, thresholds.max_categories, thresholds.max_ratio)
    return any(
        limit is not None and value > limit
        for value, limit in zip(metrics.values(), limits)
    )


def _candidate_ticks(ts_micros, window_s, timing):
    slide_micros = timing.slide_s * MICROS_PER_SECOND
    return range(
        ts_micros // slide_micros * slide_micros,
        ts_micros + window_s * MICROS_PER_SECOND + slide_micros,
        slide_micros,
    )


def _compute_detections(groups, time_column, whole_ratio, thresholds):
    detections = []
    for (tick, ip), events in groups.items():
        metrics = figures(events, whole_ratio)
        if is_bot(metrics, thresholds):
            detections.append({time_column: tick, "ip": ip, **metrics})
    return detections


def windowed_detections(events, thresholds=DEFAULT_THRESHOLDS, timing=DEFAULT_TIMING):
    groups = defaultdict(list)
    for event in events:
        for window_end in _candidate_ticks(event["ts"], timing.window_s, timing):
            if (
                window_end - timing.window_s * MICROS_PER_SECOND
                <= event["ts"]
                < window_end
            ):
                groups[window_end, event["ip"]].append(event)
    return _compute_detections(groups, "window_end", True, thresholds)


def trailing_detections(events, thresholds=DEFAULT_THRESHOLDS, timing=DEFAULT_TIMING):
    groups = defaultdict(list)
    for event in events:
        for tick in _candidate_ticks(
            event["arrival_ts"], timing.arrival_window_s, timing
        ):
            in_arrival_window = (
                tick - timing.arrival_window_s * MICROS_PER_SECOND
                < event["arrival_ts"]
                <= tick
            )
            if (
                in_arrival_window
                and event["ts"] > tick - timing.window_s * MICROS_PER_SECOND
            ):
                groups[tick, event["ip"]].append(event)
    return _compute_detections(groups, "tick", False, thresholds)


def blocked_ip_totals(events):
    admitted_events = defaultdict(list)
    refused_counts = defaultdict(int)
    block_starts = defaultdict(list)
    for event in sorted(
        events, key=lambda event: (event["arrival_ts"], event["event_id"])
    ):
        ip, now = event["ip"], event["arrival_ts"]
        if block_starts[ip] and now < block_starts[ip][-1] + 600 * MICROS_PER_SECOND:
            refused_counts[ip] += 1
            continue
        admitted_events[ip].append(event)
        recent_events = [
            e
            for e in admitted_events[ip]
            if now - e["arrival_ts"] < 600 * MICROS_PER_SECOND
        ]
        if is_bot(figures(recent_events, whole_ratio=False)):
            block_starts[ip].append(now)
    return [
        {
            "ip": ip,
            "admitted_events": len(admitted_events[ip]),
            "refused_events": refused_counts[ip],
            "block_count": len(starts),
            "first_blocked_at": starts[0],
        }
        for ip, starts in block_starts.items()
        if starts
    ]
