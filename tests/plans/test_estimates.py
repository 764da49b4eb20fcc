"""Check that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from botsieve.plans import blocklist, blocklist_sql, feeds, traffic, traffic_sql
from tests.support import brute_force
from tests.support.rows import (
    MICROS_PER_SECOND,
    index_by_key,
    from_spark,
    from_sql,
    from_table,
)


def fraction_within_tolerance(pairs, abs_tol, rel_tol):
    is_close = [
        abs(estimate - exact) <= max(abs_tol, rel_tol * exact)
        for estimate, exact in pairs
    ]
    return sum(is_close) / len(is_close)


def test_window_categories(spark, data_dir):
    exact = index_by_key(
        from_sql(data_dir, traffic_sql.WINDOW_PROFILES), "window_end", "ip"
    )
    approx = index_by_key(
        from_spark(traffic.window_categories_approx(spark, data_dir)),
        "window_end",
        "ip",
    )
    assert approx.keys() == exact.keys()
    assert all(
        row["request_count"] == exact[key]["request_count"]
        for key, row in approx.items()
    )
    pairs = [
        (row["categories_estimate"], exact[key]["categories_count"])
        for key, row in approx.items()
    ]
    assert min(pairs)[0] >= 1
    assert fraction_within_tolerance(pairs, 1, 0.15) >= 0.99
    assert fraction_within_tolerance(pairs, 5, 0.5) == 1


def test_distinct_ips_rollup(spark, data_dir):
    key_columns = ("event_date", "category_id")
    exact = index_by_key(
        from_sql(data_dir, traffic_sql.EXACT_DISTINCT_IPS), *key_columns
    )
    approx = index_by_key(
        from_spark(traffic.distinct_ips_rollup_approx(spark, data_dir)), *key_columns
    )
    assert approx.keys() == exact.keys()
    for group, row in approx.items():
        levels = [
            name
            for name, value in zip(("date", "category"), group)
            if value is not None
        ]
        assert row["grain"] == ("_".join(levels) or "all")
        assert row["request_count"] == exact[group]["request_count"]
    pairs = [(row["ip_estimate"], exact[group]["ips"]) for group, row in approx.items()]
    assert fraction_within_tolerance(pairs, 2, 0.06) >= 0.99
    assert fraction_within_tolerance(pairs, 4, 0.15) == 1


def test_heavy_hitters(spark, data_dir):
    key_columns = ("arrival_date", "ip")
    exact = index_by_key(
        from_sql(data_dir, traffic_sql.EXACT_DAILY_REQUESTS), *key_columns
    )
    approx = index_by_key(
        from_spark(traffic.heavy_hitter_ips_approx(spark, data_dir)), *key_columns
    )
    shares = {
        group: row["requests"] / row["day_events"] for group, row in exact.items()
    }
    assert {group for group, share in shares.items() if share >= 0.005} <= approx.keys()
    for group, row in approx.items():
        assert shares[group] >= 0.004
        assert row["day_events"] == exact[group]["day_events"]
        assert (
            abs(row["request_estimate"] - exact[group]["requests"])
            <= 0.001 * row["day_events"]
        )


def test_delay_quantiles(spark, data_dir):
    hour_micros = 3600 * MICROS_PER_SECOND
    delays = defaultdict(list)
    for event in brute_force.drop_incomplete_rows(from_table(data_dir, "ad_events")):
        delays[(event["arrival_ts"] // hour_micros * hour_micros,)].append(
            (event["arrival_ts"] - event["ts"]) / MICROS_PER_SECOND
        )
    approx = index_by_key(
        from_spark(feeds.arrival_delay_quantiles_approx(spark, data_dir)), "hour_start"
    )
    assert approx.keys() == delays.keys()
    for key, row in approx.items():
        sorted_delays = sorted(delays[key])
        count = len(delays[key])
        assert (row["event_count"], row["max_s"]) == (count, sorted_delays[-1])
        for column, quantile in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
            min_rank = bisect_left(sorted_delays, row[column]) + 1
            max_rank = bisect_right(sorted_delays, row[column])
            rank_tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_blocklist_filter(spark, data_dir):
    exact = index_by_key(from_sql(data_dir, blocklist_sql.EXACT_SCREENING), "ip")
    approx = index_by_key(
        from_spark(blocklist.blocklist_filter_approx(spark, data_dir)), "ip"
    )
    assert approx.keys() == exact.keys()
    predictions_by_label = defaultdict(list)
    for ip, row in approx.items():
        assert row["row_count"] == exact[ip]["row_count"]
        predictions_by_label[exact[ip]["was_blocked"]].append(row["maybe_blocked"])
    assert all(predictions_by_label[True])
    assert (
        sum(predictions_by_label[False]) <= 0.02 * len(predictions_by_label[False]) + 5
    )
