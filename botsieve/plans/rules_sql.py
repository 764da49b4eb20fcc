"""The results of :mod:`botsieve.plans.rules` in plain SQL."""

from botsieve.plans.shared_sql import (
    EVENTS_CTE,
    IN_WINDOWS_CTE,
    TICKS_CTE,
    TRAILING_METRICS,
    WINDOWED_METRICS,
    WINDOWS_CTE,
    WRITES_CTE,
    floor_to,
)

_EACH_DURATION = "unnest([60, 300, 600, 1800, 3600])"
_EACH_DELAY = "unnest([0, 60, 300, 660, 1800, 3600])"

_PEAKS = f"""{WINDOWS_CTE},
peaks AS (
    SELECT ip, max(request_count) AS requests, max(categories_count) AS categories,
        max(click_view_ratio) AS ratio
    FROM windows GROUP BY ip
)"""
_OVER_LIMITS = (
    "(requests > max_requests OR categories > max_categories OR ratio > max_ratio)"
)

RULE_ATTRIBUTION = f"""
WITH {WINDOWS_CTE}
SELECT request_count > 20 AS by_requests, categories_count > 5 AS by_categories,
    click_view_ratio > 5 AS by_ratio, count(*) AS profile_count, count(DISTINCT ip) AS ip_count
FROM windows GROUP BY 1, 2, 3
"""

DETECTOR_DISAGREEMENT = f"""
WITH {IN_WINDOWS_CTE}, {TICKS_CTE},
windows AS (SELECT e, ip, {WINDOWED_METRICS} FROM in_windows WHERE t < a GROUP BY e, ip)
SELECT to_timestamp(e) AS tick, ip, if(windows.flagged, 'windowed', 'trailing') AS flagged_by,
    coalesce(windows.request_count, 0) AS windowed_requests,
    coalesce(ticks.request_count, 0) AS trailing_requests
FROM windows FULL JOIN ticks USING (e, ip)
WHERE (windows.flagged IS TRUE) <> (ticks.flagged IS TRUE)
"""

REPEAT_INFLATED_DETECTIONS = f"""
WITH {WINDOWS_CTE},
once AS (
    SELECT e, ip, {WINDOWED_METRICS}
    FROM (SELECT DISTINCT e, ip, t, category_id, event_type FROM in_windows) GROUP BY e, ip
)
SELECT to_timestamp(e) AS window_end, ip, windows.request_count AS raw_requests,
    windows.click_view_ratio::BIGINT AS raw_ratio, once.request_count AS distinct_requests,
    once.click_view_ratio::BIGINT AS distinct_ratio
FROM windows JOIN once USING (e, ip) WHERE windows.flagged AND NOT once.flagged
"""

FIRST_RULE_BREACH = f"""
WITH {EVENTS_CTE},
looks AS (
    SELECT ip, breach_ts, {TRAILING_METRICS}
    FROM (SELECT DISTINCT ip, ts AS breach_ts, t AS x FROM complete_events)
    JOIN complete_events USING (ip) WHERE t <= x AND t > x - 600000000 GROUP BY ip, breach_ts
)
SELECT ip, breach_ts, request_count, categories_count, click_view_ratio FROM looks WHERE flagged
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY breach_ts) = 1
"""

DETECTION_LATENCY = f"""
WITH {EVENTS_CTE}, {TICKS_CTE},
caught AS (FROM ticks WHERE flagged QUALIFY row_number() OVER (PARTITION BY ip ORDER BY e) = 1)
SELECT ip, to_timestamp(e) AS first_tick, (e * 1000000 - earliest) / 1e6 AS latency_s,
    count(*) FILTER (event_type = 'click' AND a <= e * 1000000) AS clicks_before,
    count(*) FILTER (event_type = 'click' AND a > e * 1000000) AS clicks_after
FROM caught JOIN complete_events USING (ip) GROUP BY ip, e, earliest
"""

DETECTION_EVIDENCE = f"""
WITH {WINDOWS_CTE},
strongest AS (
    SELECT e, ip FROM windows WHERE flagged
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY request_count DESC, e DESC) = 1
)
SELECT ip, row_number() OVER (PARTITION BY ip ORDER BY t, event_id) AS seq,
    to_timestamp(e) AS window_end, event_id, ts, category_id, event_type
FROM in_windows JOIN strongest USING (e, ip)
"""

NEAR_THRESHOLD_IPS = f"""
WITH {WINDOWS_CTE},
near AS (
    SELECT ip, e - 30 * row_number() OVER (PARTITION BY ip ORDER BY e) AS run
    FROM windows WHERE request_count BETWEEN 16 AND 20
),
clean AS (
    SELECT ip, max(request_count) AS peak_requests
    FROM windows GROUP BY ip HAVING NOT bool_or(flagged)
)
SELECT ip, sum(n)::BIGINT AS near_windows, max(n) AS longest_run, peak_requests
FROM (SELECT ip, count(*) AS n FROM near GROUP BY ip, run) JOIN clean USING (ip)
GROUP BY ip, peak_requests HAVING sum(n) >= 20
"""

CLICK_ONLY_IPS = f"""
WITH {WINDOWS_CTE}
SELECT ip, count(*) AS missed_windows, max(click_count) AS peak_clicks,
    to_timestamp(min(e)) AS first_window_end,
    ip IN (SELECT ip FROM windows WHERE flagged) AS ever_flagged
FROM windows WHERE NOT flagged AND click_count > 5 AND view_count = 0 GROUP BY ip
"""

SUBNET_SWARMS = f"""
WITH {WINDOWS_CTE},
quads AS (
    SELECT ip, array_to_string(parts[1:3], '.') AS subnet
    FROM (SELECT DISTINCT ip, string_split(ip, '.') AS parts FROM complete_events)
    WHERE len(parts) = 4 AND list_has_all(range(256)::VARCHAR[], parts)
),
pools AS (
    SELECT e, subnet, count(DISTINCT ip) AS ip_count, {WINDOWED_METRICS}
    FROM in_windows JOIN quads USING (ip)
    JOIN (SELECT e, ip FROM windows WHERE NOT flagged) USING (e, ip) GROUP BY e, subnet
)
SELECT to_timestamp(e) AS window_end, subnet, ip_count, request_count, categories_count,
    click_view_ratio
FROM pools WHERE flagged
"""

RULE_SET_EVALUATION = f"""
WITH {_PEAKS},
judged AS (FROM peaks LEFT JOIN ip_labels USING (ip))
SELECT rule_set_id, count(ip) AS flagged_ips, count(*) FILTER (is_bot) AS true_positives,
    count(*) FILTER (NOT is_bot) AS false_positives, bots - true_positives AS false_negatives,
    true_positives / nullif(count(is_bot), 0) AS precision_score,
    true_positives / nullif(bots, 0) AS recall_score
FROM (SELECT *, (SELECT count(*) FROM judged WHERE is_bot) AS bots FROM rule_sets)
LEFT JOIN judged ON {_OVER_LIMITS} GROUP BY rule_set_id, bots
"""

LEARNED_RULE_THRESHOLDS = f"""
WITH {_PEAKS},
judged AS (
    SELECT *, labelled_at < TIMESTAMPTZ '2024-03-14 00:00:00+00' AS train
    FROM peaks JOIN ip_labels USING (ip) WHERE is_bot IS NOT NULL
),
grid AS (
    SELECT (n // 200 + 1)::INT AS max_requests, (n // 10 % 20 + 1)::INT AS max_categories,
        (n % 10 + 1)::INT AS max_ratio,
        (SELECT count(*) FROM judged WHERE is_bot AND train) AS train_bots,
        (SELECT count(*) FROM judged WHERE is_bot AND NOT train) AS test_bots
    FROM range(12000) AS points(n)
)
SELECT max_requests, max_categories, max_ratio,
    2 * count(*) FILTER (train AND is_bot)
        / greatest(count(*) FILTER (train) + train_bots, 1) AS train_f1,
    2 * count(*) FILTER (NOT train AND is_bot)
        / greatest(count(*) FILTER (NOT train) + test_bots, 1) AS test_f1
FROM grid LEFT JOIN judged ON {_OVER_LIMITS}
GROUP BY max_requests, max_categories, max_ratio, train_bots, test_bots
ORDER BY train_f1 DESC, max_requests DESC, max_categories DESC, max_ratio DESC LIMIT 1
"""

PROFILE_QUANTILES_APPROX = f"""
WITH {WINDOWS_CTE},
figures AS (
    SELECT unnest(['requests', 'categories', 'ratio']) AS metric,
        unnest([request_count, categories_count, click_view_ratio::BIGINT]) AS figure
    FROM windows
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY figure) AS place FROM figures
),
wanted AS (
    SELECT metric, count(*) AS profile_count, unnest([500, 900, 950, 990, 999]) AS per_mille
    FROM figures GROUP BY metric
)
SELECT metric, per_mille, profile_count, figure AS estimate FROM wanted JOIN ranked USING (metric)
WHERE place = (profile_count * per_mille + 999) // 1000
"""

WINDOW_LENGTH_SWEEP = f"""
WITH {EVENTS_CTE},
in_windows AS (
    SELECT *, {floor_to("t", 30)} + unnest(range(30, window_seconds + 1, 30)) AS e
    FROM (SELECT *, {_EACH_DURATION} AS window_seconds FROM complete_events)
),
detected AS (
    FROM (
        SELECT window_seconds, ip, {WINDOWED_METRICS} FROM in_windows GROUP BY window_seconds, e, ip
    )
    WHERE flagged
),
usual AS (SELECT DISTINCT ip, true AS is_usual FROM detected WHERE window_seconds = 600)
SELECT window_seconds, count(ip) AS detections, count(DISTINCT ip) AS flagged_ips,
    count(DISTINCT ip) FILTER (is_usual IS NULL) AS gained_ips,
    (SELECT count(*) FROM usual) - count(DISTINCT ip) FILTER (is_usual) AS lost_ips
FROM (SELECT {_EACH_DURATION} AS window_seconds)
LEFT JOIN detected USING (window_seconds) LEFT JOIN usual USING (ip) GROUP BY window_seconds
"""

BLOCK_LIFETIME_SWEEP = f"""
WITH {EVENTS_CTE}, {WRITES_CTE},
blocks AS (
    SELECT *, b + lifetime_seconds * 1000000::BIGINT AS block_end
    FROM (SELECT ip, b, {_EACH_DURATION} AS lifetime_seconds FROM writes)
),
marked AS (
    SELECT *, b > lag(block_end) OVER (PARTITION BY lifetime_seconds, ip ORDER BY b) AS opens
    FROM blocks
),
periods AS (
    SELECT lifetime_seconds, ip, min(b) AS began, max(block_end) AS ended
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY lifetime_seconds, ip ORDER BY b) AS n
        FROM marked
    )
    GROUP BY lifetime_seconds, ip, n
),
stopped AS (
    SELECT lifetime_seconds, ended - began AS micros, count(a) AS events,
        count(*) FILTER (event_type = 'click') AS clicks
    FROM periods LEFT JOIN complete_events
        ON periods.ip = complete_events.ip AND a >= began AND a < ended
    GROUP BY lifetime_seconds, periods.ip, began, ended
)
SELECT lifetime_seconds, count(micros) AS period_count,
    coalesce(sum(micros), 0) / 1e6 AS blocked_seconds,
    coalesce(sum(events), 0)::BIGINT AS stopped_events,
    coalesce(sum(clicks), 0)::BIGINT AS stopped_clicks
FROM (SELECT {_EACH_DURATION} AS lifetime_seconds) LEFT JOIN stopped USING (lifetime_seconds)
GROUP BY lifetime_seconds
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {EVENTS_CTE},
kept AS (
    SELECT row_number() OVER () AS row_no, t,
        max(t) OVER (
            ORDER BY {floor_to("a", 30)} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM complete_events WHERE t < a
),
losses AS (
    SELECT delay_seconds, count(*) FILTER ((e + delay_seconds) * 1000000 <= newest) AS lost
    FROM (
        SELECT *, {floor_to("t", 30)} + unnest(range(30, 601, 30)) AS e
        FROM (SELECT *, {_EACH_DELAY} AS delay_seconds FROM kept)
    )
    GROUP BY delay_seconds, row_no
)
SELECT delay_seconds, count(*) FILTER (lost = 0) AS intact_events,
    count(*) FILTER (lost BETWEEN 1 AND 19) AS partly_lost_events,
    count(*) FILTER (lost = 20) AS fully_lost_events, coalesce(sum(lost), 0)::BIGINT AS lost_windows
FROM (SELECT {_EACH_DELAY} AS delay_seconds) LEFT JOIN losses USING (delay_seconds)
GROUP BY delay_seconds
"""
