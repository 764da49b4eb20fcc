"""The results of :mod:`botsieve.plans.detection` in plain SQL."""

from botsieve.plans.shared_sql import (
    COUNT_COLUMNS,
    EVENTS_CTE,
    IN_WINDOWS_CTE,
    TICKS_CTE,
    TRAILING_METRICS,
    INTEGER_RATIO,
    WINDOWED_METRICS,
    WINDOWS_CTE,
    floor_to,
    in_open_windows,
)

WINDOWED_DETECTOR_RESTART = f"""
WITH {in_open_windows("2024-03-06 12:00")},
emitted AS (
    SELECT run_no, e, ip, {WINDOWED_METRICS}
    FROM (SELECT *, unnest(range(load_no, 3)) AS run_no FROM in_open_windows)
    GROUP BY run_no, e, ip HAVING max(load_no) = run_no
)
SELECT ip, request_count::INT AS request_count, click_view_ratio::FLOAT AS click_view_ratio,
    categories_count::INT AS categories_count, run_no::INT AS run_no, to_timestamp(e) AS window_end
FROM emitted WHERE flagged
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY run_no DESC, request_count DESC, e DESC) = 1
"""

CLOSED_WINDOW_DETECTIONS_STREAM = f"""
WITH {in_open_windows("2024-03-05 00:00", "2024-03-06 12:00")}
SELECT to_timestamp(e) AS window_end, ip, request_count, categories_count, click_view_ratio
FROM (SELECT e, ip, {WINDOWED_METRICS} FROM in_open_windows GROUP BY e, ip)
WHERE flagged AND (e + 660) * 1000000 <= (SELECT max(t) FROM loaded)
"""

LANDED_EVENTS_BOTS = f"""
WITH {IN_WINDOWS_CTE}
SELECT to_timestamp(e - 600) AS window_start, to_timestamp(e) AS window_end, ip, request_count,
    categories_count, click_view_ratio
FROM (SELECT e, ip, {WINDOWED_METRICS} FROM in_windows WHERE t < a GROUP BY e, ip) WHERE flagged
"""

CONSUMER_GROUP_COMMITS = f"""
WITH saved AS (
    SELECT partition_id, first(next_offset ORDER BY committed_at DESC, next_offset) AS resume_at
    FROM offset_commits WHERE consumer_group = 'trailing_detector' GROUP BY partition_id
),
in_runs AS (
    SELECT *, unnest(CASE WHEN record_offset < resume_at THEN [2] ELSE [1, 2] END) AS run_no
    FROM topic_records LEFT JOIN saved USING (partition_id)
)
SELECT run_no, partition_id,
    to_timestamp({floor_to("epoch_us(arrival_ts) - 1", 30)} + 30 + 660) AS committed_at,
    min(record_offset) AS from_offset, max(record_offset) + 1 AS next_offset,
    count(*) AS record_count
FROM in_runs GROUP BY ALL
"""

TRAILING_DETECTOR_BACKFILL = f"""
WITH {EVENTS_CTE}, {TICKS_CTE}
SELECT to_timestamp(e) AS tick, ip, request_count, categories_count, click_view_ratio
FROM ticks WHERE flagged
"""

TICK_SNAPSHOT_VERDICTS = f"""
WITH {EVENTS_CTE},
seen AS (
    SELECT ip, {TRAILING_METRICS} FROM complete_events
    WHERE arrival_ts > TIMESTAMPTZ '2024-03-06 11:49:00+00'
        AND arrival_ts <= TIMESTAMPTZ '2024-03-06 12:00:00+00'
        AND ts > TIMESTAMPTZ '2024-03-06 11:50:00+00'
    GROUP BY ip
)
SELECT ip, request_count, categories_count, click_view_ratio, request_count > 20 AS by_requests,
    categories_count > 5 AS by_categories, click_view_ratio > 5 AS by_ratio, flagged
FROM seen
"""

SITE_EVENTS_BOTS = f"""
WITH parsed AS (
    SELECT *, epoch_us(ts) AS t,
        CASE WHEN try(json_type(props, '$.k')) IN ('BIGINT', 'UBIGINT')
            THEN try(json_extract_string(props, '$.k')::BIGINT) END AS k
    FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND user_id >= 0
),
in_windows AS (
    SELECT concat('172.10.', user_id // 255, '.', user_id % 255) AS ip, event_type,
        1000 + k % 20 AS category_id, {floor_to("t", 8640)} + unnest(range(8640, 172801, 8640)) AS e
    FROM parsed WHERE k >= 0
)
SELECT to_timestamp(e - 172800) AS window_start, to_timestamp(e) AS window_end, ip, request_count,
    categories_count, {INTEGER_RATIO}::DOUBLE AS click_view_ratio
FROM (SELECT e, ip, {COUNT_COLUMNS} FROM in_windows GROUP BY e, ip)
WHERE request_count > 8 OR categories_count > 7 OR click_view_ratio > 2
"""

LATE_DATA_CORRECTIONS = f"""
WITH {WINDOWS_CTE},
early AS (SELECT e, ip, {WINDOWED_METRICS} FROM in_windows WHERE a < e * 1000000 GROUP BY e, ip)
SELECT to_timestamp(e) AS window_end, ip,
    CASE
        WHEN windows.flagged AND early.flagged IS NOT TRUE THEN 'added'
        WHEN early.flagged AND NOT windows.flagged THEN 'withdrawn'
        WHEN early.flagged AND early.request_count <> windows.request_count THEN 'changed'
    END AS correction,
    coalesce(early.request_count, 0) AS provisional_requests,
    windows.request_count AS final_requests
FROM windows LEFT JOIN early USING (e, ip) WHERE correction IS NOT NULL
"""
