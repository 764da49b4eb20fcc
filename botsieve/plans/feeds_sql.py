"""The results of :mod:`botsieve.plans.feeds` in plain SQL."""

from botsieve.plans.shared_sql import EVENTS_CTE, floor_to

RESUME_FROM_OFFSETS = """
WITH saved AS (
    FROM offset_commits QUALIFY 1 = row_number() OVER (
        PARTITION BY consumer_group, partition_id ORDER BY committed_at DESC, next_offset)
),
readers AS (
    SELECT partition_id, min(record_offset) AS earliest,
        unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM topic_records GROUP BY partition_id
),
positions AS (
    SELECT consumer_group, partition_id, greatest(next_offset, earliest) AS resume_offset
    FROM readers LEFT JOIN saved USING (consumer_group, partition_id)
)
SELECT consumer_group, partition_id, resume_offset,
    count(*) FILTER (record_offset >= resume_offset) AS pending_records,
    min(arrival_ts) FILTER (record_offset >= resume_offset) AS oldest_pending_ts
FROM positions JOIN topic_records USING (partition_id) GROUP BY ALL
"""

EVENT_QUALITY_BY_HOUR = f"""
WITH landed AS (
    SELECT *, epoch_us(arrival_ts) - epoch_us(ts) AS age,
        ip IS NOT NULL AND ts IS NOT NULL AND category_id IS NOT NULL AND event_type IS NOT NULL
            AS whole
    FROM ad_events
)
SELECT to_timestamp({floor_to("epoch_us(arrival_ts)", 3600)}) AS hour_start,
    count(*) AS total_rows,
    count(*) - count(DISTINCT event_id) AS replayed_rows,
    count(*) FILTER (NOT whole) AS incomplete_rows,
    count(*) FILTER (whole AND event_type NOT IN ('click', 'view')) AS other_type_rows,
    count(*) FILTER (whole AND age <= 0) AS future_rows,
    count(*) FILTER (whole AND age >= 600000000) AS stale_rows
FROM landed GROUP BY hour_start
"""

CLOCK_FILTER_LOSSES = f"""
WITH {EVENTS_CTE}
SELECT ip, count(*) AS request_count, count(*) FILTER (a <= t) AS future_events,
    count(*) FILTER (a - t >= 600000000) AS stale_events, median((a - t) / 1e6) AS median_age_s
FROM complete_events GROUP BY ip HAVING future_events + stale_events > 0
"""
