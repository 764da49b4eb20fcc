"""The results of :mod:`botsieve.plans.traffic` in plain SQL, and the truth behind its estimates."""

from botsieve.plans.shared_sql import (
    COUNT_COLUMNS,
    EVENTS_CTE,
    FRACTIONAL_RATIO,
    INTEGER_RATIO,
    WINDOWED_METRICS,
    WINDOWS_CTE,
    floor_to,
    in_open_windows,
    utc_date,
)

IP_PROFILES = f"""
WITH {EVENTS_CTE}
SELECT ip, {COUNT_COLUMNS}, {FRACTIONAL_RATIO} AS fractional_ratio, {INTEGER_RATIO} AS whole_ratio,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM complete_events GROUP BY ip
"""

WINDOW_PROFILES = f"""
WITH {WINDOWS_CTE}
SELECT to_timestamp(e - 600) AS window_start, to_timestamp(e) AS window_end, * EXCLUDE (e, flagged)
FROM windows
"""

WINDOW_PROFILES_LATE_STREAM = f"""
WITH {in_open_windows("2024-03-05 00:00", "2024-03-06 12:00")}
SELECT to_timestamp(e) AS window_end, ip, {COUNT_COLUMNS}, max(load_no) AS last_batch
FROM in_open_windows GROUP BY e, ip
"""

INCREMENTAL_DAILY_PROFILES = f"""
WITH {EVENTS_CTE}
SELECT {utc_date("t")} AS event_date, ip, {COUNT_COLUMNS} FROM complete_events GROUP BY event_date, ip
"""

IP_SESSIONS = f"""
WITH {EVENTS_CTE},
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS gap FROM complete_events),
visits AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY ip ORDER BY t) AS visit FROM gaps
)
SELECT * EXCLUDE (click_view_ratio) FROM (
    SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts, {WINDOWED_METRICS}
    FROM visits GROUP BY ip, visit
)
"""

IP_BEHAVIOUR_FEATURES = f"""
WITH {EVENTS_CTE},
described AS (
    SELECT ip, event_type, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS gap,
        count(*) OVER (PARTITION BY ip) / count(*) OVER (PARTITION BY ip, category_id) AS rarity,
        count(*) OVER (PARTITION BY ip, {floor_to("t", 1)}) AS in_second
    FROM complete_events
)
SELECT ip, count(*) AS request_count, avg((event_type = 'click')::INT) AS click_share,
    avg(log2(rarity)) AS category_entropy, max(in_second) AS peak_per_second,
    median(gap::DOUBLE) FILTER (gap <= 600000000) / 1e6 AS median_gap_s,
    stddev_pop(gap) FILTER (gap <= 600000000) / 1e6 AS stddev_gap_s
FROM described GROUP BY ip
"""

CLICKS_WITHOUT_VIEW = f"""
WITH {EVENTS_CTE},
reactions AS (
    SELECT clicks.ip,
        CASE WHEN clicks.t - views.t < 600000000 THEN clicks.t - views.t END AS reaction
    FROM (FROM complete_events WHERE event_type = 'click') AS clicks
    ASOF LEFT JOIN (FROM complete_events WHERE event_type = 'view') AS views
        ON clicks.ip = views.ip AND clicks.category_id = views.category_id AND clicks.t >= views.t
)
SELECT ip, count(*) AS click_count, count(*) - count(reaction) AS unmatched_clicks,
    count(*) FILTER (reaction < 1000000) AS quick_clicks, avg(reaction) / 1e6 AS mean_reaction_s
FROM reactions GROUP BY ip
"""

TOP_IPS_PER_HOUR = f"""
WITH {EVENTS_CTE},
hourly AS (
    SELECT to_timestamp({floor_to("t", 3600)}) AS hour_start, ip, {COUNT_COLUMNS}
    FROM complete_events GROUP BY hour_start, ip
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY request_count DESC, ip))::INT AS place,
    ip, request_count, click_count,
    request_count / sum(request_count) OVER (PARTITION BY hour_start) AS traffic_share
FROM hourly QUALIFY place <= 10
"""

CATEGORY_BOT_SHARE = f"""
WITH {WINDOWS_CTE},
judged AS (
    SELECT ip, t, bool_or(flagged) AS by_bot
    FROM in_windows JOIN windows USING (e, ip) GROUP BY ip, t
)
SELECT {utc_date("t")} AS event_date, category_id,
    count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'click' AND by_bot) AS bot_clicks,
    count(*) FILTER (event_type = 'view' AND by_bot) AS bot_views,
    (click_count - bot_clicks) / nullif(view_count - bot_views, 0) AS clean_click_rate
FROM complete_events JOIN judged USING (ip, t) GROUP BY event_date, category_id
"""

CATEGORY_CLICK_SPIKES = f"""
WITH {EVENTS_CTE},
by_ip AS (
    SELECT category_id, {floor_to("t", 3600)} AS h, ip, count(*) AS clicks
    FROM complete_events WHERE event_type = 'click' GROUP BY ALL
),
hours AS (
    SELECT category_id, h, sum(clicks)::BIGINT AS click_count, count(*) AS ip_count,
        first(ip ORDER BY clicks DESC, ip) AS top_ip, max(clicks) AS top_ip_clicks
    FROM by_ip GROUP BY category_id, h
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(past.click_count), 0) FROM hours AS past
        WHERE past.category_id = hours.category_id
            AND past.h BETWEEN hours.h - 86400 AND hours.h - 1
    ) AS earlier
    FROM hours
)
SELECT category_id, to_timestamp(h) AS hour_start, click_count, earlier / 24 AS baseline_clicks,
    ip_count, top_ip, top_ip_clicks
FROM compared WHERE click_count > 20 AND click_count * 24 > earlier * 5
"""

EXACT_DAILY_REQUESTS = f"""
WITH {EVENTS_CTE}
SELECT {utc_date("a")} AS arrival_date, ip, count(*) AS requests,
    (sum(count(*)) OVER (PARTITION BY arrival_date))::BIGINT AS day_events
FROM complete_events GROUP BY arrival_date, ip
"""

EXACT_DISTINCT_IPS = f"""
WITH {EVENTS_CTE}
SELECT event_date, category_id, count(*) AS request_count, count(DISTINCT ip) AS ips
FROM (SELECT *, {utc_date("t")} AS event_date FROM complete_events)
GROUP BY CUBE (event_date, category_id) HAVING count(*) > 0
"""
