"""The results of :mod:`botsieve.plans.blocklist` in plain SQL."""

from botsieve.plans.shared_sql import EVENTS_CTE, WRITES_CTE, floor_to

_SNAPSHOT_TIME = "TIMESTAMPTZ '2024-03-06 12:00:00+00'"
_TTL = "INTERVAL 600 SECONDS"
_BLOCKLIST_COLUMNS = "ip, request_count, click_view_ratio, categories_count, blocked_at"
_IS_LIVE = f"blocked_at <= {_SNAPSHOT_TIME} AND blocked_at + {_TTL} > {_SNAPSHOT_TIME}"
_IS_LATEST = """
    row_number() OVER (PARTITION BY ip ORDER BY blocked_at DESC, write_id DESC NULLS LAST) = 1
"""
_STORED_AND_NEW_ROWS = "(FROM blocked_ips UNION ALL BY NAME FROM block_writes)"

_PERIODS_CTE = f"""{WRITES_CTE},
marked AS (
    SELECT *, b - lag(b) OVER (PARTITION BY ip ORDER BY b, write_id) AS gap,
        gap IS NULL OR gap > 600000000 AS opens
    FROM writes
),
periods AS (
    SELECT ip, min(blocked_at) AS blocked_from, max(blocked_at) + {_TTL} AS blocked_until,
        count(*) AS writes, max(request_count) AS peak_requests
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY b) AS period_no FROM marked)
    GROUP BY ip, period_no
)"""

BLOCKLIST_UPSERT = f"""
SELECT {_BLOCKLIST_COLUMNS}, blocked_at + {_TTL} AS expires_at,
    CASE
        WHEN ip NOT IN (SELECT ip FROM blocked_ips) THEN 'inserted'
        WHEN write_id IS NULL THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM {_STORED_AND_NEW_ROWS} QUALIFY {_IS_LATEST}
"""

BLOCKLIST_SINK_STREAM = f"""
SELECT {_BLOCKLIST_COLUMNS}, blocked_at + {_TTL} AS expires_at FROM {_STORED_AND_NEW_ROWS} WHERE blocked_at <= {_SNAPSHOT_TIME}
QUALIFY {_IS_LATEST} AND expires_at > {_SNAPSHOT_TIME}
"""

BLOCKLIST_ACTIVE = f"""
SELECT {_BLOCKLIST_COLUMNS}, blocked_at + {_TTL} AS expires_at FROM block_writes WHERE blocked_at <= {_SNAPSHOT_TIME}
QUALIFY {_IS_LATEST} AND expires_at > {_SNAPSHOT_TIME}
"""

BLOCKLIST_PREVIEW = f"""
SELECT * EXCLUDE (blocked_at) FROM blocked_ips WHERE {_IS_LIVE} ORDER BY ip LIMIT 10
"""

BLOCK_PERIODS = f"WITH {_PERIODS_CTE} FROM periods"

BLOCKLIST_SIZE_TIMELINE = f"""
WITH {WRITES_CTE}
SELECT to_timestamp(e) AS tick, count(DISTINCT ip) AS blocked_count
FROM (SELECT *, {floor_to("b", 30)} + unnest(range(0, 631, 30)) AS e FROM writes)
WHERE e * 1000000 - b BETWEEN 0 AND 599999999 GROUP BY e
"""

BLOCKLIST_DELTA_FEED = f"""
WITH {WRITES_CTE},
live AS (
    FROM (SELECT *, {floor_to("b", 300)} + unnest(range(0, 901, 300)) AS e FROM writes)
    WHERE e * 1000000 - b BETWEEN 0 AND 599999999
    QUALIFY row_number() OVER (PARTITION BY ip, e ORDER BY b DESC, write_id DESC) = 1
)
SELECT to_timestamp(e) AS published_at, ip,
    CASE WHEN old_id IS NULL THEN 'add' WHEN write_id IS NULL THEN 'remove' ELSE 'renew' END
        AS change_type,
    write_id, blocked_at + {_TTL} AS expires_at
FROM live FULL JOIN (SELECT ip, e + 300 AS e, write_id AS old_id FROM live) USING (ip, e)
WHERE write_id IS DISTINCT FROM old_id
"""

BLOCK_LOG_COMPACTION = f"""
SELECT * FROM (SELECT DISTINCT * FROM block_writes)
QUALIFY greatest(blocked_at, {_SNAPSHOT_TIME}) < least(
    blocked_at + {_TTL}, lead(blocked_at) OVER (PARTITION BY ip ORDER BY blocked_at, write_id))
"""

BLOCKLIST_RECONCILIATION = f"""
SELECT ip,
    CASE
        WHEN s.blocked_at IS NULL THEN 'missing'
        WHEN l.blocked_at IS NULL THEN 'unlogged'
        WHEN s.blocked_at < l.blocked_at THEN 'stale'
        WHEN s.blocked_at > l.blocked_at THEN 'ahead'
        WHEN s.request_count IS DISTINCT FROM l.request_count
            OR s.click_view_ratio IS DISTINCT FROM l.click_view_ratio
            OR s.categories_count IS DISTINCT FROM l.categories_count THEN 'figures'
    END AS finding,
    s.blocked_at AS stored_at, l.blocked_at AS logged_at
FROM (FROM blocked_ips WHERE {_IS_LIVE}) AS s FULL JOIN ({BLOCKLIST_ACTIVE}) AS l USING (ip)
WHERE finding IS NOT NULL
"""

BLOCK_WRITE_AUDIT = f"""
WITH {_PERIODS_CTE},
repeats AS (SELECT write_id, count(*) - 1 AS replays FROM block_writes GROUP BY write_id)
SELECT to_timestamp({floor_to("b", 3600)}) AS hour_start, coalesce(detector, 'unknown') AS detector,
    count(*) FILTER (opens) AS new_blocks, count(*) FILTER (NOT opens) AS renewals,
    sum(replays)::BIGINT AS replayed_rows, count(DISTINCT ip) AS ip_count
FROM marked JOIN repeats USING (write_id) GROUP BY 1, 2
"""

REPEAT_OFFENDERS = f"""
WITH {_PERIODS_CTE},
absences AS (
    SELECT *, epoch_us(blocked_from)
        - epoch_us(lag(blocked_until) OVER (PARTITION BY ip ORDER BY blocked_from)) AS absence
    FROM periods
)
SELECT ip, count(*) AS period_count,
    sum(epoch_us(blocked_until) - epoch_us(blocked_from)) / 1e6 AS blocked_seconds,
    min(absence) / 1e6 AS shortest_return_s, min(blocked_from) AS first_blocked_at,
    max(blocked_until) AS last_expires_at
FROM absences GROUP BY ip HAVING count(*) >= 2
"""

BLOCKED_TRAFFIC_SPLIT = f"""
WITH {EVENTS_CTE}, {WRITES_CTE},
stopped AS (
    SELECT event_id, first(write_id ORDER BY b DESC, write_id DESC) AS write_id
    FROM complete_events JOIN writes USING (ip)
    WHERE a - b BETWEEN 0 AND 599999999 GROUP BY event_id
)
SELECT event_id, ip,
    CASE
        WHEN event_id NOT IN (SELECT event_id FROM complete_events) THEN 'invalid'
        WHEN write_id IS NULL THEN 'clean'
        ELSE 'blocked'
    END AS verdict,
    write_id
FROM ad_events LEFT JOIN stopped USING (event_id)
"""

BLOCK_ALERTS_STREAM = f"""
WITH {_PERIODS_CTE}
SELECT ip, blocked_from AS alert_ts, 'blocked' AS alert FROM periods
UNION ALL
SELECT ip, blocked_until, 'released' FROM periods
WHERE blocked_until < (SELECT max(blocked_at) FROM block_writes)
"""

CLICK_CLAWBACK_STREAM = f"""
WITH {EVENTS_CTE}, {WRITES_CTE}
SELECT event_id, ip, category_id, arrival_ts, min(blocked_at) AS voided_at
FROM complete_events JOIN writes USING (ip)
WHERE event_type = 'click' AND b - a BETWEEN 0 AND 599999999 GROUP BY ALL
"""

EXACT_SCREENING = """
SELECT ip, count(*) AS row_count, ip IN (SELECT ip FROM block_writes) AS was_blocked
FROM ad_events WHERE ip IS NOT NULL GROUP BY ip
"""
