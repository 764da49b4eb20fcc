"""The results of :mod:`botsieve.plans.rings` in plain SQL."""

from botsieve.plans.shared_sql import EVENTS_CTE, floor_to

_PAIRS_CTE = f"""{EVENTS_CTE},
slots AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS held FROM (
        SELECT DISTINCT ip, category_id, {floor_to("t", 1)} AS s
        FROM complete_events WHERE event_type = 'click'
    )
),
pairs AS (
    SELECT x.ip AS ip_a, y.ip AS ip_b, count(*) AS shared_slots,
        count(*) / (x.held + y.held - count(*)) AS similarity
    FROM slots AS x JOIN slots AS y USING (category_id, s) WHERE x.ip < y.ip
    GROUP BY x.ip, y.ip, x.held, y.held HAVING count(*) >= 3 AND 6 * count(*) >= x.held + y.held
)"""

LOCKSTEP_IP_PAIRS = f"WITH {_PAIRS_CTE} FROM pairs"

BOTNET_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS (SELECT ip_a AS here, ip_b AS there FROM pairs UNION ALL SELECT ip_b, ip_a FROM pairs),
reach(ip, here) AS (
    SELECT here, here FROM links UNION SELECT ip, there FROM reach JOIN links USING (here)
)
SELECT ip, min(here) AS group_ip, count(*) OVER (PARTITION BY min(here)) AS group_size
FROM reach GROUP BY ip
"""
