"""CTEs and expressions shared by the reference SQL queries.

The queries are deliberately naive, exploding each event into all of its windows, so that they are
independent of the operators they validate. Times are epoch microseconds: ``t`` is the event time,
``a`` the arrival time and ``b`` the blocklist write time. Ticks and window ends ``e`` are epoch
seconds.
"""


def floor_to(micros: str, step_s: int) -> str:
    """Return SQL that rounds ``micros`` down to a multiple of ``step_s``, in epoch seconds."""
    step_us = step_s * 1_000_000
    return (
        f"((({micros}) - (({micros}) % {step_us} + {step_us}) % {step_us}) // 1000000)"
    )


def utc_date(micros: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to(micros, 86400)} // 86400)::INT)"


COUNT_COLUMNS = """
    count(*) AS request_count,
    count(DISTINCT category_id) AS categories_count,
    count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'view') AS view_count
"""
INTEGER_RATIO = "coalesce(click_count // nullif(view_count, 0), 0)"
FRACTIONAL_RATIO = "coalesce(click_count / nullif(request_count - click_count, 0), 0)"
FLAGGED_COLUMN = (
    "(request_count > 20 OR categories_count > 5 OR click_view_ratio > 5) AS flagged"
)
WINDOWED_METRICS = (
    f"{COUNT_COLUMNS}, {INTEGER_RATIO}::DOUBLE AS click_view_ratio, {FLAGGED_COLUMN}"
)
TRAILING_METRICS = (
    f"{COUNT_COLUMNS}, {FRACTIONAL_RATIO} AS click_view_ratio, {FLAGGED_COLUMN}"
)

EVENTS_CTE = """
complete_events AS (
    SELECT *, epoch_us(ts) AS t, epoch_us(arrival_ts) AS a FROM ad_events
    WHERE ip IS NOT NULL AND ts IS NOT NULL AND category_id IS NOT NULL AND event_type IS NOT NULL
)"""

IN_WINDOWS_CTE = f"""{EVENTS_CTE},
in_windows AS (
    SELECT *, {floor_to("t", 30)} + unnest(range(30, 601, 30)) AS e FROM complete_events
)"""

WINDOWS_CTE = f"""{IN_WINDOWS_CTE},
windows AS (SELECT e, ip, {WINDOWED_METRICS} FROM in_windows GROUP BY e, ip)"""

TICKS_CTE = f"""
in_ticks AS (
    FROM (SELECT *, {floor_to("a", 30)} + unnest(range(0, 691, 30)) AS e FROM complete_events)
    WHERE a > (e - 660) * 1000000 AND a <= e * 1000000 AND t > (e - 600) * 1000000
),
ticks AS (SELECT e, ip, min(a) AS earliest, {TRAILING_METRICS} FROM in_ticks GROUP BY e, ip)"""

WRITES_CTE = (
    "writes AS (SELECT DISTINCT *, epoch_us(blocked_at) AS b FROM block_writes)"
)


def in_open_windows(*cutoffs: str) -> str:
    """Return CTEs of events, by ``load_no``, in windows not closed by earlier loads' watermark."""
    load_index_expr = " + ".join(
        f"(arrival_ts >= TIMESTAMPTZ '{cutoff}:00+00')::INT" for cutoff in cutoffs
    )
    return f"""{IN_WINDOWS_CTE},
    loaded AS (SELECT *, 1 + {load_index_expr} AS load_no FROM in_windows WHERE t < a),
    watermarks AS (
        SELECT load_no, max(max(t)) OVER earlier - 660000000 AS watermark
        FROM loaded GROUP BY load_no
        WINDOW earlier AS (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    in_open_windows AS (
        FROM loaded JOIN watermarks USING (load_no)
        WHERE watermark IS NULL OR e * 1000000 > watermark
    )"""
