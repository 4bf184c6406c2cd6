"""DuckDB SQL for hourly session metrics, using the default inactivity gap."""

SESSIONS = """
WITH events AS (
    SELECT user_id, time, bool_or(in_feed) AS reads, bool_or(NOT in_feed) AS writes
    FROM (SELECT user_id, time, true AS in_feed FROM feed_actions
        UNION ALL SELECT user_id, time, false FROM message_actions)
    GROUP BY ALL
), paused AS (
    SELECT *,
        time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS opens
    FROM events
)
SELECT user_id, min(time) AS first_time, max(time) AS last_time,
    bool_or(reads) AND bool_or(writes) AS is_mixed
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY time) AS n FROM paused)
GROUP BY user_id, n
"""

HOURLY_SESSIONS = f"""
WITH sessions AS ({SESSIONS}), hours AS (
    SELECT date_trunc('hour', time) AS hour_time FROM feed_actions
    UNION SELECT date_trunc('hour', time) FROM message_actions
), open_at AS (
    SELECT moment, count(user_id) AS n
    FROM (SELECT hour_time AS moment FROM hours UNION SELECT first_time FROM sessions)
    LEFT JOIN sessions ON first_time <= moment AND moment <= last_time GROUP BY moment
), peaks AS (
    SELECT date_trunc('hour', moment) AS hour_time, max(n) AS peak_open FROM open_at GROUP BY ALL
)
SELECT hour_time, count(user_id) AS sessions, count(*) FILTER (is_mixed) AS mixed_sessions,
    avg(epoch(last_time - first_time)) AS mean_seconds,
    max(epoch(last_time - first_time)) AS max_seconds, peak_open
FROM peaks LEFT JOIN sessions ON date_trunc('hour', first_time) = hour_time GROUP BY ALL
"""
