"""DuckDB SQL for export validation and log data quality checks."""

# Templates to parse a typed field by position and to split each log line into a field list `f`.
PARSE_INTEGER_TEMPLATE = (
    "CASE WHEN regexp_full_match(f[{0}], '-?[0-9]+') THEN try_cast(f[{0}] AS {1}) END"
)
PARSE_TIMESTAMP_TEMPLATE = """CASE WHEN regexp_full_match(f[{0}], '[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9:]{{8}}')
    AND try_cast(f[{0}] AS TIMESTAMP)::VARCHAR = f[{0}] THEN try_cast(f[{0}] AS TIMESTAMP) END"""
SPLIT_FIELDS_TEMPLATE = r"""
SELECT DISTINCT line_id, [nullif(x, '\N') FOR x IN string_split(payload, chr(9))] AS f
FROM export_lines WHERE log_name = '{}'
"""

PARSED_FEED_EXPORT = f"""
WITH typed AS (
    SELECT line_id, f, {PARSE_INTEGER_TEMPLATE.format(1, "BIGINT")} AS user_id,
        {PARSE_INTEGER_TEMPLATE.format(2, "BIGINT")} AS post_id, f[3] AS action, {PARSE_TIMESTAMP_TEMPLATE.format(4)} AS time,
        {PARSE_INTEGER_TEMPLATE.format(5, "INT")} AS age, {PARSE_INTEGER_TEMPLATE.format(6, "INT")} AS gender, f[7] AS os,
        {PARSE_INTEGER_TEMPLATE.format(8, "INT")} AS exp_group
    FROM ({SPLIT_FIELDS_TEMPLATE.format("feed_actions")})
), checked AS (
    SELECT line_id, CASE
        WHEN len(f) IS DISTINCT FROM 8 THEN 'bad_shape'
        WHEN list_count(f) > list_count([user_id, post_id, age, gender, exp_group])
            + list_count([action, time::VARCHAR, os]) THEN 'bad_value'
        WHEN user_id IS NULL OR time IS NULL THEN 'missing_key'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT checked.*, typed.* EXCLUDE (line_id, f)
FROM checked LEFT JOIN typed ON checked.line_id = typed.line_id AND status = 'ok'
"""

_TIMELINESS_COUNTS = """
    count(*) FILTER (arrived_at > time::DATE + INTERVAL 47 HOUR) AS late_rows,
    count(*) FILTER (arrived_at < time) AS early_rows"""

LOG_QUALITY = f"""
SELECT 'feed_actions' AS log_name, time::DATE AS event_date, count(*) AS row_count,
    count(*) - count(DISTINCT row(user_id, post_id, action, time, age, gender, os, exp_group))
        AS repeated_rows,
    count(*) FILTER (post_id IS NULL) AS missing_target,
    count(*) FILTER (action IS NULL OR action NOT IN ('view', 'like')) AS unknown_action,
    count(*) FILTER (age IS NULL OR gender IS NULL OR os IS NULL) AS missing_profile, {_TIMELINESS_COUNTS}
FROM feed_actions GROUP BY time::DATE
UNION ALL
SELECT 'message_actions', time::DATE, count(*),
    count(*) - count(DISTINCT row(user_id, receiver_id, time)),
    count(*) FILTER (receiver_id IS NULL), 0, 0, {_TIMELINESS_COUNTS}
FROM message_actions GROUP BY time::DATE
"""

SILENT_GAPS = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
        count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS message_rows
    FROM (SELECT time, true AS in_feed FROM feed_actions
        UNION ALL SELECT time, false FROM message_actions)
    GROUP BY ALL
), kinds AS (
    SELECT ts, coalesce(feed_rows + message_rows, 0) AS row_count,
        CASE WHEN feed_rows IS NULL THEN 'both_silent' WHEN feed_rows = 0 THEN 'feed_silent'
            WHEN message_rows = 0 THEN 'messages_silent' END AS gap_kind
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM counts)
    LEFT JOIN counts USING (ts)
)
SELECT min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTE AS gap_end, gap_kind,
    count(*) AS buckets, sum(row_count)::BIGINT AS unmonitored_rows
FROM (
    SELECT *, epoch(ts) - 900 * row_number() OVER (PARTITION BY gap_kind ORDER BY ts) AS run
    FROM kinds WHERE gap_kind IS NOT NULL
)
GROUP BY gap_kind, run
"""
