"""DuckDB reference queries for the final results of the ingestion streams."""

from feedgauge.plans.ingest_sql import (
    SPLIT_FIELDS_TEMPLATE,
    PARSE_TIMESTAMP_TEMPLATE,
    PARSE_INTEGER_TEMPLATE,
)

PARSED_MESSAGE_EXPORT = f"""
WITH typed AS (
    SELECT line_id, f, {PARSE_INTEGER_TEMPLATE.format(1, "BIGINT")} AS user_id,
        {PARSE_INTEGER_TEMPLATE.format(2, "BIGINT")} AS receiver_id, {PARSE_TIMESTAMP_TEMPLATE.format(3)} AS time
    FROM ({SPLIT_FIELDS_TEMPLATE.format("message_actions")})
), checked AS (
    SELECT line_id, CASE
        WHEN len(f) IS DISTINCT FROM 3 THEN 'bad_shape'
        WHEN list_count(f) > list_count([user_id, receiver_id, year(time)]) THEN 'bad_value'
        WHEN user_id IS NULL OR time IS NULL THEN 'missing_key'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT checked.*, typed.* EXCLUDE (line_id, f)
FROM checked LEFT JOIN typed ON checked.line_id = typed.line_id AND status = 'ok'
"""

ROWS_PER_DAY = """
SELECT 'feed_actions' AS log_name, time::DATE AS event_date, count(*) AS row_count
FROM feed_actions GROUP BY ALL
UNION ALL SELECT 'message_actions', time::DATE, count(*) FROM message_actions GROUP BY ALL
"""
