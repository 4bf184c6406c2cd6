"""DuckDB SQL for the reporting table and its fact rows, using the default dates."""

ACTION_COUNTS = """
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes"""
GENDER = "CASE WHEN gender = 1 THEN 'female' ELSE 'male' END"

SLICED_FEED = f"""
SELECT 'gender' AS dimension, {GENDER} AS dimension_value, * FROM feed_actions
UNION ALL SELECT 'os', os, * FROM feed_actions WHERE os IS NOT NULL
UNION ALL SELECT 'age', age::VARCHAR, * FROM feed_actions WHERE age IS NOT NULL
"""

# The next three templates are parameterized by the {feed} and {messages} relations.
_SENDER_DAYS_TEMPLATE = """
SELECT event_date, user_id, users_received, messages_received,
    coalesce(users_sent, 0) AS users_sent, coalesce(messages_sent, 0) AS messages_sent
FROM (
    SELECT time::DATE AS event_date, user_id,
        count(DISTINCT receiver_id) AS users_received, count(receiver_id) AS messages_received
    FROM {messages} GROUP BY ALL
) LEFT JOIN (
    SELECT time::DATE AS event_date, receiver_id AS user_id,
        count(DISTINCT sent.user_id) AS users_sent, count(*) AS messages_sent
    FROM {messages} AS sent GROUP BY time::DATE, receiver_id
) USING (event_date, user_id)
"""

_PROFILES_TEMPLATE = f"""
SELECT event_date, user_id, age, gender, os, views, likes,
    coalesce(users_received, 0) AS users_received,
    coalesce(messages_received, 0) AS messages_received,
    coalesce(users_sent, 0) AS users_sent, coalesce(messages_sent, 0) AS messages_sent
FROM (
    SELECT time::DATE AS event_date, user_id, age, {GENDER} AS gender, os, {ACTION_COUNTS}
    FROM {{feed}} GROUP BY ALL
) LEFT JOIN ({_SENDER_DAYS_TEMPLATE}) USING (event_date, user_id)
"""

_SLICES_TEMPLATE = f"""
WITH profiles AS ({_PROFILES_TEMPLATE})
SELECT event_date, dimension, dimension_value,
    sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    sum(users_received)::BIGINT AS users_received,
    sum(messages_received)::BIGINT AS messages_received,
    sum(users_sent)::BIGINT AS users_sent, sum(messages_sent)::BIGINT AS messages_sent
FROM (
    SELECT 'gender' AS dimension, gender AS dimension_value, * FROM profiles
    UNION ALL SELECT 'os', os, * FROM profiles
    UNION ALL SELECT 'age', age::VARCHAR, * FROM profiles
)
WHERE dimension_value IS NOT NULL GROUP BY ALL
"""

USER_DAILY_MESSAGES = _SENDER_DAYS_TEMPLATE.format(messages="message_actions")
USER_DAILY_METRICS = _PROFILES_TEMPLATE.format(
    feed="feed_actions", messages="message_actions"
)
DAILY_SLICES = _SLICES_TEMPLATE.format(feed="feed_actions", messages="message_actions")
YESTERDAYS_SLICES = f"SELECT * FROM ({DAILY_SLICES}) WHERE event_date = '2025-04-03'"

_EARLIER_SLICES = _SLICES_TEMPLATE.format(
    feed="(FROM feed_actions WHERE arrived_at < '2025-04-01')",
    messages="(FROM message_actions WHERE arrived_at < '2025-04-01')",
)
MERGED_SLICES = f"""
SELECT later.*,
    CASE WHEN earlier.views IS NULL THEN 'inserted' WHEN earlier = later THEN 'unchanged'
        ELSE 'updated' END AS merge_result
FROM ({DAILY_SLICES}) AS later
LEFT JOIN ({_EARLIER_SLICES}) AS earlier USING (event_date, dimension, dimension_value)
"""

_VISIBLE_ROWS_TEMPLATE = "(SELECT log.* FROM {} AS log JOIN runs ON time::DATE = day AND arrived_at <= started_at)"
_VISIBLE_SLICES = _SLICES_TEMPLATE.format(
    feed=_VISIBLE_ROWS_TEMPLATE.format("feed_actions"),
    messages=_VISIBLE_ROWS_TEMPLATE.format("message_actions"),
)
REPLAYED_SLICES = f"""
WITH runs AS (
    SELECT scheduled_for::DATE - 1 AS day, started_at, run_id
    FROM job_runs WHERE job_name = 'daily_slices' AND outcome = 'success'
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT slices.*, run_id FROM ({_VISIBLE_SLICES}) AS slices JOIN runs ON event_date = day
"""

MESSAGE_RECONCILIATION = f"""
WITH profiles AS (
    SELECT DISTINCT time::DATE AS event_date, user_id, dimension, age, {GENDER}, os
    FROM ({SLICED_FEED})
), weights AS (
    SELECT event_date, user_id, dimension, count(*) AS weight FROM profiles
    SEMI JOIN (SELECT time::DATE AS event_date, user_id FROM message_actions)
        USING (event_date, user_id)
    GROUP BY ALL
), ends AS (
    SELECT time::DATE AS event_date, unnest(['outgoing', 'incoming']) AS direction,
        unnest([user_id, receiver_id]) AS user_id, (receiver_id IS NOT NULL)::INT AS counted
    FROM message_actions
)
SELECT event_date, dimension, direction, sum(counted)::BIGINT AS messages,
    sum(counted * coalesce(weight, 0))::BIGINT AS reported,
    sum(counted * (weight IS NULL)::INT)::BIGINT AS lost,
    sum(counted * coalesce(weight - 1, 0))::BIGINT AS extra
FROM (SELECT *, unnest(['gender', 'os', 'age']) AS dimension FROM ends)
LEFT JOIN weights USING (event_date, user_id, dimension)
GROUP BY ALL
"""
