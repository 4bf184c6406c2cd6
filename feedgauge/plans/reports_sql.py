"""DuckDB SQL for the daily report and top-N rankings, using the default dates."""

from feedgauge.plans.audience_sql import COHORT_RETENTION, WEEKLY_FLOW, WEEKLY_FLOW_BARS

# Both templates take {last_day} as an inclusive cutoff date.
_TOP_POSTS_TEMPLATE = """
WITH actions AS (
    SELECT *, date_trunc('week', time)::DATE AS week_start FROM feed_actions
    WHERE post_id IS NOT NULL AND time::DATE <= '{last_day}'
), weights AS (
    SELECT user_id, week_start, count(*) AS weight
    FROM (SELECT DISTINCT user_id, week_start FROM actions) JOIN message_actions USING (user_id)
    WHERE time::DATE < week_start + 7 AND time::DATE <= '{last_day}' GROUP BY ALL
), posts AS (
    SELECT week_start, post_id, sum(if(action = 'like', weight, 0))::BIGINT AS likes,
        sum(if(action = 'view', weight, 0))::BIGINT AS views
    FROM actions JOIN weights USING (user_id, week_start) GROUP BY ALL
)
SELECT week_start, (row_number() OVER (
        PARTITION BY week_start ORDER BY likes DESC, views DESC, post_id) - 1)::INT AS row_index,
    post_id, likes, views
FROM posts QUALIFY row_index < 100
"""

_TOP_MESSENGERS_TEMPLATE = """
WITH sent AS (
    SELECT *, date_trunc('week', time)::DATE AS week_start FROM message_actions
    WHERE time::DATE <= '{last_day}'
), people AS (
    SELECT week_start, 'senders' AS list_name, user_id, count(receiver_id) AS messages
    FROM sent GROUP BY ALL
    UNION ALL SELECT week_start, 'receivers', receiver_id, count(*)
    FROM sent WHERE receiver_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, list_name, (row_number() OVER (
        PARTITION BY week_start, list_name ORDER BY messages DESC, user_id) - 1)::INT AS row_index,
    user_id, messages
FROM people QUALIFY row_index < 100
"""

WEEKLY_TOP_POSTS = _TOP_POSTS_TEMPLATE.format(last_day="infinity")
WEEKLY_TOP_MESSENGERS = _TOP_MESSENGERS_TEMPLATE.format(last_day="infinity")

TOP_POSTS_OF_SENDERS = """
SELECT (row_number() OVER (ORDER BY likes DESC, views DESC, post_id) - 1)::INT AS row_index, *
FROM (
    SELECT post_id, count(*) FILTER (action = 'like') AS likes,
        count(*) FILTER (action = 'view') AS views
    FROM feed_actions
    WHERE time::DATE BETWEEN '2025-03-31' AND '2025-04-04' AND post_id IS NOT NULL
        AND user_id IN (SELECT user_id FROM message_actions WHERE time::DATE <= '2025-04-04')
    GROUP BY post_id
) QUALIFY row_index < 100
"""

DAILY_REPORT = f"""
SELECT 'flow' AS section, this_week::VARCHAR AS item, status AS detail, count_users AS amount
FROM ({WEEKLY_FLOW_BARS}) WHERE count_users <> 0
UNION ALL
(SELECT 'headline', this_week::VARCHAR, 'wau', wau FROM ({WEEKLY_FLOW})
    ORDER BY this_week DESC LIMIT 1)
UNION ALL
SELECT 'cohort', start_day::VARCHAR, day::VARCHAR, users FROM ({COHORT_RETENTION})
UNION ALL
SELECT 'top_posts', post_id::VARCHAR, unnest(['likes', 'views']), unnest([likes, views])
FROM ({_TOP_POSTS_TEMPLATE.format(last_day="2025-04-04")}) WHERE week_start = '2025-03-31'
UNION ALL
SELECT 'top_' || list_name, user_id::VARCHAR, 'messages', messages
FROM ({_TOP_MESSENGERS_TEMPLATE.format(last_day="2025-04-04")}) WHERE week_start = '2025-03-31'
"""
