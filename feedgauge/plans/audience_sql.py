"""DuckDB SQL queries for audience and retention metrics, using the default dates."""

from feedgauge.plans.slices_sql import ACTION_COUNTS, SLICED_FEED

_VISITS_CTE = "visits AS (SELECT DISTINCT user_id, time::DATE AS day FROM feed_actions)"
_CALENDAR_CTE = """calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM visits
)"""

APP_KPIS = f"""
WITH events AS (
    SELECT *, time::DATE AS event_date, min(time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT user_id, time, true AS in_feed, action, post_id FROM feed_actions
        UNION ALL SELECT user_id, time, false, NULL, NULL FROM message_actions)
)
SELECT event_date, feed_users, message_users, feed_users + message_users - app_users AS both_users,
    app_users, new_users, views, likes, likes / nullif(views, 0) AS ctr, active_posts, sent_messages
FROM (
    SELECT event_date, count(DISTINCT user_id) FILTER (in_feed) AS feed_users,
        count(DISTINCT user_id) FILTER (NOT in_feed) AS message_users,
        count(DISTINCT user_id) AS app_users,
        count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users, {ACTION_COUNTS},
        count(DISTINCT post_id) AS active_posts, count(*) FILTER (NOT in_feed) AS sent_messages
    FROM events GROUP BY event_date
)
"""

ROLLING_USERS = f"""
WITH {_VISITS_CTE}, {_CALENDAR_CTE}
SELECT today AS event_date, count(DISTINCT user_id) FILTER (day = today) AS dau,
    count(DISTINCT user_id) FILTER (day > today - 7) AS wau, count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN visits ON day BETWEEN today - 29 AND today GROUP BY today
"""

MERGED_USER_ACTIVITY = """
SELECT user_id, min(time::DATE) AS first_day, max(time::DATE) AS last_day,
    count(DISTINCT time::DATE) AS active_days,
    list_sort(list(DISTINCT date_trunc('week', time)::DATE)) AS weeks_visited,
    CASE count(DISTINCT time::DATE) FILTER (arrived_at < '2025-04-01')
        WHEN 0 THEN 'inserted' WHEN active_days THEN 'unchanged' ELSE 'updated' END AS merge_result
FROM feed_actions GROUP BY user_id
"""

# Template parameterized by the as-of date {today}.
USER_STATUS_TEMPLATE = """
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week
    FROM feed_actions WHERE time::DATE <= {today}
), statuses AS (
    SELECT user_id, this_week, CASE WHEN came_before IS NULL THEN 'new'
        WHEN came IS NULL THEN 'gone' ELSE 'retained' END AS status
    FROM (SELECT user_id, week AS this_week, true AS came FROM weeks)
    FULL JOIN (SELECT user_id, week + 7 AS this_week, true AS came_before FROM weeks)
        USING (user_id, this_week)
    WHERE this_week <= {today}
)
SELECT statuses.user_id, this_week, status, max(week) AS last_active_week,
    status = 'new' AND max(week) IS NOT NULL AS is_returning
FROM statuses LEFT JOIN weeks ON weeks.user_id = statuses.user_id AND week < this_week
GROUP BY statuses.user_id, this_week, status
"""

USER_WEEK_STATUS = USER_STATUS_TEMPLATE.format(today="DATE '2025-04-04'")

WEEKLY_FLOW = f"""
SELECT this_week, strftime(this_week, '%d.%m.%Y') AS week_label,
    -count(*) FILTER (status = 'gone') AS gone_users,
    count(*) FILTER (status = 'retained') AS retained_users,
    count(*) FILTER (status = 'new') AS new_users, count(*) FILTER (status <> 'gone') AS wau
FROM ({USER_WEEK_STATUS}) GROUP BY this_week
"""

WEEKLY_FLOW_BARS = f"""
SELECT this_week, week_label, unnest(['gone', 'retained', 'new']) AS status,
    unnest([gone_users, retained_users, new_users]) AS count_users,
    unnest([0, 0, retained_users]) AS bar_bottom
FROM ({WEEKLY_FLOW})
"""

HEADLINE_HISTORY = f"""
WITH {_VISITS_CTE}, {_CALENDAR_CTE}, users AS (
    SELECT today, this_week, bool_or(day >= this_week) AS came, bool_or(day < this_week) AS earlier
    FROM (SELECT today, date_trunc('week', today)::DATE AS this_week FROM calendar)
    LEFT JOIN visits ON day BETWEEN this_week - 7 AND today GROUP BY today, this_week, user_id
)
SELECT today AS report_date, this_week, count(*) FILTER (came) AS wau,
    -count(*) FILTER (earlier AND NOT came) AS gone_users,
    count(*) FILTER (earlier AND came) AS retained_users,
    count(*) FILTER (came AND NOT earlier) AS new_users
FROM users GROUP BY today, this_week
"""

COHORT_RETENTION = f"""
WITH {_VISITS_CTE}, members AS (
    SELECT user_id, min(day) AS start_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM visits GROUP BY user_id
)
SELECT start_day, day, (day - start_day)::INT AS day_number, count(*) AS users, cohort_size,
    count(*) / cohort_size AS rate
FROM members JOIN visits USING (user_id) WHERE start_day >= '2025-03-20' AND day <= '2025-04-04'
GROUP BY start_day, day, cohort_size
"""

_MATRIX_DAYS = [f"2025-03-{d}" for d in range(20, 32)] + [
    f"2025-04-0{d}" for d in range(1, 5)
]
_MATRIX_CELLS = ", ".join(
    f"coalesce(max(users) FILTER (day = '{day}'), 0) AS day_{day.replace('-', '_')}"
    for day in _MATRIX_DAYS
)
COHORT_MATRIX = (
    f"SELECT start_day, {_MATRIX_CELLS} FROM ({COHORT_RETENTION}) GROUP BY start_day"
)

RETENTION_CURVES = f"""
WITH {_VISITS_CTE}, members AS (
    SELECT DISTINCT user_id, dimension, dimension_value, time::DATE AS start_day
    FROM ({SLICED_FEED}) QUALIFY time::DATE = min(time::DATE) OVER (PARTITION BY user_id)
), chances AS (
    SELECT *, start_day + day_number AS day
    FROM (SELECT *, unnest(range(31))::INT AS day_number FROM members)
)
SELECT dimension, dimension_value, day_number, count(*) AS eligible_users,
    count(visits.day) AS retained_users, count(visits.day) / count(*) AS rate
FROM chances LEFT JOIN visits USING (user_id, day)
WHERE chances.day <= (SELECT max(day) FROM visits) GROUP BY ALL
"""
