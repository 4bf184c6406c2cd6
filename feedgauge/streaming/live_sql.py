"""DuckDB reference queries for the final results of the exact audience streams."""

from feedgauge.plans.audience_sql import USER_STATUS_TEMPLATE
from feedgauge.plans.scorecards_sql import ARM_ROWS
from feedgauge.plans.slices_sql import ACTION_COUNTS

WEEKLY_STATUS_COUNTS = f"""
SELECT this_week, status, count(*) * if(status = 'gone', -1, 1) AS count_users
FROM ({USER_STATUS_TEMPLATE.format(today="(SELECT max(time)::DATE FROM feed_actions)")})
GROUP BY this_week, status
"""

ARM_TOTALS = f"""
SELECT experiment_id, arm, count(DISTINCT user_id) AS users, {ACTION_COUNTS},
    likes / nullif(views, 0) AS ctr, max(time) AS last_time
FROM ({ARM_ROWS}) GROUP BY experiment_id, arm
"""
