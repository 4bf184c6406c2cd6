"""DuckDB SQL for experiment arms and their balance checks."""

from feedgauge.plans.slices_sql import ACTION_COUNTS

ARMS = """
SELECT experiment_id, start_date, end_date, unnest(['control', 'test']) AS arm,
    unnest([control_group, test_group]) AS exp_group
FROM experiments
"""

ARM_ROWS = f"""
SELECT experiment_id, arm, user_id, action, time FROM ({ARMS}) JOIN feed_actions USING (exp_group)
WHERE time::DATE >= start_date AND (end_date IS NULL OR time::DATE <= end_date)
"""

GROUP_BALANCE = f"""
WITH members AS (
    SELECT experiment_id, arm, user_id, {ACTION_COUNTS},
        count(*) OVER (PARTITION BY experiment_id, user_id) AS arms
    FROM ({ARM_ROWS}) GROUP BY experiment_id, arm, user_id
)
SELECT experiment_id, arm, count(user_id) AS users,
    count(*) FILTER (views = 0) AS users_without_views, count(*) FILTER (arms = 2) AS shared_users,
    count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY experiment_id), 0) AS user_share,
    sum(likes) / nullif(sum(views), 0) AS group_ctr,
    max(views) / nullif(sum(views), 0) AS top_user_share
FROM ({ARMS}) LEFT JOIN members USING (experiment_id, arm) GROUP BY experiment_id, arm
"""
