"""DuckDB SQL for the baseline distributions in power analysis, using the default dates."""

from feedgauge.plans.slices_sql import ACTION_COUNTS

_BASELINE_WEEK_FEED = (
    "feed_actions WHERE time::DATE BETWEEN '2025-01-24' AND '2025-01-30'"
)
# The {0} placeholder is the histogram's sort column.
_SHARES_TEMPLATE = """users, users / sum(users) OVER () AS p,
    sum(users) OVER (ORDER BY {0}) / sum(users) OVER () AS cumulative_p,
    row_number() OVER (ORDER BY users DESC, {0})::INT AS p_rank"""

VIEWS_DISTRIBUTION = f"""
SELECT views, {_SHARES_TEMPLATE.format("views")}, (sum(users) OVER () // 2)::BIGINT AS group_size
FROM (
    SELECT views, count(*) AS users FROM (SELECT {ACTION_COUNTS} FROM {_BASELINE_WEEK_FEED} GROUP BY user_id)
    GROUP BY views
)
"""

DAILY_CTR_DISTRIBUTION = f"""
SELECT ctr_percent, ctr_percent / 100 AS ctr, {_SHARES_TEMPLATE.format("ctr_percent")}
FROM (
    SELECT floor(likes / views * 100)::BIGINT AS ctr_percent, count(*) AS users
    FROM (SELECT {ACTION_COUNTS} FROM {_BASELINE_WEEK_FEED} GROUP BY user_id, time::DATE)
    WHERE views > 0 GROUP BY ALL
)
"""
