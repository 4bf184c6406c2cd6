"""DuckDB SQL queries for user CTR in the feed experiment, using the default dates and groups."""

from feedgauge.plans.slices_sql import ACTION_COUNTS

USER_RATES = f"""
SELECT exp_group, user_id, likes, views, likes / nullif(views, 0) AS ctr,
    sum(likes) OVER whole_group / nullif(sum(views) OVER whole_group, 0) AS group_ctr,
    (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr
FROM (
    SELECT exp_group, user_id, {ACTION_COUNTS} FROM feed_actions
    WHERE time::DATE BETWEEN '2025-01-31' AND '2025-02-06' AND exp_group IN (1, 2) GROUP BY ALL
)
WINDOW whole_group AS (PARTITION BY exp_group)
"""

RATE_HISTOGRAMS = f"""
WITH rates AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi
    FROM (
        SELECT exp_group, unnest(['ctr', 'smoothed_ctr']) AS measure,
            unnest([ctr, smoothed_ctr]) AS x
        FROM ({USER_RATES})
    ) WHERE x IS NOT NULL
)
SELECT measure, exp_group, bin, lo + bin * (hi - lo) / 20 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
    count(*) FILTER (bin = if(hi = lo, 0, least(floor(20 * (x - lo) / (hi - lo) + 1e-9), 19)))
        AS users
FROM (SELECT *, unnest(range(20))::INT AS bin FROM rates) GROUP BY measure, exp_group, bin, lo, hi
"""
