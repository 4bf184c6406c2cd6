"""DuckDB reference SQL for the monitoring streams' output after all input has been processed."""

from feedgauge.plans.alerts_sql import (
    BUCKET,
    BUCKETS_TEMPLATE,
    ALERT_RULE_TEMPLATE,
    METRIC_VALUES_TEMPLATE,
)
from feedgauge.plans.slices_sql import ACTION_COUNTS

_ON_TIME_FILTER = f"arrived_at < {BUCKET} + INTERVAL 15 MINUTE"

BUCKET_HISTORY = f"""
SELECT {BUCKET} AS ts, count(DISTINCT user_id) FILTER (in_feed) AS active_users_feed,
    {ACTION_COUNTS}, likes / nullif(views, 0) AS ctr,
    count(DISTINCT user_id) FILTER (NOT in_feed) AS active_users_messages,
    count(*) FILTER (NOT in_feed) AS sent_messages, count(*) FILTER (NOT {_ON_TIME_FILTER}) AS late_rows
FROM (SELECT user_id, time, arrived_at, action, true AS in_feed FROM feed_actions
    UNION ALL SELECT user_id, time, arrived_at, NULL, false FROM message_actions)
GROUP BY ts
"""

_VALUES_BY_DELAY_DAYS = {
    days: METRIC_VALUES_TEMPLATE.format(
        buckets=BUCKETS_TEMPLATE.format(seen=f"{_ON_TIME_FILTER} + INTERVAL {days} DAY")
    )
    for days in (0, 7, 14, 21, 28)
}
_POINT_IN_TIME_HISTORY = " UNION ALL ".join(
    f"SELECT ts + INTERVAL {days} DAY AS ts, metric, current_value FROM ({_VALUES_BY_DELAY_DAYS[days]})"
    for days in (7, 14, 21, 28)
)
_ON_TIME_COMPARISON = f"""
SELECT latest.*, avg(past.current_value) AS mean
FROM ({_VALUES_BY_DELAY_DAYS[0]}) AS latest JOIN ({_POINT_IN_TIME_HISTORY}) AS past USING (ts, metric)
GROUP BY ALL
"""
ON_TIME_ALERTS = f"""
SELECT ts, metric, current_value, baseline, diff
FROM ({ALERT_RULE_TEMPLATE.format(compared=_ON_TIME_COMPARISON)}) WHERE is_alert
"""

_ALLOWED_LATENESS_FILTER = f"{_ON_TIME_FILTER} + INTERVAL 5 MINUTE"
_CLOSED_BUCKET_COMPARISON = f"""
WITH timely AS ({METRIC_VALUES_TEMPLATE.format(buckets=BUCKETS_TEMPLATE.format(seen=_ALLOWED_LATENESS_FILTER))})
SELECT latest.*, avg(past.current_value) AS mean
FROM timely AS latest JOIN (
    SELECT ts + to_days(unnest([7, 14, 21, 28])) AS ts, metric, current_value FROM timely
) AS past USING (ts, metric)
WHERE ts + INTERVAL 21 MINUTE <= ALL (
    SELECT max(time) FROM feed_actions WHERE {_ALLOWED_LATENESS_FILTER} AND time <= arrived_at
    UNION ALL SELECT max(time) FROM message_actions WHERE {_ALLOWED_LATENESS_FILTER} AND time <= arrived_at
)
GROUP BY ALL
"""
CLOSED_BUCKET_ALERTS = f"""
SELECT ts, metric, current_value, baseline, diff
FROM ({ALERT_RULE_TEMPLATE.format(compared=_CLOSED_BUCKET_COMPARISON)}) WHERE is_alert
"""
