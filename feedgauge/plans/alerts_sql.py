"""DuckDB SQL queries for bucket metrics and the alert rule, using the default run timestamp."""

from feedgauge.plans.slices_sql import ACTION_COUNTS, SLICED_FEED

BUCKET = "time_bucket(INTERVAL 15 MINUTE, time)"

# Templates that bucket the rows matching the {seen} predicate, unpivot the metrics in {buckets},
# and apply the alert rule to the current_value and unrounded mean columns of {compared}.
BUCKETS_TEMPLATE = f"""
SELECT ts, active_users_feed, views, likes, likes / nullif(views, 0) AS ctr,
    active_users_messages, sent_messages
FROM (
    SELECT {BUCKET} AS ts, count(DISTINCT user_id) AS active_users_feed, {ACTION_COUNTS}
    FROM feed_actions WHERE {{seen}} GROUP BY ALL
) JOIN (
    SELECT {BUCKET} AS ts, count(DISTINCT user_id) AS active_users_messages,
        count(*) AS sent_messages
    FROM message_actions WHERE {{seen}} GROUP BY ALL
) USING (ts)
"""
METRIC_VALUES_TEMPLATE = """
SELECT ts,
    unnest(['active_users_feed', 'views', 'likes', 'ctr', 'active_users_messages', 'sent_messages'])
        AS metric,
    unnest([active_users_feed, views, likes, ctr, active_users_messages, sent_messages])
        AS current_value
FROM ({buckets})
"""
ALERT_RULE_TEMPLATE = """
SELECT * EXCLUDE (mean, billionths),
    (billionths + 4999999 + billionths // 10000000 % 2) // 10000000 / 100 AS baseline,
    CASE WHEN current_value = baseline THEN 0
        WHEN current_value < baseline THEN 1 - current_value / baseline
        ELSE 1 - baseline / current_value END AS diff,
    coalesce(diff > 0.15::DOUBLE, false) AS is_alert
FROM (SELECT *, round(mean * 1e9)::HUGEINT AS billionths FROM ({compared}))
"""

_BUCKETS = BUCKETS_TEMPLATE.format(seen="true")
METRIC_VALUES = METRIC_VALUES_TEMPLATE.format(buckets=_BUCKETS)

BUCKET_METRICS = f"""
SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, isodow(ts)::INT AS day_of_week,
    * EXCLUDE (ts)
FROM ({_BUCKETS})
"""

# Template that adds to each row of {values} the same bucket's mean over the previous four weeks.
HISTORY_JOIN_TEMPLATE = f"""
SELECT latest.*, avg(past.current_value) AS mean FROM ({{values}}) AS latest
LEFT JOIN (SELECT *, unnest([7, 14, 21, 28]) AS lag FROM ({METRIC_VALUES})) AS past
    ON past.metric = latest.metric AND past.ts + to_days(lag) = latest.ts
GROUP BY ALL
"""

ALL_VERDICTS = ALERT_RULE_TEMPLATE.format(
    compared=HISTORY_JOIN_TEMPLATE.format(values=METRIC_VALUES)
)

_FRIDAYS_FILTER = (
    "isodow(ts) = 5 AND ts >= '2025-03-04' AND ts <= '2025-04-04 19:15:00'"
)

LATEST_VERDICTS = f"""
SELECT metric, ts, current_value, baseline, diff, is_alert FROM ({ALL_VERDICTS})
WHERE {_FRIDAYS_FILTER} QUALIFY ts = max(ts) OVER ()
"""

COMPARISON_SERIES = f"""
SELECT metric, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, current_value AS metric_value,
    ts::DATE = max(ts::DATE) OVER () AS is_current
FROM ({METRIC_VALUES}) WHERE {_FRIDAYS_FILTER}
"""

_VISIBLE_TO_RUN_FILTER = f"""arrived_at <= started_at AND {BUCKET} + INTERVAL 15 MINUTE <= started_at
    AND isodow(time) = isodow(started_at) AND time::DATE >= started_at::DATE - 31"""
_RUN_MEANS = f"""
SELECT run_id, started_at, seen.*, avg(current_value) OVER (
    PARTITION BY run_id, metric, ts::TIME ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean
FROM (FROM job_runs WHERE job_name = 'anomaly_alerts' AND outcome = 'success')
JOIN LATERAL ({METRIC_VALUES_TEMPLATE.format(buckets=BUCKETS_TEMPLATE.format(seen=_VISIBLE_TO_RUN_FILTER))}) AS seen ON true
QUALIFY ts = max(ts) OVER (PARTITION BY run_id)
"""
REPLAYED_VERDICTS = f"""
SELECT run_id, metric, ts, current_value, baseline, diff, is_alert,
    started_at >= ts + INTERVAL 30 MINUTE AS is_stale
FROM ({ALERT_RULE_TEMPLATE.format(compared=_RUN_MEANS)})
"""

_WEEKLY_MEANS = f"""
SELECT isodow(ts)::INT AS day_of_week, strftime(ts, '%H:%M') AS hm, metric, count(*) AS samples,
    avg(known.current_value) AS mean, NULL::DOUBLE AS current_value
FROM ({METRIC_VALUES}) AS known
WHERE ts::DATE BETWEEN '2025-03-07' AND '2025-04-03' AND known.current_value IS NOT NULL
GROUP BY day_of_week, hm, metric
"""
WEEKLY_BASELINES = f"""
SELECT day_of_week, hm, metric, samples, baseline FROM ({ALERT_RULE_TEMPLATE.format(compared=_WEEKLY_MEANS)})
"""

THRESHOLD_SWEEP = f"""
SELECT metric, hour(ts)::INT AS hour_of_day, threshold_percent, count(*) AS judged,
    count(*) FILTER (diff > threshold_percent / 100) AS alerts,
    count(DISTINCT ts::DATE) FILTER (diff > threshold_percent / 100) AS alert_days
FROM (SELECT *, unnest([5, 10, 15, 20, 30, 50]) AS threshold_percent FROM ({ALL_VERDICTS}))
WHERE diff IS NOT NULL GROUP BY metric, hour(ts), threshold_percent
"""

ALERT_EPISODES = f"""
SELECT metric, min(ts) AS episode_start, max(ts) + INTERVAL 15 MINUTE AS episode_end, direction,
    count(*) AS buckets, max(diff) AS max_diff
FROM (
    SELECT *, if(current_value > baseline, 'up', 'down') AS direction,
        epoch(ts) - 900 * row_number() OVER (PARTITION BY metric, direction ORDER BY ts) AS run
    FROM ({ALL_VERDICTS}) WHERE is_alert
)
GROUP BY metric, direction, run
"""

_SLICE_MEANS = f"""
WITH seen AS (
    SELECT *, date_diff('minute', {BUCKET}, TIMESTAMP '2025-04-04 19:15:00') / 10080 AS weeks_ago
    FROM ({SLICED_FEED}) WHERE weeks_ago IN (0, 1, 2, 3, 4)
), buckets AS (
    SELECT dimension, dimension_value, weeks_ago, count(DISTINCT user_id) AS users, {ACTION_COUNTS}
    FROM (SELECT DISTINCT dimension, dimension_value, unnest(range(5)) AS weeks_ago FROM seen)
    LEFT JOIN seen USING (dimension, dimension_value, weeks_ago) GROUP BY ALL
)
SELECT dimension, dimension_value, metric, max(value) FILTER (weeks_ago = 0) AS current_value,
    avg(value) FILTER (weeks_ago > 0) AS mean
FROM (
    SELECT *, unnest(['active_users_feed', 'views', 'likes', 'ctr']) AS metric,
        unnest([users, views, likes, likes / nullif(views, 0)]) AS value
    FROM buckets
) GROUP BY ALL
"""
SLICE_VERDICTS = ALERT_RULE_TEMPLATE.format(compared=_SLICE_MEANS)

_BASELINE_LOOKUP = f"""
SELECT metric, TIMESTAMP '2025-04-04 19:15' AS ts, baseline AS mean,
    coalesce(current_value, CASE WHEN metric <> 'ctr' THEN 0 END) AS current_value
FROM ({WEEKLY_BASELINES})
LEFT JOIN (FROM ({METRIC_VALUES}) WHERE ts = '2025-04-04 19:15') USING (metric)
WHERE day_of_week = 5 AND hm = '19:15'
"""
LOOKUP_VERDICTS = ALERT_RULE_TEMPLATE.format(compared=_BASELINE_LOOKUP)
