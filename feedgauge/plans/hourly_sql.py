"""DuckDB SQL for hourly activity, folds and the seasonal naive backtest, using the default dates."""

_HOURS_CTE = """hours AS (
    SELECT step, hour_time, count(DISTINCT user_id) AS hau, count(post_id) AS posts
    FROM (SELECT step, TIMESTAMP '2025-01-10' + to_hours(step) AS hour_time
        FROM range(1536) AS steps(step))
    LEFT JOIN feed_actions ON date_trunc('hour', time) = hour_time GROUP BY ALL
)"""

HOURLY_ACTIVITY = f"""
WITH {_HOURS_CTE}
SELECT hour_time, if(hour_time < '2025-03-07', 'train', 'test') AS segment, hau, posts FROM hours
UNION ALL
SELECT TIMESTAMP '2025-03-15' + to_hours(step), 'future', NULL, NULL FROM range(168) AS steps(step)
"""

_HEATMAP_CELLS = ", ".join(
    f"max(hau) FILTER (hour(hour_time) = {h}) AS h{h:02}" for h in range(24)
)
HOURLY_HEATMAP = f"""
WITH {_HOURS_CTE} SELECT hour_time::DATE AS event_date, {_HEATMAP_CELLS} FROM hours GROUP BY event_date
"""

HAU_POSTS_CORRELATION = f"""
WITH {_HOURS_CTE}
SELECT count(*) AS hour_count,
    if(min(hau) < max(hau) AND min(posts) < max(posts), corr(hau, posts), NULL) AS correlation
FROM hours WHERE hau > 0
"""

POSTS_COEFFICIENTS = f"""
WITH {_HOURS_CTE}, centred AS (
    SELECT posts - avg(posts) OVER same_hour AS x, hau - avg(hau) OVER same_hour AS y
    FROM hours WHERE hour_time < '2025-03-07' WINDOW same_hour AS (PARTITION BY step % 24)
), summed AS (
    SELECT *, nullif(sum(x * x) OVER (), 0) AS sxx, sum(x * y) OVER () AS sxy FROM centred
), fits AS (
    SELECT x, y, unnest(['none', 'fixed_ridge', 'positive_prior', 'lasso']) AS penalty,
        unnest([sxy / sxx, sxy / (sxx + v), greatest(sxy, 0) / (sxx + v / 0.04),
            sign(sxy) * greatest(abs(sxy) - 2 * v, 0) / sxx]) AS coefficient
    FROM (SELECT *, avg(pow(y - x * sxy / sxx, 2)) OVER () AS v FROM summed)
)
SELECT penalty, coefficient, sum(pow(y - coefficient * x, 2)) AS sse FROM fits GROUP BY ALL
"""

FOLD_SCHEME = f"""
WITH {_HOURS_CTE}, folds AS (
    SELECT *, 744 + 24 * fold AS origin, if(window_type = 'rolling', 24 * fold, 0) AS first_step
    FROM (SELECT unnest(['expanding', 'rolling']) AS window_type, fold FROM range(27) AS f(fold))
)
SELECT window_type, fold::INT AS fold, min(hour_time) AS train_start,
    max(hour_time) FILTER (step < origin) AS train_end,
    min(hour_time) FILTER (step >= origin) AS test_start, max(hour_time) AS test_end,
    count(*) FILTER (step < origin) AS train_hours, avg(hau) FILTER (step < origin) AS train_mean,
    avg(hau) FILTER (step >= origin) AS test_mean,
    avg(change * change) FILTER (step > first_step AND step < origin) AS error_scale
FROM folds JOIN (SELECT *, hau - lag(hau) OVER (ORDER BY step) AS change FROM hours)
    ON step >= first_step AND step < origin + 168
GROUP BY window_type, fold
"""

NAIVE_BACKTEST = f"""
WITH {_HOURS_CTE}, predicted AS (
    SELECT fold, error_scale, actual.hau AS a, repeated.hau AS p FROM ({FOLD_SCHEME})
    JOIN hours AS actual ON actual.hour_time BETWEEN test_start AND test_end
    JOIN hours AS repeated ON repeated.step = train_hours - 24 + actual.step % 24
    WHERE window_type = 'expanding'
)
SELECT fold, avg(abs(a - p)) AS mae, avg(pow(a - p, 2)) AS mse,
    avg(abs(a - p) / nullif(a, 0)) AS mape, avg(2 * abs(a - p) / nullif(a + p, 0)) AS smape,
    sum(abs(a - p)) / nullif(sum(a), 0) AS wmape, sqrt(mse / nullif(error_scale, 0)) AS rmsse
FROM predicted GROUP BY fold, error_scale
"""
