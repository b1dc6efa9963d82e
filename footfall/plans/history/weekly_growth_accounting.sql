WITH weeks AS (
    SELECT DISTINCT mid, date_trunc('week', day)::DATE AS week FROM active_days
), this_week AS (
    SELECT mid, week, week = min(week) OVER (PARTITION BY mid) AS is_new FROM weeks
), last_week AS (
    SELECT mid, week + 7 AS week, true AS was_active FROM weeks
)
SELECT week::VARCHAR AS week_start, count(is_new) AS active, count(*) FILTER (is_new) AS new_devices,
    count(is_new) FILTER (was_active) AS retained,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned,
    count(*) FILTER (is_new IS NULL) AS lapsed
FROM this_week FULL JOIN last_week USING (mid, week)
GROUP BY week
