WITH counts AS (
    SELECT ar, ch, day - DATE '2024-01-01' AS t, count(*) AS devices
    FROM active_days
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-02-25'
    GROUP BY ALL
), series AS (
    SELECT ar, ch, t, sum(devices) AS y
    FROM (
        SELECT * FROM counts
        UNION ALL
        SELECT ar, ch, unnest(range(56)), 0 FROM (SELECT DISTINCT ar, ch FROM counts)
    )
    GROUP BY ALL
), centred AS (
    SELECT *, avg(t) OVER weekday AS mean_t, avg(y) OVER weekday AS mean_y
    FROM series
    WINDOW weekday AS (PARTITION BY ar, ch, t % 7)
), fitted AS (
    SELECT ar, ch, t + 7 AS next_t,
        mean_y + (t + 7 - mean_t) * regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY ar, ch)
            AS value
    FROM centred
)
SELECT ar, ch, (DATE '2024-01-01' + next_t::INT)::VARCHAR AS dt,
    CASE WHEN value < 0.000001 THEN 0 ELSE value END AS forecast
FROM fitted
WHERE next_t >= 56
