WITH reported AS (
    SELECT DISTINCT dt, mid, true AS was FROM openings
), repaired AS (
    SELECT DISTINCT CASE WHEN epoch_us(arrived_at) // 1000 - ts BETWEEN -3600000 AND 604800000
        THEN dt ELSE arrival_date::VARCHAR END AS dt, mid, true AS remains
    FROM openings
)
SELECT dt, count(was) AS reported_devices, count(remains) AS repaired_devices,
    count(*) FILTER (was IS NULL) AS gained, count(*) FILTER (remains IS NULL) AS lost
FROM reported FULL JOIN repaired USING (dt, mid)
GROUP BY dt
