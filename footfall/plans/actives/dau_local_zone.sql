WITH local_openings AS (
    SELECT unnest(['Asia/Shanghai', 'America/New_York']) AS zone_id, mid, ts FROM openings
), firsts AS (
    SELECT zone_id, timezone(zone_id, to_timestamp(ts // 1000)) AS local_time
    FROM local_openings
    QUALIFY row_number() OVER (PARTITION BY zone_id, local_time::DATE, mid ORDER BY ts) = 1
)
SELECT zone_id, strftime(local_time, '%Y-%m-%d') AS dt, strftime(local_time, '%H') AS hr,
    count(*) AS devices
FROM firsts
GROUP BY ALL
