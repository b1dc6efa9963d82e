SELECT to_timestamp(step * 300) AS window_start, count(DISTINCT mid) AS devices
FROM (
    SELECT mid, ts // 300000 - unnest([0, 1]) AS step
    FROM records
    WHERE abs(ts::HUGEINT * 1000 - epoch_us(arrived_at)) <= 3600000000
)
GROUP BY step
