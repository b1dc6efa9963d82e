SELECT dt, wait_hours,
    count(*) FILTER (known < epoch_us(dt::TIMESTAMP + to_hours(24 + wait_hours))) AS counted,
    count(*) - counted AS missed, counted / count(*) AS completeness
FROM (
    SELECT dt, epoch_us(min(arrived_at)) AS known, unnest([0, 1, 6, 24, 72, 168]) AS wait_hours
    FROM openings
    GROUP BY dt, mid
)
GROUP BY dt, wait_hours
