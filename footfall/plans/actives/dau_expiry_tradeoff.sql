WITH marked AS (
    SELECT *, coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at))
        OVER (PARTITION BY ttl_hours, dt ORDER BY arrived_at) >= ttl_hours * 3600000000, true)::INT
        AS begins
    FROM (SELECT dt, mid, arrived_at, unnest([6, 24, 72]) AS ttl_hours FROM openings)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY ttl_hours, dt ORDER BY arrived_at) AS lifetime
    FROM marked
)
SELECT ttl_hours, dt, max(last)::INT AS lifetimes, count(*) AS devices,
    sum(passes)::BIGINT AS passed, count(*) FILTER (passes > 1) AS counted_again
FROM (
    SELECT ttl_hours, dt, mid, count(DISTINCT lifetime) AS passes, max(lifetime) AS last
    FROM numbered GROUP BY ALL
)
GROUP BY ttl_hours, dt
