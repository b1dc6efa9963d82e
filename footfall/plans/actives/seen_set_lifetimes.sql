SELECT dt, lifetime, min(arrived_at) AS created_at,
    max(arrived_at) + INTERVAL 24 HOURS AS expires_at,
    count(*) AS openings, count(DISTINCT mid) AS members
FROM set_openings
GROUP BY dt, lifetime
