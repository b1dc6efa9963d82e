WITH counts AS (
    SELECT ch, day, count(*) AS size FROM active_days GROUP BY ch, day
), grid AS (
    SELECT ch, day, unnest(range(8))::INT AS days_ago
    FROM (SELECT DISTINCT ch, day + unnest(range(8))::INT AS day FROM counts)
)
SELECT grid.day::VARCHAR AS dt, grid.ch, max(coalesce(size, 0)) FILTER (days_ago = 0) AS devices,
    (median(coalesce(size, 0)) FILTER (days_ago > 0))::BIGINT AS baseline,
    CASE WHEN devices < baseline / 2 THEN 'drop' WHEN devices > baseline * 2 THEN 'spike'
        ELSE 'normal' END AS verdict
FROM grid
LEFT JOIN counts ON counts.ch IS NOT DISTINCT FROM grid.ch AND counts.day = grid.day - days_ago
GROUP BY grid.day, grid.ch
HAVING baseline > 0
