WITH RECURSIVE steps(step, page_id) AS (
    VALUES (1, 'product'), (2, 'cart'), (3, 'checkout'), (4, 'payment'), (5, 'receipt')
), views AS (
    SELECT dt, mid, ts, step FROM records JOIN steps USING (page_id)
), reached AS (
    SELECT * FROM views WHERE step = 1
    UNION
    SELECT views.* FROM views JOIN reached USING (dt, mid)
    WHERE views.step = reached.step + 1 AND views.ts >= reached.ts
)
SELECT dt, step, page_id, count(DISTINCT mid) AS devices,
    devices / nullif(lag(devices) OVER (PARTITION BY dt ORDER BY step), 0) AS kept
FROM (SELECT DISTINCT dt FROM views) CROSS JOIN steps LEFT JOIN reached USING (dt, step)
GROUP BY dt, step, page_id
