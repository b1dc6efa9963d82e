SELECT DISTINCT dt, mid, 'not_written' AS problem
FROM seen_devices ANTI JOIN index_writes USING (dt, mid)
UNION ALL
SELECT DISTINCT dt, mid, 'not_marked'
FROM index_writes ANTI JOIN seen_devices USING (dt, mid)
WHERE dt IN (SELECT dt FROM seen_devices)
