WITH devices AS (
    SELECT dt, mid, count(index_day) AS copies,
        count(*) FILTER (index_day = replace(dt, '-', '')) AS at_home
    FROM (SELECT DISTINCT dt, mid FROM index_writes) LEFT JOIN current_documents USING (dt, mid)
    GROUP BY dt, mid
)
SELECT dt, count(*) AS devices, count(*) FILTER (at_home > 0) AS in_place,
    count(*) FILTER (copies > 0 AND at_home = 0) AS misplaced,
    count(*) FILTER (copies = 0) AS overwritten, count(*) FILTER (copies > 1) AS doubled
FROM devices
GROUP BY dt
