SELECT dt, mid, CASE
    WHEN first_view IS NULL THEN 'no_view'
    WHEN EXISTS (
        SELECT 1 FROM records AS earlier
        WHERE earlier.mid = days.mid AND earlier.has_page AND earlier.dt < days.dt
            AND earlier.ts >= first_view - 1800000) THEN 'past_midnight'
    ELSE 'opening_missing'
END AS reason, records, first_ts
FROM (
    SELECT dt, mid, count(DISTINCT (partition_id, msg_offset)) AS records, min(ts) AS first_ts,
        min(ts) FILTER (has_page) AS first_view
    FROM records ANTI JOIN openings USING (dt, mid)
    GROUP BY dt, mid
) AS days
