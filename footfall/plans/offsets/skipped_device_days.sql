SELECT dt, mid, count(*) FILTER (msg_offset < until_offset) AS behind_offset,
    count(*) FILTER (until_offset IS NULL) AS without_offset, min(ts) AS first_ts
FROM (SELECT DISTINCT * FROM openings ANTI JOIN index_writes USING (dt, mid))
LEFT JOIN job_offsets USING (partition_id)
GROUP BY dt, mid
HAVING behind_offset + without_offset = count(*)
