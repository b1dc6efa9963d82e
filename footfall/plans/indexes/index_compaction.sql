SELECT index_day, mid, uid, ar, ch, vc, dt, hr, ts, write_id, version
FROM current_documents
JOIN (
    SELECT index_day, mid, count(DISTINCT write_id) AS version FROM index_writes GROUP BY ALL
) USING (index_day, mid)
