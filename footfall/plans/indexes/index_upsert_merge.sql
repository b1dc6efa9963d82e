WITH source AS (
    SELECT replace(dt, '-', '') AS index_day, mid, uid, ar, ch, vc, dt, hr, ts
    FROM openings
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, partition_id, msg_offset) = 1
)
SELECT *, 'inserted' AS outcome FROM source ANTI JOIN current_documents USING (index_day, mid)
UNION ALL
SELECT *, 'replaced' FROM source SEMI JOIN current_documents USING (index_day, mid)
UNION ALL
SELECT index_day, mid, uid, ar, ch, vc, dt, hr, ts, 'kept'
FROM current_documents ANTI JOIN source USING (index_day, mid)
