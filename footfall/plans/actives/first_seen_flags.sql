SELECT partition_id, msg_offset, mid, dt,
    (row_number() OVER (PARTITION BY dt, mid ORDER BY arrived_at, partition_id, msg_offset) = 1)::INT
        AS is_new
FROM (SELECT DISTINCT * FROM openings)
