SELECT mid, ar, ch, vc, dt, ts, arrived_at
FROM openings ANTI JOIN index_writes USING (mid)
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY arrived_at, partition_id, msg_offset) = 1
