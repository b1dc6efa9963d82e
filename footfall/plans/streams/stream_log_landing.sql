SELECT DISTINCT partition_id, msg_offset,
    CASE WHEN NOT has_page THEN 'other' WHEN last_page_id <> '' THEN 'view' ELSE 'opening' END AS kind,
    mid, uid, ar, ch, vc, dt, hr, ts
FROM records
