SELECT partition_id, msg_offset, mid, uid, ar, ch, vc, has_page, page_id, last_page_id, ts, dt, hr
FROM records
