SELECT 'dau_info_' || index_day AS index_name, mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, ts
FROM current_documents
