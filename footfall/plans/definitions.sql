WITH objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN
        CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS doc
    FROM app_log
), messages AS (
    SELECT *, CASE
        WHEN msg_value IS NULL OR regexp_full_match(msg_value, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN NOT regexp_full_match(coalesce(doc ->> '$.ts', ''), '[0-9]{1,13}') THEN 'bad_ts'
        WHEN (doc ->> '$.common.mid') IS NULL THEN 'no_mid'
        WHEN json_type(doc, '$.page') NOT IN ('OBJECT', 'NULL') THEN 'bad_page'
    END AS reason, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
    FROM objects
), records AS (
    SELECT partition_id, msg_offset, msg_value, arrived_at, arrival_date,
        doc ->> '$.common.mid' AS mid, doc ->> '$.common.uid' AS uid, doc ->> '$.common.ar' AS ar,
        doc ->> '$.common.ch' AS ch, doc ->> '$.common.vc' AS vc,
        coalesce(json_type(doc, '$.page') = 'OBJECT', false) AS has_page,
        doc ->> '$.page.page_id' AS page_id, doc ->> '$.page.last_page_id' AS last_page_id,
        try_cast(doc ->> '$.ts' AS BIGINT) AS ts,
        strftime(make_timestamp(least(ts, 9999999999999) * 1000), '%Y-%m-%d') AS dt,
        lpad((ts // 3600000 % 24)::VARCHAR, 2, '0') AS hr
    FROM messages
    WHERE topic = 'ODS_BASE_LOG' AND reason IS NULL
), openings AS (
    SELECT * FROM records WHERE has_page AND coalesce(last_page_id, '') = ''
), page_views AS (
    SELECT * FROM records WHERE has_page
    QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY partition_id, msg_offset) = 1
), set_openings AS (
    -- Each opening once, with the lifetime of its day's set.
    SELECT *, (sum(begins) OVER (PARTITION BY dt ORDER BY arrived_at))::INT AS lifetime
    FROM (
        SELECT *, coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at))
            OVER (PARTITION BY dt ORDER BY arrived_at) >= 86400000000, true)::INT AS begins
        FROM (SELECT DISTINCT * FROM openings)
    )
), passing_openings AS (
    SELECT * FROM set_openings
    QUALIFY row_number() OVER (
        PARTITION BY dt, lifetime, mid ORDER BY arrived_at, partition_id, msg_offset) = 1
), stored_offsets AS (
    SELECT * FROM offset_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY topic, group_id, partition_id)
), job_offsets AS (
    SELECT partition_id, until_offset FROM stored_offsets
    WHERE topic = 'ODS_BASE_LOG' AND group_id = 'dau_app_group'
), current_documents AS (
    SELECT * FROM index_writes
    QUALIFY row_number() OVER (PARTITION BY index_day, mid ORDER BY write_id DESC) = 1
), device_days AS (
    SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(dt AS DATE) END AS day
    FROM index_writes
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, write_id) = 1
), active_days AS (
    SELECT * FROM device_days WHERE day IS NOT NULL
), movie_terms AS (
    SELECT doc_id, name, score, CASE WHEN NOT isnan(score) THEN score END AS rating,
        [lower(word) FOR word IN regexp_extract_all(name, '[\p{L}\p{N}]+')] AS terms
    FROM movies
), phrase_hits AS (
    SELECT * FROM movie_terms WHERE list_has_any(terms, ['operation', 'red', 'sea'])
)
