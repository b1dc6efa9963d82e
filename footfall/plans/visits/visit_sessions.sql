WITH marked AS (
    SELECT mid, ts, page_id, row_number() OVER life AS place,
        coalesce(last_page_id, '') = '' OR coalesce(ts - lag(ts) OVER life > 1800000, true) AS begins
    FROM page_views
    WINDOW life AS (PARTITION BY mid ORDER BY ts, partition_id, msg_offset)
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY mid ORDER BY place))::BIGINT AS session_no
    FROM marked
)
SELECT mid, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS views,
    first(page_id ORDER BY place) AS entry_page, last(page_id ORDER BY place) AS exit_page
FROM numbered
GROUP BY mid, session_no
