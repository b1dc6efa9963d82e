SELECT arrival_date::VARCHAR AS arrival_day, sum(copies)::BIGINT AS deliveries,
    count(*) AS records,
    count(*) FILTER (dt IS NULL) AS invalid,
    count(*) FILTER (dt::DATE < arrival_date) AS earlier_day,
    count(*) FILTER (dt::DATE > arrival_date) AS later_day,
    count(*) FILTER (has_page AND coalesce(last_page_id, '') = '') AS openings
FROM (
    SELECT partition_id, msg_offset, arrival_date, count(*) AS copies
    FROM messages WHERE topic = 'ODS_BASE_LOG' GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT * FROM records) USING (partition_id, msg_offset, arrival_date)
GROUP BY arrival_date
