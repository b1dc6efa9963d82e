SELECT batch_id, index_day, count(*) AS saved, count(*) FILTER (creates) AS created,
    count(*) FILTER (NOT creates) AS replaced
FROM (
    SELECT DISTINCT write_id, batch_id, index_day,
        write_id = min(write_id) OVER (PARTITION BY index_day, mid) AS creates
    FROM index_writes
)
GROUP BY batch_id, index_day
